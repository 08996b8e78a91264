"""Structured Streaming jobs over the reading feed.

Each job reads the feed as a file stream with a declared schema, keeps its
progress in a checkpoint folder, and can be stopped and restarted at any
point without losing or repeating input.
"""
