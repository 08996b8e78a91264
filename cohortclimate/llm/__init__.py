"""Training-data preparation: filtering, deduplication, scoring, mixing and formatting of text corpora."""
