"""End-to-end jobs and named queries composed from the operators."""
