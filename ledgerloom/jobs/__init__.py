"""Batch jobs that read tables or source files, apply transformations and commit the result."""
