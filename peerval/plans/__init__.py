"""Whole jobs: the pipeline's stage tables and the query entry points."""
