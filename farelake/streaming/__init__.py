"""Structured Streaming versions of the job: incremental curation, live reports, live landing."""
