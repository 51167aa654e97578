"""Readers and writers: raw files, the curated dataset, the catalog and the landing copy."""
