"""Ingestion jobs for the CSV feeds."""
