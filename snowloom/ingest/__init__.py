"""Ingest raw export files: validate headers, load data lines, and quarantine malformed records."""
