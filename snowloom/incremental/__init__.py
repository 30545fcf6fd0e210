"""Merge incremental records into existing tables. Merges are idempotent and safe to retry after an interruption."""
