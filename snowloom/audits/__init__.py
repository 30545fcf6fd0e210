"""Integrity checks that validate a stored snowflake schema against its flat source table."""
