"""Layouts that declare how a flat table is normalized into dimension tables and a fact table."""
