"""Metrics for the clinic network's dashboards.

The export contains duplicate visits, bills and orders, often with conflicting values. Each report first
deduplicates by ID, keeping the minimum row over the columns it needs, so results are deterministic.
"""
