"""Streaming queries that incrementally update tables from the feed of visit records.

Records may arrive late, out of order or more than once, so none of these queries uses a watermark. Each
checkpoints its offsets next to its tables and resumes after a restart without losing or duplicating records.
"""
