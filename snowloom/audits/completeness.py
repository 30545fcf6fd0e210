"""Check that the fact table and the source contain the same set of keys. Null is treated as a single key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit


def count_rows_per_key(source: DataFrame, fact: DataFrame, key: str) -> DataFrame:
    """Count ``source_rows`` and ``fact_rows`` for each key in either table, using a single shuffle of narrow rows."""
    tagged_keys = source.select(key, lit(True).alias("in_source")).union(
        fact.select(key, lit(False))
    )
    return tagged_keys.groupBy(key).agg(
        count_if("in_source").alias("source_rows"),
        count_if(~col("in_source")).alias("fact_rows"),
    )


def completeness(key_counts: DataFrame, noun: str = "keys") -> DataFrame:
    """Return a one-row comparison of the key sets from ``count_rows_per_key``. Equal totals don't imply equal sets."""
    missing = count_if(col("fact_rows") == 0)
    extra = count_if(col("source_rows") == 0)
    return key_counts.agg(
        count_if(col("source_rows") > 0).alias(f"source_{noun}"),
        count_if(col("fact_rows") > 0).alias(f"fact_{noun}"),
        missing.alias(f"missing_{noun}"),
        extra.alias(f"extra_{noun}"),
        (missing + extra == 0).alias("complete"),
    )


def missing_keys(key_counts: DataFrame) -> DataFrame:
    """Return the keys from ``count_rows_per_key`` that are missing from the fact table, with their ``source_rows``."""
    return key_counts.where("fact_rows = 0").drop("fact_rows")
