"""Deterministic surrogate keys hashed from member attributes, consistent across loads without a lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, xxhash64

from snowloom.functions.columns import all_not_null


class KeyCollisionError(ValueError):
    """Raised when two different dimension members have the same key."""


def content_key(attributes: Sequence[str]) -> Column:
    """Return a 64-bit hash of the attributes, or null if any attribute is null.

    Each value is hashed separately, seeded with the previous hash, so the result depends on value
    boundaries and column order. Collisions become likely beyond a billion members: check with
    ``require_distinct_keys``, and use sequential keys for dimensions of that size.
    """
    return when(all_not_null(attributes), xxhash64(*attributes))


def require_distinct_keys(
    members_df: DataFrame, key: str, attributes: Sequence[str]
) -> None:
    """Raise ``KeyCollisionError`` if a key maps to more than one combination of attributes."""
    values = struct(*attributes)
    collision = (
        members_df.where(col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(values).alias("one"), F.max(values).alias("other"))
        .where("one <> other")
        .first()
    )
    if collision:
        raise KeyCollisionError(
            f"{key} {collision[key]} stands for both {collision.one} and {collision.other}"
        )
