"""Prefilter rows with a Bloom filter so that only a few candidates need to be shuffled.

Keys are inserted into a size-capped Bloom filter, which is broadcast. It has no false negatives and a
false positive rate of about 1%, which rises once the cap is reached. It only selects candidates for a
subsequent exact step, so it never affects the final result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from snowloom.functions.columns import quoted_list
from snowloom.sources.scratch import materialize

KEYS_PER_WORD = 5
MAX_WORDS = 2**20

# Each key sets four bits in one 64-bit word of the filter.
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52, 58)
)


def with_bloom_filter_flag(
    rows: DataFrame, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for all rows with a key in ``keys_df`` and a few false positives. Null keys match.

    The columns of ``keys_df`` are cast to the corresponding types in ``rows``.
    """
    cast_keys_df = keys_df.select(
        *(
            keys_df[name].cast(rows.schema[name].dataType).alias(name)
            for name in keys_df.columns
        )
    )
    return _probe_bloom_filter(
        rows,
        keys_df.columns,
        cast_keys_df.selectExpr(_key_hash(keys_df.columns)),
        flag_col,
    )


def split_possible_matches(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``keys_df`` and definite non-matches. Each output scans ``rows``."""
    return _split_by_flag(with_bloom_filter_flag(rows, keys_df, "_possible"))


def split_possible_duplicates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates by ``key`` and definitely unique rows. Each output scans ``rows``."""
    duplicate_hashes_df = (
        rows.selectExpr(_key_hash(key))
        .groupBy("_hash")
        .count()
        .where("count > 1")
        .select("_hash")
    )
    return _split_by_flag(
        _probe_bloom_filter(rows, key, duplicate_hashes_df, "_possible")
    )


def _key_hash(key: Sequence[str]) -> str:
    return f"xxhash64({quoted_list(key)}) AS _hash"


def _probe_bloom_filter(
    rows: DataFrame, key: Sequence[str], hashes_df: DataFrame, flag_col: str
) -> DataFrame:
    hashes_df = materialize(hashes_df)
    word_index_expr = f"pmod(_hash, {min(hashes_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)}) AS _word"
    bloom_filter_df = materialize(
        hashes_df.selectExpr("_hash", word_index_expr)
        .groupBy("_word")
        .agg(expr(f"bit_or({_BITS}) AS _set"))
    )
    probed_df = (
        rows.selectExpr("*", _key_hash(key))
        .selectExpr("*", word_index_expr)
        .join(broadcast(bloom_filter_df), "_word", "left")
    )
    return probed_df.withColumn(
        flag_col, expr(f"(~nvl(_set, 0L) & ({_BITS})) = 0")
    ).drop("_hash", "_word", "_set")


def _split_by_flag(flagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return flagged_df.where("_possible").drop("_possible"), flagged_df.where(
        "NOT _possible"
    ).drop("_possible")
