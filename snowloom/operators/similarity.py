"""Find all string pairs within a small edit distance without a cross join.

If a string is split into k + 1 segments, k edits leave at least one unchanged and near its original position
(Pass-Join; Li, Deng, Wang and Feng, 2011). Strings are therefore bucketed by segment and only compared within
a bucket. The same property holds for the rest of each string, so oversized buckets, such as a common first
name, are split recursively on the segments of that remainder. No matching pairs are missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, levenshtein

from snowloom.functions.columns import quoted
from snowloom.operators.frames import union_by_name
from snowloom.operators.joins import skewed_many_to_many_join, split_by_keys
from snowloom.sources.scratch import materialize

# A bucket is split again if it would need more than this many comparisons per string.
COMPARISONS_PER_TEXT = 50
# Each split multiplies a bucket's entries. Buckets still oversized after this many splits hold strings
# that overlap by about 90% and are mostly true matches. Their comparisons are distributed across tasks.
MAX_SPLITS = 6


def find_similar_pairs(
    df: DataFrame, group_col: str, text_col: str, max_distance: int
) -> DataFrame:
    """Return the unique unordered pairs of different strings in the same group within ``max_distance`` edits.

    ``df`` must contain distinct rows without nulls. Returns the group column, ``one``, ``other`` and
    ``distance``, the Levenshtein distance (insertions, deletions and substitutions of code points).
    """
    # Each string is indexed by its segments and probes the segments of strings 0 to k characters shorter.
    roles = ["named_struct('seeks', false, 'surplus', 0)"]
    roles += [
        f"named_struct('seeks', true, 'surplus', {length_diff})"
        for length_diff in range(max_distance + 1)
    ]
    entries_df = df.selectExpr(
        f"{quoted(group_col)} AS `group`",
        f"{quoted(text_col)} AS text",
        f"{quoted(text_col)} AS rest",
        f"xxhash64({quoted(group_col)}) AS bucket",
        f"inline(array({', '.join(roles)}))",
    )
    entries_df = _split_buckets(entries_df, max_distance)
    finalized_dfs = []
    for _ in range(MAX_SPLITS - 1):
        oversized_buckets_df = materialize(
            _find_oversized_buckets(entries_df, max_distance)
        )
        if oversized_buckets_df.isEmpty():
            break
        to_split_df, finalized_df = split_by_keys(entries_df, oversized_buckets_df)
        finalized_dfs.append(finalized_df)
        entries_df = _split_buckets(materialize(to_split_df), max_distance)
    return _compare_in_buckets(
        union_by_name([*finalized_dfs, entries_df]), max_distance
    ).withColumnRenamed("group", group_col)


def _split_buckets(entries_df: DataFrame, max_distance: int) -> DataFrame:
    """Explode each entry into one sub-bucket per segment and shift, removing that segment from ``rest``."""
    num_segments = max_distance + 1
    # Some unchanged segment i has at most i edits before it and k - i after it, which bounds its shift.
    min_shift = (
        f"if(seeks, greatest(-segment, surplus - ({max_distance} - segment)), 0)"
    )
    max_shift = f"if(seeks, least(segment, surplus + ({max_distance} - segment)), 0)"
    return (
        entries_df.selectExpr("*", "length(rest) - surplus AS length")
        .where("length >= 0")
        .selectExpr("*", f"explode(sequence(0, {max_distance})) AS segment")
        .selectExpr("*", f"explode(sequence({min_shift}, {max_shift})) AS shift")
        .selectExpr(
            "*",
            f"int(segment * length DIV {num_segments}) + shift AS start",
            f"int((segment + 1) * length DIV {num_segments} - segment * length DIV {num_segments}) AS width",
        )
        .where("start >= 0 AND start + width <= length + surplus")
        .selectExpr(
            "`group`",
            "text",
            "overlay(rest, '', start + 1, width) AS rest",
            "xxhash64(bucket, length, segment, substring(rest, start + 1, width)) AS bucket",
            "seeks",
            "surplus",
        )
    )


def _find_oversized_buckets(entries_df: DataFrame, max_distance: int) -> DataFrame:
    """Return buckets that exceed the comparison limit and whose remainders are long enough to split again."""
    return (
        entries_df.groupBy("bucket")
        .agg(
            count_if("seeks").cast("double").alias("seeking"),
            count_if(~col("seeks")).alias("offering"),
            F.min(length("rest")).alias("length"),
        )
        .where(
            f"seeking * offering > {COMPARISONS_PER_TEXT} * (seeking + offering) AND length > {max_distance}"
        )
        .select("bucket")
    )


def _compare_in_buckets(entries_df: DataFrame, max_distance: int) -> DataFrame:
    index_df = entries_df.where("NOT seeks").selectExpr(
        "bucket", "`group`", "text AS one"
    )
    probe_df = entries_df.where("seeks").selectExpr(
        "bucket", "`group`", "text AS other", "surplus"
    )
    return (
        skewed_many_to_many_join(index_df, probe_df, ["bucket", "group"])
        .where("surplus > 0 OR one < other")
        .select(
            "group",
            "one",
            "other",
            levenshtein("one", "other", max_distance).alias("distance"),
        )
        .where("distance >= 0")
        .distinct()
    )
