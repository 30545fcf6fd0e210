"""Check that the fact table's surrogate keys resolve to the values in the source.

A *pair* is a fact row joined to a source row on the fact key. It is *mismatched* if an attribute is
non-null in both the dimension member and the source but differs. It is *unresolved* if the source has all
of a member's attributes but the surrogate key is null or unknown, which a plain comparison would miss.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from snowloom.audits.completeness import count_rows_per_key
from snowloom.audits.pair_counts import count_failing_pairs
from snowloom.functions.columns import (
    all_not_null,
    any_not_null,
    quoted,
    to_string_array,
)
from snowloom.operators.facts import DimensionTables
from snowloom.operators.frames import fill_missing_labels, union_by_name
from snowloom.operators.joins import (
    join_lookups,
    skewed_many_to_many_join,
    split_by_keys,
)
from snowloom.operators.survivors import ascending_order_sql, top_n_per_key
from snowloom.parallel import map_concurrently
from snowloom.plans.layout import GeneratedDimension, KeyCheck
from snowloom.sources.scratch import materialize

# A fact key with more rows than this on either side is treated as skewed: its duplicate rows are aggregated
# before the join, and the join is spread across many tasks. This affects the query plan, not the results.
MAX_PAIRED_ROWS = 16

AuditTarget = KeyCheck | GeneratedDimension


class KeyAudit:
    """Compares a fact table and its dimensions with the source.

    Pass the whole flat table as ``source`` to report discarded versions of a fact row as mismatches, or
    only the deduplicated rows to check just the keys. ``key_counts`` is an optional precomputed
    ``count_rows_per_key`` result for the two tables.
    """

    def __init__(
        self,
        fact: DataFrame,
        source: DataFrame,
        tables: DimensionTables,
        key: str,
        key_counts: DataFrame | None = None,
    ) -> None:
        self._fact = fact.select(key, *(dimension.key for dimension in tables))
        self._source = source.select(*dict.fromkeys([key, *_source_columns(tables)]))
        self._tables = tables
        self._key = key
        self._key_rows = (
            count_rows_per_key(source, fact, key) if key_counts is None else key_counts
        )

    def findings(self, checks: Sequence[KeyCheck]) -> DataFrame:
        """Return each distinct failing combination of fact key, ``member_ids``, ``stored_values`` and ``source_values``.

        Each row includes its ``check`` and the number of ``mismatched`` and ``unresolved`` pairs it represents.
        """
        batches = self._pairs_by_use({check: check.dimensions for check in checks})
        return (
            union_by_name(
                self._unpack(pairs, map(_pair_finding, targets))
                for pairs, targets in batches
            )
            .where("check IS NOT NULL")
            .groupBy(self._key, "check", "member_ids", "stored_values", "source_values")
            .agg(
                F.sum("mismatched").alias("mismatched"),
                F.sum("unresolved").alias("unresolved"),
            )
        )

    def summary(
        self, checks: Sequence[KeyCheck], findings: DataFrame | None = None
    ) -> DataFrame:
        """Count the ``checked``, ``mismatched`` and ``unresolved`` pairs for each check.

        Failures are summed from ``findings`` if provided. Otherwise they are derived from grouped
        counts, in linear time even when there would be too many findings to list. A fact row with
        no matching source row counts as one passing pair.
        """
        if findings is None:
            findings = union_by_name(
                map_concurrently(
                    self._fact.sparkSession, self._failing_pairs, checks
                ).values()
            )
        failure_counts = findings.groupBy("check").agg(
            F.sum("mismatched").alias("mismatched"),
            F.sum("unresolved").alias("unresolved"),
        )
        report = fill_missing_labels(
            failure_counts,
            "check",
            [check.name for check in checks],
            ["mismatched", "unresolved"],
        )
        checked = lit(self._totals.pairs).cast("bigint").alias("checked")
        return report.select("check", checked, "mismatched", "unresolved")

    def mismatches(self) -> DataFrame:
        """Return each distinct mismatched combination of fact key, dimension, member and source values."""
        batches = self._pairs_by_use(
            {dimension: [dimension] for dimension in self._tables}
        )
        mismatches = union_by_name(
            self._unpack(pairs, map(_pair_mismatch, targets))
            for pairs, targets in batches
        )
        return mismatches.where("dimension IS NOT NULL").distinct()

    @cached_property
    def _pair_counts(self) -> DataFrame:
        """Pair counts (``_pairs``) per skewed key, with all other keys grouped under null. Reads only the key columns."""
        key = col(self._key)
        fan_out = when(key.isNull(), 1).otherwise(greatest("source_rows", lit(1)))
        skewed_key = when(
            greatest("fact_rows", "source_rows") > MAX_PAIRED_ROWS, key
        ).alias(self._key)
        pair_count = F.sum(col("fact_rows") * fan_out).alias("_pairs")
        return materialize(self._key_rows.groupBy(skewed_key).agg(pair_count))

    @cached_property
    def _totals(self) -> Row:
        total_pairs = zeroifnull(F.sum("_pairs")).alias("pairs")
        return self._pair_counts.agg(
            total_pairs, count(self._key).alias("crowded_keys")
        ).first()

    def _pairs_by_use(
        self, targets: Mapping[AuditTarget, Sequence[GeneratedDimension]]
    ) -> list[tuple[DataFrame, list[AuditTarget]]]:
        """Return all pairs in batches, each with its audit targets. A row represents ``_pairs`` identical pairs.

        Pairs for non-skewed keys are shared by all targets. Rows with skewed keys are read and aggregated once,
        then joined per target using only its dimensions' columns, which collapses the most duplicates.
        """
        if not self._totals.crowded_keys:
            return [(self._ordinary_pairs(self._fact, self._source), list(targets))]
        skewed_keys = self._pair_counts.select(self._key)
        skewed, non_skewed = zip(
            *(split_by_keys(df, skewed_keys) for df in (self._fact, self._source))
        )
        aggregated = [
            materialize(df.groupBy(*df.columns).agg(count("*").alias("_rows")))
            for df in skewed
        ]
        pairs_by_target = map_concurrently(
            self._fact.sparkSession,
            lambda target: self._crowded_pairs(*aggregated, targets[target]),
            targets,
        )
        return [
            (self._ordinary_pairs(*non_skewed), list(targets)),
            *((pairs, [target]) for target, pairs in pairs_by_target.items()),
        ]

    def _ordinary_pairs(self, fact: DataFrame, source: DataFrame) -> DataFrame:
        return self._with_members(
            fact.join(source, self._key), self._tables
        ).withColumn("_pairs", lit(1))

    def _crowded_pairs(
        self,
        fact: DataFrame,
        source: DataFrame,
        dimensions: Sequence[GeneratedDimension],
    ) -> DataFrame:
        fact_counts = fact.groupBy(self._key, *(dim.key for dim in dimensions)).agg(
            F.sum("_rows").alias("_fact_rows")
        )
        group_columns = dict.fromkeys([self._key, *_source_columns(dimensions)])
        source_counts = source.groupBy(*group_columns).agg(
            F.sum("_rows").alias("_source_rows")
        )
        pairs = skewed_many_to_many_join(
            self._with_members(fact_counts, dimensions), source_counts, [self._key]
        )
        return pairs.withColumn("_pairs", col("_fact_rows") * col("_source_rows"))

    def _with_members(
        self, df: DataFrame, dimensions: Iterable[GeneratedDimension]
    ) -> DataFrame:
        lookups = [
            (
                self._tables[dim]
                .select(*dim.columns)
                .toDF(dim.key, *_stored_columns([dim])),
                [dim.key],
            )
            for dim in dimensions
        ]
        return join_lookups(df, lookups, like=self._fact)

    def _failing_pairs(self, check: KeyCheck) -> DataFrame:
        stored_values = to_string_array(_stored_columns(check.dimensions)).alias(
            "stored_values"
        )
        source_values = to_string_array(_source_columns(check.dimensions)).alias(
            "source_values"
        )
        return count_failing_pairs(
            self._with_members(self._fact, check.dimensions).select(
                self._key, stored_values
            ),
            self._source.select(self._key, source_values),
            self._key,
            member_widths=[len(dimension.attributes) for dimension in check.dimensions],
        ).withColumn("check", lit(check.name))

    def _unpack(self, df: DataFrame, structs: Iterable[Column]) -> DataFrame:
        return df.select(self._key, inline(array(*structs)))


def sample_pairs(
    fact: DataFrame,
    source: DataFrame,
    dim_df: DataFrame,
    dimension: GeneratedDimension,
    key: str,
    size: int,
) -> DataFrame:
    """Return a deterministic sample of ``size`` pairs, with each stored value (``dim_...``) next to its source value.

    The fact rows are sampled first, so the large tables are scanned but never shuffled.
    """
    sampled = (
        fact.select(key, dimension.key)
        .orderBy(xxhash64(key, dimension.key), key, dimension.key)
        .limit(size)
    )
    sampled = materialize(sampled)
    # Each DataFrame broadcast below has at most size or size * size rows.
    members = dim_df.join(broadcast(sampled), dimension.key, "left_semi")
    members = members.withColumnsRenamed(
        {name: f"dim_{name}" for name in dimension.attributes}
    )
    source_matches = source.select(key, *dimension.attributes).join(
        broadcast(sampled), key, "left_semi"
    )
    source_matches = top_n_per_key(
        source_matches, [key], ascending_order_sql(dimension.attributes), size, "place"
    )
    comparison_columns = [
        column for name in dimension.attributes for column in (f"dim_{name}", name)
    ]
    return (
        sampled.join(broadcast(members), dimension.key, "left")
        .join(broadcast(source_matches), key, "left")
        .orderBy("place", key, dimension.key)
        .limit(size)
        .select(key, dimension.key, *comparison_columns)
    )


def _source_columns(dimensions: Iterable[GeneratedDimension]) -> list[str]:
    return [name for dimension in dimensions for name in dimension.attributes]


def _stored_columns(dimensions: Iterable[GeneratedDimension]) -> list[str]:
    return [
        f"_{dimension.role}_{name}"
        for dimension in dimensions
        for name in dimension.attributes
    ]


def _has_mismatch(dimensions: Sequence[GeneratedDimension]) -> Column:
    column_pairs = zip(_stored_columns(dimensions), _source_columns(dimensions))
    return expr(
        "("
        + " OR ".join(f"{quoted(a)} <> {quoted(b)}" for a, b in column_pairs)
        + ") IS TRUE"
    )


def _is_member_missing(dimensions: Sequence[GeneratedDimension]) -> Column:
    return reduce(
        or_,
        (
            all_not_null(dim.attributes) & ~any_not_null(_stored_columns([dim]))
            for dim in dimensions
        ),
    )


def _pair_mismatch(dimension: GeneratedDimension) -> Column:
    mismatch = struct(
        lit(dimension.role).alias("dimension"),
        col(dimension.key).alias("member_id"),
        to_string_array(_stored_columns([dimension])).alias("stored_values"),
        to_string_array(dimension.attributes).alias("source_values"),
    )
    return when(_has_mismatch([dimension]), mismatch)


def _pair_finding(check: KeyCheck) -> Column:
    is_mismatched = _has_mismatch(check.dimensions)
    is_unresolved = _is_member_missing(check.dimensions)
    finding = struct(
        lit(check.name).alias("check"),
        array(*(dimension.key for dimension in check.dimensions)).alias("member_ids"),
        to_string_array(_stored_columns(check.dimensions)).alias("stored_values"),
        to_string_array(_source_columns(check.dimensions)).alias("source_values"),
        (is_mismatched.cast("bigint") * col("_pairs")).alias("mismatched"),
        (is_unresolved.cast("bigint") * col("_pairs")).alias("unresolved"),
    )
    return when(is_mismatched | is_unresolved, finding)
