"""Suggest a normalized schema for a flat table based on its approximate functional dependencies.

Spark measures every candidate key against every column. The schema is then derived from those metrics,
whose size depends on the number of columns rather than the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from snowloom.profiling.dependencies import compute_agreement_rates

# Columns with these suffixes are candidate keys. A name column only qualifies if no ID or code determines it.
KEY_SUFFIXES = ("_id", "_code", "_key")
NAME_SUFFIX = "_name"

_SCHEMA = "table_name string, column_name string, role string, links_to string, strength double, support bigint"

# Rows are also hashed into arbitrary buckets to measure a baseline agreement rate. A dependency must exceed
# it by several standard deviations, or low-cardinality keys would appear to determine columns by chance.
_BASELINE_COLUMN = "_chance"
_BASELINE_GROUPS = 1000
_STDDEV_THRESHOLD = 4


class Dependency(NamedTuple):
    """An approximate dependency, with ``strength`` from 0 (baseline agreement) to 1 (rows sharing a key always agree)."""

    strength: float
    support: int


Dependencies = dict[tuple[str, str], Dependency]


def suggest_layout(
    df: DataFrame, grain: str, min_strength: float = 0.7, min_support: int = 3
) -> DataFrame:
    """Return one row per column of each suggested table, with its ``role``: key, attribute or link (foreign key).

    Each column is assigned to the key that determines it most directly. Columns with no such key stay in
    the fact table, which has one row per ``grain``. Each assignment includes the dependency's ``strength``
    and its ``support``, the number of key values it is based on.
    """
    columns = [name for name in df.columns if name != grain]
    id_columns = [name for name in columns if name.endswith(KEY_SUFFIXES)]
    name_columns = [name for name in columns if name.endswith(NAME_SUFFIX)]
    deps = {
        pair: dependency
        for pair, dependency in _measure_dependencies(
            df, grain, [*id_columns, *name_columns], columns
        ).items()
        if dependency.strength >= min_strength and dependency.support >= min_support
    }
    keys = [
        *id_columns,
        *(
            name
            for name in name_columns
            if not any((key, name) in deps for key in (*id_columns, *name_columns))
        ),
    ]
    owner_keys = {
        column: _find_owner_key(column, keys, deps)
        for column in columns
        if column not in keys
    }
    keys = [key for key in keys if key in owner_keys.values()]
    return df.sparkSession.createDataFrame(
        list(_generate_layout_rows(grain, columns, keys, owner_keys, deps)), _SCHEMA
    )


def _measure_dependencies(
    df: DataFrame, grain: str, determinants: Sequence[str], columns: Sequence[str]
) -> Dependencies:
    bucketed_df = df.withColumn(_BASELINE_COLUMN, pmod(F.hash(grain), _BASELINE_GROUPS))
    # Safe to collect: there is only one row per column pair.
    stats = compute_agreement_rates(
        bucketed_df, [*determinants, _BASELINE_COLUMN], columns, grain
    ).collect()
    agreement = {(key, column): rate for key, column, _, rate in stats}
    deps = {}
    for key, column, support, _ in stats:
        baseline = agreement.get((_BASELINE_COLUMN, column), 0)
        gain = agreement[key, column] - baseline
        if gain > _STDDEV_THRESHOLD * math.sqrt(baseline * (1 - baseline) / support):
            deps[key, column] = Dependency(gain / (1 - baseline), support)
    return deps


def _find_owner_key(column: str, keys: Sequence[str], deps: Dependencies) -> str | None:
    """Return the key that determines a column directly rather than transitively. A matching name prefix breaks ties."""
    candidates = [key for key in keys if (key, column) in deps]
    direct_keys = [
        key
        for key in candidates
        if not any((key, via) in deps and (via, key) not in deps for via in candidates)
    ]
    prefix = column.split("_")[0]
    return max(
        direct_keys,
        key=lambda key: (key.split("_")[0] == prefix, deps[key, column]),
        default=None,
    )


def _find_parent_keys(key: str, keys: Sequence[str], deps: Dependencies) -> list[str]:
    """Return the keys that ``key`` determines directly. For mutual dependencies, only the stronger direction counts."""

    def determines(source: str, target: str) -> bool:
        return (source, target) in deps and deps[source, target] > deps.get(
            (target, source), (0, 0)
        )

    dependent_keys = [target for target in keys if determines(key, target)]
    return [
        target
        for target in dependent_keys
        if not any(determines(via, target) for via in dependent_keys)
    ]


def _generate_layout_rows(
    grain: str,
    columns: Sequence[str],
    keys: Sequence[str],
    owner_keys: dict[str, str | None],
    deps: Dependencies,
) -> Iterator[tuple]:
    dim_tables = {key: _table_name("Dim", key) for key in keys}
    for key, table in dim_tables.items():
        yield table, key, "key", None, None, None
        for parent in _find_parent_keys(key, keys, deps):
            yield table, parent, "link", dim_tables[parent], *deps[key, parent]
        for column in (column for column in columns if owner_keys.get(column) == key):
            yield table, column, "attribute", None, *deps[key, column]
    fact_table = _table_name("Fact", grain)
    yield fact_table, grain, "key", None, None, None
    for column in (column for column in columns if owner_keys.get(column) is None):
        yield fact_table, column, (
            "link" if column in dim_tables else "attribute"
        ), dim_tables.get(column), None, None


def _table_name(prefix: str, key: str) -> str:
    entity = key.rpartition("_")[0] or key
    return prefix + entity.title().replace("_", "")
