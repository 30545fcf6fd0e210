"""Check functional dependency metrics against brute force under several sharding settings, and bound shuffle size."""

from __future__ import annotations

import pickle
import sys
from collections import defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark import cloudpickle

from snowloom.profiling import dependencies, key_groups
from snowloom.profiling.dependencies import (
    compute_agreement_rates,
    count_dependency_violations,
)
from snowloom.sources.scratch import materialize
from tests.support import create_df, random_text_exprs, rows_of, measure_shuffle_bytes

COLUMNS = ["sale", "shop", "till", "street", "unused"]
KEYS = ["shop", "till", "unused"]
PAIRS = sorted((key, column) for key in KEYS for column in COLUMNS if key != column)
WIDE_KEYS = [f"key_{i}" for i in range(6)]


def make_sales_rows() -> list[tuple]:
    rng = Random(3)

    def make_sale() -> tuple:
        shop = rng.choice(["hot"] * 9 + [None, "", *"abcdefgh"])
        street = rng.choice([f"{shop} street"] * 30 + [None, "", "é", "É"])
        return rng.choice([None, *range(200)]), shop, rng.randrange(120), street, None

    rows = [make_sale() for _ in range(300)]
    return rows + rows[:40]


def group_rows_by_key(rows, key: str, column: str) -> list[list[tuple]]:
    """Group (sale, column value) pairs by key, skipping rows where the key or the column is null."""
    groups = defaultdict(list)
    for row in (dict(zip(COLUMNS, row)) for row in rows):
        if row[key] is not None and row[column] is not None:
            groups[row[key]].append((row["sale"], row[column]))
    return list(groups.values())


@pytest.fixture(
    params=[
        {},
        {"ROWS_PER_SHARD": 80, "MAX_ROWS_PER_KEY": 50, "CHUNK_BYTES": 1},
        {"MAX_SHARDS": 0},
    ],
    ids=["one shard", "shards and a crowd", "no shards"],
)
def dealt_sales(request, large, monkeypatch):
    for name, limit in request.param.items():
        monkeypatch.setattr(key_groups, name, limit)
    return create_df(
        large,
        make_sales_rows(),
        "sale int, shop string, till int, street string, unused string",
    )


@pytest.fixture(scope="module")
def wide(spark):
    key_exprs = (f"pmod(hash(id, '{name}'), 10000) AS {name}" for name in WIDE_KEYS)
    text_exprs = (
        expr
        for i in range(20)
        for expr in random_text_exprs(f"pmod(hash(id, {i}), 300)", 1, f"text{i}")
    )
    return materialize(
        spark.range(30_000, numPartitions=3).selectExpr("id", *key_exprs, *text_exprs)
    )


def test_agreement_rates_match_brute_force(dealt_sales):
    expected = []
    for key, column in PAIRS:
        groups = group_rows_by_key(
            {row for row in make_sales_rows() if row[0] is not None}, key, column
        )
        matches_by_group = [
            [a[1] == b[1] for a, b in combinations(rows, 2) if a[0] != b[0]]
            for rows in groups
        ]
        if rates := [
            sum(matches) / len(matches) for matches in matches_by_group if matches
        ]:
            expected.append(
                (key, column, len(rates), pytest.approx(sum(rates) / len(rates)))
            )
    assert (
        rows_of(compute_agreement_rates(dealt_sales, KEYS, COLUMNS, "sale")) == expected
    )


def test_agreement_rates_for_six_keys_cost_less_than_two_full_shuffles(spark, wide):
    baseline_bytes = measure_shuffle_bytes(spark, lambda: wide.repartition("id"))
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: compute_agreement_rates(wide, WIDE_KEYS, wide.columns[1:], "id"),
        )
        < 2 * baseline_bytes
    )


def test_violation_counts_match_brute_force(dealt_sales):
    expected = []
    for key, column in PAIRS:
        violation_flags = [
            len({value for _, value in rows}) > 1
            for rows in group_rows_by_key(make_sales_rows(), key, column)
        ]
        expected.append(
            (
                key,
                column,
                len(violation_flags),
                sum(violation_flags),
                not any(violation_flags),
            )
        )
    assert rows_of(count_dependency_violations(dealt_sales, KEYS, COLUMNS)) == expected


def test_violation_counts_for_six_keys_cost_less_than_two_full_shuffles(spark, wide):
    baseline_bytes = measure_shuffle_bytes(spark, lambda: wide.repartition("id"))
    assert (
        measure_shuffle_bytes(
            spark, lambda: count_dependency_violations(wide, WIDE_KEYS, wide.columns)
        )
        < 2 * baseline_bytes
    )


def test_executor_functions_unpickle_without_snowloom_installed(monkeypatch):
    serialized = cloudpickle.dumps([key_groups._blocks, dependencies._sum_agreement])
    for name in [name for name in sys.modules if name.startswith("snowloom")]:
        monkeypatch.setitem(sys.modules, name, None)
    assert [function.__name__ for function in pickle.loads(serialized)] == [
        "_blocks",
        "_sum_agreement",
    ]
