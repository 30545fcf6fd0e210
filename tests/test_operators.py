"""Test the generic operators against brute force, on skewed data where one key has at least a third of the rows."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations, groupby, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from snowloom.operators import timelines
from snowloom.operators.components import connected_components
from snowloom.operators.frames import compute_subtotals
from snowloom.operators.joins import (
    lookup,
    skewed_many_to_many_join,
    split_by_keys,
    with_group_aggregates,
)
from snowloom.operators.keys import (
    KeyCollisionError,
    content_key,
    require_distinct_keys,
)
from snowloom.operators.quantiles import exact_quantiles
from snowloom.operators.ranges import (
    max_before,
    min_after,
    with_row_number,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from snowloom.operators.similarity import find_similar_pairs
from snowloom.operators.survivors import min_per_key, min_struct, latest_per_key
from tests.support import create_df, in_order, rows_of

START = datetime(1969, 12, 1)


def generate_skewed_keys(rng: Random, count: int) -> list[str]:
    return [
        "hot" if rng.random() < 0.4 else rng.choice("abcdefghijklmnop")
        for _ in range(count)
    ]


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for left_char in left:
        previous, costs = costs, [costs[0] + 1]
        for index, right_char in enumerate(right):
            costs.append(
                min(
                    previous[index] + (left_char != right_char),
                    previous[index + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_min_per_key_selects_entire_row_with_nulls_last(any_size):
    rows = [
        ("k", None, "a"),
        ("k", "b", None),
        ("k", "b", "z"),
        ("k", "c", "a"),
        (None, None, None),
        (None, None, ""),
    ]
    rows += [("bytes", "\U0001f600", "a"), ("bytes", "\uff5e", "b")]
    df = create_df(any_size, rows * 2, "key string, x string, y string")
    expected = [("bytes", "\uff5e", "b"), ("k", "b", "z"), (None, None, "")]
    assert rows_of(min_per_key(df, ["key"], ["x", "y"])) == expected
    aggregated_df = df.groupBy("key").agg(min_struct(["x", "y"]).alias("least"))
    assert rows_of(aggregated_df.select("key", "least.x", "least.y")) == expected


def test_latest_per_key_keeps_latest_row_with_null_values(spark):
    rows = [("k", 1, "old"), ("k", 3, None), ("k", 3, None), ("k", 2, "x")]
    df = create_df(spark, rows, "key string, v long, x string")
    assert rows_of(latest_per_key(df, ["key"], "v")) == [("k", 3, None)]


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_row_numbers_are_ordered_and_consecutive(any_size, count):
    words = [str(number) for number in range(count)]
    numbered_df = with_row_number(
        create_df(any_size, zip(words), "word string"), ["word"], "id", start=7
    )
    assert rows_of(numbered_df) == list(enumerate(sorted(words), start=7))


def test_running_aggregates_span_range_partitions(any_size):
    rng = Random(1)
    keys = [*generate_skewed_keys(rng, 300), *[None] * 80]
    rows = [
        (key, step, rng.choice([None, *range(-5, 6)])) for step, key in enumerate(keys)
    ]

    def compute_expected_row(key, step, value):
        earlier = [v for k, s, v in rows if k == key and s < step and v is not None]
        later = [v for k, s, v in rows if k == key and s > step and v is not None]
        return (
            key,
            step,
            value,
            sum(earlier),
            sum(later),
            max(earlier, default=None),
            min(later, default=None),
        )

    aggregates = {
        "a": sum_before("value"),
        "b": sum_after("value"),
        "c": max_before("value"),
        "d": min_after("value"),
    }
    result_df = with_running_aggregates(
        create_df(any_size, rows, "key string, step int, value long"),
        ["key"],
        ["step"],
        **aggregates,
    )
    assert rows_of(result_df) == in_order(compute_expected_row(*row) for row in rows)


def test_quantiles_are_exact(any_size):
    rng = Random(2)
    rows = [
        (key, float(rng.randrange(40))) for key in generate_skewed_keys(rng, 400)
    ] + [("single", 3.0)]
    df = create_df(
        any_size,
        [*rows, ("hot", None), ("no values", None)],
        "key string, value double",
    )
    result_df = exact_quantiles(
        df, ["key"], "value", least=0.0, median=0.5, high=0.9, greatest=1.0
    )
    expected = {
        key: np.quantile([v for k, v in rows if k == key], [0, 0.5, 0.9, 1])
        for key, _ in rows
    }
    assert {key: values for key, *values in rows_of(result_df)} == {
        k: pytest.approx(v) for k, v in expected.items()
    }


def test_lookups_preserve_all_rows_and_do_not_match_null_keys(any_size):
    df = create_df(
        any_size, [("a", 1), ("a", 1), ("b", 2), (None, 3)], "key string, value int"
    )
    lookup_df = create_df(
        any_size, [("a", "found"), (None, "never")], "key string, label string"
    )
    assert rows_of(lookup(df, lookup_df, ["key"])) == [
        *[("a", 1, "found")] * 2,
        ("b", 2, None),
        (None, 3, None),
    ]
    matched_df, unmatched_df = split_by_keys(df, lookup_df.select("key"))
    assert (rows_of(matched_df), rows_of(unmatched_df)) == (
        [("a", 1), ("a", 1)],
        [("b", 2), (None, 3)],
    )
    totals_df = with_group_aggregates(
        df.dropna(), ["key"], F.sum("value").alias("total")
    )
    assert rows_of(totals_df) == [("a", 1, 2), ("a", 1, 2), ("b", 2, 2)]


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_distributes_hot_key_across_tasks(large, hot_key):
    df = large.range(1_000_000, numPartitions=40).selectExpr(
        f"if(id % 5 = 0, id, {hot_key}) AS key"
    )
    lookup_df = large.range(1_000_000).selectExpr("id AS key", "-id AS negated")
    counts_df = (
        lookup(df, lookup_df, ["key"])
        .groupBy(spark_partition_id(), expr("negated <=> -key"))
        .count()
    )
    partition_counts = rows_of(counts_df)
    assert all(is_correct for _, is_correct, _ in partition_counts)
    assert sum(count for *_, count in partition_counts) == 1_000_000
    assert max(count for *_, count in partition_counts) < 500_000


def test_skew_joins_support_map_and_variant_columns(large):
    complex_exprs = "map('a', id) AS tags", "array(struct(parse_json('1'))) AS raw"
    df = large.range(3000).selectExpr("7L AS key", "id", *complex_exprs)
    lookup_df = large.range(10).selectExpr("id AS key", "-id AS negated")
    for joined_df in (
        lookup(df, lookup_df, ["key"]),
        skewed_many_to_many_join(df, lookup_df, ["key"]),
    ):
        assert joined_df.where("tags.a = id AND negated = -7").count() == 3000


def test_many_to_many_join_returns_all_pairs_and_distributes_hot_keys(any_size):
    sizes = {
        "crowded": (1500, 1500),
        "lopsided": (600, 2),
        "plain": (2, 3),
        "alone": (900, 0),
        None: (300, 300),
    }
    left_df, right_df = (
        create_df(
            any_size,
            [(key, n) for key in sizes for n in range(sizes[key][side])],
            f"key string, {name} int",
        )
        for side, name in enumerate(["one", "other"])
    )
    pairs_df = skewed_many_to_many_join(left_df, right_df, ["key"])
    assert rows_of(pairs_df.distinct().groupBy("key").count()) == [
        ("crowded", 1500**2),
        ("lopsided", 1200),
        ("plain", 6),
    ]
    partition_counts = [
        count for _, count in rows_of(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_counts) == 1500**2 + 1206
    assert max(partition_counts) < 0.4 * sum(partition_counts)


def test_connected_components_handles_long_chains_and_large_stars(any_size):
    rng = Random(3)
    nodes = rng.sample(range(1000), 220)
    groups = [nodes[:100], nodes[100:200], nodes[200:218], nodes[218:]]
    chain, star, clique, pair = groups
    edges = [
        *pairwise(chain),
        *((leaf, max(star)) for leaf in star),
        *combinations(clique, 2),
        pair,
        pair,
    ]
    expected = sorted(
        (node, min(group)) for group in groups for node in group if node != min(group)
    )
    assert (
        rows_of(connected_components(create_df(any_size, edges, "one int, other int")))
        == expected
    )


@pytest.mark.parametrize(
    "common_part", ["", "MARIA DEL CARMEN "], ids=["short", "crowded"]
)
def test_finds_all_pairs_within_max_edit_distance(spark, common_part):
    rng = Random(4)
    suffixes = {
        "".join(rng.choices("ABC\U0001f600", k=rng.randrange(8))) for _ in range(600)
    }
    texts = sorted(common_part + suffix for suffix in suffixes)
    rows = [("one group", text) for text in texts] + [("another", texts[0] + "A")]
    actual = rows_of(
        find_similar_pairs(
            create_df(spark, rows, "born string, name string"),
            "born",
            "name",
            max_distance=2,
        )
    )
    distances = (
        (left, right, edit_distance(left, right))
        for left, right in combinations(sorted(suffixes), 2)
    )
    expected = [
        (common_part + left, common_part + right, edits)
        for left, right, edits in distances
        if edits <= 2
    ]
    assert (
        sorted(
            (*sorted((left, right)), distance) for _, left, right, distance in actual
        )
        == expected
    )


def test_session_ends_only_when_gap_exceeds_timeout(spark):
    timeout = timedelta(hours=24)
    epsilon = timedelta(microseconds=1)
    times = [
        START,
        START,
        START + timeout,
        START + 2 * timeout + epsilon,
        START + 9 * timeout,
    ]
    events_df = create_df(
        spark, [("k", time) for time in times], "key string, time timestamp"
    )
    assert rows_of(timelines.sessionize(events_df, "key", "time", pause_hours=24)) == [
        ("k", 1, times[0], times[2], 3),
        ("k", 2, times[3], times[3], 1),
        ("k", 3, times[4], times[4], 1),
    ]


def test_version_history_collapses_consecutive_equal_values(any_size):
    rng = Random(5)
    rows = [
        (
            key,
            START + timedelta(hours=rng.randrange(3000)),
            rng.choice(["x", "x", "x", "y", None]),
        )
        for key in generate_skewed_keys(rng, 500)
    ]
    expected = []
    for key, events in groupby(in_order(rows), lambda row: row[0]):
        states = [
            next(tied_rows) for _, tied_rows in groupby(events, lambda row: row[1])
        ]
        starts = [next(run) for _, run in groupby(states, lambda row: row[2])]
        ends = [time for _, time, _ in starts[1:]] + [None]
        expected += [
            (key, version, city, time, end)
            for version, ((_, time, city), end) in enumerate(zip(starts, ends), 1)
        ]
    events = create_df(any_size, rows, "key string, time timestamp, city string")
    assert (
        rows_of(timelines.build_version_history(events, "key", "time", ["city"]))
        == expected
    )


def test_as_of_join_matches_latest_reading_strictly_before_event(any_size):
    rng = Random(6)

    def generate_timestamped_rows(count):
        keys = generate_skewed_keys(rng, count)
        return [
            (key, START + timedelta(days=rng.randrange(60)), number)
            for number, key in enumerate(keys)
        ]

    events = generate_timestamped_rows(200)
    readings = generate_timestamped_rows(100)

    def get_latest_reading(key, time):
        earlier = [
            (value, taken_at)
            for k, taken_at, value in readings
            if k == key and taken_at < time
        ]
        return max(
            earlier, key=lambda reading: (reading[1], -reading[0]), default=(None, None)
        )

    result_df = timelines.as_of_join(
        create_df(any_size, events, "key string, time timestamp, event int"),
        create_df(any_size, readings, "key string, taken timestamp, value int"),
        "key",
        "time",
        "taken",
    )
    assert rows_of(result_df) == in_order(
        (*event, *get_latest_reading(*event[:2])) for event in events
    )


def test_overlap_counts_use_inclusive_date_bounds(any_size):
    rng = Random(7)
    start_dates = [
        (key, date(2024, 1, 1) + timedelta(rng.randrange(60)))
        for key in generate_skewed_keys(rng, 200)
    ]
    intervals = [
        (key, start, start + timedelta(rng.randrange(6))) for key, start in start_dates
    ]
    expected = [
        (key, a, b, sum(k == key and c <= b and a <= d for k, c, d in intervals) - 1)
        for key, a, b in intervals
    ]
    df = create_df(any_size, intervals, "key string, first date, last date")
    assert rows_of(
        timelines.with_overlap_counts(df, "key", "first", "last", "others")
    ) == in_order(expected)


def test_subtotals_are_distinguished_from_null_groups(spark):
    df = create_df(spark, [("x",), (None,), (None,)], "clinic string")
    counts_df = compute_subtotals(df, {"clinic": "by"}, n=F.count("*"))
    assert rows_of(counts_df) == [("by", "x", 1), ("by", None, 2), ("total", None, 3)]
    assert rows_of(
        compute_subtotals(df.limit(0), {"clinic": "by"}, n=F.count("*"))
    ) == [("total", None, 0)]


def test_content_keys_depend_on_field_boundaries_and_order(spark):
    members = [
        ("ab", "c"),
        ("a", "bc"),
        ("c", "ab"),
        ("", "abc"),
        ("abc", ""),
        ("", ""),
    ]
    df = create_df(spark, [*members, *members, ("ab", None)], "x string, y string")
    key_counts = Counter(key for (key,) in rows_of(df.select(content_key(["x", "y"]))))
    assert key_counts.pop(None) == 1
    assert list(key_counts.values()) == [2] * len(members)


def test_key_collision_raises_error(spark):
    members_df = create_df(
        spark,
        [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e")],
        "id long, name string",
    )
    require_distinct_keys(members_df.where("name <> 'c'"), "id", ["name"])
    with pytest.raises(KeyCollisionError, match="id 2"):
        require_distinct_keys(members_df, "id", ["name"])
