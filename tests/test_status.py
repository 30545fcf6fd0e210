"""Test that each row is assigned its key's status without a full shuffle."""

from __future__ import annotations

from datetime import datetime

import pytest

from snowloom.operators import screening
from snowloom.operators.status import with_status
from snowloom.plans.layout import StatusRule
from snowloom.sources.scratch import materialize, materialize_if_large
from tests.support import (
    create_df,
    in_order,
    random_text_exprs,
    rows_of,
    measure_shuffle_bytes,
)

CUTOFF = datetime(2021, 12, 31)
LATER = datetime(2022, 1, 1)


@pytest.mark.parametrize(
    ("untimed", "max_words"), [("Active", 1000), (None, 4), ("Unknown", 1)]
)
def test_statuses_are_exact_despite_filter_false_positives(
    large, monkeypatch, untimed, max_words
):
    monkeypatch.setattr(screening, "MAX_WORDS", max_words)
    cases = [
        ([CUTOFF, None], "Inactive"),
        ([CUTOFF, LATER, LATER], "Active"),
        ([None], untimed),
    ]
    expected = [
        (key, time, cases[key % 3][1])
        for key in range(400)
        for time in cases[key % 3][0]
    ]
    expected += [(None, LATER, None), (None, None, None)]
    df = create_df(
        large, [row[:2] for row in expected], "member int, seen timestamp_ntz"
    )
    assert rows_of(
        with_status(df, "member", StatusRule("status", "seen", CUTOFF, untimed))
    ) == in_order(expected)


def test_with_status_avoids_shuffling_or_rematerializing_wide_rows(large):
    seen_expr = "make_timestamp(int(2020 + id % 4), 6, 1, 0, 0, 0) AS seen"
    df = materialize(
        large.range(20_000).selectExpr(
            "id % 4000 AS member", seen_expr, *random_text_exprs("id", 12)
        )
    )
    full_shuffle_bytes = measure_shuffle_bytes(large, lambda: df.repartition("member"))
    rule = StatusRule("status", "seen", CUTOFF)
    assert (
        measure_shuffle_bytes(large, lambda: with_status(df, "member", rule))
        < full_shuffle_bytes / 4
    )
    assert materialize_if_large(df) is df
