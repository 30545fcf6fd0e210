"""Test that screening preserves all rows and has no false negatives, even when its filter is saturated."""

from __future__ import annotations

import pytest

from snowloom.operators import screening
from snowloom.operators.screening import (
    split_possible_matches,
    split_possible_duplicates,
)
from tests.support import create_df, in_order, rows_of

ROWS = [(None,), *zip(range(3000))]
LOOKUP_KEYS = [(None,), *zip(range(0, 3000, 10))]


@pytest.mark.parametrize(
    ("max_words", "most"), [(screening.MAX_WORDS, 400), (1, len(ROWS))]
)
def test_possible_matches_have_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_words, most
):
    monkeypatch.setattr(screening, "MAX_WORDS", max_words)
    candidates, unmatched = map(
        rows_of,
        split_possible_matches(
            create_df(spark, ROWS, "key long"), create_df(spark, LOOKUP_KEYS, "key int")
        ),
    )
    assert in_order(candidates + unmatched) == in_order(ROWS)
    assert set(candidates) >= set(LOOKUP_KEYS) and len(candidates) <= most


@pytest.mark.parametrize("repeats", [LOOKUP_KEYS, []], ids=["some", "none"])
def test_possible_duplicates_include_all_rows_with_duplicate_keys(spark, repeats):
    candidates, unique_rows = map(
        rows_of,
        split_possible_duplicates(
            create_df(spark, ROWS + repeats, "key long"), ["key"]
        ),
    )
    assert in_order(candidates + unique_rows) == in_order(ROWS + repeats)
    assert set(unique_rows).isdisjoint(repeats) and len(unique_rows) > 2600
