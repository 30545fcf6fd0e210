"""Test scaled sketches against exact shingle sets."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from snowloom.llm.fingerprints import (
    serialize_sketch,
    downsample_sketch,
    containment,
    containment_in_corpus,
    merge,
    estimate_jaccard,
    sketch,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import create_df, rows_of


def get_shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    words = (text or "").lower().encode().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def test_sketch_at_scale_one_contains_every_distinct_shingle(spark):
    rows = rows_of(
        documents(spark, [*make_edge_case_rows(), (60, "a b c d e " * 9)]).select(
            "text", sketch("text", scale=1)
        )
    )
    assert len(rows) == len(make_edge_case_rows()) + 1
    for text, hashes in rows:
        assert len(hashes) == len(get_shingles(text))
        assert list(hashes) == sorted(set(hashes))


def test_merged_and_downsampled_sketches_match_direct_sketch(spark):
    words = generate_text(1, 2000).split()
    texts = [" ".join(words), " ".join(words[:1004]), "\n".join(words[1000:]).upper()]
    sketches_df = create_df(
        spark, [texts], "whole string, start string, end string"
    ).select(
        sketch("whole"),
        merge(sketch("start"), sketch("end")),
        downsample_sketch(sketch("whole", scale=1), 8),
    )
    ((direct, merged, downsampled),) = rows_of(sketches_df)
    assert direct == merged == downsampled
    assert len(direct) == pytest.approx(2000 / 8, rel=0.25)


def test_containment_detects_excerpt_of_long_text(spark):
    book = generate_text("book", 100_000)
    quote = " ".join(book.split()[5000:6000]) + " " + generate_text("own words", 1000)
    sketches_df = create_df(spark, [(quote, book)], "quote string, book string").select(
        sketch("quote"), sketch("book")
    )
    sketches_df = sketches_df.toDF("quote", "book")
    ((containment_score, jaccard_score),) = rows_of(
        sketches_df.select(
            containment("quote", "book"), estimate_jaccard("quote", "book")
        )
    )
    assert containment_score == pytest.approx(
        len(get_shingles(quote) & get_shingles(book)) / len(get_shingles(quote)),
        abs=0.1,
    )
    assert jaccard_score == pytest.approx(0.01, abs=0.004)


def test_corpus_containment_uses_all_documents(any_size):
    parts = [generate_text(n, 800) for n in range(4)]
    corpus_df = documents(
        any_size, [(1, parts[0]), (2, parts[1]), (2, parts[1]), (3, None)]
    )
    query_df = documents(
        any_size, [(1, " ".join(parts)), (2, parts[3]), (2, parts[0]), (None, "")]
    )
    corpus_df, query_df = (
        docs.withColumn("sketch", sketch("text")) for docs in (corpus_df, query_df)
    )
    expected = [(1, pytest.approx(0.5, abs=0.1)), (2, 0.0), (2, 1.0), (None, None)]
    assert rows_of(containment_in_corpus(query_df, corpus_df)) == expected
    assert [
        score
        for _, score in rows_of(containment_in_corpus(query_df, corpus_df.limit(0)))
    ] == [0.0, 0.0, 0.0, None]


def test_handles_empty_sketches(spark):
    empty = sketch(lit(None))
    non_empty = sketch(lit(generate_text(1, 200)))
    columns = [
        estimate_jaccard(empty, empty),
        estimate_jaccard(empty, non_empty),
        containment(empty, non_empty),
        serialize_sketch(empty),
    ]
    assert rows_of(spark.range(1).select(columns)) == [(1.0, 0.0, None, "8:")]
    assert rows_of(documents(spark, []).select(sketch("text"))) == []
