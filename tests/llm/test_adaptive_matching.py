"""Test adaptive code lengths against a reference PPM coder that updates its counts byte by byte."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from snowloom.llm.adaptive_matching import adaptive_code_length
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import rows_of

RANDOM_TEXT = "".join(map(chr, random.Random(0).choices(range(0x500), k=3000)))
TEXTS = [
    *EDGE_CASE_TEXTS,
    RANDOM_TEXT,
    generate_text(1, 900),
    generate_text(1, 900),
    generate_text(2, 300, "ru"),
    "ab" * 500,
]


def reference_adaptive_bits(text: str | None, order: int) -> float:
    data = b"\xff" * order + (text or "").encode() + b"\xff"
    context_counts: dict[bytes, Counter] = defaultdict(Counter)

    def estimate_probability(contexts: list[bytes], symbol: int) -> float:
        escape_probability, excluded = 1.0, set()
        for context in contexts:
            counts = {
                byte: count
                for byte, count in context_counts[context].items()
                if byte not in excluded
            }
            if symbol in counts:
                return (
                    escape_probability * (counts[symbol] - 0.5) / sum(counts.values())
                )
            escape_probability *= (
                len(counts) / 2 / sum(counts.values()) if counts else 1
            )
            excluded |= set(counts)
        return escape_probability / (256 - len(excluded))

    bits = 0.0
    for end in range(order, len(data)):
        contexts = [data[start:end] for start in range(end - order, end + 1)]
        bits -= math.log2(estimate_probability(contexts, data[end]))
        for context in contexts:
            context_counts[context][data[end]] += 1
    return bits


@pytest.mark.parametrize("order", [1, 3, 5])
def test_code_lengths_match_reference_coder(spark, order):
    actual = rows_of(
        documents(spark, enumerate(TEXTS)).select(
            "doc_id", adaptive_code_length("text", order)
        )
    )
    assert [bits for _, bits in actual] == pytest.approx(
        [reference_adaptive_bits(text, order) for text in TEXTS]
    )


def test_repeated_text_compresses_well_and_fold_case_ignores_case(spark):
    docs = documents(
        spark,
        enumerate(
            [
                generate_text(1, 20) * 100,
                generate_text(1, 20).upper() * 100,
                generate_text(1, 2000),
            ]
        ),
    )
    (_, repeated_bits), (_, uppercase_bits), (_, baseline_bits) = rows_of(
        docs.select("doc_id", adaptive_code_length("text", fold_case=True))
    )
    assert repeated_bits == uppercase_bits < baseline_bits / 3


def test_handles_edge_case_rows_and_empty_input(spark):
    code_lengths = rows_of(
        documents(spark, make_edge_case_rows()).select(
            "doc_id", adaptive_code_length("text")
        )
    )
    assert len(code_lengths) == len(make_edge_case_rows())
    assert dict(code_lengths)[0] == dict(code_lengths)[1] == 8
    assert dict(code_lengths)[-40] > len(dict(make_edge_case_rows())[-40])
    assert rows_of(documents(spark, []).select(adaptive_code_length("text"))) == []


def test_rejects_unsupported_order():
    with pytest.raises(ValueError, match="order"):
        adaptive_code_length("text", order=9)
