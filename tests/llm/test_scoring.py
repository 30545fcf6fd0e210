"""Tests that PPM and word-frequency scores match their reference implementations."""

from __future__ import annotations

import math
import subprocess
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from snowloom.llm import partial_matching
from snowloom.llm.context_trie import code_lengths, extend_trie
from snowloom.llm.frequencies import most_frequent
from snowloom.llm.jobs import score_documents
from snowloom.llm.partial_matching import score_with_ppm, train_ppm
from snowloom.llm.unigrams import count_tokens, score_by_frequency
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import data_dir, create_df, in_order, rows_of

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS[:7],
    *(generate_text(n, 150) for n in range(8)),
    generate_text(0, 150),
    "Upper CASE É",
]
ROWS_TO_SCORE = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, generate_text(0, 150))] * 2,
    (20, generate_text("new", 99)),
    (None, "upper case é"),
]


def build_reference_ppm(training_texts: list[str | None], order: int):
    """Return a function that computes code length in bits using textbook PPM with per-context counts and exclusion."""

    def context_symbol_pairs(text: str | None):
        data = b"\xff" * order + (text or "").encode() + b"\xff"
        return [(data[end - order : end], data[end]) for end in range(order, len(data))]

    context_counts: dict[bytes, Counter] = defaultdict(Counter)
    for context, symbol in (
        pair for text in training_texts for pair in context_symbol_pairs(text)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][symbol] += 1

    def probability(context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                byte: count
                for byte, count in context_counts[context[start:]].items()
                if byte not in excluded
            }
            if symbol in counts:
                return escape_prob * (counts[symbol] - 0.5) / sum(counts.values())
            escape_prob *= len(counts) / 2 / sum(counts.values()) if counts else 1
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return lambda text: -sum(
        math.log2(probability(*pair)) for pair in context_symbol_pairs(text)
    )


def tokens(*texts: str | None) -> list[bytes | None]:
    return [
        token
        for text in texts
        for token in [*(text or "").encode().lower().split(), None]
    ]


def reference_word_scores(counts: Counter, text: str | None) -> tuple:
    total, doc_tokens = counts.total(), tokens(text)
    score = sum(
        math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
        for token in doc_tokens
    )
    return len(doc_tokens), sum(token in counts for token in doc_tokens), total, score


def approx_rows(rows: list[tuple]) -> list:
    return [(key, *map(pytest.approx, metrics)) for key, *metrics in in_order(rows)]


@pytest.mark.parametrize(
    ("order", "broadcast_grams"), [(1, 10**6), (3, 0), (5, 300), (5, 10**6)]
)
def test_ppm_code_lengths_match_reference(large, monkeypatch, order, broadcast_grams):
    monkeypatch.setattr(partial_matching, "GRAMS_PER_SHARD", 500)
    model = train_ppm(documents(large, enumerate(TRAINING_TEXTS)), order=order)
    scores = score_with_ppm(
        documents(large, ROWS_TO_SCORE), model, broadcast_grams=broadcast_grams
    )
    reference_bits = build_reference_ppm(TRAINING_TEXTS, order)
    expected = [
        (
            key,
            len((text or "").encode()),
            reference_bits(text),
            -reference_bits(text) * math.log10(2),
        )
        for key, text in ROWS_TO_SCORE
    ]
    assert rows_of(scores) == approx_rows(expected)


def test_byte_probabilities_sum_to_one_in_any_context():
    text = generate_text(1, 500).encode()
    ngrams = np.array(
        [int.from_bytes(text[end - 4 : end]) for end in range(4, len(text))]
    )
    levels = extend_trie([], *np.unique(ngrams, return_counts=True), order=3)
    for context in (text[10:13], b"#" + text[20:22], b"###"):
        bits = code_lengths(levels, int.from_bytes(context) * 256 + np.arange(256))
        assert np.sum(2.0**-bits) == pytest.approx(1)


def test_ppm_favors_training_language_and_scores_long_texts_in_full(spark):
    model = train_ppm(
        documents(spark, [(1, generate_text("long", 400_000))]), fold_case=True
    )
    texts = [
        generate_text("held out", 300),
        generate_text("held out", 300).upper(),
        generate_text(1, 300, "de"),
        generate_text("longer", 400_000),
    ]
    scores = rows_of(score_with_ppm(documents(spark, enumerate(texts)), model))
    english_bpb, uppercase_bpb, german_bpb, long_text_bpb = (
        bits / n_bytes for _, n_bytes, bits, _ in scores
    )
    assert english_bpb == uppercase_bpb
    assert long_text_bpb == pytest.approx(english_bpb, rel=0.1)
    assert 3 * english_bpb < german_bpb


@pytest.mark.parametrize("broadcast_words", [0, 20, 10**6])
def test_word_scores_match_reference(large, broadcast_words):
    counts = count_tokens(
        documents(large, enumerate([*TRAINING_TEXTS, EDGE_CASE_TEXTS[8]]))
    )
    scores = score_by_frequency(
        documents(large, ROWS_TO_SCORE), counts, broadcast_words=broadcast_words
    )
    expected = [
        (
            key,
            *reference_word_scores(
                Counter(tokens(*TRAINING_TEXTS, EDGE_CASE_TEXTS[8])), text
            ),
        )
        for key, text in ROWS_TO_SCORE
    ]
    assert rows_of(scores) == approx_rows(expected)


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "abc")])
    assert rows_of(
        score_with_ppm(single_doc_df, train_ppm(empty_df)).select("bits")
    ) == [(32.0,)]
    assert rows_of(score_by_frequency(single_doc_df, count_tokens(empty_df))) == [
        (1, 2, 0, 0, 0.0)
    ]
    assert rows_of(score_with_ppm(empty_df, train_ppm(single_doc_df))) == []
    assert rows_of(score_by_frequency(empty_df, count_tokens(single_doc_df))) == []


def test_most_frequent_respects_broadcast_limit(spark):
    counts = create_df(
        spark, enumerate([900, 50, 50, 50, 1, 1]), "item long, count long"
    )
    assert [most_frequent(counts, limit).count() for limit in (0, 3, 4, 5, 6)] == [
        0,
        1,
        4,
        4,
        6,
    ]


def test_score_documents_trains_on_90_percent_split(spark):
    docs = pq.read_table(f"{data_dir('sf0.001')}/documents.parquet").to_pylist()
    held_out = {
        doc["doc_id"]: zlib.crc32(str(doc["doc_id"]).encode()) % 10 == 0 for doc in docs
    }
    texts = {doc["doc_id"]: doc["text"].encode().lower().decode() for doc in docs}
    training_texts = [text for key, text in texts.items() if not held_out[key]]
    counts = Counter(tokens(*training_texts))
    reference_bits = build_reference_ppm(training_texts, 5)
    expected = [
        (
            key,
            held_out[key],
            *reference_word_scores(counts, text),
            -reference_bits(text) * math.log10(2),
        )
        for key, text in texts.items()
    ]
    assert rows_of(
        score_documents(spark, data_dir("sf0.001")).drop("bits_per_byte")
    ) == approx_rows(expected)


AGGREGATION_SCRIPT = """
import re
from pathlib import Path
import numpy as np
import pyarrow as pa
from snowloom.llm.frequencies import _add_up

def megabytes(name):
    return int(re.search(name + r":\\s+(\\d+)", Path("/proc/self/status").read_text())[1]) // 1024

counts = [pa.table({"item": np.arange(300_000) + 100_000 * n, "count": np.full(300_000, 2)}) for n in range(5)]
before = megabytes("VmRSS")
sums = _add_up(counts)
print(len(sums), sums["count"].to_numpy().sum(), megabytes("VmHWM") - before)
"""


def test_count_aggregation_peak_memory_is_about_twice_input_size():
    result = subprocess.run(
        [sys.executable, "-c", AGGREGATION_SCRIPT],
        capture_output=True,
        text=True,
        check=True,
    )
    n_items, total, peak_increase_mb = map(int, result.stdout.split())
    assert (n_items, total) == (700_000, 3_000_000)
    assert peak_increase_mb < 60
