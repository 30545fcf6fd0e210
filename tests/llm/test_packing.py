"""Tests that both packing algorithms preserve all tokens and match their reference implementations."""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from dataclasses import replace
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from snowloom.llm import tokens
from snowloom.llm.best_fit import as_matrices, best_fit, pack_best_fit, unpack_segments
from snowloom.llm.ids import IdRanges
from snowloom.llm.jobs import (
    byte_vocabulary,
    pack_documents,
    word_vocabulary,
    write_token_matrices,
)
from snowloom.llm.ordered_packing import (
    WindowConfig,
    find_optimal_splits,
    pack_in_order,
)
from snowloom.llm.tokens import Encoder, Vocabulary
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import data_dir, rows_of

TRICKY_CHARACTERS = (
    "ab'sS1.,!é語Σ \n\t\r\xa0\x85\x1c\x00\N{EM SPACE}\N{COMBINING ACUTE ACCENT}"
)
TRICKY_TEXTS = st.lists(st.text(TRICKY_CHARACTERS, max_size=30), min_size=1, max_size=5)


def reference_token_ids(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, vocabulary.end_id]
        for text in texts
    ]


@pytest.fixture(scope="module", params=[word_vocabulary, byte_vocabulary])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    vocabulary = request.param()
    return Encoder(vocabulary), Tokenizer.from_str(vocabulary.definition)


@settings(deadline=None, max_examples=300)
@given(texts=TRICKY_TEXTS)
def test_per_word_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    encoded, _ = encoder.encode(pa.array(texts))
    assert [ids[:-1] for ids in encoded.to_lists().to_pylist()] == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_sentences_end_after_punctuation_and_before_newline(encoders):
    encoder, tokenizer = encoders
    _, ends = encoder.encode(pa.array(["", "Pi is 3.14! Yes\nit is."]))
    assert ends.tolist() == [
        1 + len(tokenizer.encode(text).ids)
        for text in ("Pi is 3.14!", "Pi is 3.14! Yes")
    ]


def test_context_sensitive_tokenizer_encodes_full_texts():
    vocabulary = byte_vocabulary()
    definition = json.loads(vocabulary.definition) | {
        "normalizer": {"type": "Prepend", "prepend": "#"}
    }
    vocabulary = replace(vocabulary, definition=json.dumps(definition))
    texts = [generate_text(1, 20), "", "a b"]
    assert Encoder(vocabulary).encode(pa.array(texts))[
        0
    ].to_lists().to_pylist() == reference_token_ids(vocabulary, texts)


@given(st.lists(st.integers(1, 13), max_size=60))
def test_best_fit_selects_fullest_bin_with_capacity(sizes):
    bin_loads: dict[int, int] = {}
    for size, (bin_id, offset) in zip(sizes, best_fit(sizes, 13), strict=True):
        assert (
            offset
            == bin_loads.get(bin_id, 0)
            == max(
                (load for load in bin_loads.values() if load + size <= 13), default=0
            )
        )
        bin_loads[bin_id] = offset + size


@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 2, 7])),
        min_size=1,
        max_size=40,
    )
)
def test_find_optimal_splits_minimizes_cost(segments):
    positions = list(accumulate((size for size, _ in segments), initial=0))
    penalties = [0, *(cost for _, cost in segments)]
    penalty_at = dict(zip(positions, penalties))
    min_cost = {0: 0}
    for end in positions[1:]:
        starts = [start for start in min_cost if end - start <= 10]
        min_cost[end] = penalty_at[end] + min(
            min_cost[start] + 10 - (end - start) for start in starts
        )
    splits = find_optimal_splits(positions, penalties, 10)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert all(0 < end - start <= 10 for start, end in pairwise(splits))
    assert (
        sum(10 - (end - start) + penalty_at[end] for start, end in pairwise(splits))
        == min_cost[positions[-1]]
    )


def test_id_ranges_cover_all_ids_in_order(spark):
    ids = spark.range(-5000, 5000).select((col("id") * 2**49).alias("id"))
    ranges = IdRanges.of(ids, "id", 500)
    assert ranges == IdRanges.of(ids.repartition(3), "id", 500)
    range_stats = rows_of(
        ids.groupBy(ranges.number_of(col("id"))).agg(F.min("id"), F.count("*"))
    )
    assert [(range_index, min_id) for range_index, min_id, _ in range_stats] == list(
        enumerate(ranges.starts)
    )
    assert max(count for _, _, count in range_stats) < 1000


def test_ordered_packing_preserves_all_tokens_in_document_order(spark, monkeypatch):
    monkeypatch.setattr(tokens, "POOL_BYTES", 5000)
    rows = [row for row in make_edge_case_rows() if row[0] is not None] + [
        (key, generate_text(key, key % 70)) for key in range(100, 300)
    ]
    docs = documents(spark, rows)
    vocabulary = word_vocabulary()
    packed = pack_in_order(
        docs, vocabulary, windows=WindowConfig(length=128), docs_per_shard=48
    )
    segments = packed.orderBy("sequence_id", "offset").collect()
    expected = reference_token_ids(
        vocabulary,
        [text for _, text in sorted((key, text or "") for key, text in rows)],
    )
    assert (
        b"".join(segment.ids for segment in segments)
        == np.concatenate(expected).astype("<u4").tobytes()
    )
    assert [segment.doc_tokens for segment in segments if segment.start == 0] == list(
        map(len, expected)
    )
    for _, group in groupby(segments, lambda segment: segment.sequence_id):
        offsets, lengths = zip(*((segment.offset, segment.length) for segment in group))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= 128
    repacked = pack_in_order(
        docs.repartition(5),
        vocabulary,
        windows=WindowConfig(length=128),
        docs_per_shard=48,
    )
    assert rows_of(repacked) == rows_of(packed)


def test_splits_prefer_document_then_sentence_boundaries(spark):
    sentence = "one two three four five six seven eight nine."
    docs = documents(
        spark,
        [
            (1, f"{sentence} {sentence}"),
            (2, "a b. c d e f g"),
            (3, " ".join([sentence] * 3)),
        ],
    )
    segments = pack_in_order(
        docs, word_vocabulary(), windows=WindowConfig(length=25, sentence_penalty=4)
    )
    assert rows_of(segments.select("doc_id", "start", "length", "sequence_id")) == [
        (1, 0, 21, 0),
        (2, 0, 9, 1),
        (3, 0, 10, 1),
        (3, 10, 21, 2),
    ]


def test_best_fit_splits_only_oversized_documents_and_preserves_tokens(
    spark, monkeypatch
):
    monkeypatch.setattr(tokens, "POOL_BYTES", 20_000)
    rows = make_edge_case_rows() + [
        (key, generate_text(key, key % 70)) for key in range(100, 300)
    ]
    vocabulary = byte_vocabulary()
    sequences = pack_best_fit(
        documents(spark, rows), vocabulary, length=128, docs_per_shard=80
    )
    expected = [
        (key, start, np.array(ids[start : start + 128], "<u2").tobytes())
        for (key, _), ids in zip(
            rows, reference_token_ids(vocabulary, [text for _, text in rows])
        )
        for start in range(0, len(ids), 128)
    ]
    assert sorted(rows_of(unpack_segments(sequences)), key=repr) == sorted(
        expected, key=repr
    )
    assert sequences.count() == sequences.select("sequence_id").distinct().count()
    repacked = pack_best_fit(
        documents(spark, rows[::-1]), vocabulary, length=128, docs_per_shard=80
    )
    assert rows_of(repacked) == rows_of(sequences)


def test_large_token_ids_use_four_bytes(spark):
    vocabulary = replace(byte_vocabulary(), size=70_001, end_id=70_000)
    sequences = pack_best_fit(documents(spark, [(1, None)]), vocabulary, length=2)
    ids, positions, bounds = as_matrices(
        sequences.toArrow().combine_chunks().to_batches()[0]
    )
    assert (ids.tolist(), positions.tolist(), bounds.tolist()) == (
        [[70_000, 70_000]],
        [[0, 0]],
        [0, 1, 2],
    )


def test_handles_null_doc_ids_and_empty_input(spark):
    null_id_docs = documents(spark, [(None, "a b"), (None, None)])
    assert rows_of(
        pack_in_order(null_id_docs, word_vocabulary()).select("doc_id", "length")
    ) == [(None, 1), (None, 3)]
    assert rows_of(pack_in_order(null_id_docs.limit(0), word_vocabulary())) == []
    assert rows_of(pack_best_fit(null_id_docs.limit(0), byte_vocabulary())) == []


def test_write_token_matrices_on_sample_data(spark, tmp_path):
    write_token_matrices(spark, data_dir("sf0.01"), str(tmp_path))
    batch = pq.read_table(tmp_path / "sequences").combine_chunks().to_batches()[0]
    ids, positions, bounds = as_matrices(batch)
    assert ids.shape == positions.shape == (len(batch), 2048)
    assert batch["n_tokens"].to_numpy().sum() > 0.99 * ids.size
    assert not positions.ravel()[bounds[:-1]].any()
    for row, ends in enumerate(batch["cu_seqlens"].to_pylist()):
        expected_positions = [
            position for start, end in pairwise(ends) for position in range(end - start)
        ]
        assert positions[row].tolist() == expected_positions + [0] * (2048 - ends[-1])
        assert set(ids[row, ends[-1] :]) <= {50256}


def test_pack_documents_on_sample_data(spark):
    docs = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet").to_pydict()
    expected = dict(
        zip(docs["doc_id"], reference_token_ids(word_vocabulary(), docs["text"]))
    )
    segments = rows_of(pack_documents(spark, data_dir("sf0.01")))
    token_counts = defaultdict(int)
    for key, start, length, checksum, doc_tokens, _, _ in segments:
        assert (start, doc_tokens) == (token_counts[key], len(expected[key]))
        assert checksum == zlib.crc32(
            np.array(expected[key][start : start + length], "<u4").tobytes()
        )
        token_counts[key] += length
    assert token_counts == {key: len(ids) for key, ids in expected.items()}
    assert sum(token_counts.values()) > 0.98 * 2048 * len(
        {segment[5] for segment in segments}
    )
