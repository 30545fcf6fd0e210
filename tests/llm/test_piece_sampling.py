"""Tests that sampled segmentations follow the lattice distribution, are deterministic per key and decode losslessly."""

from __future__ import annotations

import math
import struct
from collections import Counter

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from snowloom.llm import piece_sampling
from snowloom.llm.piece_sampling import PieceSampler
from snowloom.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import create_df, rows_of


@pytest.fixture(scope="module")
def model_file() -> str:
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def sampler(model_file) -> PieceSampler:
    return PieceSampler(model_file)


def enumerate_segmentations(
    model: SentencePieceProcessor, text: str
) -> list[tuple[int, ...]]:
    if not text:
        return [()]
    heads = (
        (model.piece_to_id(text[:size]), text[size:])
        for size in range(1, len(text) + 1)
    )
    return [
        (head, *tail)
        for head, rest in heads
        if not model.is_unknown(head)
        for tail in enumerate_segmentations(model, rest)
    ]


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a synthetic unigram model with byte fallback, serialized as a SentencePiece protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    normal_type = 1
    unknown_type = 2
    byte_type = 6
    byte_fallback_field = b"\x98\x02\x01"
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
    ]
    pieces += [
        encode_piece(piece, score, normal_type) for piece, score in scores.items()
    ]
    return b"".join(pieces) + encode_field(2, byte_fallback_field)


def assert_samples_match_distribution(
    weights: dict[tuple, float], spark: SparkSession, sampler: PieceSampler, text: str
) -> None:
    n_samples = 40_000
    counts = Counter(
        path
        for (path,) in rows_of(
            spark.range(n_samples).select(sampler.encode(lit(text), "id"))
        )
    )
    assert set(counts) <= set(weights)
    for path, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(counts[path] - expected) <= 5 * math.sqrt(expected) + 1


@pytest.mark.parametrize("alpha", [0.0, 0.2])
def test_samples_match_distribution_over_all_segmentations(spark, model_file, alpha):
    model = SentencePieceProcessor(model_file=model_file)
    first_normal_id = model.piece_to_id("<0xFF>") + 1
    harmonic = sum(
        1 / rank for rank in range(1, model.get_piece_size() - first_normal_id + 1)
    )
    weights = {
        path: math.prod(
            (1 / (piece_id - first_normal_id + 1) / harmonic) ** alpha
            for piece_id in path
        )
        for path in enumerate_segmentations(model, "▁then▁é")
    }
    assert_samples_match_distribution(
        weights, spark, PieceSampler(model_file, alpha), "then é"
    )


def test_unigram_sampling_uses_model_scores(spark, tmp_path):
    scores = {
        "▁": -2.5,
        "a": -2.1,
        "b": -2.2,
        "ab": -3.3,
        "ba": -5.9,
        "▁a": -3.6,
        "▁aba": -6.2,
    }
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(build_unigram_model(scores))
    model = SentencePieceProcessor(model_file=str(model_path))
    weights = {
        path: math.exp(0.7 * sum(map(model.get_score, path)))
        for path in enumerate_segmentations(model, "▁abab▁ba")
    }
    assert_samples_match_distribution(
        weights, spark, PieceSampler(model_path, alpha=0.7), "abab ba"
    )
    best_paths = spark.range(20).select(
        PieceSampler(model_path, alpha=500).encode(lit("abab é ba"), "id")
    )
    assert set(rows_of(best_paths)) == {(tuple(model.encode("abab é ba")),)}


def test_edge_case_texts_round_trip_through_both_decoders(spark, sampler, model_file):
    docs = documents(spark, make_edge_case_rows()).withColumn(
        "pieces", sampler.encode("text", "doc_id")
    )
    rows = rows_of(docs.select("text", "pieces", sampler.decode("pieces")))
    assert len(rows) == len(make_edge_case_rows())
    model = SentencePieceProcessor(model_file=model_file)
    for text, pieces, decoded in rows:
        assert decoded == model.decode(list(pieces)) == (text or "")
        assert bool(pieces) == bool(text)


def test_sampling_depends_on_key_and_seed_but_not_partitioning(
    spark, sampler, model_file, monkeypatch
):
    docs = create_df(
        spark,
        [(key, generate_text(key % 3, 80)) for key in range(12)],
        "key long, text string",
    )
    baseline = rows_of(docs.coalesce(1).select("key", sampler.encode("text", "key")))
    monkeypatch.setattr(piece_sampling, "PARTS_PER_LATTICE", 33)
    assert (
        rows_of(
            docs.repartition(7).select("key", sampler.round_trip("text", "key")["ids"])
        )
        == baseline
    )
    assert len({pieces for _, pieces in baseline}) == len(baseline)
    assert not set(baseline) & set(
        rows_of(
            docs.select("key", PieceSampler(model_file, seed=1).encode("text", "key"))
        )
    )


def test_decode_skips_control_and_invalid_ids(spark, sampler):
    ids = create_df(
        spark,
        enumerate([None, [], [1, 264, None, 99_999, -1, 2], [0xC3 + 3]]),
        "n int, ids array<int>",
    )
    assert rows_of(ids.select("n", sampler.decode("ids"))) == [
        (0, ""),
        (1, ""),
        (2, "a"),
        (3, "�"),
    ]


def test_encode_handles_empty_and_null_input(spark, sampler):
    assert rows_of(documents(spark, []).select(sampler.encode("text", "doc_id"))) == []
    assert rows_of(
        documents(spark, [(1, None), (2, "")]).select(sampler.encode("text", "doc_id"))
    ) == [((),), ((),)]
