"""Scaled (FracMinHash) sketches: fingerprint a text by its shingle hashes in the lowest 1/scale of the hash range.

Every text uses the same hash cutoff, so the sketch of a union or intersection of texts is the union or
intersection of their sketches. Unlike a fixed-size sketch, it can therefore estimate the containment of a
short text in a very long one, or in a whole corpus. Only sketches with the same scale are comparable.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    lit,
    lpad,
    monotonically_increasing_id,
    size,
    sort_array,
    transform,
    try_divide,
)

from snowloom.llm.arrays import RaggedArray
from snowloom.llm.chunks import batch_udf, sanitize_text
from snowloom.llm.words import SHINGLE_WORDS, hashed_shingles
from snowloom.operators.joins import lookup
from snowloom.sources.scratch import materialize

SCALE = 8


def _max_hash_for_scale(scale: int) -> int:
    if scale < 1:
        raise ValueError("scale must be at least 1")
    return 2**63 // scale - 1


def sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of the full text as a sorted array of distinct 63-bit hashes.

    Null, empty or blank text produces an empty sketch, and very short text may too. The sketch
    depends only on the text, so identical texts and duplicate rows get identical sketches.
    """
    max_hash = _max_hash_for_scale(scale)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles = hashed_shingles(texts, shingle_words)
        hashes = (shingles.values >> 1).astype(np.int64)
        sampled = RaggedArray(hashes, shingles.offsets).where(hashes <= max_hash)
        row_indices = sampled.row_numbers()
        sorted_hashes = sampled.values[np.lexsort((sampled.values, row_indices))]
        is_first_occurrence = (np.diff(sorted_hashes, prepend=-1) != 0) | (
            np.diff(row_indices, prepend=-1) != 0
        )
        return (
            RaggedArray(sorted_hashes, sampled.offsets)
            .where(is_first_occurrence)
            .to_lists()
        )

    return batch_udf(sketch_batch, "array<bigint>")(sanitize_text(text))


def merge(*sketches: Column | str) -> Column:
    """Merge several sketches into the sketch of the union of their texts' shingles."""
    return sort_array(array_distinct(concat(*sketches)))


def downsample_sketch(hashes: Column | str, scale: int) -> Column:
    """Downsample a sketch to a larger scale, equivalent to sketching the same text at that scale."""
    return F.filter(hashes, lambda value: value <= _max_hash_for_scale(scale))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity from two sketches. Identical sketches return 1, even if empty."""
    return coalesce(
        try_divide(
            _intersection_size(left, right),
            size(left) + size(right) - _intersection_size(left, right),
        ),
        lit(1.0),
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``. Returns null if ``query`` is empty."""
    return try_divide(_intersection_size(query, reference), size(query))


def _intersection_size(left: Column | str, right: Column | str) -> Column:
    return size(array_intersect(left, right))


def serialize_sketch(hashes: Column | str, scale: int = SCALE) -> Column:
    """Serialize a sketch as its scale, a colon and 16 hex digits per hash, for formats without array support."""
    hex_hashes = transform(hashes, lambda value: lpad(F.hex(value), 16, "0"))
    return concat(lit(f"{scale}:"), array_join(hex_hashes, ""))


def containment_in_corpus(
    docs: DataFrame, corpus: DataFrame, id: str = "doc_id", hashes: str = "sketch"
) -> DataFrame:
    """Return the id of each row in ``docs`` and its ``containment`` in the union of all ``corpus`` sketches.

    The merged sketch remains distributed. A null or empty sketch returns null, and an empty corpus returns 0.
    """
    corpus_hashes = materialize(
        corpus.select(
            explode(hashes).alias("hash"), lit(True).alias("known")
        ).distinct()
    )
    indexed_docs = materialize(
        docs.select(id, hashes, monotonically_increasing_id()).toDF(
            "id", "hashes", "row"
        )
    )
    joined = lookup(
        indexed_docs.select("id", "row", explode_outer("hashes").alias("hash")),
        corpus_hashes,
        ["hash"],
    )
    scores = joined.groupBy("row", "id").agg(
        try_divide(count("known"), count("hash")).alias("containment")
    )
    return scores.select(col("id").alias(id), "containment")
