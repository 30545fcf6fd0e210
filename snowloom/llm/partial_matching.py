"""Score texts by their code length under a pretrained byte-level PPM (prediction by partial matching) model.

The model is a DataFrame of unpruned n-gram counts from the training texts. Its trie is split at a depth
of three bytes. The upper levels are broadcast, and each subtree below them is built in the task that
needs it. Both hold at most 256**3 n-grams per level, regardless of corpus size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from snowloom.llm.arrays import (
    SENTINEL_BYTE,
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from snowloom.llm.chunks import MEGABYTE, release_memory, batch_udf, sanitize_text
from snowloom.llm.context_trie import (
    TrieLevel,
    code_lengths,
    extend_trie,
    low_bytes_mask,
)
from snowloom.llm.frequencies import count_items, most_frequent, sum_per_text
from snowloom.sources.scratch import materialize

MAX_ORDER = 5
TRUNK_DEPTH = 3
GRAMS_PER_SHARD = 200_000
# Scoring allocates several 8-byte values per input byte of a chunk.
CHUNK_BYTES = MEGABYTE // 4
# Code lengths are rounded up to multiples of this so that their sums are exact in any order.
BIT_FRACTION = 2.0**-24


@dataclass(frozen=True)
class PpmModel:
    """The ``count`` of each n-gram (``item``) with ``order`` bytes of context. Write ``counts`` to save the model."""

    counts: DataFrame
    order: int = MAX_ORDER
    fold_case: bool = False


def check_order(order: int) -> None:
    """Raise ``ValueError`` if the context length is unsupported."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 1 and {MAX_ORDER}")


def train_ppm(
    docs: DataFrame, text: str = "text", order: int = MAX_ORDER, fold_case: bool = False
) -> PpmModel:
    """Count the byte n-grams of all texts, including end-of-text markers. ``fold_case`` lowercases ASCII letters."""
    check_order(order)

    def count_ngrams(texts: pa.Array) -> pa.Table:
        ngrams = text_grams(texts, order, fold_case).values
        return pa.table(list(np.unique(ngrams, return_counts=True)), ["item", "count"])

    return PpmModel(
        count_items(docs.select(sanitize_text(text)), count_ngrams, "bigint"),
        order,
        fold_case,
    )


def score_with_ppm(
    docs: DataFrame,
    model: PpmModel,
    id: str = "doc_id",
    text: str = "text",
    broadcast_grams: int = 1_500_000,
) -> DataFrame:
    """Return the id, ``n_bytes``, code length (``bits``) and log10 probability (``score``) of each text.

    Each input row yields one output row, even if its id is null or duplicated, and identical texts get
    identical scores. Scores include the end-of-text marker; a null or empty text consists of only that
    marker. A model trained on no texts costs 8 bits per byte. ``broadcast_grams`` limits the code length
    lookup table held by every task (16 bytes per entry) and does not affect the results.
    """
    order, fold_case = model.order, model.fold_case
    shared_levels = _build_shared_levels(model)
    frequent_ngrams = _code_lengths(
        model, shared_levels, most_frequent(model.counts, broadcast_grams)
    ).toArrow()
    # Append a 0 so that lookup misses (index -1) contribute nothing in the first pass.
    lookup = pd.Index(frequent_ngrams["item"].to_numpy()), np.append(
        frequent_ngrams["bits"].to_numpy(), 0.0
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)

    def score_frequent(texts: pa.Array) -> pa.Array:
        ngram_index, bits = broadcast_lookup.value
        ngrams = text_grams(texts, order, fold_case)
        indices = ngram_index.get_indexer(ngrams.values)
        bit_sums = np.add.reduceat(bits[indices], ngrams.offsets[:-1])
        return to_struct_array(
            n_bytes=ngrams.lengths - 1,
            bits=bit_sums,
            rare=ngrams.where(indices < 0).to_lists(),
        )

    schema = "n_bytes bigint, bits double, rare array<bigint>"
    first_pass = batch_udf(score_frequent, schema, CHUNK_BYTES)(sanitize_text(text))
    totals_df = sum_per_text(
        docs,
        id,
        first_pass,
        lambda rare_df: _code_lengths(model, shared_levels, materialize(rare_df)),
    )
    return totals_df.withColumn("score", col("bits") * -math.log10(2))


def text_grams(texts: pa.Array, order: int, fold_case: bool) -> RaggedArray:
    """Return one n-gram per byte, plus one for the end of each text. Texts are padded with sentinels on both sides."""
    sentinel = bytes([SENTINEL_BYTE])
    texts = (pc.ascii_lower(texts) if fold_case else texts).cast(pa.binary())
    delimited = RaggedArray.of_bytes(
        pc.binary_join_element_wise(sentinel * order, texts, sentinel, b"")
    )
    padded = np.concatenate([np.zeros(7, np.uint8), delimited.values])
    byte_windows = np.ndarray(
        len(delimited.values), ">i8", padded, strides=(1,)
    ).astype(np.int64)
    prefix_positions = concat_ranges(
        delimited.offsets[:-1], np.full(len(delimited), order)
    )
    return RaggedArray(
        np.delete(byte_windows, prefix_positions) & low_bytes_mask(order + 1),
        lengths_to_offsets(delimited.lengths - order),
    )


def _build_shared_levels(model: PpmModel) -> list[TrieLevel]:
    depth = min(model.order, TRUNK_DEPTH)
    suffix_counts = (
        model.counts.groupBy(col("item").bitwiseAND(low_bytes_mask(depth)))
        .agg(F.sum("count"))
        .toArrow()
    )
    return extend_trie(
        [], suffix_counts[0].to_numpy(), suffix_counts[1].to_numpy(), depth - 1
    )


def _code_lengths(
    model: PpmModel, shared_levels: list[TrieLevel], queries_df: DataFrame
) -> DataFrame:
    """Compute ``bits`` for each distinct ``item``, seen in training or not, in the shard that builds its subtree."""
    order = model.order
    n_shards = (model.counts.count() + queries_df.count()) // GRAMS_PER_SHARD + 1
    subtree_key = shiftright("gram", 8).bitwiseAND(low_bytes_mask(len(shared_levels)))
    shard = pmod(xxhash64(subtree_key), lit(n_shards))

    def score_shard(counts: pa.Table, queries: pa.Table) -> pa.Table:
        release_memory()
        levels = extend_trie(
            shared_levels, counts["gram"].to_numpy(), counts["times"].to_numpy(), order
        )
        bits = code_lengths(levels, queries["gram"].to_numpy())
        return pa.table(
            {
                "item": queries["gram"],
                "bits": np.ceil(bits / BIT_FRACTION) * BIT_FRACTION,
            }
        )

    grouped_counts = (
        model.counts.select("item", "count")
        .toDF("gram", "times")
        .withColumn("shard", shard)
        .groupBy("shard")
    )
    grouped_queries = (
        queries_df.select(col("item").alias("gram"))
        .withColumn("shard", shard)
        .groupBy("shard")
    )
    return grouped_counts.cogroup(grouped_queries).applyInArrow(
        score_shard, "item bigint, bits double"
    )
