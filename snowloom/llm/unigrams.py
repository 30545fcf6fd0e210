"""A unigram word frequency model, used as the baseline for language model scores."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, octet_length, zeroifnull

from snowloom.llm.arrays import RaggedArray, to_struct_array
from snowloom.llm.chunks import MEGABYTE, batch_udf, sanitize_text
from snowloom.llm.frequencies import count_items, most_frequent, sum_per_text
from snowloom.llm.words import split_words

# Longer words go through the join regardless of frequency, which also bounds the broadcast size in bytes.
MAX_BROADCAST_WORD_BYTES = 64


def _tokenize(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    return split_words(pc.ascii_lower(texts))


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return the ``count`` of each token (``item``): ASCII-lowercased words and the empty end-of-text token."""

    def count_batch(texts: pa.Array) -> pa.Table:
        vocabulary, tokens = _tokenize(texts)
        return pa.table({"item": vocabulary, "count": np.bincount(tokens.values)})

    return count_items(docs.select(sanitize_text(text)), count_batch, "string")


def score_by_frequency(
    docs: DataFrame,
    counts: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    smoothing: float = 0.1,
    broadcast_words: int = 500_000,
) -> DataFrame:
    """Score each row by the ``counts`` of its tokens, with additive smoothing and one class for unknown tokens.

    Returns the id, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``, a log10 probability.
    Each input row yields one output row, even if its id is null or duplicated. A null or empty text
    consists of only the end-of-text token. If ``counts`` is empty, all tokens are unknown and all scores
    are 0. ``broadcast_words`` does not affect the results.
    """
    total_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    unknown_score = math.log10(
        smoothing / (total_tokens + smoothing * (vocab_size + 1))
    )
    gains_df = counts.withColumn("gain", log10(col("count") / smoothing + 1))
    frequent_df = most_frequent(
        gains_df.where(octet_length("item") <= MAX_BROADCAST_WORD_BYTES),
        broadcast_words,
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        frequent_df.select("item", "gain").toArrow().combine_chunks()
    )

    def score_frequent(texts: pa.Array) -> pa.Array:
        vocabulary, tokens = _tokenize(texts)
        # Build the hash table on the chunk's small vocabulary rather than on all frequent words.
        indices = pc.fill_null(
            pc.index_in(
                broadcast_lookup.value["item"].cast(vocabulary.type), vocabulary
            ),
            -1,
        ).to_numpy()
        matched = np.flatnonzero(indices >= 0)
        gains = np.zeros(len(vocabulary))
        is_rare = np.ones(len(vocabulary), bool)
        gains[indices[matched]], is_rare[indices[matched]] = (
            broadcast_lookup.value["gain"].to_numpy()[matched],
            False,
        )
        rare_tokens = tokens.where(is_rare[tokens.values])
        return to_struct_array(
            n_tokens=tokens.lengths,
            n_known=tokens.lengths - rare_tokens.lengths,
            gain=np.add.reduceat(gains[tokens.values], tokens.offsets[:-1]),
            rare=pa.ListArray.from_arrays(
                rare_tokens.offsets, vocabulary.take(rare_tokens.values)
            ),
        )

    schema = "n_tokens bigint, n_known bigint, gain double, rare array<string>"
    first_pass = batch_udf(score_frequent, schema, 2 * MEGABYTE)(sanitize_text(text))
    totals_df = sum_per_text(
        docs,
        id,
        first_pass,
        lambda _: gains_df.select("item", "gain", lit(1).alias("n_known")),
    )
    return totals_df.select(
        id,
        "n_tokens",
        "n_known",
        lit(total_tokens).cast("long").alias("train_tokens"),
        (col("gain") + col("n_tokens") * unknown_score).alias("base_score"),
    )
