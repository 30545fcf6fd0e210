"""Language identification using a byte-level convolutional network trained on labelled documents."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    xxhash64,
)

from snowloom.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from snowloom.llm.byte_network import ByteNetwork, TrainingConfig, extract_windows, fit
from snowloom.llm.chunks import batch_udf, sanitize_text

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_LANGUAGES = 1000
EXCERPT_BYTES = 1024
MODEL_SCHEMA = "languages array<string>, window int, weights binary"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each class. With no languages, every text is undetermined."""

    languages: tuple[str, ...]
    network: ByteNetwork | None
    window: int

    def classify(self, texts: pa.Array) -> pa.Array:
        """Classify each text by splitting it into windows and averaging their probabilities, weighted by byte count."""
        text_bytes = RaggedArray.of_bytes(pc.utf8_lower(texts))
        n_windows = np.maximum(1, -(-text_bytes.lengths // self.window))
        starts = concat_ranges(text_bytes.offsets[:-1], n_windows, self.window)
        sizes = np.minimum(
            np.repeat(text_bytes.offsets[1:], n_windows) - starts, self.window
        )
        weighted_probs = (
            self.network.probabilities(
                extract_windows(text_bytes.values, starts, sizes, self.window)
            )
            * sizes[:, None]
        )
        mean_probs = (
            np.add.reduceat(weighted_probs, lengths_to_offsets(n_windows)[:-1])
            / np.maximum(text_bytes.lengths, 1)[:, None]
        )
        has_letter = pc.match_substring_regex(texts, LETTER)
        return to_struct_array(
            language=pc.if_else(
                has_letter,
                pa.array(self.languages).take(mean_probs.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, np.minimum(mean_probs.max(axis=1), 1), 0.0),
        )


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_examples: int = 20_000,
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a network on a stratified sample of the labelled documents that contain at least one letter.

    The sample has at most ``max_examples`` distinct excerpts of up to ``EXCERPT_BYTES``, with an equal quota
    per language. Sampling uses text hashes, so it is independent of ids, row order and partitioning.
    """
    labelled_docs = docs.select(col(label).cast("string"), sanitize_text(text)).toDF(
        "label", "text"
    )
    sample = _sample_excerpts(labelled_docs.where("label IS NOT NULL"), max_examples)
    if not len(sample):
        return LanguageModel((), None, training.window)
    languages, class_ids = np.unique(sample["label"].to_numpy(), return_inverse=True)
    network = fit(
        RaggedArray.of_bytes(pc.utf8_lower(sample["excerpt"].combine_chunks())),
        class_ids,
        training,
    )
    return LanguageModel(tuple(languages), network, training.window)


def write_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model to a new directory as a single Parquet row, for later inference on unlabelled corpora."""
    weights = BytesIO()
    np.savez(weights, **(vars(model.network) if model.network else {}))
    row = {
        "languages": list(model.languages),
        "window": model.window,
        "weights": weights.getvalue(),
    }
    spark.createDataFrame([row], MODEL_SCHEMA).coalesce(1).write.parquet(path)


def read_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by ``write_language_model``."""
    languages, window, weights = spark.read.schema(MODEL_SCHEMA).parquet(path).first()
    return LanguageModel(
        tuple(languages),
        ByteNetwork(**np.load(BytesIO(weights))) if languages else None,
        window,
    )


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct with the predicted ``language`` of the full text and its probability as ``score``.

    Returns ``und`` and 0 if the text is null or has no letters, or if the model has no languages.
    Ties are broken alphabetically. Rows are scored independently, without a shuffle.
    """
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    return batch_udf(model.classify, "language string, score double")(
        sanitize_text(text)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, classified as one of ``languages`` (default: any) with at least ``min_score``."""
    prediction = predict_language(text, model)
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    return docs.where(
        prediction["language"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _sample_excerpts(labelled_docs: DataFrame, max_examples: int) -> pa.Table:
    label_counts = labelled_docs.groupBy("label").count().take(MAX_LANGUAGES + 1)
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    if not label_counts:
        return pa.table({})
    # Use the hash to approximate each text's rank in a random ordering of the texts in its language.
    class_size = create_map(*(lit(value) for row in label_counts for value in row))[
        col("label")
    ]
    approx_rank = (xxhash64("text") / 2.0**64 + 0.5) * class_size
    sampled_docs = labelled_docs.withColumn("turn", approx_rank).where(
        col("turn") <= max_examples / len(label_counts)
    )
    start = (
        pmod(F.hash("text"), greatest(octet_length("text") - EXCERPT_BYTES + 1, lit(1)))
        + 1
    )
    excerpt = sanitize_text(substring(col("text").cast("binary"), start, EXCERPT_BYTES))
    excerpts = sampled_docs.where(col("text").rlike(LETTER)).select(
        "turn", "label", excerpt.alias("excerpt")
    )
    return (
        excerpts.distinct()
        .orderBy("turn", "label", "excerpt")
        .limit(max_examples)
        .toArrow()
    )
