"""From raw documents to packed training sequences: language filter, line dedup, near-duplicate removal, packing.

Each stage takes a session, the documents that the stage before kept, and the data folder. All but
the last return the columns of the documents. Null, empty and repeated rows are handled as each
operator's docstring says, and an empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct

from snowloom.llm.jaccard_join import drop_near_duplicates
from snowloom.llm.jobs import read_documents, word_vocabulary
from snowloom.llm.language_id import filter_by_language, train_language_model
from snowloom.llm.line_dedup import drop_repeated_lines
from snowloom.llm.line_index import build_line_index
from snowloom.llm.ordered_packing import pack_in_order
from snowloom.sources.scratch import scratch_folder, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents with no letters or dominant language."""
    return filter_by_language(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by three or more documents, and drop documents that become blank as a result."""
    # Nest the original columns in a struct so the operator's count columns can't overwrite them.
    texts = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    cleaned = drop_repeated_lines(texts, build_line_index(texts, min_documents=3))
    filtered = cleaned.where((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return filtered.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents, in order, into 2048-token windows: one row per chunk, with token ids and their checksum."""
    return pack_in_order(docs, word_vocabulary()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging intermediate results in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    *filters, (_, last_stage) = STAGES
    for name, stage in filters:
        stage_path = f"{scratch_folder(spark, name)}/documents"
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return last_stage(spark, docs, sf_dir)
