"""Jobs that run the operators with production settings on ``documents``, ``pages`` and ``embeddings`` in ``data_dir``.

Tokenizer files are read from ``tokenizer_dir``, falling back to the directory set in TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    struct,
    xxhash64,
)

from snowloom.llm.adaptive_matching import adaptive_code_length
from snowloom.llm.best_fit import pack_best_fit, write_sequences
from snowloom.llm.chunks import sanitize_text
from snowloom.llm.embedding_dedup import near_duplicate_vectors
from snowloom.llm.fingerprints import sketch
from snowloom.llm.jaccard_join import similar_documents
from snowloom.llm.language_id import predict_language, train_language_model
from snowloom.llm.line_dedup import drop_repeated_lines
from snowloom.llm.line_index import build_line_index
from snowloom.llm.main_text import main_text
from snowloom.llm.ordered_packing import pack_in_order
from snowloom.llm.partial_matching import score_with_ppm, train_ppm
from snowloom.llm.piece_sampling import PieceSampler
from snowloom.llm.tokens import Vocabulary, resolve_tokenizer_path
from snowloom.llm.unigrams import count_tokens, score_by_frequency
from snowloom.sources.scratch import scratch_folder


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercase word-level BPE vocabulary, with token id 1 ending each document."""
    return Vocabulary.read(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )


def byte_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lossless byte-level BPE vocabulary, with its end-of-text token ending each document."""
    return Vocabulary.read(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=50256
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample one SentencePiece segmentation per document and check whether it decodes to the original text."""
    sampler = PieceSampler(resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", sampler.round_trip("text", "doc_id").alias("trip")
    )
    return docs.select(
        "doc_id",
        col("trip.ids").alias("piece_ids"),
        size("trip.ids").cast("long").alias("n_pieces"),
        (col("trip.decoded") == sanitize_text("text")).alias("lossless"),
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing markup and boilerplate."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("long"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a scaled sketch of each document, sampling one eighth of its word 5-gram hashes."""
    return read_documents(spark, data_dir).select(
        "doc_id", sketch("text").alias("sketch")
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under PPM and unigram models trained on 90% of the corpus."""
    docs = read_documents(spark, data_dir)
    train_docs = docs.where(~_in_fold(0, 10))
    # Include the text hash in the join key so that rows with duplicate ids are matched to the right scores.
    keyed_docs = docs.select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("key"), "text"
    )
    unigram_scores = score_by_frequency(keyed_docs, count_tokens(train_docs), id="key")
    ppm_scores = score_with_ppm(
        keyed_docs, train_ppm(train_docs, fold_case=True), id="key"
    )
    scores = unigram_scores.join(ppm_scores.dropDuplicates(["key"]), "key").withColumn(
        "doc_id", col("key.doc_id")
    )
    metric_cols = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    bits_per_byte = col("bits") / (col("n_bytes") + 1)
    return scores.select(
        "doc_id",
        _in_fold(0, 10).alias("held_out"),
        *metric_cols,
        bits_per_byte.alias("bits_per_byte"),
    )


def score_repetitiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's bits per byte under an adaptive PPM model trained only on that document."""
    bits_per_byte = adaptive_code_length("text") / (
        octet_length(sanitize_text("text")) + 1
    )
    return read_documents(spark, data_dir).select(
        "doc_id", bits_per_byte.alias("bits_per_byte")
    )


def find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count and class, linking pairs with word 5-gram Jaccard similarity >= 0.8."""
    return similar_documents(read_documents(spark, data_dir))


def find_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component, linking pairs with cosine similarity >= 0.9."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def write_token_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Best-fit pack all documents into rows of 2048 token ids, write them to ``sequences`` and return those rows."""
    sequences = pack_best_fit(
        read_documents(spark, data_dir), byte_vocabulary(tokenizer_dir)
    )
    return write_sequences(
        sequences, f"{output_dir or scratch_folder(spark, 'tokens')}/sequences"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a network trained on labels from two thirds of the corpus."""
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(1, 3)
    prediction = predict_language(
        "text", train_language_model(docs.where(~is_held_out))
    )
    results = docs.select(
        "doc_id", is_held_out, prediction["language"], prediction["score"]
    )
    return results.toDF("doc_id", "held_out", "lang_pred", "score")


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents in order into 2048-token sequences and return the position of each document segment."""
    segments = pack_in_order(
        read_documents(spark, data_dir), word_vocabulary(tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by three or more documents from all but the last; return line counts and text hashes."""
    docs = read_documents(spark, data_dir)
    deduplicated = drop_repeated_lines(docs, build_line_index(docs, min_documents=3))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )
