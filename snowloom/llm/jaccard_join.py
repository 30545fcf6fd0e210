"""Jaccard similarity self-join on the word n-gram sets of documents, using MinHash LSH banding.

Documents whose signatures match in a band share a bucket, and only those are candidates. Each candidate's
text is shuffled once to every tile where it shares a bucket with another document, rather than once per
band or per pair. The exact similarity is then computed on the full n-gram sets.

Two lossless optimizations avoid quadratic cost in large buckets:

- Texts that only share a passage have too many unique n-grams to be linked to any of the others.
  A single n-gram aggregation identifies them, and they are pruned from the large buckets.
- A large group of near-duplicates is compared with its most central text, the pivot. Jaccard distance
  satisfies the triangle inequality, so all texts within half the maximum distance of the pivot are
  linked to each other. They form a core (a clique), whose internal links are counted without pairwise
  comparison. Core members are sent to tiles only for comparison with texts outside their core.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    flatten,
    greatest,
    isnull,
    lit,
    min_by,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from snowloom.llm.chunks import MEGABYTE, batch_udf, sanitize_text
from snowloom.llm.fingerprints import sketch
from snowloom.llm.ids import id_filter
from snowloom.llm.links import (
    PANEL_ROWS,
    group_exact_duplicates,
    compare_in_tiles,
    replicate_to_tiles,
    build_link_components,
)
from snowloom.llm.minhash import Banding, band_hashes
from snowloom.llm.ngram_sets import similarities, tile_comparison
from snowloom.llm.words import SHINGLE_WORDS
from snowloom.operators.joins import lookup, split_by_keys, with_group_aggregates
from snowloom.sources.scratch import materialize

# A bucket that fits in one block is cheaper to compare directly than to prune, which requires another scan.
LARGE_BUCKET = PANEL_ROWS
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class JaccardJoin:
    """Configuration for a Jaccard similarity join.

    A pair exactly at ``threshold`` is found with probability ``recall``, and more similar pairs with higher
    probability. Pairs below it are never linked. ``block_bytes`` limits the text size on each side of a tile.
    """

    threshold: float = 0.8
    ngram_words: int = SHINGLE_WORDS
    recall: float = 0.9999
    max_hashes: int = 192
    block_bytes: int = 4 * MEGABYTE


def similar_documents(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    join: JaccardJoin = JaccardJoin(),
) -> DataFrame:
    """Cluster near-duplicate documents and return ``n_links``, ``class_id`` and ``kept`` per integer id.

    A class is a connected component of linked documents, identified by its minimum id, which is the one marked
    as kept. Identical texts are always linked; null is treated as empty, and a text without words has no other
    links. Rows with a null id are dropped. Rows with the same id count as one document, using the text with
    the smallest digest. Other columns are ignored, and empty input returns no rows.
    """
    components = _cluster_texts(_hash_texts(docs, id, text), join)
    is_kept = (col("id") == col("root")).alias("kept")
    return components.select(
        col("id").alias(id), "n_links", col("root").alias("class_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    join: JaccardJoin = JaccardJoin(),
) -> DataFrame:
    """Deduplicate to one row per ``similar_documents`` class, preserving all columns. Rows with a null id are kept."""
    duplicates = materialize(
        _cluster_texts(_hash_texts(docs, id, text), join).where(
            "id <> root OR n_rows > 1"
        )
    )
    duplicate_ids = id_filter(duplicates.select("id"))
    unique_docs = docs.join(duplicate_ids, docs[id] == duplicate_ids["id"], "left_anti")
    duplicated_roots = duplicates.where("id = root")
    if duplicated_roots.isEmpty():
        return unique_docs
    root_rows = docs.join(
        duplicated_roots, docs[id] == duplicated_roots["id"], "left_semi"
    )
    sort_key = struct(_digest(sanitize_text(text)), to_json(struct("*")))
    root_rows = root_rows.select(id, struct("*"), sort_key).toDF("id", "row", "order")
    return unique_docs.union(
        root_rows.groupBy("id").agg(min_by("row", "order").alias("row")).select("row.*")
    )


def _digest(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32))


def _hash_texts(docs: DataFrame, id: str, text: str) -> DataFrame:
    texts = docs.select(col(id).cast("long"), sanitize_text(text)).toDF("id", "text")
    return texts.withColumn("content", _digest(col("text")))


def _cluster_texts(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    banding = Banding.for_recall(join.threshold, join.recall, join.max_hashes)
    band_hashes_udf = batch_udf(
        partial(band_hashes, banding=banding, width=join.ngram_words), "array<bigint>"
    )
    # Give short texts a minimum weight so that the row count of a block is bounded too.
    weight = greatest(octet_length("text"), lit(join.block_bytes // PANEL_ROWS))
    exact_groups = group_exact_duplicates(
        texts.select(
            "id",
            "content",
            weight.alias("weight"),
            band_hashes_udf("text").alias("buckets"),
        )
    )
    candidates = _assign_blocks(
        _with_cores(_find_candidates(exact_groups.classes, texts, join), texts, join),
        join.block_bytes,
    )
    tiles = replicate_to_tiles(
        _with_texts(_with_partner_blocks(candidates), texts), "partners"
    ).drop("partners")
    tile_links = compare_in_tiles(
        tiles,
        partial(tile_comparison, threshold=join.threshold, width=join.ngram_words),
    )
    return build_link_components(
        exact_groups, tile_links.union(_links_within_cores(candidates))
    )


def _with_texts(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace the ``content`` digest of materialized classes with its ``text``, deduplicating source rows."""
    matched_texts = texts.join(id_filter(classes.select("id")), "id", "left_semi")
    return (
        matched_texts.dropDuplicates(["id", "content"])
        .join(classes, ["id", "content"])
        .drop("content")
    )


def _find_shared_buckets(members: DataFrame) -> DataFrame:
    """Return each ``id`` in a multi-member ``bucket``, with the bucket's ``size`` and minimum id (``least``)."""
    bucket_stats = members.groupBy("bucket").agg(
        F.min("id").alias("least"), count("*").alias("size")
    )
    return materialize(
        lookup(
            members,
            materialize(bucket_stats.where("size > 1")),
            ["bucket"],
            how="inner",
        )
    )


def _find_candidates(
    classes: DataFrame, texts: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return classes with shared ``buckets``, plus those buckets' total size (``mates``) and min id (``anchor``)."""
    shared_buckets = _find_shared_buckets(
        classes.select("id", explode("buckets").alias("bucket"))
    )
    is_large = col("size") > LARGE_BUCKET
    large_bucket_members = materialize(
        classes.select("id", "content").join(
            shared_buckets.where(is_large), "id", "left_semi"
        )
    )
    if not large_bucket_members.isEmpty():
        isolated_ids = _find_isolated_ids(
            _with_texts(large_bucket_members, texts), join
        ).withColumn("is_loner", lit(True))
        remaining_members = shared_buckets.join(isolated_ids, "id", "left").where(
            ~is_large | isnull("is_loner")
        )
        shared_buckets = _find_shared_buckets(
            materialize(remaining_members.select("id", "bucket"))
        )
    candidates = shared_buckets.groupBy("id").agg(
        collect_list("bucket").alias("buckets"),
        F.sum("size").alias("mates"),
        F.min("least").alias("anchor"),
    )
    return materialize(candidates.join(classes.drop("buckets"), "id"))


def _find_isolated_ids(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the ids of texts whose n-gram overlap with all other texts combined is too low for any link."""
    ngram_hashes = texts.select(
        "id", sketch("text", scale=1, shingle_words=join.ngram_words).alias("ngrams")
    )
    return (
        ngram_hashes.select(
            "id", size("ngrams").alias("size"), explode_outer("ngrams").alias("ngram")
        )
        .groupBy("ngram")
        .agg(
            F.min("id").alias("id"),
            F.max("id").alias("last_id"),
            F.max("size").alias("size"),
        )
        .where("id = last_id")
        .groupBy("id")
        .agg((1 - count("*") / F.max("size")).alias("shared"))
        .where(col("shared") < join.threshold - ROUNDING_MARGIN)
        .select("id")
    )


def _with_cores(
    candidates: DataFrame, texts: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Add a ``core`` id to each candidate, or 0 if it has none. Only anchor groups larger than a block get a core."""
    anchor_groups = candidates.groupBy("anchor").agg(
        F.sum("weight"), F.max(struct("mates", "id", "content"))
    )
    anchor_groups = anchor_groups.toDF("anchor", "weight", "centre").where(
        col("weight") > join.block_bytes
    )
    pivots = materialize(anchor_groups.select("anchor", "centre.id", "centre.content"))
    if pivots.isEmpty():
        return candidates.withColumn("core", lit(0).cast("long"))
    pivots = materialize(
        _with_texts(pivots, texts).selectExpr("anchor", "text AS centre")
    )
    large_group_members, _ = split_by_keys(
        candidates.select("id", "content", "anchor"), pivots.select("anchor")
    )
    pivot_pairs = lookup(
        _with_texts(large_group_members, texts),
        pivots,
        ["anchor"],
        like=candidates,
        how="inner",
    )
    similarity = batch_udf(partial(similarities, width=join.ngram_words), "double")(
        "text", "centre"
    )
    core_members = pivot_pairs.where(
        similarity > (1 + join.threshold) / 2 + ROUNDING_MARGIN
    )
    cores = core_members.select("id", xxhash64("anchor").bitwiseOR(1).alias("core"))
    return materialize(candidates.join(cores, "id", "left").fillna({"core": 0}))


def _links_within_cores(candidates: DataFrame) -> DataFrame:
    members = candidates.where("core <> 0").select("id", "copies", "core")
    aggs = F.min("id").alias("least"), F.sum("copies").alias("all_copies")
    return with_group_aggregates(members, ["core"], *aggs).selectExpr(
        "id", "least", "all_copies - copies AS links"
    )


def _assign_blocks(candidates: DataFrame, block_bytes: int) -> DataFrame:
    """Assign blocks by anchor and core, splitting oversized groups. Near-duplicates usually share an anchor."""
    n_blocks = ceil(F.sum("weight") / block_bytes).alias("n_blocks")
    with_counts = with_group_aggregates(candidates, ["anchor", "core"], n_blocks)
    block = xxhash64("anchor", "core", pmod(xxhash64("id"), "n_blocks"))
    return materialize(
        with_counts.select(
            "id", "content", "copies", "buckets", "core", block.alias("block")
        )
    )


def _with_partner_blocks(candidates: DataFrame) -> DataFrame:
    """Return candidates with ``partners``: the blocks where they share a bucket with a text outside their core."""
    members = candidates.select(
        "id", "core", "block", explode("buckets").alias("bucket")
    )
    multi_block_buckets = (
        members.groupBy("bucket")
        .agg(collect_set(struct("core", "block")).alias("met"))
        .where("size(met) > 1")
        .selectExpr("*", "explode(array_distinct(met.core)) AS core")
        .selectExpr(
            "bucket",
            "core",
            "filter(met, other -> core = 0 OR other.core <> core).block AS blocks",
        )
    )
    blocks_by_id = lookup(
        members, multi_block_buckets, ["bucket", "core"], how="inner"
    ).groupBy("id")
    blocks_by_id = blocks_by_id.agg(
        array_distinct(flatten(collect_list("blocks"))).alias("blocks")
    )
    partner_blocks = coalesce("blocks", when(col("core") == 0, array("block"))).alias(
        "partners"
    )
    joined = candidates.join(blocks_by_id, "id", "left").select(
        "id", "content", "copies", "block", partner_blocks
    )
    return materialize(joined.where("size(partners) > 0"))
