"""Cluster near-duplicate documents using min-max hashing.

1. Documents with identical shingle sets are exact duplicates, represented by the smallest ID.
2. Signatures are split into LSH bands, and documents that match in a band share a *bucket*.
3. Overlapping buckets are merged into *groups*, so a text is shuffled about once rather than once
   per band. A task verifies a group's links on the full sets and emits only a spanning forest.
4. A group too large for one task is split into blocks, each with a copy of its most central
   document. This connects most of a large cluster in linear time. The remaining outliers are then
   compared with every block, unless they have too many unshared shingles to match. No candidate
   is skipped.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from grouplect.graph.components import label_connected_components
from grouplect.llm.arrays import Texts
from grouplect.llm.runtime import Columns, column, map_groups, map_slices, stored
from grouplect.llm.shingles import ShingleSets, required_band_count
from grouplect.operators.relational import skew_join
from grouplect.storage.scratch import release

_SIGNATURE_SCHEMA = (
    "doc_id BIGINT, n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
)

# Larger buckets are grouped separately, so a common passage cannot pull small groups into its own.
_MAX_SMALL_BUCKET_SIZE = 32

# Fixed processing overhead per document, measured in shingles.
_DOCUMENT_COST = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets reach a Jaccard index of ``threshold``.

    ``miss_probability`` is the chance that a pair at the threshold shares no bucket. It is much
    lower for more similar pairs. ``block_shingles`` limits the work per task, not the results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_width: int = 6
    block_shingles: int = 750_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "Need a threshold above 0 and up to 1, and at least one shingle word"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_near_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, cluster ID (``component_id``) and ``kept``.

    A cluster is a connected component of linked documents. It is identified by its smallest
    ``doc_id``, which is the document kept. Texts are split on ASCII whitespace and
    ASCII-lowercased. A text shorter than a shingle counts as one shingle, and long texts are not
    truncated.

    A null, empty or blank text has no shingles and forms its own cluster. Rows with the same
    ``doc_id`` share a cluster. A row with a null ``doc_id`` is never linked, has a null cluster ID
    and is kept. Empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    signatures = stored(
        map_slices(texts, partial(_compute_signatures, similarity), _SIGNATURE_SCHEMA),
        "signatures",
    )
    exact_duplicates = _find_exact_duplicates(
        signatures.where("doc_id IS NOT NULL AND n_shingles > 0")
    )
    grouped = _group_candidate_texts(
        _find_candidate_buckets(signatures, exact_duplicates), texts, similarity
    )

    links = stored(
        _find_links_within_blocks(grouped, similarity).union(
            exact_duplicates.drop("digest")
        ),
        "links",
    )
    clusters = _cluster_links(links)
    split_groups = grouped.where("n_blocks > 1")
    if not split_groups.isEmpty():
        outlier_links = stored(
            _find_outlier_links(split_groups, clusters, similarity), "links"
        )
        clusters = (
            clusters
            if outlier_links.isEmpty()
            else _cluster_links(clusters.union(outlier_links))
        )
    release(exact_duplicates, grouped, links)
    return _with_component_id(
        signatures.select("doc_id", "n_shingles"), clusters
    ).withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_clusters`` keeps, with all columns unchanged.

    Rows with the same ``doc_id`` and ``text`` are deduplicated.
    """
    dropped_ids = (
        find_near_duplicate_clusters(docs, similarity)
        .where("NOT kept")
        .select("doc_id")
    )
    retained_docs = docs.join(dropped_ids, "doc_id", "left_anti")
    dedup_window = Window.partitionBy("doc_id", xxhash64("text")).orderBy("doc_id")
    numbered = retained_docs.select(
        struct(*map(column, docs.columns)).alias("row"),
        row_number().over(dedup_window).alias("n"),
    )
    return numbered.where("n = 1").select("row.*")


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``first`` and ``digest`` where a smaller ID has the same shingle set."""
    duplicate_digests = (
        signatures.groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last")
    )
    matched = skew_join(
        signatures.select("digest", "doc_id"), duplicate_digests, "digest"
    )
    return stored(
        matched.where("doc_id > first").select("doc_id", "first", "digest"), "copies"
    )


def _find_candidate_buckets(
    signatures: DataFrame, exact_duplicates: DataFrame
) -> DataFrame:
    """Return members of buckets with multiple distinct shingle sets, with ``size`` and ``first``."""
    entries = (
        signatures.where("doc_id IS NOT NULL AND n_shingles > 0")
        .join(exact_duplicates, ["doc_id", "digest"], "left_anti")
        .select("doc_id", "n_shingles", explode("buckets").alias("bucket"))
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(count("*").alias("size"), F.min("doc_id").alias("first"))
        .where("size > 1")
    )
    return stored(skew_join(entries, shared_buckets.hint("merge"), "bucket"), "buckets")


def _group_candidate_texts(
    buckets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``text``, ``cost``, ``centre`` and ``n_blocks`` for each ``group`` and document.

    Each bucket is assigned to a single group, keyed by the smallest ``doc_id`` that shares a bucket
    with any of its members.
    """
    members = buckets.withColumn("is_large", col("size") > _MAX_SMALL_BUCKET_SIZE)
    min_neighbours = members.groupBy("doc_id", "is_large").agg(
        F.min("first").alias("first"), collect_set("bucket").alias("buckets")
    )
    bucket_groups = (
        min_neighbours.select(explode("buckets").alias("bucket"), "is_large", "first")
        .groupBy("bucket", "is_large")
        .agg(xxhash64("is_large", F.min("first")).alias("group"))
    )
    assignments = stored(
        skew_join(buckets, bucket_groups, "bucket")
        .groupBy("group", "doc_id")
        .agg(
            (F.max("n_shingles") + _DOCUMENT_COST).alias("cost"),
            F.sum("size").alias("company"),
        ),
        "groups",
    )
    group_stats = assignments.groupBy("group").agg(
        F.max(struct("company", "doc_id"))["doc_id"].alias("centre"),
        _block_count(similarity).alias("n_blocks"),
    )
    with_group_stats = skew_join(assignments.drop("company"), group_stats, "group")
    grouped = stored(texts.join(with_group_stats, "doc_id").distinct(), "grouped-texts")
    release(buckets, assignments)
    return grouped


def _find_links_within_blocks(
    grouped: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    is_centre = col("doc_id") == col("centre")
    block_ids = when(is_centre, _all_block_ids("n_blocks")).otherwise(
        array(_assign_block("n_blocks"))
    )
    candidates = grouped.select(
        "group",
        explode(block_ids).alias("block"),
        "doc_id",
        "text",
        lit(True).alias("is_probe"),
    )
    return _verify_candidate_links(candidates, ["group", "block"], similarity)


def _find_outlier_links(
    split_groups: DataFrame, clusters: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare documents outside the cluster of their group's centre with all the group's blocks."""
    centres = _with_component_id(
        split_groups.selectExpr("centre AS doc_id").distinct(), clusters
    )
    members = skew_join(
        _with_component_id(split_groups, clusters),
        centres.toDF("centre", "main_id"),
        "centre",
    )
    members = stored(members.hint("rebalance", "doc_id"), "split-groups")
    outside_main_cluster = members.where("component_id != main_id")
    outliers = outside_main_cluster.join(
        _find_isolated_documents(members, similarity), ["group", "doc_id"], "left_anti"
    )
    outliers = stored(outliers, "strays")

    block_counts = outliers.groupBy("group").agg(
        _block_count(similarity).alias("n_stray_blocks")
    )
    probes = skew_join(outliers, block_counts, "group").withColumn(
        "block", explode(_all_block_ids("n_blocks"))
    )
    targets = skew_join(members, block_counts, "group").withColumn(
        "block", _assign_block("n_blocks")
    )
    probes = probes.withColumn("stray_block", _assign_block("n_stray_blocks"))
    targets = targets.withColumn(
        "stray_block", explode(_all_block_ids("n_stray_blocks"))
    )
    block_keys = ["group", "block", "stray_block"]
    candidates = probes.select(
        *block_keys, "doc_id", "text", lit(True).alias("is_probe")
    ).union(targets.select(*block_keys, "doc_id", "text", lit(False)))
    return _verify_candidate_links(candidates, block_keys, similarity)


def _find_isolated_documents(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find documents that share too few shingles with the group's other clusters to link to any."""

    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        sets = ShingleSets.of(Texts.of(batch["text"]), similarity.shingle_words)
        hashes = pa.ListArray.from_arrays(sets.bounds, sets.hashes.view(np.int64))
        return *batch.drop_columns("text").columns, sets.sizes, hashes

    schema = (
        "group BIGINT, doc_id BIGINT, component_id BIGINT, main_id BIGINT, n_shingles BIGINT, "
        "shingles ARRAY<BIGINT>"
    )
    texts = members.select("group", "doc_id", "component_id", "main_id", "text")
    doc_shingles = map_slices(texts, compute_shingles, schema).withColumn(
        "shingle", explode("shingles")
    )
    doc_shingles = doc_shingles.withColumn(
        "shingle", xxhash64("group", "shingle")
    ).drop("shingles")
    cross_cluster_shingles = (
        doc_shingles.groupBy("shingle")
        .agg((F.min("component_id") < F.max("component_id")).alias("crosses"))
        .where("crosses")
    )
    threshold = similarity.exact_threshold
    scaled_min_overlap = F.min("n_shingles") * threshold.numerator
    return (
        skew_join(
            doc_shingles.where("component_id != main_id"),
            cross_cluster_shingles,
            "shingle",
            "left",
        )
        .groupBy("group", "doc_id")
        .agg(
            (count("crosses") * threshold.denominator < scaled_min_overlap).alias(
                "is_loner"
            )
        )
        .where("is_loner")
    )


def _verify_candidate_links(
    candidates: DataFrame, block_keys: list[str], similarity: SimilarityConfig
) -> DataFrame:
    def verify_block(documents: pa.Table) -> Columns:
        sets = ShingleSets.of(Texts.of(documents["text"]), similarity.shingle_words)
        probes = np.flatnonzero(documents["is_probe"].to_numpy())
        links = np.array(
            sets.spanning_links(probes, similarity.exact_threshold), np.int64
        )
        return documents["doc_id"].to_numpy()[links.reshape(-1, 2).T]

    return map_groups(
        candidates, block_keys, verify_block, "doc_id BIGINT, other_id BIGINT"
    )


def _cluster_links(links: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for every document that appears in a link."""
    symmetric_edges = "stack(2, one, other, other, one) AS (node, neighbour)"
    labels = label_connected_components(
        links.toDF("one", "other").selectExpr(symmetric_edges, "1 AS weight")
    )
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component_id"))
    clusters = skew_join(labels, component_ids, "label").selectExpr(
        "node AS doc_id", "component_id"
    )
    return stored(clusters, "classes")


def _with_component_id(df: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = df.join(clusters, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _block_count(similarity: SimilarityConfig) -> Column:
    return least(ceil(F.sum("cost") / similarity.block_shingles), count("*"))


def _assign_block(n_blocks: str) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _all_block_ids(n_blocks: str) -> Column:
    return sequence(lit(0), col(n_blocks) - 1)


def _compute_signatures(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    sets = ShingleSets.of(Texts.of(batch["text"]), similarity.shingle_words)
    n_bands = required_band_count(
        similarity.threshold, similarity.band_width, similarity.miss_probability
    )
    buckets = sets.buckets(n_bands, similarity.band_width)
    return (
        batch["doc_id"],
        sets.sizes,
        [
            xxhash.xxh3_128_digest(sets.hashes[start:end])
            for start, end in pairwise(sets.bounds.tolist())
        ],
        pa.ListArray.from_arrays(
            n_bands * np.arange(len(buckets) + 1), buckets.ravel()
        ),
    )
