"""Best-fit packing of documents into training sequences, keeping related documents apart."""

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from grouplect.llm.runtime import Columns, map_groups, stored

# Target number of pieces per pool. Beyond a few thousand, packing efficiency barely improves.
POOL_PIECES = 4096

_PLACEMENT_SCHEMA = (
    "bin_id BIGINT, bin_offset INT, doc_id BIGINT, token_start BIGINT, n_tokens INT, "
    "source STRING, cluster STRING"
)


def pack_documents(
    docs: DataFrame, capacity: int, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Pack documents with ``doc_id``, ``n_tokens``, ``source`` and ``cluster`` into bins.

    A bin holds up to ``capacity`` tokens and never contains two pieces from the same source or
    duplicate cluster. A document is split only if it exceeds the capacity, into full-size pieces
    and a remainder. Packing is best-fit decreasing: longest first, each piece goes into the
    fullest bin with enough space and no conflict. Ties between pieces are broken by ``doc_id``,
    and ties between bins by creation order.

    Returns one row per piece: ``bin_id``, ``bin_offset`` within the bin, ``doc_id``,
    ``token_start`` within the document, ``n_tokens``, and ``source`` and ``cluster`` as strings.

    Pieces are hash-partitioned into pools of about ``pool_pieces``, so a dominant source, a large
    cluster or a very long document causes no skew, and input partitioning does not affect the
    result.

    A null source or cluster never conflicts. A null or negative ``n_tokens`` is treated as 0 and
    produces one empty piece. Duplicate rows and rows with a null ``doc_id`` are all packed. Empty
    input returns no rows, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    normalized_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "greatest(bigint(n_tokens), 0) AS length",
        "string(source) AS source",
        "string(cluster) AS cluster",
    )
    # Number duplicate rows so that they can hash to different pools.
    row_counts_df = stored(
        normalized_df.groupBy(normalized_df.columns).count(), "lengths"
    )
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(capacity))
    pieces_df = (
        row_counts_df.withColumn("repeat", explode(sequence(lit(1), "count")))
        .withColumn("token_start", explode(starts))
        .withColumn(
            "n_tokens", least(col("length") - col("token_start"), lit(capacity))
        )
        .drop("count", "length")
    )
    n_pools = pieces_df.count() // pool_pieces + 1
    pooled_df = pieces_df.withColumn(
        "pool", pmod(xxhash64(*pieces_df.columns), n_pools)
    )
    pack_fn = partial(_pack_pool, capacity=capacity, n_pools=n_pools)
    return map_groups(pooled_df, ["pool"], pack_fn, _PLACEMENT_SCHEMA)


def _pack_pool(pool: pa.Table, capacity: int, n_pools: int) -> Columns:
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "token_start", "source", "cluster")
    ]
    (pieces,) = (
        pool.sort_by([("n_tokens", "descending"), *tiebreakers])
        .combine_chunks()
        .to_batches()
    )
    sizes = pieces["n_tokens"].to_pylist()
    pool_id = pieces["pool"][0].as_py()
    placements = _pack_best_fit(
        sizes, _to_bitmasks(pieces["source"]), _to_bitmasks(pieces["cluster"]), capacity
    )
    bin_ids, offsets = zip(*placements)
    metadata = pieces.select(["doc_id", "token_start", "n_tokens", "source", "cluster"])
    return (
        [bin_id * n_pools + pool_id for bin_id in bin_ids],
        list(offsets),
        *metadata.columns,
    )


def _to_bitmasks(values: pa.Array) -> list[int]:
    """Encode each distinct value as a unique single-bit mask, and null as 0."""
    return [
        0 if n is None else 1 << n
        for n in values.dictionary_encode().indices.to_pylist()
    ]


def _pack_best_fit(
    sizes: list[int], source_masks: list[int], cluster_masks: list[int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin ID and offset of each piece.

    Bins are kept as sorted tuples of (free space, bin ID, source bitmask, cluster bitmask).
    """
    bins: list[tuple[int, int, int, int]] = []
    for size, source_mask, cluster_mask in zip(sizes, source_masks, cluster_masks):
        for i in range(bisect_left(bins, (size,)), len(bins)):
            if not (bins[i][2] & source_mask or bins[i][3] & cluster_mask):
                free_space, bin_id, bin_sources, bin_clusters = bins.pop(i)
                break
        else:
            free_space = capacity
            bin_id = len(bins)
            bin_sources = 0
            bin_clusters = 0
        insort(
            bins,
            (
                free_space - size,
                bin_id,
                bin_sources | source_mask,
                bin_clusters | cluster_mask,
            ),
        )
        yield bin_id, capacity - free_space
