"""Exact substring deduplication: remove long byte strings that occur more than once in the corpus.

A suffix array over the whole corpus would not fit on one machine, so it is built in shards,
partitioned so that equal strings always land in the same shard:

1. Each *window* of ``min_bytes`` has an *anchor* (minimizer), the smallest hash among its shorter
   substrings, so equal windows have equal anchors. Adjacent windows with the same anchor form a
   *chunk*, identified by the ``piece`` column.
2. A chunk with a unique anchor cannot repeat, so its bytes are never shuffled.
3. The other chunks are sharded by anchor, and each shard's suffix array finds its repeated windows.
   Identical chunks are first deduplicated by anchor and a 64-bit digest. Sorting is the expensive
   step, so windows whose hash is unique in the shard, and which cannot repeat, are filtered out.
4. Chunks with a skewed anchor (``is_crowded``) are split again using longer anchors. The longest is
   the window itself, which only exact duplicates share, so no shard gets too large for one task.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from grouplect.llm.arrays import (
    Texts,
    uint64_windows,
    concat_ranges,
    find_true_runs,
    sliding_reduce,
    segment_sums,
    window_hashes,
)
from grouplect.llm.runtime import (
    Columns,
    map_groups,
    map_slices,
    stored,
    make_text_udf,
    with_struct_fields,
)
from grouplect.llm.spans import SPANS_TYPE, Spans, decode_segments
from grouplect.llm.suffix_array import compute_permuted_lcp, suffix_array
from grouplect.operators.relational import skew_join
from grouplect.storage.scratch import release

SHARD_BYTES = 1 << 20

# Number of windows hashed per batch, small enough to fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 15

# Shard alphabet: the end sentinel, the chunk separator, and then the 256 byte values.
_END, _GAP, _FIRST_BYTE = range(3)

_KEY_TYPE = "STRUCT<high: BIGINT, low: BIGINT>"
_CHUNK_SCHEMA = f"key {_KEY_TYPE}, copies BIGINT, start INT, end INT, anchor BIGINT, digest BIGINT, recurs BOOLEAN"
_CHUNK_TEXT_SCHEMA = (
    f"key {_KEY_TYPE}, copies BIGINT, is_crowded BOOLEAN, n_bytes INT, text BINARY"
)
_REMOVAL_SCHEMA = f"n_removed BIGINT, removed_spans {SPANS_TYPE}, kept_bytes BINARY, clean_text STRING"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add a copy of ``text`` with all repeated substrings of at least ``min_bytes`` removed.

    Every occurrence is removed, including overlapping ones in the same text, so no tie-breaking is
    needed. Matches never span texts and are computed on the original input. Adds ``n_removed``
    (in bytes), the maximal ``removed_spans``, the remaining ``kept_bytes``, and ``clean_text``,
    which also drops any partial characters left at span boundaries.

    A null text has no bytes and stays null, and long texts are never truncated. Duplicate rows
    count as repeats regardless of their ``doc_id``, which may be null. Empty input gives empty
    output. Other columns pass through unless an output column of the same name overwrites them.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    key = _make_key(xxhash64("doc_id"), xxhash64("text"))
    texts = docs.select(key.alias("key"), lit(1).cast("bigint").alias("copies"), "text")
    anchor_sizes = sorted(
        {max(8, min_bytes * percent // 100) for percent in (16, 88, 100)}
    )
    spans = _find_repeated_spans(texts, min_bytes, anchor_sizes, shard_bytes)
    spans_by_key = stored(
        spans.groupBy("key").agg(collect_set(struct("start", "end")).alias("spans")),
        "spans",
    )
    release(spans)

    lookup = spans_by_key.select(struct("key", "spans").alias("removed_spans"))
    joined = docs.drop("removed_spans").join(
        lookup, key == col("removed_spans.key"), "left"
    )
    remove_spans_udf = make_text_udf(docs.sparkSession, _remove_spans, _REMOVAL_SCHEMA)
    affected_text = when(col("removed_spans").isNotNull(), col("text"))
    return with_struct_fields(
        joined, remove_spans_udf(affected_text, "removed_spans.spans")
    ).withColumns(
        {
            "kept_bytes": coalesce("kept_bytes", col("text").cast("binary"), lit(b"")),
            "clean_text": coalesce("clean_text", "text"),
        }
    )


def _find_repeated_spans(
    texts: DataFrame, width: int, anchor_sizes: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` of spans that exactly cover the repeated windows."""
    anchor_size, *longer_sizes = anchor_sizes
    max_chunks = shard_bytes // (2 * width) if longer_sizes else math.inf
    candidates = _find_candidate_chunks(texts, width, anchor_size, max_chunks)
    chunks = _join_chunk_texts(candidates, texts)
    chunk_spans = _search_shards(chunks.where("NOT is_crowded"), width, shard_bytes)
    skewed_chunks = chunks.where("is_crowded").select("key", "copies", "text")
    scratch_tables = [candidates, chunks]
    if not skewed_chunks.isEmpty():
        scratch_tables.append(
            _find_repeated_spans(skewed_chunks, width, longer_sizes, shard_bytes)
        )
        chunk_spans = chunk_spans.unionByName(_merge_spans(scratch_tables[-1]))

    joined = candidates.join(chunk_spans.toDF("piece", "first", "last"), "piece")
    spans = joined.selectExpr("key", "start + first AS start", "start + last AS end")
    spans = stored(spans, "repeats")
    release(*scratch_tables)
    return spans


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per key, to limit fan-out to a chunk's duplicates."""
    window_spec = Window.partitionBy("key").orderBy("start")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > max_previous_end)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _find_candidate_chunks(
    texts: DataFrame, width: int, anchor_size: int, max_chunks: float
) -> DataFrame:
    """Locate the chunks whose anchor occurs more than once, and flag skewed anchors."""
    split_batch = partial(_split_into_chunks, width=width, anchor_size=anchor_size)
    chunks = stored(map_slices(texts, split_batch, _CHUNK_SCHEMA), "pieces")
    is_shared = (F.sum("copies") > 1) | bool_or("recurs")
    shared_anchors = (
        chunks.groupBy("anchor")
        .agg(
            is_shared.alias("is_shared"), (count("*") > max_chunks).alias("is_crowded")
        )
        .where("is_shared")
    )
    chunk_key = _make_key(col("anchor"), col("digest")).alias("piece")
    candidates = skew_join(chunks, shared_anchors, "anchor")
    candidates = stored(
        candidates.select(chunk_key, "is_crowded", "key", "copies", "start", "end"),
        "candidates",
    )
    release(chunks)
    return candidates


def _join_chunk_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate the chunks and fetch the bytes of each from one of its occurrences."""
    chunk_ref = struct("piece", "copies", "is_crowded", "place.start", "place.end")
    chunks_by_text = (
        candidates.groupBy("piece", "is_crowded")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct("key", "start", "end")).alias("place"),
        )
        .groupBy("place.key")
        .agg(collect_list(chunk_ref).alias("wanted"))
    )
    sources = chunks_by_text.join(texts.select("key", "text"), "key").dropDuplicates(
        ["key"]
    )
    return stored(
        map_slices(sources, _extract_chunk_bytes, _CHUNK_TEXT_SCHEMA), "piece-texts"
    )


def _search_shards(chunks: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    n_bytes = chunks.agg(F.sum("n_bytes")).first()[0] or 1
    sharded = chunks.withColumn(
        "shard", pmod("key.high", math.ceil(n_bytes / shard_bytes))
    )
    search = partial(_search_shard, width=width)
    return map_groups(
        sharded, ["shard"], search, f"key {_KEY_TYPE}, start INT, end INT"
    )


def _make_key(high: Column, low: Column) -> Column:
    return struct(high.alias("high"), low.alias("low"))


def _split_into_chunks(batch: pa.RecordBatch, width: int, anchor_size: int) -> Columns:
    texts = Texts.of(batch["text"])
    anchor_changes = _find_anchor_changes(texts, width, anchor_size)
    run_starts, anchors, recurrences = map(np.concatenate, zip(*anchor_changes))
    rows = np.searchsorted(texts.bounds, run_starts, "right") - 1
    run_ends = np.minimum(
        np.append(run_starts, len(texts.data))[1:], texts.bounds[rows + 1] - width + 1
    )

    # Only periodic text keeps one anchor for more windows than this. Split such runs to this size.
    max_windows = width - anchor_size + 1
    n_chunks = np.maximum(-((run_starts - run_ends) // max_windows), 0)
    run_ids = np.repeat(np.arange(len(run_starts)), n_chunks)
    starts = run_starts[run_ids] + max_windows * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    ends = np.minimum(starts + max_windows, run_ends[run_ids]) + width - 1

    byte_ranges = zip(starts.tolist(), ends.tolist())
    digests = np.fromiter(
        (xxhash.xxh3_64_intdigest(texts.data[a:b]) for a, b in byte_ranges), np.uint64
    )
    offsets = texts.bounds[rows[run_ids]]
    return (
        *batch.select(["key", "copies"]).take(rows[run_ids]).columns,
        starts - offsets,
        ends - offsets,
        anchors[run_ids].view(np.int64),
        digests.view(np.int64),
        recurrences.searchsorted(starts) < recurrences.searchsorted(ends - width + 1),
    )


def _find_anchor_changes(
    texts: Texts, width: int, anchor_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the offsets where a text or new anchor starts, their anchors, and where one recurs."""
    is_text_start = np.zeros(len(texts.data) + 1, bool)
    is_text_start[texts.bounds] = True
    previous_anchor = np.zeros(1, np.uint64)
    for offset in range(0, len(texts.data) + 1, _WINDOWS_PER_BATCH):
        packed_bytes = uint64_windows(
            texts.data[offset : offset + _WINDOWS_PER_BATCH + width - 1]
        )[:-7]
        hashes = window_hashes(packed_bytes.copy(), anchor_size, covered=8)
        anchors = sliding_reduce(hashes, width - anchor_size + 1, np.minimum)
        is_new = anchors != np.append(previous_anchor, anchors)[: len(anchors)]
        changes = np.flatnonzero(is_new | is_text_start[offset : offset + len(anchors)])
        is_recurrence = ~is_new & (hashes[width - anchor_size :] == anchors)
        yield offset + changes, anchors[changes], offset + np.flatnonzero(is_recurrence)
        previous_anchor = anchors[-1:]


def _extract_chunk_bytes(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch["text"])
    *metadata_columns, starts, ends = batch["wanted"].flatten().flatten()
    offsets = texts.bounds[batch["wanted"].value_parent_indices().to_numpy()]
    starts, ends = offsets + starts.to_numpy(), offsets + ends.to_numpy()
    chunks = [
        texts.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return *metadata_columns, ends - starts, chunks


def _search_shard(shard: pa.Table, width: int) -> Columns:
    keys = shard["key"].combine_chunks()
    sizes = shard["n_bytes"].to_numpy()
    anchors = keys.field("high").to_numpy()
    has_duplicates = shard["copies"].to_numpy() > 1
    # A duplicated chunk repeats in full, so it is searched only as a match for other chunks.
    duplicate_rows = np.flatnonzero(has_duplicates)
    search_rows = np.flatnonzero(np.isin(anchors, anchors[~has_duplicates]))
    chunks = shard["text"].take(search_rows).to_pylist()
    candidates = _find_candidate_spans(Texts.from_bytes(chunks), width)
    segments = [chunks[row][start:end] for row, start, end in zip(*candidates)]
    rows, starts, ends = _find_repeated_windows(segments, width)
    offsets = candidates.starts[rows]
    spans = Spans(search_rows[candidates.rows[rows]], offsets + starts, offsets + ends)
    spans = spans.merged(
        Spans(duplicate_rows, 0 * duplicate_rows, sizes[duplicate_rows])
    )
    return keys.take(spans.rows), spans.starts, spans.ends


def _find_candidate_spans(texts: Texts, width: int) -> Spans:
    """Return the spans of windows with a non-unique hash. No other window can repeat."""
    window_starts = concat_ranges(texts.bounds[:-1], np.diff(texts.bounds) - width + 1)
    hashes = window_hashes(uint64_windows(texts.data)[:-7].copy(), width, covered=8)[
        window_starts
    ]
    _, hash_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_candidate = np.zeros(len(texts.data), bool)
    is_candidate[window_starts[counts[hash_ids] > 1]] = True
    return _windows_to_spans(is_candidate, texts.bounds, width).merged()


def _find_repeated_windows(segments: list[bytes], width: int) -> Spans:
    """Find the windows that share a ``width``-symbol prefix with a suffix array neighbour."""
    texts = Texts.from_bytes([segment + b"\0" for segment in [*segments, b""]])
    symbols = np.frombuffer(texts.data, np.uint8).astype(np.int16) + _FIRST_BYTE
    symbols[texts.bounds[1:] - 1] = _GAP
    symbols[-1] = _END

    predecessors, lcp = compute_permuted_lcp(symbols, suffix_array(symbols))
    candidates = np.flatnonzero(lcp >= width)
    matches = candidates[
        candidates + width
        < texts.bounds[np.searchsorted(texts.bounds, candidates, "right")]
    ]
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[matches] = is_repeated[predecessors[matches]] = True
    return _windows_to_spans(is_repeated, texts.bounds, width)


def _windows_to_spans(
    is_window_start: np.ndarray, bounds: np.ndarray, width: int
) -> Spans:
    """Convert each run of flagged windows to the byte span it covers."""
    run_starts, run_ends = find_true_runs(is_window_start, bounds)
    rows = np.searchsorted(bounds, run_starts, "right") - 1
    return Spans(rows, run_starts - bounds[rows], run_ends - bounds[rows] + width - 1)


def _remove_spans(column: pa.Array, found: pa.Array) -> Columns:
    texts = Texts.of(column)
    spans = Spans.of(found).merged()
    remainders = list(spans.remainders(texts))
    return (
        segment_sums(spans.ends - spans.starts, spans.bounds(len(texts))),
        spans.to_arrow(len(texts)),
        [segments and b"".join(segments) for segments in remainders],
        [decode_segments(segments) for segments in remainders],
    )
