"""Store a tokenized corpus as shard files that can be read, counted and searched in place.

A corpus folder contains ``shards/*.wm``, each a ``wavelet.Shard``, and the Parquet table ``index``,
which is written last and records each shard's start offset in the corpus.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, left, lit

from grouplect.llm.arrays import Texts, sizes_to_bounds
from grouplect.llm.runtime import Columns, map_partitions, slice_by_bytes, stored
from grouplect.llm.task_files import create_file, open_file, require_empty_folder
from grouplect.llm.tokenizer import ID_TYPE, Tokenizer, load_tokenizer
from grouplect.llm.wavelet import Shard, WaveletMatrix
from grouplect.operators.relational import get_shuffle_partitions
from grouplect.storage.files import Folder

SHARD_TOKENS = 1 << 22

# Rows with the same or a null doc_id are range-partitioned by a text prefix of this length.
_TIEBREAK_CHARS = 64

_WRITTEN_SHARDS_SCHEMA = (
    "file STRING, part INT, number INT, n_documents BIGINT, n_tokens BIGINT"
)
_INDEX_SCHEMA = "file STRING, start BIGINT, n_documents BIGINT, n_tokens BIGINT"


def write_token_shards(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending order of ``doc_id``.

    A shard is closed after the document that brings it to ``shard_tokens``, so texts are never
    split or truncated. A null or empty text is encoded as just ``end_id``. Rows with a null
    ``doc_id`` come first, and rows with the same ``doc_id`` are all written, ordered by text. Empty
    input gives an empty corpus. Other columns are ignored. ``location`` must be new or empty.
    """
    spark = docs.sparkSession
    location = require_empty_folder(spark, location)
    tokenizer = spark.sparkContext.broadcast(load_tokenizer(spark, tokenizer_path))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        documents = _encode_documents(batches, tokenizer.value, end_id)
        for shard_number, shard in enumerate(_iter_shards(documents, shard_tokens)):
            file_name = f"shards/{partition_id:07d}-{shard_number:05d}.wm"
            with create_file(f"{location}/{file_name}") as stream:
                stream.write(shard.to_bytes())
            yield [file_name], [partition_id], [shard_number], [len(shard.doc_ids)], [
                len(shard.matrix)
            ]

    sorted_docs = (
        docs.select("doc_id", "text")
        .repartitionByRange(
            get_shuffle_partitions(docs), "doc_id", left("text", lit(_TIEBREAK_CHARS))
        )
        .sortWithinPartitions("doc_id", "text")
    )
    manifest = stored(
        map_partitions(sorted_docs, write_partition, _WRITTEN_SHARDS_SCHEMA), "shards"
    )
    _with_start_offsets(manifest).write.parquet(f"{location}/index")


def read_token_shards(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    The ids are packed as little-endian unsigned 32-bit integers.
    """

    def read_documents(shard: Shard, shard_start: int) -> Columns:
        ids = shard.matrix.decode().astype(ID_TYPE)
        packed = [
            ids[start:end].tobytes() for start, end in pairwise(shard.bounds.tolist())
        ]
        return (
            shard.doc_ids,
            shard_start + shard.bounds[:-1],
            np.diff(shard.bounds),
            packed,
        )

    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    return _map_shards(_read_index(spark, location), read_documents, schema)


def read_token_range(
    spark: SparkSession, location: str, start: int, end: int
) -> DataFrame:
    """Return the ``token_id`` at each ``position`` in ``[start, end)``, skipping other shards."""

    def read_range(shard: Shard, shard_start: int) -> Columns:
        positions = np.arange(
            max(start - shard_start, 0), min(end - shard_start, len(shard.matrix))
        )
        return shard_start + positions, shard.matrix.access(positions)

    overlaps_range = (col("start") < end) & (col("start") + col("n_tokens") > start)
    shards = _read_index(spark, location).where(overlaps_range)
    return _map_shards(shards, read_range, "position BIGINT, token_id BIGINT")


def count_token(spark: SparkSession, location: str, token_id: int) -> DataFrame:
    """Return ``doc_id`` and ``n_occurrences`` per matching document, using only rank queries."""

    def count_in_shard(shard: Shard, _: int) -> Columns:
        counts = np.diff(shard.matrix.rank(token_id, shard.bounds))
        return (
            pa.array(shard.doc_ids, pa.int64()).filter(counts > 0),
            counts[counts > 0],
        )

    return _map_shards(
        _read_index(spark, location),
        count_in_shard,
        "doc_id BIGINT, n_occurrences BIGINT",
    )


def find_token(spark: SparkSession, location: str, token_id: int) -> DataFrame:
    """Return each occurrence's ``doc_id``, ``offset`` in the document and corpus ``position``."""

    def find_in_shard(shard: Shard, shard_start: int) -> Columns:
        positions = shard.matrix.occurrences(token_id)
        rows = np.searchsorted(shard.bounds, positions, "right") - 1
        doc_ids = pa.array(shard.doc_ids, pa.int64()).take(rows)
        return doc_ids, positions - shard.bounds[rows], shard_start + positions

    schema = "doc_id BIGINT, offset BIGINT, position BIGINT"
    return _map_shards(_read_index(spark, location), find_in_shard, schema)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, end_id: int
) -> Iterator[tuple[int | None, bytes]]:
    end_bytes = np.array(end_id, ID_TYPE).tobytes()
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        pre_tokens = tokenizer.cut(Texts.of(rows["text"]))
        ids, sizes = tokenizer.merge(pre_tokens)
        bounds = sizes_to_bounds(sizes)[pre_tokens.bounds].tolist()
        packed = (
            ids[start:end].tobytes() + end_bytes for start, end in pairwise(bounds)
        )
        yield from zip(rows["doc_id"].to_pylist(), packed)


def _iter_shards(
    documents: Iterator[tuple[int | None, bytes]], shard_tokens: int
) -> Iterator[Shard]:
    return iter(partial(_next_shard, documents, shard_tokens), None)


def _next_shard(
    documents: Iterator[tuple[int | None, bytes]], shard_tokens: int
) -> Shard | None:
    doc_ids, sizes, packed = [], [], bytearray()
    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        sizes.append(len(ids) // ID_TYPE.itemsize)
        packed += ids
        if len(packed) >= shard_tokens * ID_TYPE.itemsize:
            break
    if not doc_ids:
        return None
    return Shard(
        doc_ids,
        sizes_to_bounds(sizes),
        WaveletMatrix.of(np.frombuffer(packed, ID_TYPE)),
    )


def _with_start_offsets(manifest: DataFrame) -> DataFrame:
    """Add start offsets with a two-level prefix sum, so the global window gets one row per task."""

    def count_preceding_tokens(window):
        return F.sum("n_tokens").over(window) - col("n_tokens")

    partition_totals = manifest.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    partition_starts = partition_totals.select(
        "part", count_preceding_tokens(Window.orderBy("part")).alias("part_start")
    )
    start = col("part_start") + count_preceding_tokens(
        Window.partitionBy("part").orderBy("number")
    )
    return manifest.join(partition_starts, "part").select(
        "file", start.alias("start"), "n_documents", "n_tokens"
    )


def _read_index(spark: SparkSession, location: str) -> DataFrame:
    location = Folder(spark, location).location
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{location}/index")
    return index.withColumn("file", concat(lit(f"{location}/"), "file"))


def _map_shards(
    index: DataFrame, func: Callable[[Shard, int], Columns], schema: str
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(entry["file"]) as stream:
                shard = Shard.from_bytes(stream.read())
            yield func(shard, entry["start"])

    repartitioned = index.select("file", "start").repartition(
        get_shuffle_partitions(index)
    )
    return map_partitions(repartitioned, process_partition, schema)
