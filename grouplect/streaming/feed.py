"""The streaming source for the live feed, and utilities shared by all streaming jobs."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, current_timestamp, explode, lit
from pyspark.sql.streaming import StreamingQuery

from grouplect.operators.dealing import estimate_partition_count
from grouplect.session import default_settings, enough_partitions
from grouplect.sources.capture import LINES_SCHEMA
from grouplect.storage.files import Folder
from grouplect.storage.store import Store, Table

_REPLAYED_LINES = Table("replayed_lines", LINES_SCHEMA)
_MAX_FILES_PER_CORE = 2

# Each state partition is a RocksDB instance with its own buffers, so a stream uses fewer tasks
# than a batch job, each larger by this factor.
_TASK_SCALE = 4
_SMALL_WRITE_BUFFER_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16"
}

# Posts may arrive arbitrarily late, so state is never evicted. RocksDB keeps it on disk so it
# cannot exhaust the heap. Each batch checkpoints only its changelog and skips counting state rows.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A streaming file source over a folder that receives Parquet files of raw lines.

    With a trigger ``interval`` such as "1 minute", a job runs until stopped. Without one, it
    processes the available files and exits. In both cases a restart resumes from the checkpoint.

    The number of state partitions is fixed on a job's first run: ``spark.sql.shuffle.partitions``
    if the session sets it, otherwise ``n_partitions``.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000
    interval: str | None = None
    n_partitions: int = 200

    @property
    def lines(self) -> DataFrame:
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.schema(LINES_SCHEMA).parquet(self.folder)

    def tasks_per_batch(self) -> int:
        """Estimate the number of tasks needed for a batch's tokens from the available files."""
        available_lines = self.spark.read.schema(LINES_SCHEMA).parquet(self.folder)
        n_batches = max(len(available_lines.inputFiles()) / self.files_per_batch, 1)
        return estimate_partition_count(
            available_lines, share=1 / n_batches / _TASK_SCALE
        )

    def start_updating(
        self,
        store: Store,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], None],
        min_partitions: int = 0,
    ) -> StreamingQuery:
        """Start a query that runs ``process_batch`` on each batch in an exactly-once transaction.

        Spark replays the last batch after a failure, so the store's last committed batch ID is
        used to skip duplicates. New state gets at least ``min_partitions`` partitions, regardless
        of the session config.
        """
        checkpoint = Folder(self.spark, f"{store.location}/checkpoint")
        if store.last_batch_id >= 0 and not checkpoint.exists():
            raise FileNotFoundError(
                f"Without {checkpoint.location} the feed would count twice"
            )

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id > store.last_batch_id:
                with store.transaction(batch_id):
                    process_batch(batch)
            else:
                # The batch is already committed, but must be computed to advance the query state.
                batch.write.save(format="noop", mode="append")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(commit_batch)
            .trigger(**trigger)
        )
        settings = {
            **_STATE_STORE_CONF,
            "spark.sql.shuffle.partitions": str(self.n_partitions),
        }
        if min_partitions:
            settings |= _SMALL_WRITE_BUFFER_CONF
        with default_settings(self.spark, settings), enough_partitions(
            self.spark, min_partitions
        ):
            return writer.start(checkpointLocation=f"{store.location}/checkpoint")


def replay_as_feed(
    lines_path: str, store: Store, min_batches: int = 3, max_file_lines: int = 250_000
) -> Feed:
    """Replay a captured table of lines as a feed of several micro-batches.

    The table is split into files once, without a shuffle, and each batch reads a few files per
    core. A larger table therefore produces more batches rather than larger ones.
    """
    spark = store.spark
    n_cores = spark.sparkContext.defaultParallelism
    if not store.has(_REPLAYED_LINES):
        lines = spark.read.schema(LINES_SCHEMA).parquet(lines_path)
        lines_per_file = min(
            max_file_lines, math.ceil(lines.count() / (min_batches * n_cores))
        )
        with store.transaction():
            store.replace(replace(_REPLAYED_LINES, max_file_rows=lines_per_file), lines)
    (folder,) = store.paths(_REPLAYED_LINES)
    n_files = len(store.read(_REPLAYED_LINES).inputFiles())
    files_per_batch = min(
        math.ceil(n_files / min_batches), _MAX_FILES_PER_CORE * n_cores
    )
    return Feed(spark, folder, files_per_batch, n_partitions=n_cores)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch in which it first arrives.

    ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas partial aggregation
    combines them before the shuffle. A row is new if its first and last batch timestamps match.
    """
    return (
        stream_df.withColumn("batch_at", current_timestamp())
        .groupBy(stream_df.columns)
        .agg(
            F.min("batch_at").alias("first_batch_at"),
            F.max("batch_at").alias("last_batch_at"),
        )
        .where("first_batch_at = last_batch_at")
        .select(stream_df.columns)
    )


def count_batch_increments(stream_df: DataFrame) -> DataFrame:
    """Compute per-batch count increments for each distinct row of a stream.

    ``n_copies`` counts occurrences in the batch, and ``n_new`` is 1 only once, when the row is
    first seen. A single aggregation covers the batch and global scopes, so a batch is read once.
    """
    is_global_scope = col("scope").isNull()
    is_new = is_global_scope & (F.min("batch_at") == F.max("batch_at"))
    return (
        stream_df.withColumn("batch_at", current_timestamp())
        .withColumn("scope", explode(array("batch_at", lit(None))))
        .groupBy(*stream_df.columns, "scope")
        .agg(count("scope").alias("n_copies"), is_new.cast("int").alias("n_new"))
        .drop("scope")
    )
