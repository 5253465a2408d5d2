"""Readers for the Parquet tables of a captured feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from grouplect.operators.ingest import REQUIRED_FIELDS, parse_posts

LINES_SCHEMA = "line_id BIGINT, file_path STRING, line_text STRING"
MEMBERSHIP_SCHEMA = "user_id STRING, group_id INT"
CHANGES_SCHEMA = "user_id STRING, group_id INT, changed_at TIMESTAMP"
MANIFEST_SCHEMA = "listed_path STRING"
TARGETS_SCHEMA = "target_name STRING, keyword STRING"


@dataclass(frozen=True)
class Capture:
    """A folder with one ``NAME.parquet`` file or folder per table, read with explicit schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @property
    def lines(self) -> DataFrame:
        """Raw input lines. ``line_id`` is unique and increases in arrival order."""
        return self._read("raw_lines", LINES_SCHEMA)

    @property
    def spread_lines(self) -> DataFrame:
        """``lines`` partitioned for CPU-bound work such as parsing.

        If the input splits would leave at least half the cores idle, the lines are repartitioned
        across all cores. Large captures are never shuffled.
        """
        lines = self.lines
        n_cores = self.spark.sparkContext.defaultParallelism
        if 2 * lines.rdd.getNumPartitions() > n_cores:
            return lines
        return lines.repartition(n_cores, "line_id")

    def posts(self, *extra_fields: str) -> DataFrame:
        """Parse lines into posts with ``line_id``, ``user_id``, ``text`` and any extra fields."""
        return parse_posts(
            self.spread_lines.drop("file_path"), [*REQUIRED_FIELDS, *extra_fields]
        )

    @property
    def membership(self) -> DataFrame:
        """Externally supplied group assignments, with one row per assigned user."""
        return self._read("membership", MEMBERSHIP_SCHEMA)

    @property
    def membership_changes(self) -> DataFrame:
        """Change log of group assignments. A null group deletes the user's membership."""
        return self._read("membership_changes", CHANGES_SCHEMA)

    @property
    def manifest(self) -> DataFrame:
        """Raw manifest entries listing the files to analyse."""
        return self._read("manifest", MANIFEST_SCHEMA)

    @property
    def targets(self) -> DataFrame:
        """Targets (candidates or causes) and the keywords that identify them."""
        return self._read("targets", TARGETS_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
