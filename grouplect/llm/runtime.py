"""Shared helpers for corpus operators: size-bounded Arrow tasks and materialized intermediates."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grouplect.storage import scratch
from grouplect.storage.shipping import ship_library

# Bytes of text a task processes at a time. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 2 << 20

Columns = Iterable[np.ndarray | pa.Array | list]

stored = scratch.stored


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once and replacing same-named columns."""
    field_names = df.select(struct_col).schema[0].dataType.names
    passthrough_cols = [
        column(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*passthrough_cols, inline(array(struct_col)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` uses it."""
    return transform(array(value), body)[0]


def column(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_col: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices that each hold about ``max_bytes`` of ``size_col``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                func(batch[chunk])
                for chunk in slice_by_bytes(batch[size_col], max_bytes)
            )

    return map_partitions(df, process_batches, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in schema order."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(cols, arrow_schema) for cols in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)), schema
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create a struct-valued Arrow UDF that calls ``func`` on slices of its input columns.

    The first column must be the text, whose size in bytes determines the slice boundaries.
    """
    arrow_schema = _prepare_arrow_schema(spark, schema)

    def apply(*arrays):
        chunks = slice_by_bytes(arrays[0], max_bytes)
        batches = [
            _to_record_batch(func(*[values[chunk] for values in arrays]), arrow_schema)
            for chunk in chunks
        ]
        return pa.concat_batches(batches).to_struct_array()

    return arrow_udf(apply, StructType.fromDDL(schema))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous slices that exceed ``max_bytes`` by at most the size of their last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // max_bytes, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(columns), schema=arrow_schema)


def _prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    ship_library(spark)
    return to_arrow_schema(StructType.fromDDL(schema))
