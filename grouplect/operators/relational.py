"""Generic DataFrame helpers shared by the other operators."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    raise_error,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from grouplect.operators.dealing import (
    is_large,
    materialize_with_scaled_partitions,
    estimate_partition_count,
)

# Large enough for a date dimension covering every four-digit year.
_MAX_AXIS_LENGTH = 4_000_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    After a plain ``withColumn``, Spark inlines the expression into every filter that uses it.
    It never inlines the output of a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution (AQE) split skewed partitions.

    Spark skips skew handling for a join adjacent to an aggregation on the same key, because they
    share a partitioning. Recomputing the key hides that, at the cost of reshuffling the lookup.
    """
    joined = df.join(with_column_evaluated_once(lookup_df, key, col(key)), key, how)
    return with_column_evaluated_once(joined, key, col(key))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Equi-join on a key salted with a hash of ``spread_by``, handling skew without AQE.

    The lookup is replicated only for the salts in use. Materialize ``df``, as it is read twice.
    """
    salted = df.withColumn(
        "salt", pmod(xxhash64(spread_by), 8 * get_shuffle_partitions(df))
    )
    salted_lookup = salted.select(key, "salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "salt"], how).drop("salt")


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column, preserving column names."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def collect_sorted_lists(
    df: DataFrame, key: str, value_col: str, stored: bool = False
) -> DataFrame:
    """Return the sorted list of non-null values and its length for each key.

    The input is range-partitioned evenly, so a long list is sorted in chunks across many tasks
    and the final aggregation only concatenates them. A large input gets more partitions rather
    than larger ones.

    ``stored`` eagerly materializes the chunks of a large input. The final aggregation's partition
    count then also scales with the input instead of using the session's fixed setting.
    """
    sorted_chunks = sort_array(collect_list(struct("stretch", "values")))["values"]
    partition_args = [estimate_partition_count(df)] if is_large(df) else []
    chunks = (
        df.repartitionByRange(*partition_args, key, value_col)
        .withColumn("stretch", spark_partition_id())
        .groupBy(key, "stretch")
        .agg(sort_array(collect_list(value_col)).alias("values"))
    )
    if stored and partition_args:
        chunks = materialize_with_scaled_partitions(chunks, "stretches").repartition(
            *partition_args, key
        )
    return chunks.groupBy(key).agg(flatten(sorted_chunks), F.sum(size("values")))


def top_k(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows for each key, with a 1-based ``rank``.

    Spark also applies the limit map-side, so a key's reducer receives at most ``k`` rows from
    each map task, however skewed the key is.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row."""
    totals_struct = totals.select(struct(*totals.columns)).scalar()
    return df.withColumn("totals", totals_struct).select(*df.columns, "totals.*")


def cross_join_dimension(df: DataFrame, axis: DataFrame) -> DataFrame:
    """Cross join with the report dimension ``axis``, so combinations without data get a row.

    The dimension is sent to every task, so it must have low cardinality, like groups or dates.
    The query fails if it exceeds ``_MAX_AXIS_LENGTH`` rows.
    """
    entries = collect_list(struct(*axis.columns))
    size_error = raise_error(
        f"Too many values of {', '.join(axis.columns)} for a report"
    )
    checked_entries = when(count("*") <= _MAX_AXIS_LENGTH, entries).otherwise(
        size_error
    )
    axis_array = axis.limit(_MAX_AXIS_LENGTH + 1).agg(checked_entries).scalar()
    return df.withColumn("axis", axis_array).select(*df.columns, inline("axis"))


def with_quantile_buckets(
    df: DataFrame, order_col: str, n_buckets: int | None = None
) -> DataFrame:
    """Add ``stretch``, the index of the approximate quantile bucket of numeric ``order_col``."""
    n_buckets = n_buckets or 4 * get_shuffle_partitions(df)
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    quantiles = probabilities and df.approxQuantile(
        order_col, probabilities, 0.5 / n_buckets
    )
    if not quantiles:
        return df.withColumn("stretch", lit(0))
    splits = [float("-inf"), *sorted(set(quantiles)), float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="stretch"
    ).transform(df)
    return bucketed.withColumn("stretch", col("stretch").cast("int"))


def with_running_max(
    df: DataFrame,
    name: str,
    value_col: str,
    order_col: str,
    block: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running maximum of ``value_col``, ordered by ``order_col``, per ``by`` key.

    To avoid processing a whole key in one task, ``block`` splits the ordering into contiguous
    ranges that are scanned independently, and only one maximum per block is carried forward.
    Materialize ``df``, as it is read twice.
    """

    def running_max(
        partition_cols: Sequence[str], sort_col: str, frame_end: int
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_col)
        return F.max(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    prior_blocks_max = (
        df.groupBy(*by, block)
        .agg(F.max(value_col).alias(value_col))
        .select(*by, block, running_max(by, block, -1).alias(name))
    )
    in_block_max = running_max([*by, block], order_col, Window.currentRow)
    return df.join(prior_blocks_max, [*by, block]).withColumn(
        name, greatest(name, in_block_max)
    )
