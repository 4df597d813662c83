"""Distributed row numbering, running totals and range expansion.

An unpartitioned window would move all rows to a single task. Instead, rows are range-partitioned,
each partition is processed independently, and per-partition subtotals provide the starting offsets.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from farestage.functions.arithmetic import constant_array
from farestage.scratch import materialize

RANGE_CHUNK_SIZE = 256
_ROW_IN_PARTITION_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of a row within its partition."""
    return monotonically_increasing_id() % (1 << _ROW_IN_PARTITION_BITS)


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition rows across all cores before work that is expensive relative to their size.

    Adaptive query execution uses byte size and would otherwise coalesce such rows into a few tasks.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def with_row_index(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row index sorted by ``order_by``, which must have no ties."""
    partitioned = materialize(
        _range_partition(rows, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, row_index_in_partition())
    )
    offsets = _compute_partition_offsets(partitioned, {output_col: lit(1)})
    return partitioned.withColumn(
        output_col, offsets[output_col] + col(output_col)
    ).drop("slice")


def with_running_totals(
    rows: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add one running total column per keyword, sorted by ``order_by``. Values must be non-null."""
    partitioned = materialize(_range_partition(rows, order_by))
    offsets = _compute_partition_offsets(partitioned, values)
    window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: offsets[name] + F.sum(value).over(window)
        for name, value in values.items()
    }
    return partitioned.withColumns(totals).drop("slice")


def explode_range(
    rows: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer in ``[start, end)``, stored in ``output_col``.

    Ranges are distributed across tasks in chunks so that one long range does not cause skew.
    """
    chunk_starts = sequence(
        start.cast("long"), greatest(start, end - 1), lit(RANGE_CHUNK_SIZE)
    )
    chunks = rows.filter(start < end).withColumn("chunk", explode(chunk_starts))
    chunk_end = least(col("chunk") + RANGE_CHUNK_SIZE, end)
    return (
        spread(chunks, *chunks.columns)
        .withColumn(output_col, explode(sequence("chunk", chunk_end - 1)))
        .drop("chunk")
    )


def _range_partition(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return rows.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())


def _compute_partition_offsets(
    partitioned: DataFrame, values: dict[str, Column]
) -> dict[str, Column]:
    """Return each value's sum over all partitions preceding the current row's partition."""
    if len(partitioned.inputFiles()) <= 1:
        return dict.fromkeys(values, lit(0))
    sums = partitioned.groupBy("slice").agg(
        *(F.sum(values[name]).alias(name) for name in values)
    )
    subtotals = {row["slice"]: row for row in sums.collect()}
    preceding_subtotals = [
        subtotals.get(index) for index in range(max(subtotals, default=0))
    ]

    def build_offset(name: str, data_type: str) -> Column:
        prefix_sums = accumulate(
            (row[name] if row else 0 for row in preceding_subtotals), initial=0
        )
        return constant_array(list(prefix_sums), data_type)[col("slice")]

    return {
        name: build_offset(name, data_type)
        for name, data_type in sums.drop("slice").dtypes
    }
