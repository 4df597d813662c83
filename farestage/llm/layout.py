"""Compute global cumulative offsets for large rows, shuffling their payload only once."""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    spark_partition_id,
    struct,
    when,
)

from farestage.functions.arithmetic import constant_array

MAX_SLICES = 200_000


def with_cumulative_offset(
    df: DataFrame, order_cols: Sequence[str], size_col: str, partition_size: int
) -> DataFrame:
    """Range-sort materialised rows and add ``position``, the sum of ``size_col`` over prior rows.

    ``order_cols`` must be integer columns that order the rows without ties. A first pass over just
    those columns and the sizes finds the lower bound and starting offset of each partition of about
    ``partition_size``. The bounds are then used as literals, so partition assignment is
    deterministic across task retries.
    """
    sort_key = struct(*order_cols)
    total_size = df.agg(F.sum(size_col)).first()[0] or 0
    cores = df.sparkSession.sparkContext.defaultParallelism
    stats_df = (
        df.select(*order_cols, size_col)
        .repartitionByRange(
            min(max(ceil(total_size / partition_size), cores), MAX_SLICES), *order_cols
        )
        .groupBy(spark_partition_id().alias("slice"))
        .agg(F.min(sort_key).alias("bound"), F.sum(size_col).alias("size"))
    )
    stats = sorted(stats_df.collect(), key=lambda row: row["slice"])
    bounds = constant_array(
        [row["bound"].asDict() for row in stats], dict(stats_df.dtypes)["bound"]
    )
    offsets = constant_array(
        list(accumulate((row["size"] for row in stats), initial=0)), "long"
    )
    window = (
        Window.partitionBy("slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn("slice", _binary_search_floor(bounds, len(stats), sort_key))
        .repartitionById(max(len(stats), 1), "slice")
        .withColumn(
            "position",
            offsets[col("slice")] + F.sum(size_col).over(window) - col(size_col),
        )
        .drop("slice")
    )


def _binary_search_floor(bounds: Column, n_bounds: int, key: Column) -> Column:
    """Return the index of the last element of the ascending ``bounds`` that is at most ``key``."""
    steps = constant_array(
        [1 << bit for bit in reversed(range(n_bounds.bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step) <= key, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance)
