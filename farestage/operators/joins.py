"""Join helpers for nullable keys and skewed groups."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from farestage.scratch import materialize


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on shared ``keys`` with null-safe equality, keeping the key columns from ``left``."""
    right_keys = {key: f"right_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group aggregates to each row. ``df`` is read twice, so it should already be materialized.

    A window would shuffle each group into a single task. Materializing the totals instead lets
    Spark broadcast them if they are small, and otherwise split skewed partitions in the join.
    """
    aggregates = (total.alias(name) for name, total in totals.items())
    return join_null_safe(
        df, materialize(df.groupBy(*keys).agg(*aggregates)), keys, "left"
    )


def with_group_share(
    df: DataFrame, keys: Sequence[str], value: Column | str, output_col: str
) -> DataFrame:
    """Add each row's share of its group's sum of ``value``; null where that sum is 0."""
    return with_group_totals(df, keys, **{output_col: F.sum(value)}).withColumn(
        output_col, try_divide(value, output_col)
    )
