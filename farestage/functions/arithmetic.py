"""Arithmetic and aggregate expressions that handle nulls, NaN, division by zero and ties."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    min_by,
    nanvl,
    negative,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

NUM_BUCKETS = 16


def total(column: Column | str) -> Column:
    """Sum a double column, ignoring null and NaN. Return 0 if there are no other values."""
    return coalesce(F.sum(nanvl(column, lit(0.0))), lit(0.0))


def zero_if_null(column: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    """Return the quotient if the divisor is positive, otherwise 0."""
    return when(divisor > 0, try_divide(dividend, divisor)).otherwise(0.0)


def is_finite(column: Column | str) -> Column:
    """Return whether a double is finite. NaN is excluded because Spark sorts it above infinity."""
    return F.abs(column) < float("inf")


def max_by_weight(value: Column | str, weight: Column | str) -> Column:
    """Return the group's value with the greatest weight, breaking ties by smallest value."""
    return min_by(value, struct(negative(weight), value))


def bucket(keys: Sequence[Column | str], num_buckets: int) -> Column:
    """Return a deterministic hash bucket for partitioning tables that have no date column."""
    return pmod(xxhash64(*keys), num_buckets).cast("int")


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from one JSON string. ``lit`` would make a JVM call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
