"""Helpers for keying documents and joining operator results back to the input rows.

Ids may be null or duplicated, so the join key combines the id with a hash of the text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct, transform, xxhash64

KEY = ("doc_id", "text_hash")


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a string."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the ``KEY`` columns, ``text`` and any extra columns."""
    return docs.select(*_key_columns(), col("text").cast("string"), *extra_cols)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, with its columns nested in ``row`` to avoid name collisions."""
    return docs.select(struct(*_key_columns()).alias("key"), struct("*").alias("row"))


def pack_key_columns(df: DataFrame) -> DataFrame:
    """Replace the ``KEY`` columns with a single ``key`` struct for null-safe joins."""
    return df.withColumn("key", struct(*KEY)).drop(*KEY)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so a table that grows with the corpus can spill at any size."""
    return df.hint("merge")


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)`` without re-evaluating ``value`` per element in array functions."""
    return transform(array(value), lambda x: fn(x))[0]


def _key_columns() -> list[Column]:
    text_hash = xxhash64(col("text").cast("string"))
    return [col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")]
