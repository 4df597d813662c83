"""Row indexing, running totals and range expansion across multiple partitions."""

import random
from itertools import accumulate

from pyspark.sql.functions import col, desc, spark_partition_id

from farestage.operators.spreading import (
    RANGE_CHUNK_SIZE,
    explode_range,
    with_row_index,
    with_running_totals,
)
from tests.comparison import assert_same_rows

NUMBERS = random.Random(4).sample(range(1000), 500)


def test_row_index_is_contiguous_across_partitions(large_spark):
    df = large_spark.createDataFrame(
        [(n % 3 or None, n) for n in NUMBERS], "kind int, n int"
    )
    expected = enumerate(sorted(NUMBERS, key=lambda n: (n % 3, -n)))
    indexed_df = with_row_index(df, ["kind", desc("n")], "place")
    assert_same_rows(indexed_df.select("place", "n").collect(), expected)


def test_running_totals_accumulate_across_partitions(large_spark):
    df = large_spark.createDataFrame([(n,) for n in NUMBERS], "n int")
    totals_df = with_running_totals(
        df, ["n"], whole=col("n") * 2**40, halves=col("n") / 2
    )
    ordered = sorted(NUMBERS)
    expected = [
        (n, total * 2**40, total / 2) for n, total in zip(ordered, accumulate(ordered))
    ]
    assert_same_rows(totals_df.collect(), expected)


def test_explode_range_emits_all_values_and_splits_long_ranges_across_tasks(spark):
    ranges = [
        (0, 0),
        (5, 2),
        (-2, 1),
        (7, 7 + RANGE_CHUNK_SIZE),
        (1, 20 * RANGE_CHUNK_SIZE),
    ]
    df = spark.createDataFrame(ranges, "start int, end int")
    exploded_df = explode_range(df, col("start"), col("end"), "n")
    assert_same_rows(
        exploded_df.collect(),
        [(*bounds, n) for bounds in ranges for n in range(*bounds)],
    )
    rows = exploded_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows if row.start == 1}) > 1
