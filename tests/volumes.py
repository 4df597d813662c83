"""Helpers for measuring how much data a job scans and shuffles."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path
from unittest.mock import patch

from pyarrow import parquet
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def count_scanned_rows(job: Callable[[], DataFrame]) -> int:
    """Sum the Parquet file row counts of every scan planned for ``job``'s writes and result."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def record_scans(df: DataFrame) -> None:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                files = leaf.relation().inputFiles()
                row_counts.extend(
                    parquet.read_metadata(file).num_rows for file in files
                )

    def record_scans_and_write(writer, *args, **kwargs):
        record_scans(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_scans_and_write):
        record_scans(job())
    return sum(row_counts)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size in bytes of the shuffle files ``action`` writes in a local session."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for local_dir in local_dirs:
            for file in Path(local_dir).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[file] = file.stat().st_size
        return sizes

    # Spark may clean up shuffle files before the action finishes, so poll them while it runs.
    baseline, seen = get_file_sizes(), {}
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.03).not_done:
            seen |= get_file_sizes()
    future.result()
    return sum(
        size for file, size in (seen | get_file_sizes()).items() if file not in baseline
    )
