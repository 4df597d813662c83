"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from farestage.filesystem import Location, OwnFolder, resolve_location
from farestage.session import overridden

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope_folder: ContextVar[OwnFolder | None] = ContextVar("scratch_scope", default=None)


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    *,
    compression: str | None = None,
) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back.

    This truncates the lineage, avoiding recomputation for multiple consumers or after executor
    loss. It also gives Spark accurate size statistics for choosing broadcast or shuffle joins.
    The result is bound to ``spark``, which defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    return _write_and_reload(rows, spark, scratch_path(spark, "rows"), compression)


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap an operator to materialize its result and delete intermediate tables and shuffle files.

    The operator's first argument must be a DataFrame.
    """

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = scratch_path(spark, "rows")
        with scratch_scope(spark), overridden(spark, _DROP_SHUFFLE_FILES):
            return _write_and_reload(operator(rows, *args, **kwargs), spark, path)

    return wrapper


class LoopScratch:
    """Scratch storage for a loop in which each iteration reads only the previous one's output."""

    def __init__(self, spark: SparkSession) -> None:
        self._parent = _current_folder(spark)
        self._latest: OwnFolder | None = None

    @contextmanager
    def step(self) -> Iterator[None]:
        """Retain this step's scratch data until the next step ends. The last step's is kept."""
        folder = self._parent.new_folder("step")
        with _use_scratch_folder(folder):
            yield
        previous_folder, self._latest = self._latest, folder
        if previous_folder:
            previous_folder.remove()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, valid until the application or current :func:`scratch_scope` ends."""
    return (_current_folder(spark) / f"{label}-{uuid4().hex}").path


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of ``name`` in ``output_dir``, or a scratch path if that is ``None``."""
    if output_dir is None:
        return scratch_path(spark, name)
    return (resolve_location(spark, output_dir) / name).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, for use in long-running applications.

    DataFrames built inside the block must be consumed inside it.
    """
    folder = _current_folder(spark).new_folder("scope")
    try:
        with _use_scratch_folder(folder):
            yield
    finally:
        folder.remove()


@contextmanager
def _use_scratch_folder(folder: OwnFolder) -> Iterator[None]:
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)


def _write_and_reload(
    rows: DataFrame, spark: SparkSession, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def _current_folder(spark: SparkSession) -> OwnFolder:
    return _scope_folder.get() or _application_folder(
        resolve_location(spark, _shared_folder(spark))
    )


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
    )


@cache
def _application_folder(shared: Location) -> OwnFolder:
    folder = shared.new_folder("farestage")
    folder.remove_on_exit()
    return folder
