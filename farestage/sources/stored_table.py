"""A Parquet table with partition-level updates and exactly-once writes."""

from collections.abc import Collection, Sequence
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    StructField,
    StructType,
)

from farestage.filesystem import Location, resolve_location
from farestage.operators.joins import join_null_safe
from farestage.operators.sieve import split_by_keys
from farestage.scratch import materialize

_PLACEHOLDER = "vacant"


class StoredTable:
    """A single-writer Parquet table in ``<path>/data``, partitioned by a date or integer column.

    Each change has an ID, recorded as a commit marker in ``<path>/applied`` on completion.
    Committed changes are skipped, so an interrupted job can safely be rerun.

    Spark's dynamic partition overwrite is not atomic, so new partition data is first written to
    ``<path>/staged``, and opening the table completes any pending change. Dynamic overwrite also
    cannot clear a partition, so an emptied partition keeps a placeholder row flagged ``vacant``.

    ``append`` and ``upsert`` scan their input more than once, so it should be materialized first.
    ``layout`` identifies any setting the partitioning depends on and cannot be changed once set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_col: str,
        layout: str = "",
    ) -> None:
        if not isinstance(schema[partition_col].dataType, DateType | IntegralType):
            raise TypeError(
                f"{partition_col} must be a date or an integer to partition by"
            )
        if layout:
            _require_layout(resolve_location(spark, path) / "layout", layout)
        self._spark = spark
        self._schema = schema
        self._partition = partition_col
        self._data, self._histories, self._staged = (
            resolve_location(spark, path) / name
            for name in ("data", "applied", "staged")
        )
        # Each full refresh starts a new commit history; only the latest one is active.
        self._history = max(map(int, self._histories.names()), default=0)
        for staging_name in self._staged.names():
            self._publish(self._staged / staging_name)

    def read(self) -> DataFrame:
        """Return the current rows, excluding placeholders."""
        return (
            self._load(self._data).filter(~col(_PLACEHOLDER)).select(self._schema.names)
        )

    def read_matching(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the stored rows that match ``df`` on ``key_cols`` and the partition column."""
        return join_null_safe(
            self._partitions_of(df), df, self._address(key_cols), "left_semi"
        )

    def lacking(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key does not yet exist in their partition.

        Both sides are prefiltered so that only candidate matches are shuffled.
        """
        if not self._data.exists():
            return df
        join_keys = self._address(key_cols)
        existing_keys_df, _ = split_by_keys(
            self._partitions_of(df).select(join_keys), df, join_keys
        )
        existing_keys_df = materialize(existing_keys_df)
        candidates_df, new_df = split_by_keys(df, existing_keys_df, join_keys)
        return new_df.union(
            join_null_safe(candidates_df, existing_keys_df, join_keys, "left_anti")
        )

    def is_new(self) -> bool:
        """Return whether the table has no committed changes."""
        return not self._applied.exists()

    def has_applied(self, change_id: str) -> bool:
        """Return whether ``change_id`` has been committed."""
        return (self._applied / _commit_marker_name(change_id)).exists()

    def record(self, change_id: str) -> None:
        """Write the commit marker for ``change_id``."""
        (self._applied / _commit_marker_name(change_id)).touch()

    def initialize(self, df: DataFrame, change_id: str = "initial") -> None:
        """Populate the table if it is new, in a single pass over ``df``."""
        if self.is_new():
            self._write(self._occupied(df), "overwrite")
            self.record(change_id)

    def start_over(self, change_id: str, df: DataFrame) -> None:
        """Overwrite the table and reset its history, unless ``change_id`` is already committed."""
        if not self.has_applied(change_id):
            self._history += 1
            self.record("started")
            self._write(self._occupied(df), "overwrite", partitions="static")
            self.record(change_id)

    def append(self, change_id: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Idempotently append the rows whose key does not yet exist in their partition."""
        if not self.has_applied(change_id):
            self._write(self._occupied(self.lacking(df, key_cols)), "append")
            self.record(change_id)

    def upsert(
        self,
        change_id: str,
        df: DataFrame,
        key_cols: Sequence[str],
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all rows with the same key in the same partition.

        ``removed`` lists additional rows to delete, by key and partition. Matching is null-safe.
        """
        if self.is_new():
            self._write(self._occupied(df), "overwrite")
            self.record(change_id)
        elif not self.has_applied(change_id):
            join_keys = self._address(key_cols)
            delete_keys_df = df.select(join_keys)
            if removed is not None:
                delete_keys_df = delete_keys_df.union(removed.select(join_keys))
            retained_df = join_null_safe(
                self._partitions_of(delete_keys_df),
                delete_keys_df,
                join_keys,
                "left_anti",
            )
            self.replace_partitions(
                change_id,
                retained_df.union(df.select(retained_df.columns)),
                delete_keys_df,
            )

    def replace_partitions(
        self, change_id: str, df: DataFrame, touched: DataFrame
    ) -> None:
        """Overwrite the partitions in ``touched`` with ``df``, whose rows must belong to them."""
        if self.has_applied(change_id):
            return
        placeholders_df = touched.select(
            self._partition, lit(True).alias(_PLACEHOLDER)
        ).distinct()
        staged_df = self._occupied(df).unionByName(
            placeholders_df, allowMissingColumns=True
        )
        staging_dir = self._staged.new_folder("change")
        staged_df.write.parquet((staging_dir / "rows").path)
        (
            staging_dir / f"ready-{self._history}" / _commit_marker_name(change_id)
        ).touch()
        self._publish(staging_dir)
        staging_dir.remove()

    @property
    def _applied(self) -> Location:
        return self._histories / str(self._history)

    def _publish(self, staging_dir: Location) -> None:
        """Apply and commit a change if it is fully staged and not yet committed."""
        markers = [
            self._applied / name
            for name in (staging_dir / f"ready-{self._history}").names()
        ]
        if not markers or markers[0].exists():
            return
        staged_df = self._load(staging_dir / "rows")
        row_counts = self._partition_sizes(staged_df)
        empty_partitions = [
            value for value, row_count in row_counts.items() if row_count == 1
        ]
        self._write(
            staged_df.filter(~col(_PLACEHOLDER) | self._among(empty_partitions)),
            "overwrite",
        )
        markers[0].touch()

    def _write(self, df: DataFrame, mode: str, partitions: str = "dynamic") -> None:
        """Rebalance and write each partition in as few files as its size allows."""
        rebalanced_df = df.hint("rebalance", self._partition)
        rebalanced_df.write.option("partitionOverwriteMode", partitions).parquet(
            self._data.path, mode=mode, partitionBy=self._partition
        )

    def _load(self, directory: Location) -> DataFrame:
        schema = StructType([*self._schema, StructField(_PLACEHOLDER, BooleanType())])
        paths = [directory.path] if directory.exists() else []
        return self._spark.read.schema(schema).parquet(*paths)

    def _occupied(self, df: DataFrame) -> DataFrame:
        return df.select(*self._schema.names, lit(False).alias(_PLACEHOLDER))

    def _address(self, key_cols: Sequence[str]) -> list[str]:
        return list(dict.fromkeys([*key_cols, self._partition]))

    def _partitions_of(self, df: DataFrame) -> DataFrame:
        return self.read().filter(self._among(self._partition_sizes(df)))

    def _partition_sizes(self, df: DataFrame) -> dict:
        return dict(df.groupBy(self._partition).count().collect())

    def _among(self, values: Collection) -> Column:
        column = col(self._partition)
        predicate = column.isin([value for value in values if value is not None])
        return predicate | column.isNull() if None in values else predicate


def unique_change_id(prefix: str) -> str:
    """Generate a unique ID for an idempotent change so that it is never skipped."""
    return f"{prefix}-{uuid4().hex}"


def _require_layout(layout_dir: Location, layout: str) -> None:
    if (existing := layout_dir.names()) and existing != [layout]:
        raise ValueError(
            f"{layout_dir.path} is {existing[0]}, which cannot be changed to {layout}"
        )
    (layout_dir / layout).touch()


def _commit_marker_name(change_id: str) -> str:
    return f"{quote(change_id, safe='')}.done"
