"""Streaming sinks that write to stored tables.

By default, each sink processes the available files, stops, and returns the table. If ``every`` is
set to a trigger interval (such as ``"1 minute"``), it runs until the query is stopped. Progress is
checkpointed in ``<path>/checkpoint``, so the next run resumes without double counting.

Tickets can arrive arbitrarily late, so a watermark cannot be used to evict Spark's streaming state.
State is kept in the tables instead, and each micro-batch reads only the partitions it affects.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_date, trunc

from farestage.operators import activity, sieve
from farestage.operators.cleaning import FINGERPRINT_COLUMNS
from farestage.scratch import materialize, scratch_scope
from farestage.sources.stored_table import StoredTable
from farestage.streaming.arrivals import SALE_DAY

Transform = Callable[[DataFrame], DataFrame]

_PARTITION_COLUMN = "part"


def append_tickets(
    tickets: DataFrame, path: str, every: str | None = None
) -> DataFrame:
    """Append tickets to a table partitioned by day, deduplicating on the raw row's fingerprint."""
    table = StoredTable(tickets.sparkSession, path, tickets.schema, SALE_DAY)

    def append_batch(change_id: str, batch_df: DataFrame) -> None:
        candidates_df, unique_df = sieve.split_repeats(
            batch_df, FINGERPRINT_COLUMNS, tickets.sparkSession
        )
        deduplicated_df = _drop_duplicate_rows(candidates_df)
        # The first write scans its input once. Later appends rescan it to check for existing keys.
        if not table.is_new():
            deduplicated_df = materialize(deduplicated_df)
        table.append(change_id, unique_df.union(deduplicated_df), FINGERPRINT_COLUMNS)

    _run_batches(tickets, append_batch, path, every)
    return table.read().drop(*FINGERPRINT_COLUMNS, SALE_DAY)


def upsert_summary(
    stream: DataFrame,
    path: str,
    summarize: Transform,
    combine: Transform,
    key_cols: Sequence[str],
    partition_expr: Column,
    every: str | None = None,
    layout: str = "",
) -> DataFrame:
    """Maintain a summary table with one row per key.

    Each batch is summarized, and ``combine`` merges the result with the stored rows for the same
    keys. Ticket streams are first deduplicated against earlier batches. ``partition_expr`` must
    depend only on ``key_cols``.
    """
    schema = (
        combine(summarize(stream)).withColumn(_PARTITION_COLUMN, partition_expr).schema
    )
    table = StoredTable(stream.sparkSession, path, schema, _PARTITION_COLUMN, layout)

    def upsert_batch(change_id: str, batch_df: DataFrame) -> None:
        summary_df = summarize(batch_df).withColumn(_PARTITION_COLUMN, partition_expr)
        if not table.is_new():
            summary_df = materialize(summary_df)
            summary_df = summary_df.union(
                table.read_matching(summary_df, key_cols).select(summary_df.columns)
            )
        merged_df = combine(summary_df.drop(_PARTITION_COLUMN)).withColumn(
            _PARTITION_COLUMN, partition_expr
        )
        table.upsert(change_id, materialize(merged_df), key_cols)

    run_stream = (
        _run_deduplicated if SALE_DAY in stream.columns else _run_distinct_batches
    )
    run_stream(stream, upsert_batch, path, every)
    return table.read().drop(_PARTITION_COLUMN)


def upsert_totals(
    tickets: DataFrame,
    path: str,
    compute_totals: Transform,
    key_cols: Sequence[str],
    partition_expr: Column,
    every: str | None = None,
    layout: str = "",
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Run :func:`upsert_summary` for additive totals, computing ``derived`` columns from them."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in df.columns if name not in key_cols)
        return df.groupBy(*key_cols).agg(*sums).withColumns(dict(derived or {}))

    return upsert_summary(
        tickets,
        path,
        compute_totals,
        sum_by_key,
        key_cols,
        partition_expr,
        every,
        layout,
    )


def upsert_sessions(
    tickets: DataFrame, path: str, gap_minutes: int, every: str | None = None
) -> DataFrame:
    """Maintain a table of machine sessions. Late tickets may extend or merge existing sessions.

    Without a watermark, Spark's built-in session windows would re-emit every session in every
    batch. Instead, each batch is merged only with the stored sessions for its machines and days.
    """
    week = trunc(to_date("first_issue"), "week")
    schema = (
        activity.get_active_minutes(tickets).withColumn(_PARTITION_COLUMN, week).schema
    )
    table = StoredTable(tickets.sparkSession, path, schema, _PARTITION_COLUMN)

    def upsert_batch(change_id: str, batch_df: DataFrame) -> None:
        minutes_df = materialize(activity.get_active_minutes(batch_df))
        adjacent_df = materialize(
            activity.find_adjacent_sessions(table.read(), minutes_df, gap_minutes)
        )
        merged_df = activity.merge_sessions(
            minutes_df.unionByName(adjacent_df.drop(_PARTITION_COLUMN)), gap_minutes
        )
        merged_df = materialize(merged_df.withColumn(_PARTITION_COLUMN, week))
        table.upsert(
            change_id, merged_df, ["machine_no", "first_issue"], removed=adjacent_df
        )

    _run_deduplicated(tickets, upsert_batch, path, every)
    return table.read().drop(_PARTITION_COLUMN)


def _run_deduplicated(
    tickets: DataFrame,
    store: Callable[[str, DataFrame], None],
    path: str,
    every: str | None,
) -> None:
    """Call ``store`` with only the tickets whose fingerprints are not yet in ``<path>/seen``."""
    schema = tickets.select(*FINGERPRINT_COLUMNS, SALE_DAY).schema
    seen_table = StoredTable(tickets.sparkSession, f"{path}/seen", schema, SALE_DAY)

    def store_unseen(change_id: str, batch_df: DataFrame) -> None:
        # Record fingerprints last, so a replayed batch is either still unseen or already stored.
        store(change_id, seen_table.lacking(batch_df, FINGERPRINT_COLUMNS))
        seen_table.append(change_id, batch_df, FINGERPRINT_COLUMNS)

    _run_distinct_batches(tickets, store_unseen, path, every)


def _run_distinct_batches(
    stream: DataFrame,
    store: Callable[[str, DataFrame], None],
    path: str,
    every: str | None,
) -> None:
    """Call ``store`` with the distinct rows of each micro-batch."""

    def store_distinct(change_id: str, batch_df: DataFrame) -> None:
        store(
            change_id, materialize(_drop_duplicate_rows(batch_df), stream.sparkSession)
        )

    _run_batches(stream, store_distinct, path, every)


def _run_batches(
    stream: DataFrame,
    store: Callable[[str, DataFrame], None],
    path: str,
    every: str | None,
) -> None:
    """Call ``store`` for each micro-batch, with a change ID that is stable across replays."""

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            store(f"batch-{batch_id}", batch_df)

    writer = stream.writeStream.foreachBatch(store_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.start(checkpointLocation=f"{path}/checkpoint").awaitTermination()


def _drop_duplicate_rows(df: DataFrame) -> DataFrame:
    return df.select(struct("*").alias("row")).distinct().select("row.*")
