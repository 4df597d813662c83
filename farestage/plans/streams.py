"""Streaming jobs that ingest new files from the ``tickets`` or ``ticket_uploads`` directory.

Each run processes the files added since the last run with the same ``output_dir`` and returns the
stored table. Set ``every`` to a trigger interval, such as ``"1 minute"``, to keep the job running.
Rows are deduplicated across batches and late data is never dropped, so the table always matches a
batch run over all files so far. ``date_pattern`` must not change during a table's lifetime.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, to_date, trunc

from farestage import fields
from farestage.fields import (
    AMOUNT,
    DATE,
    DEPOT,
    ISSUE_TIME,
    KMS,
    MACHINE_NO,
    ORIGIN,
    PASSENGERS,
    ROUTE,
    STAGES,
    TICKET_NO,
    WAYBILL_NO,
)
from farestage.functions.arithmetic import NUM_BUCKETS, bucket
from farestage.operators import activity, demand, flows, kpis, uploads
from farestage.scratch import output_path
from farestage.streaming import sinks
from farestage.streaming.arrivals import (
    UPLOAD_SCHEMA,
    read_table_stream,
    read_ticket_stream,
)

WAYBILLS_PER_PARTITION = 1_000_000


def stream_clean_tickets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    date_pattern: str | None = None,
) -> DataFrame:
    """Clean tickets as they arrive and append them to ``live_tickets``."""
    tickets = read_ticket_stream(
        spark, data_dir, *fields.ALL, date_pattern=date_pattern
    )
    return sinks.append_tickets(
        tickets, output_path(spark, output_dir, "live_tickets"), every
    )


def stream_od_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Upsert pair counts into ``live_od_counts``. ``buckets`` cannot change after the first run."""
    tickets = read_ticket_stream(spark, data_dir, *STAGES, TICKET_NO)
    path = output_path(spark, output_dir, "live_od_counts")
    partition = bucket(flows.PAIR_KEYS, buckets)
    layout = f"{buckets}-buckets"
    return sinks.upsert_totals(
        tickets, path, flows.pair_counts, flows.PAIR_KEYS, partition, every, layout
    )


def stream_daily_route_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    date_pattern: str | None = None,
) -> DataFrame:
    """Upsert daily totals into ``live_route_totals``, even for waybills days or weeks late."""
    columns = (ROUTE, DATE, *PASSENGERS, AMOUNT)
    tickets = read_ticket_stream(spark, data_dir, *columns, date_pattern=date_pattern)
    path = output_path(spark, output_dir, "live_route_totals")
    key_cols = ["route_name", "ticket_date"]
    week = trunc("ticket_date", "week")
    return sinks.upsert_totals(
        tickets, path, demand.daily_route_totals, key_cols, week, every
    )


def stream_network_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the four KPIs for the network and each depot into ``live_kpis`` after each batch."""
    tickets = read_ticket_stream(spark, data_dir, DEPOT, AMOUNT, KMS)
    path = output_path(spark, output_dir, "live_kpis")
    key_cols = ["group_level", "depot_name"]
    kpi_cols = kpis.DEFAULT_ASSUMPTIONS.figures()
    table = sinks.upsert_totals(
        tickets, path, kpis.depot_totals, key_cols, lit(0), every, derived=kpi_cols
    )
    return table.select(*key_cols, "n_tickets", *kpi_cols)


def stream_stage_boardings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    date_pattern: str | None = None,
) -> DataFrame:
    """Upsert stage boardings into ``live_boardings``, in 1-hour windows sliding by 15 minutes."""
    columns = (ORIGIN, *ISSUE_TIME, *PASSENGERS)
    tickets = read_ticket_stream(spark, data_dir, *columns, date_pattern=date_pattern)
    path = output_path(spark, output_dir, "live_boardings")
    key_cols = ["from_stage", "window_start"]
    week = trunc(to_date("window_start"), "week")
    return sinks.upsert_totals(
        tickets, path, activity.sliding_boardings, key_cols, week, every
    )


def stream_machine_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    gap_minutes: int = activity.SESSION_GAP_MINUTES,
    date_pattern: str | None = None,
) -> DataFrame:
    """Upsert each machine's sales sessions into ``live_sessions`` to identify idle periods."""
    columns = (MACHINE_NO, *ISSUE_TIME, AMOUNT)
    tickets = read_ticket_stream(spark, data_dir, *columns, date_pattern=date_pattern)
    path = output_path(spark, output_dir, "live_sessions")
    return sinks.upsert_sessions(tickets, path, gap_minutes, every)


def stream_latest_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each ticket's latest upload into ``live_uploads``, regardless of arrival order."""

    def get_latest_versions(uploads_df: DataFrame) -> DataFrame:
        column_mapping = {
            WAYBILL_NO: "waybill_no",
            TICKET_NO: "ticket_no",
            AMOUNT: "amount",
        }
        return uploads.get_latest_uploads(uploads_df, [AMOUNT]).withColumnsRenamed(
            column_mapping
        )

    stream = read_table_stream(spark, data_dir, "ticket_uploads", UPLOAD_SCHEMA)
    path = output_path(spark, output_dir, "live_uploads")
    key_cols = ["waybill_no", "ticket_no"]
    # Waybill numbers are sequential, so a batch touches only a few range partitions.
    waybill_range = floor(col("waybill_no") / WAYBILLS_PER_PARTITION)
    combine = partial(uploads.latest_of, identity=key_cols)
    return sinks.upsert_summary(
        stream, path, get_latest_versions, combine, key_cols, waybill_range, every
    )
