"""Jobs that ingest tickets and incrementally update the stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farestage import fields
from farestage.fields import AMOUNT, DATE, IDENTITY, PASSENGERS, ROUTE
from farestage.functions import ticket
from farestage.operators import cleaning, demand, uploads, validation
from farestage.scratch import materialize, output_path, scratch_scope
from farestage.sources.corrected_tickets import CorrectedTickets, get_pending_batches
from farestage.sources.outputs import require_no_path_overlap, store_parquet
from farestage.sources.stored_table import StoredTable, unique_change_id
from farestage.sources.tables import (
    get_export_version,
    read_accepted_tickets,
    read_clean_tickets,
    read_raw_tickets,
    read_table,
)
from farestage.sources.ticket_csv import read_ticket_csv, write_ticket_csv


def clean_tickets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_pattern: str | None = None,
) -> DataFrame:
    """Cast, validate and deduplicate tickets, and write them as CSV to ``clean_tickets``.

    Also writes ``clean_tickets.parquet``, so other jobs can use ``output_dir`` as their input.
    Pass a ``date_pattern`` such as ``dd/MM/yyyy`` if the export's dates are not ``yyyy-MM-dd``.
    """
    path = output_path(spark, output_dir, "clean_tickets")
    require_no_path_overlap(spark, data_dir, path, f"{path}.parquet")
    return _clean_to_csv(read_raw_tickets(spark, data_dir), path, date_pattern)


def clean_ticket_files(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    names_from_header: bool = False,
    date_pattern: str | None = None,
) -> DataFrame:
    """Clean the CSV exports at ``csv_path`` and write the result to ``clean_tickets``."""
    path = output_path(spark, output_dir, "clean_tickets")
    require_no_path_overlap(spark, csv_path, path, f"{path}.parquet")
    return _clean_to_csv(
        read_ticket_csv(spark, csv_path, names_from_header), path, date_pattern
    )


def declared_schema_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all 37 raw fields to their declared types, replacing invalid values with null."""
    return validation.apply_declared_schema(read_raw_tickets(spark, data_dir))


def ticket_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append daily uploads to ``ticket_store``, deduplicated by raw row, and summarize it by date.

    The table is initialized from the export and picks up rows added in later export versions. Rows
    are never deleted, and daily batches that have already been loaded are skipped.
    """
    raw = read_raw_tickets(spark, data_dir)
    version = get_export_version(spark, data_dir)
    prepare_export = partial(uploads.loadable_tickets, batch_day=lit(None).cast("date"))
    path = output_path(spark, output_dir, "ticket_store")
    table = StoredTable(spark, path, prepare_export(raw.limit(0)).schema, "ticket_date")
    if table.is_new():
        table.initialize(prepare_export(raw), version)
    elif not table.has_applied(version):
        existing_rows = table.read().filter(col("batch_day").isNull())
        new_rows = materialize(prepare_export(raw)).join(
            existing_rows, list(cleaning.FINGERPRINT_COLUMNS), "left_anti"
        )
        table.upsert(version, materialize(new_rows), cleaning.FINGERPRINT_COLUMNS)

    ticket_uploads = read_table(spark, data_dir, "ticket_uploads")
    arrival_day = uploads.arrival_day()
    if pending_batches := get_pending_batches(ticket_uploads, table):
        incoming_rows = materialize(
            uploads.loadable_tickets(
                ticket_uploads.filter(arrival_day.isin(*pending_batches)), arrival_day
            )
        )
        for date, batch_id in pending_batches.items():
            table.append(
                batch_id,
                incoming_rows.filter(col("batch_day") == date),
                cleaning.FINGERPRINT_COLUMNS,
            )
    return uploads.summarize_load(table.read())


def ticket_corrections_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert late, corrected and voided tickets into ``corrected_tickets``.

    The latest upload of each ticket takes precedence. Each run writes only new corrections, plus
    the export if it changed. ``compact`` also merges corrections into the affected date partitions
    to speed up reads. Uploads without a ticket key are quarantined in ``unidentified_uploads``.
    """
    ticket_uploads = read_table(spark, data_dir, "ticket_uploads")
    unidentified_uploads = ticket_uploads.filter(~uploads.has_ticket_key())
    store_parquet(
        unidentified_uploads, output_path(spark, output_dir, "unidentified_uploads")
    )
    table = CorrectedTickets(
        spark, data_dir, output_path(spark, output_dir, "corrected_tickets")
    )
    table.update()
    if compact:
        table.compact()
    return table.read().select(*fields.ALL, "upload_id")


def daily_totals_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the date partitions of ``daily_route_totals`` affected by new uploads.

    Returns the baseline totals (stored in ``exported_route_totals``) and the current totals for
    each route and day. Both tables are rebuilt if the export changed. If there is no new data, no
    tickets are read.
    """
    columns = (*IDENTITY, ROUTE, DATE, *PASSENGERS, AMOUNT)
    tickets = read_clean_tickets(spark, data_dir, *columns)
    ticket_dates = read_accepted_tickets(spark, data_dir, *IDENTITY, DATE)
    schema = demand.daily_route_totals(tickets).schema
    version = get_export_version(spark, data_dir)
    baseline_table, current_table = (
        StoredTable(spark, output_path(spark, output_dir, name), schema, "ticket_date")
        for name in ("exported_route_totals", "daily_route_totals")
    )
    if not baseline_table.has_applied(version):
        tickets = ticket_dates = materialize(tickets)
        baseline_table.start_over(version, demand.daily_route_totals(tickets))
    current_table.start_over(version, baseline_table.read())

    ticket_uploads = read_table(spark, data_dir, "ticket_uploads")
    if pending_batches := get_pending_batches(ticket_uploads, current_table):
        affected_dates = uploads.get_affected_dates(
            ticket_dates, ticket_uploads, uploads.arrival_day().isin(*pending_batches)
        )
        backfill_dates = materialize(affected_dates)
        corrected_tickets = uploads.apply_corrections(
            tickets, materialize(uploads.get_latest_uploads(ticket_uploads, columns))
        ).filter(ticket.date().isin([date for (date,) in backfill_dates.collect()]))
        current_table.replace_partitions(
            unique_change_id("backfill"),
            demand.daily_route_totals(corrected_tickets),
            backfill_dates,
        )
        for batch_id in pending_batches.values():
            current_table.record(batch_id)
    return uploads.compare_daily_totals(baseline_table.read(), current_table.read())


def _clean_to_csv(raw: DataFrame, path: str, date_pattern: str | None) -> DataFrame:
    with scratch_scope(raw.sparkSession):
        tickets = store_parquet(
            cleaning.clean_tickets(raw, date_pattern), f"{path}.parquet"
        )
    write_ticket_csv(tickets, path)
    return tickets
