"""Data quality jobs for the ticket export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farestage.fields import (
    DATE,
    DEPOT,
    ROUTE,
    STAGE_CODES,
    STAGES,
    TICKET_NO,
    UPLOAD_DATE,
)
from farestage.operators import cleaning, dating, integrity, validation
from farestage.scratch import materialize, output_path
from farestage.sources.outputs import require_no_path_overlap, store_parquet
from farestage.sources.tables import (
    read_clean_tickets,
    read_export_lines,
    read_raw_tickets,
)


def ticket_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit each CSV file's structure, quarantining short and long lines in ``malformed_lines``."""
    lines = validation.classify_lines(read_export_lines(spark, data_dir))
    line_counts = materialize(validation.count_lines_by_class(lines))
    quarantine_path = output_path(spark, output_dir, "malformed_lines")
    store_parquet(validation.malformed_lines(line_counts), quarantine_path)
    return validation.audit_files(line_counts)


def ticket_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count cleaning outcomes per depot and quarantine rejected rows in ``dropped_rows``."""
    raw_df = read_raw_tickets(spark, data_dir)
    quarantine_path = output_path(spark, output_dir, "dropped_rows")
    dropped_df = store_parquet(validation.dropped_rows(raw_df), quarantine_path)
    return validation.count_outcomes_by_depot(raw_df, dropped_df)


def declared_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, invalid and distinct values for each field in the declared schema."""
    return validation.count_schema_violations(read_raw_tickets(spark, data_dir))


def ticket_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate tickets that remain after cleaning and how much they overstate earnings."""
    return integrity.find_serial_conflicts(read_raw_tickets(spark, data_dir))


def ticket_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serial number gaps in each waybill, which indicate tickets issued but not exported."""
    return integrity.find_serial_gaps(read_raw_tickets(spark, data_dir))


def stage_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants that split a stage in the matrix, with each code's canonical name."""
    return integrity.stage_name_variants(
        read_clean_tickets(spark, data_dir, *STAGE_CODES, *STAGES)
    )


def od_counts_by_usual_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per stage pair after mapping misspelt stages to their canonical names."""
    tickets = read_clean_tickets(spark, data_dir, *STAGE_CODES, *STAGES, TICKET_NO)
    return integrity.pair_counts_by_canonical_name(tickets)


def route_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants that split a route's demand across multiple series and forecasts."""
    return integrity.route_name_variants(read_clean_tickets(spark, data_dir, ROUTE))


def upload_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each depot's upload delay to determine when daily totals are final."""
    return integrity.upload_delays(
        read_clean_tickets(spark, data_dir, DEPOT, DATE, UPLOAD_DATE)
    )


def ticket_date_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_patterns: Sequence[str] = dating.DATE_PATTERNS,
) -> DataFrame:
    """Recover dates for tickets that daily totals would omit, and total all tickets by date source.

    Writes ``dated_tickets``, which other jobs can use as their data directory. Tickets whose date
    cannot be recovered are quarantined in ``undated_tickets``.
    """
    dated_dir, quarantine_path = (
        output_path(spark, output_dir, name)
        for name in ("dated_tickets", "undated_tickets")
    )
    require_no_path_overlap(spark, data_dir, dated_dir, quarantine_path)
    # Cleaning materializes its input, so parsing dates beforehand avoids parsing them again.
    raw_df = dating.with_parsed_date(read_raw_tickets(spark, data_dir), date_patterns)
    normalized_df = dating.normalize_dates(
        cleaning.clean_tickets(raw_df, reread=True), date_patterns
    )
    is_dated = col("date_source") != dating.UNDATED
    dated_df = store_parquet(
        normalized_df.filter(is_dated), f"{dated_dir}/clean_tickets.parquet"
    )
    return dating.totals_by_source(
        dated_df.union(store_parquet(normalized_df.filter(~is_dated), quarantine_path))
    )
