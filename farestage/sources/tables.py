"""Readers for input tables, each stored as a ``<table>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, lit, xxhash64

from farestage.filesystem import Location, resolve_location
from farestage.operators import cleaning
from farestage.sources.ticket_csv import read_numbered_lines, read_ticket_csv


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return (resolve_location(spark, data_dir) / f"{table_name}.parquet").exists()


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table without transforming it."""
    return spark.read.parquet(
        (resolve_location(spark, data_dir) / f"{table_name}.parquet").path
    )


def read_raw_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export: ``tickets.parquet`` or, failing that, the headed CSV ``tickets.csv``."""
    export = _locate_export(spark, data_dir)
    if export.path.endswith(".csv"):
        return read_ticket_csv(spark, export.path, names_from_header=True)
    return spark.read.parquet(export.path)


def get_export_version(spark: SparkSession, data_dir: str) -> str:
    """Return a version ID that changes when an export file is added, removed or modified.

    Only file metadata is read.
    """
    files_df = spark.read.format("binaryFile").load(
        _locate_export(spark, data_dir).path
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(concat_ws("-", lit("export"), F.hex(digest))).first()[0]


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV export lines from ``ticket_file_lines``, falling back to ``tickets.csv``."""
    csv_location = resolve_location(spark, data_dir) / "tickets.csv"
    if csv_location.exists() and not has_table(spark, data_dir, "ticket_file_lines"):
        return read_numbered_lines(spark, csv_location.path)
    return read_table(spark, data_dir, "ticket_file_lines")


def read_clean_tickets(
    spark: SparkSession, data_dir: str, *columns: str, date_pattern: str | None = None
) -> DataFrame:
    """Read the given columns of the clean tickets, standardizing dates in ``date_pattern``.

    Tickets are cleaned from the raw export. The ``clean_tickets`` table is used only when no
    export exists, so a stale table never takes precedence over a newer export.
    """
    if _has_only_clean_tickets(spark, data_dir):
        tickets = read_table(spark, data_dir, "clean_tickets").select(*columns)
    else:
        tickets = cleaning.select_clean_columns(
            read_raw_tickets(spark, data_dir), columns
        )
    return cleaning.standardize_dates(tickets, date_pattern)


def read_accepted_tickets(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Like :func:`read_clean_tickets`, but may keep duplicates, for jobs unaffected by them."""
    if _has_only_clean_tickets(spark, data_dir):
        return read_clean_tickets(spark, data_dir, *columns)
    return cleaning.select_accepted_columns(read_raw_tickets(spark, data_dir), columns)


def _locate_export(spark: SparkSession, data_dir: str) -> Location:
    parquet_location, csv_location = (
        resolve_location(spark, data_dir) / f"tickets.{ext}"
        for ext in ("parquet", "csv")
    )
    return (
        csv_location
        if not parquet_location.exists() and csv_location.exists()
        else parquet_location
    )


def _has_only_clean_tickets(spark: SparkSession, data_dir: str) -> bool:
    return (
        has_table(spark, data_dir, "clean_tickets")
        and not _locate_export(spark, data_dir).exists()
    )
