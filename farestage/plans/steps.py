"""Jobs that expose the report's intermediate results for debugging unexpected values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from farestage.fields import AMOUNT, DATE, KMS
from farestage.functions import parsing, ticket
from farestage.operators import cleaning, forecast, kpis
from farestage.operators.flows import PAIR_KEYS
from farestage.operators.matrix import ODMatrix
from farestage.operators.spreading import with_row_index
from farestage.plans.flows import od_counts
from farestage.plans.forecasts import daily_route_passengers, daily_route_totals
from farestage.scratch import scratch_path, scratch_scope
from farestage.sources.tables import read_clean_tickets, read_raw_tickets, read_table
from farestage.sources.ticket_csv import read_clean_csv, write_ticket_csv


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have all five required fields."""
    return cleaning.drop_incomplete(read_raw_tickets(spark, data_dir))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with exact duplicates removed."""
    return cleaning.drop_copies(read_raw_tickets(spark, data_dir))


def rows_with_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with counts and serial numbers cast to integers."""
    return cleaning.cast_integers(read_raw_tickets(spark, data_dir))


def rows_with_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with amount, card balance and distance cast to numeric types."""
    return cleaning.cast_measures(read_raw_tickets(spark, data_dir))


def non_negative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose amount and distance parse as non-negative numbers."""
    return cleaning.keep_non_negative(rows_with_measures(spark, data_dir))


def rows_with_standard_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with both stage names trimmed and uppercased."""
    return cleaning.standardize_stages(read_raw_tickets(spark, data_dir))


def ticket_date_readings(
    spark: SparkSession, data_dir: str, date_pattern: str | None = None
) -> DataFrame:
    """Return each distinct date string in the export with its parsed date and row count."""
    return (
        read_raw_tickets(spark, data_dir)
        .groupBy(parsing.text(col(DATE)).alias(DATE))
        .agg(count("*").alias("row_count"))
        .withColumn("written", col(DATE))
        .transform(cleaning.standardize_dates, date_pattern)
        .select(col("written").alias(DATE), ticket.date(), "row_count")
    )


def clean_tickets_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the clean tickets through CSV to show what a downstream job would read."""
    path = scratch_path(spark, "clean_tickets")
    with scratch_scope(spark):
        write_ticket_csv(
            cleaning.clean_tickets(read_raw_tickets(spark, data_dir)), path
        )
    return read_clean_csv(spark, path)


def network_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket, earnings and distance totals used to compute the four network KPIs."""
    return read_clean_tickets(spark, data_dir, AMOUNT, KMS).agg(
        *kpis.ticket_total_aggs()
    )


def matrix_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OD matrix's dimensions and the minimum and maximum values used to scale it."""
    return ODMatrix(od_counts(spark, data_dir)).summary()


def matrix_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's position on the row and column axes of the OD matrix."""
    matrix = ODMatrix(od_counts(spark, data_dir))
    row_axis = matrix.origins.select(lit("row"), "*")
    column_axis = matrix.destinations.select(lit("column"), "*")
    return row_axis.union(column_axis).toDF("axis", "stage", "position")


def pairs_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all stage pairs in descending order of ticket count."""
    ranked_df = with_row_index(
        od_counts(spark, data_dir), [desc("ticket_count"), *PAIR_KEYS], "row_no"
    )
    return ranked_df.select(
        (col("row_no") + 1).alias("row_no"), *PAIR_KEYS, "ticket_count"
    )


def requested_route_totals(
    spark: SparkSession, data_dir: str, date_pattern: str | None = None
) -> DataFrame:
    """Return daily totals for the routes in ``report_requests``, matched by exact name."""
    requests = read_table(spark, data_dir, "report_requests")
    totals = daily_route_totals(spark, data_dir, date_pattern=date_pattern)
    return totals.join(requests, "route_name", "left_semi")


def forecast_calendar(
    spark: SparkSession, data_dir: str, date_pattern: str | None = None
) -> DataFrame:
    """Return the dates in each route's forecast horizon."""
    daily_demand = daily_route_passengers(spark, data_dir, date_pattern=date_pattern)
    last_dates = daily_demand.groupBy("route_name").agg(
        F.max("ticket_date").alias("last_date")
    )
    return forecast.with_forecast_days(last_dates)


def history_with_forecast(
    spark: SparkSession, data_dir: str, date_pattern: str | None = None
) -> DataFrame:
    """Return each route's full history and forecast, before filtering to the chart's year."""
    daily_demand = daily_route_passengers(spark, data_dir, date_pattern=date_pattern)
    return forecast.history_with_forecast(daily_demand)
