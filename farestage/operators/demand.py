"""Daily passenger demand: totals, gap-filled time series and exploratory statistics.

Tickets are aggregated by day first, so each window partition holds one row per calendar day,
regardless of a route's ticket volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    lead,
    lit,
    median,
    posexplode,
    try_divide,
    weekday,
    when,
)

from farestage import fields
from farestage.functions import ticket
from farestage.functions.arithmetic import zero_if_null, total
from farestage.operators.spreading import explode_range
from farestage.scratch import materialize


def group_by_route_day(tickets: DataFrame) -> GroupedData:
    """Group tickets by ``route_name`` and ``ticket_date``, dropping rows where either is null."""
    keys = ["route_name", "ticket_date"]
    return (
        tickets.select("*", ticket.route(), ticket.date())
        .dropna(subset=keys)
        .groupBy(keys)
    )


def filter_routes(
    df: DataFrame, routes: str | Sequence[str] | None, column: str = fields.ROUTE
) -> DataFrame:
    """Filter to one or more routes by exact match; return all rows if ``routes`` is None."""
    if routes is None:
        return df
    return df.filter(
        col(column).isin([routes] if isinstance(routes, str) else list(routes))
    )


def daily_route_totals(tickets: DataFrame) -> DataFrame:
    """Sum adults, children, revenue and passengers per route and day."""
    return group_by_route_day(tickets).agg(
        zero_if_null(F.sum(fields.ADULTS)).alias("adults"),
        zero_if_null(F.sum(fields.CHILDREN)).alias("children"),
        total(fields.AMOUNT).alias("amount"),
        F.sum(ticket.passengers()).alias("total_passengers"),
    )


def daily_route_passengers(tickets: DataFrame) -> DataFrame:
    """Compute ``total_passengers`` per route and day."""
    return group_by_route_day(tickets).agg(
        F.sum(ticket.passengers()).alias("total_passengers")
    )


def daily_boardings(tickets: DataFrame) -> DataFrame:
    """Compute ``total_passengers`` per origin stage and day."""
    return (
        tickets.select(ticket.origin(), ticket.date(), ticket.passengers())
        .dropna(subset="ticket_date")
        .groupBy("from_stage", "ticket_date")
        .agg(F.sum("passengers").alias("total_passengers"))
    )


def build_daily_series(daily: DataFrame, key: str = "route_name") -> DataFrame:
    """Build a daily series over each key's date range, filling missing dates with 0 passengers.

    ``difference`` is the day-over-day change, and is null on the first day of a series.
    """
    window = Window.partitionBy(key).orderBy("ticket_date")
    passengers = col("total_passengers")
    day_offset = col("days_later")
    days_since = datediff("ticket_date", F.lag("ticket_date").over(window))
    prev_day_count = when(days_since == 1, F.lag(passengers).over(window)).when(
        days_since > 1, 0
    )
    days_to_next = datediff(lead("ticket_date").over(window), "ticket_date")
    observed = daily.withColumns(
        {"change": passengers - prev_day_count, "days": coalesce(days_to_next, lit(1))}
    )
    change = when(day_offset == 0, col("change")).when(day_offset == 1, -passengers)
    return explode_range(observed, lit(0), col("days"), "days_later").select(
        key,
        date_add("ticket_date", day_offset.cast("int")).alias("ticket_date"),
        when(day_offset == 0, passengers).otherwise(0).alias("total_passengers"),
        change.otherwise(0).alias("difference"),
    )


def fill_gaps(daily: DataFrame, key: str = "route_name") -> DataFrame:
    """Add a row with 0 passengers for every missing date within each key's date range."""
    return build_daily_series(daily, key).drop("difference")


def with_default_route(requests: DataFrame, origins: DataFrame) -> DataFrame:
    """Resolve the ``route_name`` for each ``request_id``.

    A request without a route falls back to the selection list's default, the first of ``origins``.
    That default is a stage name, so it only has data if a route has the same name.
    """
    default_route = origins.agg(F.min("from_stage")).scalar()
    return requests.select(
        "request_id", coalesce("route_name", default_route).alias("route_name")
    )


def route_status(
    requests: DataFrame, daily: DataFrame, origins: DataFrame
) -> DataFrame:
    """Report how much history is available to forecast each request's route, or the default."""
    route_stats = daily.groupBy("route_name").agg(
        count("*").alias("days"),
        F.min("ticket_date").alias("first_date"),
        F.max("ticket_date").alias("last_date"),
        F.sum("total_passengers").alias("passengers"),
    )
    return (
        with_default_route(requests, origins)
        .join(materialize(route_stats), "route_name", "left")
        .select(
            "request_id",
            "route_name",
            when(col("days").isNull(), "no_data").otherwise("ok").alias("status"),
            zero_if_null("days").cast("int").alias("days_with_data"),
            "first_date",
            "last_date",
            zero_if_null("passengers").alias("total_passengers"),
        )
    )


def detect_anomalies(
    series: DataFrame, threshold: float = 5.0, min_days: int = 4
) -> DataFrame:
    """Find route-days more than ``threshold`` median absolute deviations from the weekday median.

    Weekdays with fewer than ``min_days`` observations, or with a MAD of zero, are skipped.
    """
    weekday_window = Window.partitionBy("route_name", "weekday")
    deviation = col("total_passengers") - col("usual_passengers")
    mad = col("spread")
    return (
        series.withColumn("weekday", weekday("ticket_date"))
        .withColumn("days", count("*").over(weekday_window))
        .withColumn("usual_passengers", median("total_passengers").over(weekday_window))
        .withColumn("spread", median(F.abs(deviation)).over(weekday_window))
        .filter(
            (col("days") >= min_days) & (mad > 0) & (F.abs(deviation) > threshold * mad)
        )
        .withColumn("score", deviation / mad)
        .drop("weekday", "days")
    )


def autocorrelation(series: DataFrame, max_lag: int = 14) -> DataFrame:
    """Compute autocorrelations of :func:`build_daily_series` differences; null if constant."""
    route_window = Window.partitionBy("route_name")
    lag_window = route_window.orderBy("ticket_date")
    centred = col("centred")
    lags = range(max_lag + 1)
    products = (
        series.dropna(subset="difference")
        .withColumn("centred", col("difference") - avg("difference").over(route_window))
        .withColumns(
            {
                f"lag_{lag}": centred * F.lag(centred, lag).over(lag_window)
                for lag in lags
            }
        )
    )
    return (
        products.groupBy("route_name")
        .agg(
            count("*").cast("int").alias("n_differences"),
            array([F.sum(f"lag_{lag}") for lag in lags]).alias("sums"),
        )
        .select("*", posexplode("sums").alias("lag_days", "sum"))
        .filter(col("lag_days").between(1, col("n_differences") - 1))
        .withColumn("autocorrelation", try_divide("sum", col("sums")[0]))
        .select("route_name", "lag_days", "n_differences", "autocorrelation")
    )
