"""Peak hours, headways, running times and timetables derived from ticket issue times.

Tickets are aggregated by minute before any window function is applied, so a window partition holds
at most one row per minute of a day or trip.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    format_string,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from farestage import fields
from farestage.functions import ticket
from farestage.functions.arithmetic import max_by_weight, zero_if_null
from farestage.functions.ticket import MINUTES_PER_DAY

ON_TIME_MINUTES = 5


def route_peak_hour(tickets: DataFrame) -> DataFrame:
    """Find each route's 60-minute passenger peak with all days pooled, taking the earliest on ties."""
    minute = col("minute")
    by_minute = (
        tickets.select(ticket.route(), ticket.minute_of_day(), ticket.passengers())
        .dropna()
        .groupBy("route_name", "minute_of_day")
        .agg(F.sum("passengers").alias("passengers"))
    )
    # Repeat the first hour after the last to handle windows that cross midnight.
    padded_minutes = sequence(
        "minute_of_day", lit(MINUTES_PER_DAY + 59), lit(MINUTES_PER_DAY)
    )
    hour_window = Window.partitionBy("route_name").orderBy(minute).rangeBetween(0, 59)
    peak_passengers = col("peak_passengers")
    total_passengers = col("total_passengers")
    return (
        by_minute.withColumn("minute", explode(padded_minutes))
        .withColumn("in_hour", F.sum("passengers").over(hour_window))
        .filter(minute < MINUTES_PER_DAY)
        .groupBy("route_name")
        .agg(
            max_by_weight(minute, "in_hour").alias("minute"),
            F.max("in_hour").alias("peak_passengers"),
            F.sum("passengers").alias("total_passengers"),
        )
        .select(
            "route_name",
            _format_time_of_day(minute).alias("peak_start"),
            peak_passengers,
            total_passengers,
            when(total_passengers > 0, peak_passengers / total_passengers).alias(
                "peak_share"
            ),
        )
    )


def stage_headways(tickets: DataFrame) -> DataFrame:
    """Compute each stage's headways and the mean wait for a randomly arriving passenger, in minutes.

    A trip's stop time is its first ticket sale at the stage. Only stops on the same date are
    compared, which excludes overnight gaps. Stops in the same minute have a headway of 0.
    """
    stop_counts = (
        _infer_stop_times(tickets)
        .groupBy("from_stage", "minute")
        .agg(count("*").alias("calls"))
    )
    minute, gap = col("minute"), col("gap")
    day_window = Window.partitionBy(
        "from_stage", floor(minute / MINUTES_PER_DAY)
    ).orderBy(minute)
    gap_count = count(gap) + F.sum(col("calls") - 1)
    return (
        stop_counts.withColumn("gap", minute - lag(minute).over(day_window))
        .groupBy("from_stage")
        .agg(
            gap_count.alias("gaps"),
            try_divide(zero_if_null(F.sum(gap)), gap_count).alias("mean_gap_minutes"),
            zero_if_null(F.max(gap)).cast("int").alias("max_gap_minutes"),
            try_divide(F.sum(gap * gap), 2 * F.sum(gap)).alias("mean_wait_minutes"),
        )
        .filter(col("gaps") > 0)
    )


def compute_running_times(tickets: DataFrame) -> DataFrame:
    """Compute each route's running times in minutes between consecutive boarding stages.

    A trip's stop time is its first ticket sale at the stage. If several stages share the same
    minute, their order is ambiguous, so segments to and from them are excluded.
    """
    trip_keys = ["route_name", *fields.TRIP]
    unambiguous_stage = when(count("*") == 1, F.min("from_stage"))
    stop_times = (
        _infer_stop_times(tickets, ticket.route())
        .groupBy(*trip_keys, "minute")
        .agg(unambiguous_stage.alias("from_stage"))
    )
    trip_window = Window.partitionBy(trip_keys).orderBy("minute")
    return (
        stop_times.withColumn("to_stage", lead("from_stage").over(trip_window))
        .withColumn("minutes", lead("minute").over(trip_window) - col("minute"))
        .dropna()
        .groupBy("route_name", "from_stage", "to_stage")
        .agg(
            count("*").alias("runs"),
            F.min("minutes").alias("fastest_minutes"),
            avg("minutes").alias("mean_minutes"),
            F.max("minutes").alias("slowest_minutes"),
        )
    )


def observed_timetable(
    tickets: DataFrame, on_time_minutes: int = ON_TIME_MINUTES
) -> DataFrame:
    """Compute each scheduled trip's ``usual_time`` and punctuality at every stage.

    ``usual_time`` is the observed stop time that minimises the mean absolute deviation, wrapping at
    midnight; ties go to the earliest. Stops more than ``on_time_minutes`` off are early or late.
    """
    stop_keys = ["schedule_no", "trip_no", "from_stage"]
    tickets_with_origin = tickets.filter(col(fields.ORIGIN) != "")
    histograms = (
        _infer_stop_times(
            tickets_with_origin, col(fields.SCHEDULE_NO).alias("schedule_no")
        )
        .withColumnRenamed(fields.TRIP_NO, "trip_no")
        .groupBy(*stop_keys, pmod("minute", MINUTES_PER_DAY).alias("minute"))
        .agg(count("*").alias("calls"))
        .groupBy(stop_keys)
        .agg(
            F.sum("calls").alias("calls"),
            collect_list(struct("minute", "calls")).alias("at"),
        )
    )

    def sum_delay_metric(
        metric: Callable[[Column], Column], reference_minute: Column
    ) -> Column:
        def add_bucket(acc: Column, bucket: Column) -> Column:
            half_day = MINUTES_PER_DAY // 2
            delay = (
                pmod(bucket["minute"] - reference_minute + half_day, MINUTES_PER_DAY)
                - half_day
            )
            return acc + bucket["calls"] * metric(delay).cast("long")

        return aggregate("at", lit(0).cast("long"), add_bucket)

    def score_candidate(minute: Column) -> Column:
        return struct(
            sum_delay_metric(F.abs, minute).alias("deviation"), minute.alias("minute")
        )

    usual_minute = col("best.minute")
    return histograms.withColumn(
        "best", array_min(transform("at.minute", score_candidate))
    ).select(
        *stop_keys,
        "calls",
        _format_time_of_day(usual_minute).alias("usual_time"),
        (col("best.deviation") / col("calls")).alias("mean_deviation_minutes"),
        sum_delay_metric(lambda delay: delay < -on_time_minutes, usual_minute).alias(
            "early_calls"
        ),
        sum_delay_metric(lambda delay: delay > on_time_minutes, usual_minute).alias(
            "late_calls"
        ),
    )


def _format_time_of_day(minute: Column) -> Column:
    return format_string("%02d:%02d", floor(minute / 60), minute % 60)


def _infer_stop_times(tickets: DataFrame, *keys: Column) -> DataFrame:
    """Return the ``minute`` of each trip's first ticket sale at each stage."""
    sales = tickets.select(
        *keys, *fields.TRIP, ticket.origin(), ticket.issue_minute()
    ).dropna()
    return sales.groupBy(sales.columns[:-1]).agg(F.min("issue_minute").alias("minute"))
