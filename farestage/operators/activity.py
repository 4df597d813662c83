"""Event-time aggregations: sliding-window boardings and ticket machine sessionization."""

from math import ceil, gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    make_dt_interval,
    sequence,
    to_date,
    when,
    window,
)

from farestage import fields
from farestage.functions import ticket
from farestage.functions.arithmetic import total
from farestage.operators.spreading import get_parallelism

SESSION_GAP_MINUTES = 30


def sliding_boardings(
    tickets: DataFrame, minutes: int = 60, every: int = 15
) -> DataFrame:
    """Count tickets and boardings per origin in sliding windows.

    Tickets are pre-aggregated into tumbling slots. Each slot belongs to several windows, so the
    final aggregation runs after a repartition that scales the usual parallelism by that factor.
    """
    slot = window("issue_time", f"{gcd(minutes, every)} minutes")["start"].alias("slot")
    window_start = window("slot", f"{minutes} minutes", f"{every} minutes")["start"]
    group_keys = ("from_stage", "window_start")
    measures = ("n_tickets", "boardings")
    return (
        tickets.select(ticket.origin(), ticket.issue_time(), ticket.passengers())
        .select("from_stage", slot, "passengers")
        .groupBy("from_stage", "slot")
        .agg(count("*").alias("n_tickets"), F.sum("passengers").alias("boardings"))
        .select("from_stage", window_start.alias("window_start"), *measures)
        .repartition(
            get_parallelism(tickets.sparkSession) * ceil(minutes / every), *group_keys
        )
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def get_active_minutes(tickets: DataFrame) -> DataFrame:
    """Return one session row for each minute in which a machine sold tickets."""
    return (
        tickets.select(
            col(fields.MACHINE_NO).alias("machine_no"), ticket.issue_time(), "*"
        )
        .dropna(subset=["machine_no", "issue_time"])
        .groupBy("machine_no", col("issue_time").alias("first_issue"))
        .agg(
            F.max("issue_time").alias("last_issue"),
            count("*").alias("n_tickets"),
            total(fields.AMOUNT).alias("earning"),
        )
    )


def merge_sessions(
    sessions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge each machine's sessions that overlap or are at most ``gap_minutes`` apart.

    Starting from :func:`get_active_minutes` limits even a very busy machine to one row per minute.
    """
    machine_window = Window.partitionBy("machine_no").orderBy(
        "first_issue", "last_issue"
    )
    previous_end = F.max("last_issue").over(
        machine_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = col("first_issue") <= previous_end + _minute_interval(gap_minutes)
    return (
        sessions.withColumn("starts", when(is_continuation, 0).otherwise(1))
        .withColumn("session", F.sum("starts").over(machine_window))
        .groupBy("machine_no", "session")
        .agg(
            F.min("first_issue").alias("first_issue"),
            F.max("last_issue").alias("last_issue"),
            F.sum("n_tickets").alias("n_tickets"),
            F.sum("earning").alias("earning"),
        )
        .drop("session")
    )


def find_adjacent_sessions(
    sessions: DataFrame, new_minutes: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return the ``sessions`` that could merge with ``new_minutes``.

    Sessions are padded by ``gap_minutes`` at both ends, then matched on machine and day.
    """
    gap = _minute_interval(gap_minutes)
    earliest = col("first_issue") - gap
    latest = col("last_issue") + gap
    new_days = new_minutes.select(
        "machine_no", to_date("first_issue").alias("day")
    ).distinct()
    return (
        sessions.withColumn(
            "day", explode(sequence(to_date(earliest), to_date(latest)))
        )
        .join(new_days, ["machine_no", "day"], "left_semi")
        .select(sessions.columns)
        .distinct()
    )


def _minute_interval(minutes: int) -> Column:
    return make_dt_interval(mins=lit(minutes))
