"""Passenger loads along bus routes.

A route table lists each route's stages by ``route_ucode``, ``stage_seq`` and ``stage_ucode``; a
*segment* connects two consecutive stages. Rides are not exploded into segments. Instead, each emits
a positive passenger delta at its lower ``stage_seq`` and a negative one at its higher, and the
running sum of the deltas along the route gives the load.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from farestage import fields
from farestage.functions import ticket
from farestage.functions.arithmetic import max_by_weight, zero_if_null
from farestage.operators.kpis import SEATS
from farestage.scratch import materialize


def segment_loads(tickets: DataFrame, route_stages: DataFrame) -> DataFrame:
    """Count tickets and passengers per route segment, UP and DOWN, including unused segments."""
    is_up = col("boards.stage_seq") < col("alights.stage_seq")
    rides = _aggregate_rides_by_stops(tickets, route_stages).withColumn(
        "direction", when(is_up, "UP").otherwise("DOWN")
    )
    route_keys = ["route_ucode", "direction"]
    route_window = Window.partitionBy(route_keys).orderBy("stage_seq")
    return (
        route_stages.withColumn("direction", explode(lit(["UP", "DOWN"])))
        .join(
            _compute_load_deltas(rides, route_keys), [*route_keys, "stage_seq"], "left"
        )
        .select(
            "route_ucode",
            col("stage_seq").alias("low_seq"),
            lead("stage_seq").over(route_window).alias("high_seq"),
            "direction",
            zero_if_null(F.sum("n_tickets").over(route_window)).alias("n_tickets"),
            zero_if_null(F.sum("passengers").over(route_window)).alias("passengers"),
        )
        .dropna(subset="high_seq")
    )


def trip_peak_loads(
    tickets: DataFrame, route_stages: DataFrame, seats: int = SEATS
) -> DataFrame:
    """Find each trip's peak-load segment and count the segments where the load exceeds ``seats``."""
    rides = _aggregate_rides_by_stops(
        tickets.dropna(subset=list(fields.TRIP)),
        route_stages,
        col(fields.WAYBILL_NO).alias("waybill_no"),
        col(fields.TRIP_NO).alias("trip_no"),
    )
    trip_keys = ["route_ucode", "waybill_no", "trip_no"]
    trip_window = Window.partitionBy(trip_keys).orderBy("stage_seq")
    load_intervals = _compute_load_deltas(rides, trip_keys).select(
        *trip_keys,
        "stage_seq",
        F.sum("n_tickets").over(trip_window).alias("tickets_aboard"),
        F.sum("passengers").over(trip_window).alias("load"),
        (lead("place").over(trip_window) - col("place")).alias("segments"),
    )
    crowded_segments = when(col("load") > seats, col("segments")).otherwise(0)
    return (
        load_intervals.filter(col("tickets_aboard") > 0)
        .groupBy(trip_keys)
        .agg(
            F.max("load").alias("peak_load"),
            max_by_weight("stage_seq", "load").alias("peak_seq"),
            F.sum(crowded_segments).alias("crowded_segments"),
        )
    )


def _aggregate_rides_by_stops(
    tickets: DataFrame, route_stages: DataFrame, *keys: Column
) -> DataFrame:
    """Aggregate tickets by ``keys``, route and their ``boards`` and ``alights`` stops.

    A stop is a struct of ``stage_seq`` and ``place``, a row number that stays consecutive even when
    ``stage_seq`` has gaps. A stage that appears twice on a route maps to its first stop.
    """
    stop_position = row_number().over(
        Window.partitionBy("route_ucode").orderBy("stage_seq")
    )
    stops = materialize(
        route_stages.withColumn("place", stop_position)
        .groupBy("route_ucode", "stage_ucode")
        .agg(F.min(struct("stage_seq", "place")).alias("stop"))
    )
    rides = (
        tickets.filter(col(fields.ORIGIN_CODE) != col(fields.DESTINATION_CODE))
        .groupBy(
            col(fields.ROUTE_CODE).alias("route_ucode"), *fields.STAGE_CODES, *keys
        )
        .agg(
            count("*").alias("n_tickets"),
            F.sum(ticket.passengers()).alias("passengers"),
        )
    )
    for code_col, stop_col in zip(fields.STAGE_CODES, ("boards", "alights")):
        rides = rides.join(
            stops.toDF("route_ucode", code_col, stop_col), ["route_ucode", code_col]
        )
    return rides


def _compute_load_deltas(rides: DataFrame, keys: list[str]) -> DataFrame:
    """Compute net ticket and passenger deltas per ``keys`` and stop, in ``stage_seq`` order."""
    endpoints = array(
        struct(least("boards", "alights").alias("stop"), lit(1).alias("sign")),
        struct(greatest("boards", "alights").alias("stop"), lit(-1).alias("sign")),
    )
    sign = col("sign")
    deltas = [
        F.sum(sign * col(name)).alias(name) for name in ("n_tickets", "passengers")
    ]
    return (
        rides.select("*", inline(endpoints))
        .groupBy(*keys, "stop.stage_seq", "stop.place")
        .agg(*deltas)
    )
