"""Jobs for ridership, card usage, passenger loads and service frequency."""

from pyspark.sql import DataFrame, SparkSession

from farestage.fields import (
    AGE,
    AMOUNT,
    CARD_BALANCE,
    CARD_COUNTER,
    CARD_NO,
    DATE,
    DIRECTION,
    GENDER,
    ISSUE_TIME,
    KMS,
    ORIGIN,
    PASSENGERS,
    PAYMENT,
    ROUTE,
    ROUTE_CODE,
    SCHEDULE_NO,
    STAGE_CODES,
    STAGES,
    TICKET_KIND,
    TIME,
    TRIP,
)
from farestage.operators import cards, destinations, loads, riders, timing
from farestage.operators.kpis import SEATS
from farestage.sources.tables import (
    read_accepted_tickets,
    read_clean_tickets,
    read_table,
)


def rider_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each route's ridership by ticket kind, payment method, gender and age band."""
    tickets = read_clean_tickets(
        spark, data_dir, ROUTE, TICKET_KIND, PAYMENT, GENDER, AGE, AMOUNT
    )
    return riders.compute_rider_mix(tickets)


def ride_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact percentiles of ride length for each route."""
    return riders.compute_ride_length_stats(
        read_clean_tickets(spark, data_dir, ROUTE, KMS)
    )


def card_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each card's balances with its fares to find top-ups and shortfalls."""
    tickets = read_accepted_tickets(
        spark, data_dir, CARD_NO, CARD_COUNTER, AMOUNT, CARD_BALANCE
    )
    return cards.audit_balances(tickets)


def card_journey_od(
    spark: SparkSession, data_dir: str, transfer_minutes: int = cards.TRANSFER_MINUTES
) -> DataFrame:
    """Compute card holders' journey origins and destinations by linking rides across transfers."""
    tickets = read_accepted_tickets(spark, data_dir, CARD_NO, *ISSUE_TIME, *STAGES)
    return cards.journey_flows(tickets, transfer_minutes)


def approx_card_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct card holders per route and for the network, weekly and overall."""
    return cards.estimate_distinct_riders(
        read_clean_tickets(spark, data_dir, ROUTE, DATE, CARD_NO)
    )


def destination_prediction(
    spark: SparkSession, data_dir: str, test_days: int = destinations.TEST_DAYS
) -> DataFrame:
    """Predict card holders' destinations from past rides and evaluate on the last ``test_days``."""
    tickets = read_clean_tickets(
        spark, data_dir, CARD_NO, ROUTE, DIRECTION, *STAGES, DATE
    )
    return destinations.evaluate(tickets, test_days)


def route_segment_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the passenger load between adjacent stages, by route and direction."""
    tickets = read_clean_tickets(spark, data_dir, ROUTE_CODE, *STAGE_CODES, *PASSENGERS)
    return loads.segment_loads(tickets, read_table(spark, data_dir, "route_stages"))


def trip_peak_loads(
    spark: SparkSession, data_dir: str, seats: int = SEATS
) -> DataFrame:
    """Find each trip's peak-load segment and how often the load exceeds seating capacity."""
    tickets = read_clean_tickets(
        spark, data_dir, ROUTE_CODE, *STAGE_CODES, *PASSENGERS, *TRIP
    )
    return loads.trip_peak_loads(
        tickets, read_table(spark, data_dir, "route_stages"), seats
    )


def route_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window of the day for each route."""
    return timing.route_peak_hour(
        read_clean_tickets(spark, data_dir, ROUTE, TIME, *PASSENGERS)
    )


def stage_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headways and resulting wait time at each stage."""
    return timing.stage_headways(
        read_accepted_tickets(spark, data_dir, *TRIP, ORIGIN, *ISSUE_TIME)
    )


def stage_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's running times between stages, for validating timetables."""
    tickets = read_accepted_tickets(spark, data_dir, ROUTE, *TRIP, ORIGIN, *ISSUE_TIME)
    return timing.compute_running_times(tickets)


def observed_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the observed timetable and how often buses run early or late."""
    tickets = read_accepted_tickets(
        spark, data_dir, SCHEDULE_NO, *TRIP, ORIGIN, *ISSUE_TIME
    )
    return timing.observed_timetable(tickets)
