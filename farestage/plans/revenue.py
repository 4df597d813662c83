"""Jobs for earnings, fares and fleet utilisation."""

from pyspark.sql import DataFrame, SparkSession

from farestage.fields import (
    AMOUNT,
    BUS_NO,
    BUS_TYPE,
    CONDUCTOR,
    DATE,
    DEPOT,
    IDENTITY,
    ISSUE_TIME,
    KMS,
    LUGGAGE,
    PASSENGERS,
    PAYMENT,
    ROUTE,
    ROUTE_KMS,
    TICKET_KIND,
    TRIP,
)
from farestage.operators import duties, fares, kpis
from farestage.operators.kpis import FARE_PER_KM, SEATS, KpiAssumptions
from farestage.sources.tables import read_clean_tickets, read_table


def network_kpis(
    spark: SparkSession,
    data_dir: str,
    fare_per_km: float = FARE_PER_KM,
    seats: int = SEATS,
) -> DataFrame:
    """Compute the network's load factor, passenger km, capacity km and earnings per km."""
    tickets = read_clean_tickets(spark, data_dir, AMOUNT, KMS)
    return kpis.network_kpis(tickets, KpiAssumptions(fare_per_km, seats))


def ticket_measures(
    spark: SparkSession,
    data_dir: str,
    fare_per_km: float = FARE_PER_KM,
    seats: int = SEATS,
) -> DataFrame:
    """Compute passengers, passenger km and capacity km for each ticket."""
    tickets = read_clean_tickets(spark, data_dir, *IDENTITY, *PASSENGERS, AMOUNT, KMS)
    return kpis.ticket_measures(tickets, KpiAssumptions(fare_per_km, seats))


def kpi_rollup(
    spark: SparkSession,
    data_dir: str,
    fare_per_km: float = FARE_PER_KM,
    seats: int = SEATS,
) -> DataFrame:
    """Roll up the four KPIs at network, depot, bus type and route level."""
    tickets = read_clean_tickets(spark, data_dir, DEPOT, BUS_TYPE, ROUTE, AMOUNT, KMS)
    return kpis.kpi_rollup(tickets, KpiAssumptions(fare_per_km, seats))


def route_rolling_kpis(
    spark: SparkSession,
    data_dir: str,
    fare_per_km: float = FARE_PER_KM,
    seats: int = SEATS,
) -> DataFrame:
    """Compute each route's earnings per km and load factor, daily and over the trailing week."""
    tickets = read_clean_tickets(spark, data_dir, ROUTE, DATE, AMOUNT, KMS)
    return kpis.route_rolling_kpis(tickets, KpiAssumptions(fare_per_km, seats))


def route_earnings_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by earnings and compute their cumulative share of the total."""
    return kpis.route_earnings_ranking(
        read_clean_tickets(spark, data_dir, ROUTE, AMOUNT, KMS)
    )


def kpis_at_actual_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route KPIs using the fares and seats in ``bus_fares`` instead of assumed values."""
    tickets = read_clean_tickets(spark, data_dir, ROUTE, BUS_TYPE, DATE, AMOUNT, KMS)
    return fares.kpis_at_tariff(tickets, read_table(spark, data_dir, "bus_fares"))


def conductor_fare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conductor's tickets priced below the tariff and the resulting lost earnings."""
    columns = (CONDUCTOR, TICKET_KIND, BUS_TYPE, DATE, *PASSENGERS, AMOUNT, KMS)
    tickets = read_clean_tickets(spark, data_dir, *columns)
    return fares.audit_conductors(tickets, read_table(spark, data_dir, "bus_fares"))


def fare_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare and fare per km actually charged, by bus type and month."""
    columns = (
        TICKET_KIND,
        BUS_TYPE,
        DATE,
        *PASSENGERS,
        LUGGAGE,
        AMOUNT,
        KMS,
        ROUTE_KMS,
    )
    return fares.fit_fare_rates(read_clean_tickets(spark, data_dir, *columns))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of ticket price per km for each bus type."""
    return fares.rate_quantiles(
        read_clean_tickets(spark, data_dir, BUS_TYPE, AMOUNT, KMS)
    )


def waybill_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each duty's trips, tickets, passengers and earnings by payment method."""
    tickets = read_clean_tickets(
        spark, data_dir, *TRIP, *PASSENGERS, AMOUNT, PAYMENT, *ISSUE_TIME
    )
    return duties.waybill_settlement(tickets)


def trip_load_factor(
    spark: SparkSession, data_dir: str, seats: int = SEATS
) -> DataFrame:
    """Compute each trip's actual load factor: passenger km relative to available seat km."""
    tickets = read_clean_tickets(
        spark, data_dir, *TRIP, *PASSENGERS, AMOUNT, KMS, ROUTE_KMS
    )
    return duties.trip_load_factor(tickets, seats)


def bus_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute operated km and earnings per operated km for each bus and day."""
    columns = (BUS_NO, *TRIP, DATE, *PASSENGERS, AMOUNT, ROUTE_KMS)
    return duties.bus_daily_utilisation(read_clean_tickets(spark, data_dir, *columns))
