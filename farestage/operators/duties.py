"""Crew and bus metrics: revenue per waybill, load factor per trip and distance per bus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lit, when

from farestage import fields
from farestage.functions import ticket
from farestage.functions.arithmetic import ratio_or_zero, total
from farestage.operators.kpis import SEATS


def waybill_settlement(tickets: DataFrame) -> DataFrame:
    """Summarize each waybill's revenue by payment method, with its first and last issue times."""
    amount = col(fields.AMOUNT)
    payment = col(fields.PAYMENT)
    is_cash = payment.eqNullSafe(fields.PAID_IN_CASH)
    is_card = payment.eqNullSafe(fields.PAID_BY_CARD)
    return (
        tickets.dropna(subset=fields.WAYBILL_NO)
        .select("*", ticket.issue_time())
        .groupBy(col(fields.WAYBILL_NO).alias("waybill_no"))
        .agg(
            count_distinct(fields.TRIP_NO).alias("trips"),
            count("*").alias("n_tickets"),
            F.sum(ticket.passengers()).alias("passengers"),
            total(when(is_cash, amount)).alias("cash_amount"),
            total(when(is_card, amount)).alias("card_amount"),
            total(when(~is_cash & ~is_card, amount)).alias("other_amount"),
            F.min("issue_time").alias("first_issue"),
            F.max("issue_time").alias("last_issue"),
        )
    )


def trip_load_factor(tickets: DataFrame, seats: int = SEATS) -> DataFrame:
    """Compute each trip's load factor: passenger kilometres over available seat kilometres."""
    route_kms = col("route_kms").cast("double")
    return (
        tickets.dropna(subset=list(fields.TRIP))
        .groupBy(
            col(fields.WAYBILL_NO).alias("waybill_no"),
            col(fields.TRIP_NO).alias("trip_no"),
        )
        .agg(
            F.sum(ticket.passengers()).alias("passengers"),
            total(ticket.passengers() * col(fields.KMS)).alias("passenger_kms"),
            total(fields.AMOUNT).alias("earning"),
            F.max(fields.ROUTE_KMS).alias("route_kms"),
        )
        .withColumn(
            "load_factor", ratio_or_zero(col("passenger_kms"), route_kms * seats)
        )
        .withColumn("earning_per_bus_km", ratio_or_zero(col("earning"), route_kms))
    )


def bus_daily_utilisation(tickets: DataFrame) -> DataFrame:
    """Aggregate trips, kilometres operated and revenue per bus and day.

    Each trip is attributed to the date of its earliest ticket, even if it runs past midnight.
    """
    trip_keys = [fields.BUS_NO, *fields.TRIP]
    trips = (
        tickets.dropna(subset=trip_keys)
        .groupBy(trip_keys)
        .agg(
            F.min(ticket.date()).alias("service_date"),
            greatest(F.max(fields.ROUTE_KMS), lit(0)).alias("bus_kms"),
            F.sum(ticket.passengers()).alias("passengers"),
            total(fields.AMOUNT).alias("earning"),
        )
    )
    return (
        trips.dropna(subset="service_date")
        .groupBy(col(fields.BUS_NO).alias("bus_no"), "service_date")
        .agg(
            count("*").alias("trips"),
            *(F.sum(name).alias(name) for name in ("bus_kms", "passengers", "earning")),
        )
        .withColumn("earning_per_bus_km", ratio_or_zero(col("earning"), col("bus_kms")))
    )
