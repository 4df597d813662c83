"""Compare the fares charged on tickets with the fares expected under the tariff.

A tariff row has ``bus_type_name``, ``valid_from``, ``fare_per_km``, ``min_fare`` and ``seats``, and
is effective until the next row for the same bus type.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lead,
    lit,
    percentile_approx,
    regr_intercept,
    regr_slope,
    trunc,
    when,
)

from farestage import fields
from farestage.functions import ticket
from farestage.functions.arithmetic import is_finite, zero_if_null, ratio_or_zero, total
from farestage.operators.kpis import (
    DEFAULT_ASSUMPTIONS,
    KpiAssumptions,
    ticket_total_aggs,
)

PERCENTILES = (5, 25, 50, 75, 95, 99)


def with_tariff(df: DataFrame, tariffs: DataFrame, how: str) -> DataFrame:
    """Join each row to the tariff for its bus type as of its ``ticket_date``."""
    window = Window.partitionBy("bus_type_name").orderBy("valid_from")
    periods = tariffs.withColumn("valid_until", lead("valid_from").over(window))
    join_condition = (
        (col(fields.BUS_TYPE) == col("bus_type_name"))
        & (col("ticket_date") >= col("valid_from"))
        & (col("valid_until").isNull() | (col("ticket_date") < col("valid_until")))
    )
    return df.join(periods, join_condition, how)


def kpis_at_tariff(
    tickets: DataFrame,
    tariffs: DataFrame,
    fallback: KpiAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compute each route's four KPIs using the fare and seat count in effect for each ticket.

    Tickets without a valid tariff use ``fallback`` and are counted in ``default_tickets``.
    """
    valid_tariffs = tariffs.filter(
        is_finite("fare_per_km") & (col("fare_per_km") > 0) & (col("seats") > 0)
    )
    daily = tickets.groupBy(ticket.route(), fields.BUS_TYPE, ticket.date()).agg(
        *ticket_total_aggs()
    )
    fare = coalesce("fare_per_km", lit(fallback.fare_per_km))
    seats = coalesce("seats", lit(fallback.seats))
    fallback_count = when(col("valid_from").isNull(), col("n_tickets")).otherwise(0)
    load_factor = ratio_or_zero(col("passenger_kilometers"), col("capacity_kilometers"))
    return (
        with_tariff(daily, valid_tariffs, "left")
        .groupBy("route_name")
        .agg(
            F.sum("n_tickets").alias("n_tickets"),
            F.sum(fallback_count).alias("default_tickets"),
            F.sum(col("earning") / fare).alias("passenger_kilometers"),
            F.sum(col("kms") * seats).alias("capacity_kilometers"),
            ratio_or_zero(F.sum("earning"), F.sum("kms")).alias("earning_per_km"),
        )
        .withColumn("load_factor", load_factor)
    )


def audit_conductors(
    tickets: DataFrame, tariffs: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Count each conductor's full-fare tickets that were undercharged by more than ``tolerance``.

    Adults pay the greater of the distance fare and the minimum fare; children pay half of that.
    """
    auditable_tickets = tickets.filter(
        (col(fields.TICKET_KIND) == fields.FULL_FARE)
        & is_finite(fields.AMOUNT)
        & is_finite(fields.KMS)
    ).select("*", ticket.date())
    valid_tariffs = tariffs.filter(is_finite("fare_per_km") & is_finite("min_fare"))
    adult_fare = greatest("min_fare", col(fields.KMS) * col("fare_per_km"))
    expected_fare = adult_fare * (
        zero_if_null(fields.ADULTS) + zero_if_null(fields.CHILDREN) / 2
    )
    shortfall = expected_fare - col(fields.AMOUNT)
    is_undercharged = shortfall > tolerance
    return (
        with_tariff(auditable_tickets, valid_tariffs, "inner")
        .groupBy(col(fields.CONDUCTOR).alias("conductor"))
        .agg(
            count("*").alias("checked_tickets"),
            count_if(is_undercharged).alias("undercharged_tickets"),
            (count_if(is_undercharged) / count("*")).alias("undercharged_share"),
            total(when(is_undercharged, shortfall)).alias("shortfall"),
        )
    )


def fit_fare_rates(tickets: DataFrame) -> DataFrame:
    """Fit a linear regression of price on distance for each bus type and month.

    Only plausible single full fares are used: one adult, no children or luggage, and a ride at most
    a kilometre longer than the route. The coefficients are null if all distances are equal.
    """
    amount = col(fields.AMOUNT)
    kms = col(fields.KMS)
    single_fares = tickets.filter(
        (col(fields.TICKET_KIND) == fields.FULL_FARE)
        & (col(fields.ADULTS) == 1)
        & (zero_if_null(fields.CHILDREN) == 0)
        & (zero_if_null(fields.LUGGAGE) == 0)
        & is_finite(amount)
        & (amount > 0)
        & (kms > 0)
        & (kms <= col(fields.ROUTE_KMS) + 1.0)
    )
    distances_differ = F.min(kms) < F.max(kms)
    return (
        single_fares.groupBy(
            ticket.bus_type(), trunc(ticket.date(), "MM").alias("month_start")
        )
        .agg(
            count("*").alias("n_tickets"),
            when(distances_differ, regr_intercept(amount, kms)).alias("base_fare"),
            when(distances_differ, regr_slope(amount, kms)).alias("fare_per_km"),
        )
        .dropna(subset=["bus_type_name", "month_start"])
    )


def rate_quantiles(
    tickets: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of the price per kilometre for each bus type, using mergeable sketches.

    The relative rank error within each bus type is at most ``1 / accuracy``.
    """
    rate = col(fields.AMOUNT) / col(fields.KMS)
    quantiles = percentile_approx(rate, [pct / 100 for pct in percentiles], accuracy)
    by_percentile = arrays_zip(lit(list(percentiles)).alias("pct"), "earning_per_km")
    return (
        tickets.filter(
            is_finite(fields.AMOUNT) & is_finite(fields.KMS) & (col(fields.KMS) > 0)
        )
        .groupBy(ticket.bus_type())
        .agg(count("*").alias("n_tickets"), quantiles.alias("earning_per_km"))
        .select("bus_type_name", "n_tickets", inline(by_percentile))
        .select("bus_type_name", "pct", "n_tickets", "earning_per_km")
    )
