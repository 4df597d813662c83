"""The report's four KPIs, at network level and by depot, bus type and route.

Passenger kilometres are inferred from revenue (amount / fare per km) and capacity kilometres from
ticket distances (km * seats). The resulting load factor is therefore a yield measure. For actual
bus occupancy, see :func:`farestage.operators.duties.trip_load_factor`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit, try_divide, unix_date, when

from farestage import fields
from farestage.functions import ticket
from farestage.functions.arithmetic import zero_if_null, ratio_or_zero, total
from farestage.operators.demand import group_by_route_day
from farestage.operators.spreading import with_running_totals
from farestage.scratch import materialize

# Report defaults for when the tariff is unknown.
FARE_PER_KM = 1.5
SEATS = 40


@dataclass(frozen=True)
class KpiAssumptions:
    """The fare and seat capacity used to derive the four KPIs from revenue and distance."""

    fare_per_km: float = FARE_PER_KM
    seats: int = SEATS

    def __post_init__(self) -> None:
        if not (self.fare_per_km > 0 and self.seats > 0):
            raise ValueError("fare_per_km and seats must be above 0")

    def figures(
        self, earning_col: str = "earning", kms_col: str = "kms"
    ) -> dict[str, Column]:
        """Build the four KPI expressions, keyed by name, from the revenue and distance columns."""
        passenger_kms = col(earning_col) / self.fare_per_km
        capacity_kms = col(kms_col) * self.seats
        return {
            "passenger_kilometers": passenger_kms,
            "capacity_kilometers": capacity_kms,
            "earning_per_km": ratio_or_zero(col(earning_col), col(kms_col)),
            "load_factor": ratio_or_zero(passenger_kms, capacity_kms),
        }


DEFAULT_ASSUMPTIONS = KpiAssumptions()


def ticket_total_aggs() -> list[Column]:
    """Return the aggregate expressions for ``n_tickets``, ``earning`` and ``kms``."""
    return [
        count("*").alias("n_tickets"),
        total(fields.AMOUNT).alias("earning"),
        total(fields.KMS).alias("kms"),
    ]


def ticket_measures(
    tickets: DataFrame, assumptions: KpiAssumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute passengers (null if a count is missing), passenger km and capacity km per ticket."""
    kpi_exprs = assumptions.figures(fields.AMOUNT, fields.KMS)
    return tickets.select(
        *fields.IDENTITY,
        (col(fields.ADULTS).cast("long") + col(fields.CHILDREN)).alias(
            "total_passengers"
        ),
        *(
            kpi_exprs[name].alias(name)
            for name in ("passenger_kilometers", "capacity_kilometers")
        ),
    )


def network_kpis(
    tickets: DataFrame, assumptions: KpiAssumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return one row with the four KPIs over all tickets, or zeros for empty input."""
    return (
        tickets.agg(*ticket_total_aggs())
        .withColumns(assumptions.figures())
        .select(
            "load_factor",
            "passenger_kilometers",
            "capacity_kilometers",
            "earning_per_km",
        )
    )


def depot_totals(tickets: DataFrame) -> DataFrame:
    """Compute :func:`ticket_total_aggs` for each depot and for the whole network."""
    group_level = when(grouping("depot_name") == 1, "network").otherwise("depot")
    return (
        tickets.withColumnRenamed(fields.DEPOT, "depot_name")
        .rollup("depot_name")
        .agg(group_level.alias("group_level"), *ticket_total_aggs())
    )


def kpi_rollup(
    tickets: DataFrame, assumptions: KpiAssumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Roll up totals and KPIs over the network, depot, bus type and route hierarchy.

    ``group_level`` distinguishes a subtotal from a group with a null key. The network row is always
    present, even for empty input.
    """
    keys = ("depot_name", "bus_type_name", "route_name")
    route_totals = materialize(
        tickets.groupBy(ticket.depot(), ticket.bus_type(), ticket.route()).agg(
            *ticket_total_aggs()
        )
    )
    sums = [
        zero_if_null(F.sum(name)).alias(name)
        for name in ("n_tickets", "earning", "kms")
    ]
    group_level = (
        when(grouping("bus_type_name") == 1, "depot")
        .when(grouping("route_name") == 1, "bus_type")
        .otherwise("route")
    )
    subtotals = route_totals.groupingSets([keys[:1], keys[:2], keys], *keys).agg(
        group_level.alias("group_level"), *sums
    )
    network_totals = route_totals.agg(lit("network").alias("group_level"), *sums)
    return (
        subtotals.unionByName(network_totals, allowMissingColumns=True)
        .select("group_level", *keys, "n_tickets", "earning", "kms")
        .withColumns(assumptions.figures())
    )


def route_rolling_kpis(
    tickets: DataFrame, assumptions: KpiAssumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute each route's revenue and distance per day and over the trailing 7 calendar days."""
    window_7d = (
        Window.partitionBy("route_name")
        .orderBy(unix_date("ticket_date"))
        .rangeBetween(-6, 0)
    )
    kpis_7d = assumptions.figures("earning_7d", "kms_7d")
    return (
        group_by_route_day(tickets)
        .agg(total(fields.AMOUNT).alias("earning"), total(fields.KMS).alias("kms"))
        .withColumn("earning_per_km", assumptions.figures()["earning_per_km"])
        .withColumns(
            {f"{name}_7d": F.sum(name).over(window_7d) for name in ("earning", "kms")}
        )
        .withColumns(
            {f"{name}_7d": kpis_7d[name] for name in ("earning_per_km", "load_factor")}
        )
    )


def route_earnings_ranking(tickets: DataFrame) -> DataFrame:
    """Rank non-null routes by descending earnings, with their share and cumulative share.

    Earnings are compared in whole cents, so floating-point summation order cannot affect the rank.
    """
    route_totals = materialize(
        tickets.dropna(subset=fields.ROUTE)
        .groupBy(ticket.route())
        .agg(*ticket_total_aggs())
    )
    network_earning = route_totals.agg(F.sum("earning")).scalar()
    ranked = with_running_totals(
        route_totals,
        [F.round("earning", 2).desc(), "route_name"],
        earning_rank=lit(1),
        earning_so_far=col("earning"),
    )
    return ranked.select(
        "route_name",
        "earning",
        ratio_or_zero(col("earning"), col("kms")).alias("earning_per_km"),
        "earning_rank",
        try_divide("earning", network_earning).alias("earning_share"),
        try_divide("earning_so_far", network_earning).alias("cumulative_share"),
    )
