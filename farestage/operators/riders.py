"""Rider mix and ride length statistics per route."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, floor, lit, when

from farestage import fields
from farestage.functions import ticket
from farestage.functions.arithmetic import is_finite, total
from farestage.operators.joins import with_group_totals, with_group_share
from farestage.operators.spreading import with_running_totals
from farestage.scratch import materialize

RIDE_PERCENTILES = {
    "p25_kms": 0.25,
    "median_kms": 0.5,
    "p75_kms": 0.75,
    "p95_kms": 0.95,
}


def compute_rider_mix(tickets: DataFrame) -> DataFrame:
    """Sum each route's tickets and revenue by ticket kind, payment, gender and ten-year age band."""
    payment, gender, age = (
        col(name) for name in (fields.PAYMENT, fields.GENDER, fields.AGE)
    )
    is_cash = payment == fields.PAID_IN_CASH
    is_card = payment == fields.PAID_BY_CARD
    facets = {
        "ticket_kind": col(fields.TICKET_KIND),
        "payment": when(is_cash, "cash").when(is_card, "card"),
        "gender": when(gender > 0, gender),
        "age_band": when(age.between(1, 119), age - age % 10),
    }
    categories = {
        name: coalesce(value.cast("string"), lit("unknown"))
        for name, value in facets.items()
    }
    rider_mix = materialize(
        tickets.dropna(subset=fields.ROUTE)
        .withColumns(categories)
        .unpivot([fields.ROUTE, fields.AMOUNT], list(facets), "facet", "category")
        .groupBy(ticket.route(), "facet", "category")
        .agg(count("*").alias("n_tickets"), total(fields.AMOUNT).alias("earning"))
    )
    return with_group_share(
        rider_mix, ["route_name", "facet"], "n_tickets", "ticket_share"
    )


def compute_ride_length_stats(tickets: DataFrame) -> DataFrame:
    """Compute the mean, exact interpolated percentiles and maximum of ticket distance per route.

    Spark's ``percentile`` would hold all of a route's distances in one task. Instead, a cumulative
    histogram gives each distinct distance a rank range, and each percentile is interpolated between
    the two nearest ranks.
    """
    histogram = materialize(
        tickets.filter(col(fields.ROUTE).isNotNull() & is_finite(fields.KMS))
        .groupBy(ticket.route(), col(fields.KMS).alias("kms"))
        .agg(count("*").alias("rides"))
    )
    kms, rides = col("kms"), col("rides")
    ranked = with_running_totals(histogram, ["route_name", "kms"], rides_so_far=rides)
    ranked = ranked.withColumn("rides_before", col("rides_so_far") - rides)
    ranked = with_group_totals(
        ranked,
        ["route_name"],
        route_start=F.min("rides_before"),
        n_tickets=F.sum(rides),
    )

    def distance_at_rank(rank: Column) -> Column:
        return F.max(when(col("rides_before") - col("route_start") <= rank, kms))

    def percentile(fraction: float) -> Column:
        rank = fraction * (col("n_tickets") - 1)
        lower = distance_at_rank(floor(rank))
        upper = distance_at_rank(ceil(rank))
        return lower + (rank - floor(rank)) * (upper - lower)

    return ranked.groupBy("route_name", "n_tickets").agg(
        (F.sum(kms * rides) / col("n_tickets")).alias("mean_kms"),
        *(
            percentile(fraction).alias(name)
            for name, fraction in RIDE_PERCENTILES.items()
        ),
        F.max(kms).alias("max_kms"),
    )
