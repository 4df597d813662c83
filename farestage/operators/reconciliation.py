"""Hierarchical forecast reconciliation across the network, depots, routes and stage pairs.

The network, each depot and each route get an independent base forecast: the recency-weighted median
of the same weekday over the full history, which is robust to outliers such as strikes or festivals.
Medians are not additive, so the network forecast is disaggregated top-down by forecast proportions
(Athanasopoulos, Ahmed and Hyndman, 2009). Stage pairs are too sparse to forecast directly and use
their share of the route over the same weeks. Every level is then aggregated bottom-up from the
pairs, so each row equals the sum of its children.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    grouping,
    lit,
    sequence,
    weekday,
    when,
)

from farestage import fields
from farestage.functions import parsing, ticket
from farestage.functions.arithmetic import zero_if_null
from farestage.operators.flows import PAIR_KEYS
from farestage.operators.forecast import HORIZON_DAYS, with_forecast_days
from farestage.operators.joins import join_null_safe, with_group_share
from farestage.scratch import materialize

HALF_LIFE_WEEKS = 3.0

_ROUTE_KEYS = ["depot_name", "route_name"]
_HIERARCHY_KEYS = [*_ROUTE_KEYS, *PAIR_KEYS]


def aggregate_daily_pairs(tickets: DataFrame) -> DataFrame:
    """Aggregate tickets and passengers by depot, route, stage pair, date and ``misdated`` flag.

    A ticket dated after its upload date is misdated, since the machine's clock must have been
    wrong. If the upload date is missing, the latest upload date is used as an upper bound.
    """
    group_keys = (ticket.depot(), ticket.route(), ticket.origin(), ticket.destination())
    upload_date = parsing.date(col(fields.UPLOAD_DATE))
    days = materialize(
        tickets.filter(ticket.date().isNotNull())
        .groupBy(
            *group_keys, ticket.date(), (ticket.date() > upload_date).alias("misdated")
        )
        .agg(
            count("*").alias("n_tickets"),
            F.sum(ticket.passengers()).alias("passengers"),
            F.max(upload_date).alias("uploaded"),
        )
    )
    last_upload_date = lit(days.agg(F.max("uploaded")).first()[0])
    is_misdated = coalesce(
        "misdated", col("ticket_date") > last_upload_date, lit(False)
    )
    return days.withColumn("misdated", is_misdated).drop("uploaded")


def get_misdated_totals(days: DataFrame) -> DataFrame:
    """Sum misdated tickets and passengers, which forecasts exclude, by stage pair and date.

    ``days`` is the output of :func:`aggregate_daily_pairs`.
    """
    sums = (F.sum(name).alias(name) for name in ("n_tickets", "passengers"))
    return days.filter("misdated").groupBy(*_HIERARCHY_KEYS, "ticket_date").agg(*sums)


def build_reconciled_forecast(
    days: DataFrame,
    horizon: int = HORIZON_DAYS,
    half_life_weeks: float = HALF_LIFE_WEEKS,
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Forecast daily passengers per ``group_level`` after ``as_of`` (default: the last sale date).

    ``days`` is the output of :func:`aggregate_daily_pairs`. Misdated rows and rows after ``as_of``
    are ignored. Negative counts are included in sums, but daily totals are clipped at 0.
    """
    if not half_life_weeks > 0:
        raise ValueError("half_life_weeks must be above 0")
    days = days.filter(
        ~col("misdated") & (col("ticket_date") <= (as_of or datetime.date.max))
    )
    first_date, last_date = days.agg(F.min("ticket_date"), F.max("ticket_date")).first()
    last_sale_date = lit(last_date).cast("date")
    weeks_ago = floor(datediff(last_sale_date, "ticket_date") / 7).cast("int")
    days = days.withColumns(
        {
            "week_end": date_sub(last_sale_date, 7 * weeks_ago),
            "weight": F.pow(0.5, weeks_ago / half_life_weeks),
        }
    )
    weighted_passengers = F.sum(col("weight") * greatest("passengers", lit(0)))
    pairs = materialize(
        days.groupBy(_HIERARCHY_KEYS).agg(weighted_passengers.alias("passengers"))
    )
    shares = with_group_share(
        pairs, _ROUTE_KEYS, "passengers", "pair_share"
    ).withColumn("weekday", explode(sequence(lit(0), lit(6))))
    route_forecasts = _disaggregate_top_down(_compute_base_forecasts(days, first_date))
    weekday_forecasts = _aggregate_bottom_up(
        join_null_safe(shares, route_forecasts, ["weekday", *_ROUTE_KEYS], "left")
    )
    cutoff_date = lit(as_of or last_date).cast("date")
    return (
        with_forecast_days(
            weekday_forecasts.withColumn("last_date", cutoff_date), horizon
        )
        .filter(weekday("forecast_date") == col("weekday"))
        .select("group_level", *_HIERARCHY_KEYS, "step", "forecast_date", "forecast")
    )


def _compute_base_forecasts(
    days: DataFrame, first_date: datetime.date | None
) -> DataFrame:
    """Compute weighted medians per weekday for the network (``depth`` 0), depots (1) and routes (2).

    A day with no sales counts as 0 if the network had any sales that week.
    """
    weekday_weights = (
        days.select("week_end", "weight")
        .distinct()
        .withColumn("day", explode(sequence(date_sub("week_end", 6), "week_end")))
        .filter(col("day") >= lit(first_date))
        .groupBy(weekday("day").alias("weekday"))
        .agg(F.sum("weight").alias("all_weight"))
    )
    day_keys = ["ticket_date", "weight"]
    series_keys = ["weekday", *_ROUTE_KEYS, "depth"]
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(series_keys).orderBy(desc("passengers"))
    )
    return materialize(
        days.groupingSets(
            [[*day_keys, *_ROUTE_KEYS[:depth]] for depth in range(3)],
            *day_keys,
            *_ROUTE_KEYS
        )
        .agg(
            (2 - grouping("depot_name") - grouping("route_name")).alias("depth"),
            greatest(F.sum("passengers"), lit(0)).alias("passengers"),
        )
        .withColumn("weekday", weekday("ticket_date"))
        .join(broadcast(weekday_weights), "weekday")
        .withColumn("in_lower_half", 2 * cumulative_weight >= col("all_weight"))
        .groupBy(series_keys)
        .agg(
            zero_if_null(F.max(when(col("in_lower_half"), col("passengers")))).alias(
                "base"
            ),
            F.sum(col("weight") * col("passengers")).alias("passengers"),
        )
    )


def _disaggregate_top_down(base_forecasts: DataFrame) -> DataFrame:
    """Allocate the network's base forecast proportionally to depots and then to their routes."""
    # A tiny fraction of the weighted total determines the shares when all medians are 0.
    weight = col("base") + 1e-9 * col("passengers")
    parents = base_forecasts.filter(col("depth") == 0).select(
        "weekday", col("base").alias("forecast")
    )
    for depth, child_key in enumerate(_ROUTE_KEYS, start=1):
        parent_keys = parents.columns[:-1]
        children = with_group_share(
            base_forecasts.filter(col("depth") == depth), parent_keys, weight, "share"
        )
        parents = join_null_safe(children, parents, parent_keys, "left").select(
            *parent_keys, child_key, (col("forecast") * col("share")).alias("forecast")
        )
    return parents


def _aggregate_bottom_up(weekday_pairs: DataFrame) -> DataFrame:
    group_level = (
        when(grouping("depot_name") == 1, "network")
        .when(grouping("route_name") == 1, "depot")
        .when(grouping("from_stage") == 1, "route")
        .otherwise("stage_pair")
    )
    grouping_sets = [["weekday", *_HIERARCHY_KEYS[:depth]] for depth in (0, 1, 2, 4)]
    return weekday_pairs.groupingSets(grouping_sets, "weekday", *_HIERARCHY_KEYS).agg(
        group_level.alias("group_level"),
        zero_if_null(F.sum(col("forecast") * col("pair_share"))).alias("forecast"),
    )
