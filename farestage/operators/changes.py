"""Compute how ticket corrections change the report."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, bool_and, col, lit, when, xxhash64

from farestage import fields
from farestage.functions.arithmetic import zero_if_null, total
from farestage.operators import demand, flows, forecast, kpis
from farestage.scratch import materialize

_SIDES = ("before", "after")
_VALUE_COLUMNS = ("value_before", "value_after")


@dataclass(frozen=True)
class Summary:
    """The three small aggregate tables the report is derived from, before and after corrections.

    Each row is labelled with its ``side``. Rows of ``pairs`` labelled ``both`` count towards each.
    """

    figures: DataFrame
    pairs: DataFrame
    daily: DataFrame

    @property
    def figures_after(self) -> DataFrame:
        """The four KPIs after corrections."""
        return _filter_by_side(self.figures, "after")

    @property
    def pairs_after(self) -> DataFrame:
        """The ``ticket_count`` per stage pair after corrections."""
        grouped_pairs = _filter_by_side(self.pairs, "after", "both").groupBy(
            *flows.PAIR_KEYS
        )
        return grouped_pairs.agg(F.sum("ticket_count").alias("ticket_count"))

    @property
    def daily_after(self) -> DataFrame:
        """The ``total_passengers`` per route and day after corrections."""
        return _filter_by_side(self.daily, "after")


def union_by_side(**tables: DataFrame) -> DataFrame:
    """Union ``tables``, setting ``side`` to each table's keyword: before, after or both."""
    labelled_dfs = (df.withColumn("side", lit(side)) for side, df in tables.items())
    return reduce(DataFrame.unionByName, labelled_dfs)


def summarize(tickets: DataFrame) -> Summary:
    """Summarize clean tickets from :func:`union_by_side`, aggregating ``both`` rows only once.

    ``tickets`` is scanned twice, so it should already be materialized.
    """
    # KPIs and passenger counts are additive, so tickets can be pre-aggregated by route and day.
    route_days = materialize(
        tickets.groupBy("side", fields.ROUTE, fields.DATE).agg(
            *(F.sum(name).alias(name) for name in fields.PASSENGERS),
            *(total(name).alias(name) for name in (fields.AMOUNT, fields.KMS)),
        )
    )
    totals_by_side = {
        side: _filter_by_side(route_days, side, "both") for side in _SIDES
    }
    metrics = {side: kpis.network_kpis(df) for side, df in totals_by_side.items()}
    daily = {
        side: demand.daily_route_passengers(df) for side, df in totals_by_side.items()
    }
    pairs = {
        side: flows.pair_counts(_filter_by_side(tickets, side))
        for side in (*_SIDES, "both")
    }
    return Summary(
        *(materialize(union_by_side(**tables)) for tables in (metrics, pairs, daily))
    )


def differences(summary: Summary) -> DataFrame:
    """Return before and after values by ``section``: all four KPIs, and changed pairs and routes.

    A route has changed if its series differs on any day, even if its passenger total is the same.
    """
    old, new = map(col, _VALUE_COLUMNS)

    def build_section(name: str, df: DataFrame, item_column: str) -> DataFrame:
        to_stage = col("to_stage") if name == "pair" else lit(None).cast("string")
        value_columns = (col(column).cast("double") for column in _VALUE_COLUMNS)
        key_columns = (col(item_column).alias("item"), to_stage.alias("to_stage"))
        return df.select(lit(name).alias("section"), *key_columns, *value_columns)

    metrics = summary.figures.unpivot("side", None, "figure", "value")
    pairs = _pivot_by_side(summary.pairs, "ticket_count", *flows.PAIR_KEYS)
    daily = _pivot_by_side(
        summary.daily, "total_passengers", "route_name", "ticket_date"
    )
    old_day, new_day = (
        when(value.isNotNull(), col("ticket_date")) for value in (old, new)
    )
    same_date_range = array(F.min(old_day), F.max(old_day)) == array(
        F.min(new_day), F.max(new_day)
    )
    routes = daily.groupBy("route_name").agg(
        *(F.sum(column).alias(column) for column in _VALUE_COLUMNS),
        (same_date_range & bool_and(zero_if_null(old) == zero_if_null(new))).alias(
            "is_same"
        ),
    )
    return (
        build_section("figure", _pivot_by_side(metrics, "value", "figure"), "figure")
        .union(build_section("pair", pairs.filter(~old.eqNullSafe(new)), "from_stage"))
        .union(build_section("route", routes.filter(~col("is_same")), "route_name"))
    )


def refresh_forecasts(daily: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Forecast each route, reusing its ``previous`` forecast if ``series_digest`` is unchanged."""
    passengers = col("total_passengers")
    values_hash = bit_xor(when(passengers != 0, xxhash64("ticket_date", passengers)))
    digest = xxhash64(F.min("ticket_date"), F.max("ticket_date"), values_hash)
    route_digests = materialize(
        daily.groupBy("route_name").agg(digest.alias("series_digest"))
    )

    def fit_and_forecast(route_days: DataFrame) -> DataFrame:
        return forecast.point_forecasts(forecast.fit_models(route_days)).join(
            route_digests, "route_name"
        )

    if previous is None or "series_digest" not in previous.columns:
        return fit_and_forecast(daily)
    changed_routes = route_digests.join(previous, route_digests.columns, "left_anti")
    changed_series = daily.join(changed_routes, "route_name", "left_semi")
    return fit_and_forecast(changed_series).unionByName(
        previous.join(route_digests, route_digests.columns, "left_semi")
    )


def _filter_by_side(df: DataFrame, *sides: str) -> DataFrame:
    return df.filter(col("side").isin(*sides)).drop("side")


def _pivot_by_side(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Sum ``measure`` per key into one column per side, null where that side has no rows."""
    sum_aggs = (
        F.sum(when(col("side").isin(side, "both"), col(measure))).alias(column)
        for side, column in zip(_SIDES, _VALUE_COLUMNS)
    )
    return df.groupBy(*keys).agg(*sum_aggs)
