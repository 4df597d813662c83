"""Passenger forecasts for all routes or stages in parallel.

Each function takes a daily table with a key, ``ticket_date`` and ``total_passengers``. Spark
repartitions by key and collects each key's observations into a sparse array, where missing days are
implicitly 0. Only coefficient estimation runs in NumPy; forecasts, prediction intervals and errors
are column expressions over the fitted models.
"""

import datetime
from collections.abc import Sequence
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    exists,
    explode,
    get,
    inline_outer,
    lit,
    monthname,
    pandas_udf,
    regr_sxx,
    regr_sxy,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    trunc,
    try_divide,
    unix_date,
    weekday,
    when,
)

from farestage.functions import arma
from farestage.functions.arithmetic import zero_if_null
from farestage.operators.demand import fill_gaps
from farestage.operators.spreading import spread
from farestage.scratch import materialize

HORIZON_DAYS = 30
MIN_DAYS_TO_FIT = 4
NORMAL_95 = 1.96

_FITS = """array<struct<ar: array<double>, ma: array<double>,
    log_likelihood: double, sigma2: double, next_value: double>>"""


def fit_models(daily: DataFrame, key: str = "route_name") -> DataFrame:
    """Fit an ARIMA(1,1,1) model with no constant per key, by exact Gaussian maximum likelihood.

    Each row holds everything needed to forecast. ``status`` is ``ok``, ``too_short`` or
    ``constant``. The last two get zero coefficients, so their forecasts repeat the last value.
    """
    return _with_model(pack_series(daily, key)).select(
        key,
        "status",
        "n_days",
        "phi",
        "theta",
        "sigma2",
        "last_date",
        "last_value",
        "next_difference",
    )


def point_forecasts(
    models: DataFrame, key: str = "route_name", horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast passengers for the ``horizon`` days after each model's last date, without clipping."""
    return _with_forecast(models, horizon).select(
        key, "step", "forecast_date", "forecast", "status", "phi", "theta"
    )


def requested_forecasts(
    requests: DataFrame, daily: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return the forecast for each ``request_id`` whose ``route_name`` has data.

    Only requested routes are fitted, once per route. ``requests`` is read twice, so it should
    already be materialized.
    """
    models = materialize(fit_models(daily.join(requests, "route_name", "left_semi")))
    request_models = requests.select("request_id", "route_name").join(
        models, "route_name"
    )
    return _with_forecast(request_models, horizon).select(
        "request_id", "route_name", "step", "forecast_date", "forecast", "status"
    )


def interval_forecasts(
    models: DataFrame, key: str = "route_name", horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return point forecasts with 95% prediction intervals based on the innovation variance."""

    def add_squared_psi_weight(acc: Column, lag: Column) -> Column:
        return acc + (1 + (col("phi") + col("theta")) * _phi_geometric_sum(lag)) ** 2

    variance_factor = aggregate(
        sequence(lit(0), col("step") - 1), lit(0.0), add_squared_psi_weight
    )
    return (
        _with_forecast(models, horizon)
        .withColumn("margin", NORMAL_95 * sqrt(col("sigma2") * variance_factor))
        .select(
            key,
            "step",
            "forecast_date",
            "status",
            "phi",
            "theta",
            "sigma2",
            "forecast",
            (col("forecast") - col("margin")).alias("lower_bound"),
            (col("forecast") + col("margin")).alias("upper_bound"),
        )
    )


def with_forecast_days(df: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Explode each row into steps 1 to ``horizon``, dated ``step`` days after its ``last_date``."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1 day")
    steps = df.withColumn("step", explode(sequence(lit(1), lit(horizon))))
    return steps.withColumn("forecast_date", date_add("last_date", col("step")))


def history_with_forecast(daily: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Union each route's historical ``passengers`` and its ``forecast`` into one timeline."""
    daily = materialize(daily)
    history = fill_gaps(daily).select(
        "route_name",
        lit("history").alias("series"),
        col("ticket_date").alias("day"),
        col("total_passengers").alias("passengers"),
    )
    forecasts = point_forecasts(fit_models(daily), horizon=horizon).select(
        "route_name",
        lit("forecast").alias("series"),
        col("forecast_date").alias("day"),
        "forecast",
    )
    return history.unionByName(forecasts, allowMissingColumns=True)


def filter_chart_range(
    timeline: DataFrame, first_day: datetime.date, last_day: datetime.date
) -> DataFrame:
    """Filter a timeline to a chart's inclusive date range and add month labels."""
    return timeline.where(col("day").between(first_day, last_day)).withColumns(
        {"month_start": trunc("day", "month"), "month_label": monthname("day")}
    )


def backtest(
    daily: DataFrame, horizon: int = HORIZON_DAYS, min_train_days: int = 14
) -> DataFrame:
    """Compute mean absolute errors on each route's last ``horizon`` days, training on earlier days.

    The baselines repeat the last training day (``naive_mae``) and week (``weekly_mae``).
    """
    if min_train_days < 7:
        raise ValueError("the weekly baseline needs at least 7 training days")
    train_days = col("n_days") - horizon
    training = (
        pack_series(daily)
        .where(train_days >= min_train_days)
        .select(
            "route_name",
            train_days,
            F.filter("days", lambda obs: obs["day"] < train_days),
            transform(sequence(train_days, col("n_days") - 1), _value_on_day),
        )
        .toDF("route_name", "n_days", "days", "held_out")
    )

    def compute_mae(predict) -> Column:
        errors = transform(
            "held_out", lambda actual, index: F.abs(actual - predict(index + 1))
        )
        return aggregate(errors, lit(0.0), lambda acc, error: acc + error) / horizon

    last_week_start = col("n_days") - 7
    return _with_model(training).select(
        "route_name",
        col("n_days").alias("train_days"),
        "phi",
        "theta",
        compute_mae(_expected_value).alias("model_mae"),
        compute_mae(lambda step: col("last_value")).alias("naive_mae"),
        compute_mae(lambda step: _value_on_day(last_week_start + (step - 1) % 7)).alias(
            "weekly_mae"
        ),
    )


def search_arima_orders(daily: DataFrame, min_days: int = 28) -> DataFrame:
    """Grid search ARIMA(p,1,q) per route for p and q from 0 to 2, and flag the lowest AIC.

    Routes with fewer than ``min_days`` days or a constant series are excluded.
    """
    fits = _fit_orders(col("days"), list(product(range(3), repeat=2)))
    aic_window = Window.partitionBy("route_name").orderBy("aic", "ar_order", "ma_order")
    n_params = size("ar") + size("ma") + 1
    return (
        pack_series(daily)
        .where((col("n_days") >= min_days) & _has_variation())
        .select("route_name", inline_outer(fits))
        .select(
            "route_name",
            size("ar").alias("ar_order"),
            size("ma").alias("ma_order"),
            "ar",
            "ma",
            "log_likelihood",
            (2 * (n_params - col("log_likelihood"))).alias("aic"),
        )
        .withColumn("is_best", row_number().over(aic_window) == 1)
    )


def weekday_forecasts(
    daily: DataFrame, horizon: int = HORIZON_DAYS, min_days: int = 14
) -> DataFrame:
    """Forecast by least squares, with an intercept per weekday and a shared ``daily_trend``.

    With its own intercept, each weekday's regression line passes through that weekday's means, and
    the slope is the weekdays' pooled covariance divided by their pooled variance.
    """
    if min_days < 8:
        raise ValueError(
            "a trend needs a weekday that occurs twice, so at least 8 days"
        )
    day = unix_date("ticket_date")
    route_window = Window.partitionBy("route_name")
    weekday_stats = (
        fill_gaps(daily)
        .groupBy("route_name", weekday("ticket_date").alias("weekday"))
        .agg(
            count("*").alias("days"),
            F.max("ticket_date").alias("latest"),
            avg(day).alias("mean_day"),
            avg("total_passengers").alias("mean_passengers"),
            regr_sxy("total_passengers", day).alias("sxy"),
            regr_sxx("total_passengers", day).alias("sxx"),
        )
        .select(
            "*",
            F.sum("days").over(route_window).alias("n_days"),
            F.max("latest").over(route_window).alias("last_date"),
            try_divide(
                F.sum("sxy").over(route_window), F.sum("sxx").over(route_window)
            ).alias("daily_trend"),
        )
        .where(col("n_days") >= min_days)
    )
    centered_day = unix_date("forecast_date") - col("mean_day")
    return (
        with_forecast_days(weekday_stats, horizon)
        .where(weekday("forecast_date") == col("weekday"))
        .withColumn(
            "forecast", col("mean_passengers") + col("daily_trend") * centered_day
        )
        .select("route_name", "step", "forecast_date", "forecast", "daily_trend")
    )


def pack_series(daily: DataFrame, key: str = "route_name") -> DataFrame:
    """Return one row per key: ``last_date``, ``n_days`` and sparse ``days`` with 0-based offsets."""
    observations = sort_array(collect_list(struct("ticket_date", "total_passengers")))
    series = (
        spread(daily, key)
        .groupBy(key)
        .agg(
            F.min("ticket_date").alias("first_date"),
            F.max("ticket_date").alias("last_date"),
            observations.alias("dates"),
        )
    )

    def index_observation(obs: Column) -> Column:
        day = datediff(obs["ticket_date"], "first_date")
        return struct(
            day.alias("day"), obs["total_passengers"].cast("double").alias("value")
        )

    return series.select(
        key,
        "last_date",
        (datediff("last_date", "first_date") + 1).alias("n_days"),
        transform("dates", index_observation).alias("days"),
    )


def _value_on_day(day: Column) -> Column:
    return zero_if_null(
        get(F.filter("days", lambda obs: obs["day"] == day), 0)["value"]
    )


def _has_variation() -> Column:
    baseline = when(size("days") == col("n_days"), get("days", 0)["value"]).otherwise(0)
    return exists("days", lambda obs: obs["value"] != baseline)


def _fit_orders(days: Column, orders: Sequence[arma.Order]) -> Column:
    """Return an array of ARMA fits to the differenced series, one per order; null for null ``days``."""

    @pandas_udf(_FITS)
    def fit_arma(lengths: pd.Series, days: pd.Series, values: pd.Series) -> pd.Series:
        batch = [
            arma.Series(*row)
            for row in zip(lengths, days, values)
            if row[1] is not None
        ]
        models = iter(arma.fit([series.differences() for series in batch], orders))
        return pd.Series(
            [None if offsets is None else next(models) for offsets in days],
            dtype=object,
        )

    return fit_arma("n_days", days["day"], days["value"])


def _with_model(series: DataFrame) -> DataFrame:
    status = (
        when(col("n_days") < MIN_DAYS_TO_FIT, "too_short")
        .when(_has_variation(), "ok")
        .otherwise("constant")
    )
    fit = _fit_orders(when(col("status") == "ok", col("days")), [(1, 1)])[0]
    return (
        series.withColumn("status", status)
        .withColumn("fit", fit)
        .select(
            "*",
            zero_if_null(col("fit.ar")[0]).alias("phi"),
            zero_if_null(col("fit.ma")[0]).alias("theta"),
            zero_if_null("fit.sigma2").alias("sigma2"),
            zero_if_null("fit.next_value").alias("next_difference"),
            _value_on_day(col("n_days") - 1).alias("last_value"),
        )
    )


def _with_forecast(models: DataFrame, horizon: int) -> DataFrame:
    return with_forecast_days(models, horizon).withColumn(
        "forecast", _expected_value(col("step"))
    )


def _expected_value(step: Column) -> Column:
    """Forecast ``step`` days ahead. Each difference after the first is ``phi`` times the previous."""
    return col("last_value") + col("next_difference") * _phi_geometric_sum(step)


def _phi_geometric_sum(n_terms: Column) -> Column:
    """Sum the first ``n_terms`` terms of 1 + phi + phi^2 + ..."""
    return (1 - F.pow("phi", n_terms)) / (1 - col("phi"))
