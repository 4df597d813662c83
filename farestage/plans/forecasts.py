"""Jobs that aggregate and forecast daily demand."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from farestage.fields import (
    AMOUNT,
    DATE,
    DEPOT,
    ORIGIN,
    PASSENGERS,
    ROUTE,
    STAGES,
    UPLOAD_DATE,
)
from farestage.functions import ticket
from farestage.operators import demand, forecast, reconciliation
from farestage.operators.forecast import HORIZON_DAYS
from farestage.scratch import materialize, output_path
from farestage.sources.outputs import store_parquet
from farestage.sources.tables import (
    read_accepted_tickets,
    read_clean_tickets,
    read_table,
)

# Default date range for the forecast chart.
CHART_FIRST_DAY = datetime.date(2023, 1, 1)
CHART_LAST_DAY = datetime.date(2023, 12, 31)


def daily_route_totals(
    spark: SparkSession,
    data_dir: str,
    route: str | None = None,
    date_pattern: str | None = None,
) -> DataFrame:
    """Sum adults, children, passengers and earnings per day, for one route or for each route."""
    columns = (ROUTE, DATE, *PASSENGERS, AMOUNT)
    tickets = read_clean_tickets(spark, data_dir, *columns, date_pattern=date_pattern)
    return demand.daily_route_totals(demand.filter_routes(tickets, route))


def daily_route_passengers(
    spark: SparkSession,
    data_dir: str,
    route: str | None = None,
    date_pattern: str | None = None,
) -> DataFrame:
    """Sum passengers per day, for one route or for each route, as input to the route forecasts."""
    columns = (ROUTE, DATE, *PASSENGERS)
    tickets = read_clean_tickets(spark, data_dir, *columns, date_pattern=date_pattern)
    return demand.daily_route_passengers(demand.filter_routes(tickets, route))


def daily_route_series(
    spark: SparkSession,
    data_dir: str,
    route: str | None = None,
    date_pattern: str | None = None,
) -> DataFrame:
    """Build each route's gap-filled daily passenger series and its day-on-day change."""
    return demand.build_daily_series(
        daily_route_passengers(spark, data_dir, route, date_pattern)
    )


def requested_route_status(
    spark: SparkSession, data_dir: str, date_pattern: str | None = None
) -> DataFrame:
    """Report whether the route in each row of ``report_requests`` has data to forecast from."""
    return demand.route_status(
        read_table(spark, data_dir, "report_requests"),
        daily_route_passengers(spark, data_dir, date_pattern=date_pattern),
        read_accepted_tickets(spark, data_dir, ORIGIN).select(ticket.origin()),
    )


def route_demand_anomalies(
    spark: SparkSession, data_dir: str, date_pattern: str | None = None
) -> DataFrame:
    """Detect days when a route's demand deviates sharply from its day-of-week baseline.

    Typical causes are strikes, festivals and missing uploads.
    """
    daily_passengers = daily_route_passengers(
        spark, data_dir, date_pattern=date_pattern
    )
    return demand.detect_anomalies(demand.fill_gaps(daily_passengers))


def route_autocorrelation(
    spark: SparkSession, data_dir: str, date_pattern: str | None = None
) -> DataFrame:
    """Compute autocorrelations of each route's differenced daily series.

    These help with choosing model orders and assessing weekly seasonality.
    """
    return demand.autocorrelation(
        daily_route_series(spark, data_dir, date_pattern=date_pattern)
    )


def route_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    route: str | None = None,
    horizon: int = HORIZON_DAYS,
    date_pattern: str | None = None,
) -> DataFrame:
    """Forecast passengers with ARIMA(1,1,1) for one route or, by default, for every route."""
    models = forecast.fit_models(
        daily_route_passengers(spark, data_dir, route, date_pattern)
    )
    return forecast.point_forecasts(models, horizon=horizon)


def requested_route_forecasts(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON_DAYS,
    date_pattern: str | None = None,
) -> DataFrame:
    """Return the forecast for each row of ``report_requests`` whose route has data."""
    requests = demand.with_default_route(
        read_table(spark, data_dir, "report_requests"),
        read_accepted_tickets(spark, data_dir, ORIGIN).select(ticket.origin()),
    )
    daily_passengers = daily_route_passengers(
        spark, data_dir, date_pattern=date_pattern
    )
    return forecast.requested_forecasts(
        materialize(requests), materialize(daily_passengers), horizon
    )


def origin_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON_DAYS,
    date_pattern: str | None = None,
) -> DataFrame:
    """Forecast boardings with ARIMA(1,1,1) for every origin stage."""
    columns = (ORIGIN, DATE, *PASSENGERS)
    tickets = read_clean_tickets(spark, data_dir, *columns, date_pattern=date_pattern)
    models = forecast.fit_models(demand.daily_boardings(tickets), "from_stage")
    return forecast.point_forecasts(models, "from_stage", horizon)


def route_arima_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_pattern: str | None = None,
) -> DataFrame:
    """Fit an ARIMA(1,1,1) model for each route and write the models to ``route_models``."""
    models = forecast.fit_models(
        daily_route_passengers(spark, data_dir, date_pattern=date_pattern)
    )
    return store_parquet(models, output_path(spark, output_dir, "route_models"))


def route_forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_path: str | None = None,
    horizon: int = HORIZON_DAYS,
    date_pattern: str | None = None,
) -> DataFrame:
    """Return forecasts with 95% prediction intervals.

    Models are loaded from ``models_path`` if given. Otherwise, new ones are fitted and stored.
    """
    if models_path is None:
        models = route_arima_fit(spark, data_dir, output_dir, date_pattern)
    else:
        models = spark.read.parquet(models_path)
    return forecast.interval_forecasts(models, horizon=horizon)


def forecast_chart_series(
    spark: SparkSession,
    data_dir: str,
    route: str | None = None,
    first_day: datetime.date = CHART_FIRST_DAY,
    last_day: datetime.date = CHART_LAST_DAY,
    date_pattern: str | None = None,
) -> DataFrame:
    """Combine history and forecast into one time series for the chart, labelled by month."""
    daily_passengers = daily_route_passengers(spark, data_dir, route, date_pattern)
    return forecast.filter_chart_range(
        forecast.history_with_forecast(daily_passengers), first_day, last_day
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON_DAYS,
    date_pattern: str | None = None,
) -> DataFrame:
    """Compare the forecast error on each route's most recent days with two simple baselines."""
    daily_passengers = daily_route_passengers(
        spark, data_dir, date_pattern=date_pattern
    )
    return forecast.backtest(daily_passengers, horizon)


def route_arima_order_search(
    spark: SparkSession, data_dir: str, date_pattern: str | None = None
) -> DataFrame:
    """Fit nine candidate ARIMA orders for each route and flag the best by AIC."""
    return forecast.search_arima_orders(
        daily_route_passengers(spark, data_dir, date_pattern=date_pattern)
    )


def route_weekday_forecast(
    spark: SparkSession,
    data_dir: str,
    route: str | None = None,
    horizon: int = HORIZON_DAYS,
    date_pattern: str | None = None,
) -> DataFrame:
    """Forecast route demand with trend and weekly seasonality, which ARIMA(1,1,1) cannot model."""
    daily_passengers = daily_route_passengers(spark, data_dir, route, date_pattern)
    return forecast.weekday_forecasts(daily_passengers, horizon)


def reconciled_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON_DAYS,
    as_of: datetime.date | None = None,
    half_life_weeks: float = reconciliation.HALF_LIFE_WEEKS,
    output_dir: str | None = None,
    date_pattern: str | None = None,
) -> DataFrame:
    """Build passenger forecasts reconciled across stage pairs, routes, depots and the network.

    Tickets dated after their upload date are excluded and counted in ``misdated_tickets``.
    """
    columns = (DEPOT, ROUTE, *STAGES, DATE, UPLOAD_DATE, *PASSENGERS)
    tickets = read_clean_tickets(spark, data_dir, *columns, date_pattern=date_pattern)
    daily_pairs = reconciliation.aggregate_daily_pairs(tickets)
    misdated_totals = reconciliation.get_misdated_totals(daily_pairs)
    store_parquet(misdated_totals, output_path(spark, output_dir, "misdated_tickets"))
    return reconciliation.build_reconciled_forecast(
        daily_pairs, horizon, half_life_weeks, as_of
    )
