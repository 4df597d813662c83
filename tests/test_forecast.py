"""Test fitted models and forecasts against a dense linear algebra reference implementation."""

import datetime
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from farestage.functions import arma
from farestage.operators import forecast
from farestage.plans import forecasts, steps
from farestage.plans.sql import render_statement
from tests import dense_arma, made_up
from tests.comparison import assert_same_rows, run_sql

GRID = np.arange(-19, 20) / 20
FIRST_DAY = datetime.date(2023, 10, 20)


def make_synthetic_series() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    return {
        "one day": np.array([7]),
        "three days": np.array([1, 9, 4]),
        "four days": np.array([1, 9, 4, 6]),
        "constant": np.full(50, 5),
        "constant at first": np.array([5] * 20 + [6, 9] * 15),
        "straight line": np.arange(1, 46),
        "zigzag": np.array([1, 20] * 22),
        "one spike": np.array([2] * 30 + [2_000_000] + [2] * 20),
        "weekends only": np.array(([30, 35] + [0] * 5) * 7 + [30]),
        "noisy": rng.poisson(40, 60),
        "wandering": 500 + np.cumsum(rng.integers(-9, 10, 60)),
    }


SERIES = make_synthetic_series()


def day(index: int) -> datetime.date:
    return FIRST_DAY + datetime.timedelta(index)


def group_rows(df, order_by: str = "step") -> dict[str, list]:
    groups = defaultdict(list)
    for row in df.orderBy(order_by).collect():
        groups[row[0]].append(row)
    return groups


def expected_status(series: np.ndarray) -> str:
    return "too_short" if len(series) < 4 else "ok" if np.ptp(series) else "constant"


def fit(series, orders) -> list[list[dict]]:
    sparse_series = [arma.Series(len(y), np.flatnonzero(y), y[y != 0]) for y in series]
    return arma.fit(sparse_series, orders)


def assert_is_local_maximum(
    differences: np.ndarray, ar, ma, log_likelihood: float
) -> None:
    """Assert that no in-bounds 0.001 step in the partial autocorrelations improves the likelihood."""

    def to_pacf(coeffs) -> list[float]:
        return (
            [coeffs[0] / (1 - coeffs[1]), coeffs[1]]
            if len(coeffs) == 2
            else list(coeffs)
        )

    def to_coeffs(pacf) -> np.ndarray:
        return np.array([pacf[0] * (1 - pacf[1]), pacf[1]] if len(pacf) == 2 else pacf)

    fitted_pacf = np.array(to_pacf(ar) + to_pacf(np.negative(ma)))
    for delta in product((-1e-3, 0, 1e-3), repeat=len(fitted_pacf)):
        perturbed_pacf = np.clip(fitted_pacf + delta, -0.999, 0.999)
        model = (
            differences,
            to_coeffs(perturbed_pacf[: len(ar)]),
            -to_coeffs(perturbed_pacf[len(ar) :]),
        )
        assert dense_arma.precise_log_likelihood(*model) <= log_likelihood + 1e-3


def max_grid_log_likelihood(differences: np.ndarray, p: int = 1, q: int = 1) -> float:
    candidates = product(product(GRID, repeat=p), product(GRID, repeat=q))
    return max(dense_arma.log_likelihood(differences, ar, ma) for ar, ma in candidates)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tickets = [
        made_up.ticket(route=name, origin=name, date=day(index), adults=passengers)
        for name, series in SERIES.items()
        for index, passengers in enumerate(series)
        if passengers
    ]
    tickets.append(made_up.ticket(route="undated", origin="undated", date="soon"))
    return made_up.write_tables(tmp_path_factory.mktemp("series"), tickets=tickets)


def test_fitted_likelihood_is_at_least_grid_search_maximum(spark, data_dir):
    models = forecasts.route_arima_fit(spark, data_dir).collect()
    assert sorted(model.route_name for model in models) == sorted(SERIES)
    for model in models:
        series = SERIES[model.route_name]
        assert (model.status, model.n_days) == (expected_status(series), len(series))
        assert (model.last_date, model.last_value) == (day(len(series) - 1), series[-1])
        if model.status != "ok":
            assert (
                model.phi == model.theta == model.sigma2 == model.next_difference == 0
            )
            continue
        model_args = (np.diff(series), [model.phi], [model.theta])
        assert max(abs(model.phi), abs(model.theta)) < 1
        assert (
            dense_arma.log_likelihood(*model_args)
            >= max_grid_log_likelihood(np.diff(series)) - 1e-6
        )
        assert model.sigma2 == pytest.approx(dense_arma.noise_variance(*model_args))


@pytest.mark.parametrize(
    "job", [forecasts.route_demand_forecast, forecasts.origin_demand_forecast]
)
def test_forecasts_match_conditional_mean_of_fitted_model(spark, data_dir, job):
    results = group_rows(job(spark, data_dir))
    assert sorted(map(str.lower, results)) == sorted(SERIES)
    for name, rows in results.items():
        series = SERIES[name.lower()]
        expected = dense_arma.forecast(series, rows[0].phi, rows[0].theta, 30)
        assert [row.forecast for row in rows] == pytest.approx(expected, abs=1e-5)
        assert [row.forecast_date for row in rows] == [
            day(len(series) + n) for n in range(30)
        ]


def test_sample_route_forecasts_match_reference(spark, sample_dir):
    series = defaultdict(list)
    for name, _, passengers, _ in sorted(
        run_sql(sample_dir, render_statement("daily_route_series"))
    ):
        series[name].append(passengers)
    results = group_rows(forecasts.route_demand_forecast(spark, sample_dir))
    assert results.keys() == series.keys()
    for name, rows in results.items():
        expected = dense_arma.forecast(series[name], rows[0].phi, rows[0].theta, 30)
        assert [row.forecast for row in rows] == pytest.approx(expected, abs=1e-6)


def test_route_filter_does_not_change_forecast(spark, data_dir):
    single_route_df = forecasts.route_demand_forecast(
        spark, data_dir, route="noisy", horizon=5
    )
    all_routes_df = forecasts.route_demand_forecast(spark, data_dir, horizon=5)
    assert_same_rows(single_route_df.collect(), group_rows(all_routes_df)["noisy"])


def test_recovers_known_coefficients_from_long_series():
    noise = np.random.default_rng(5).normal(0, 3, 3000)
    values = np.zeros_like(noise)
    for t in range(1, len(values)):
        values[t] = 0.6 * values[t - 1] + noise[t] + 0.3 * noise[t - 1]
    [[model]] = fit([values], [(1, 1)])
    assert model["ar"] + model["ma"] == pytest.approx([0.6, 0.3], abs=0.05)
    assert model["sigma2"] == pytest.approx(9, rel=0.1)


def test_skipping_long_zero_runs_does_not_change_fit(monkeypatch):
    differences = np.diff([3, *[0] * 1600, *SERIES["noisy"]]).astype(float)
    [[optimized]] = fit([differences], [(1, 1)])
    monkeypatch.setattr(arma, "_NEGLIGIBLE", 0)
    [[baseline]] = fit([differences], [(1, 1)])
    assert all(
        optimized[name] == pytest.approx(baseline[name], rel=1e-9) for name in baseline
    )


def test_packed_series_stays_sparse_with_far_future_date(spark, tmp_path):
    dates = ["2023-10-01", "2023-10-02", "2023-10-05", "9999-01-01"]
    made_up.add_file(
        tmp_path, "tickets", [made_up.ticket(route="R", date=date) for date in dates]
    )
    [row] = forecast.pack_series(
        forecasts.daily_route_passengers(spark, str(tmp_path))
    ).collect()
    assert (row.last_date, row.n_days) == (datetime.date(9999, 1, 1), 2_912_902)
    assert [entry.day for entry in row.days] == [0, 1, 4, 2_912_901]


def test_prediction_intervals_use_stored_models_without_tickets(
    spark, data_dir, empty_dir, tmp_path
):
    models = group_rows(
        forecasts.route_arima_fit(spark, data_dir, str(tmp_path)), "route_name"
    )
    models_path = str(tmp_path / "route_models")
    results = group_rows(
        forecasts.route_forecast_intervals(spark, empty_dir, models_path=models_path)
    )
    assert results.keys() == models.keys()
    for name, rows in results.items():
        [model] = models[name]
        impulse_response = [1] + [
            (model.phi + model.theta) * model.phi**lag for lag in range(29)
        ]
        margins = 1.96 * np.sqrt(
            model.sigma2 * np.cumsum(np.cumsum(impulse_response) ** 2)
        )
        point_forecasts = dense_arma.forecast(SERIES[name], model.phi, model.theta, 30)
        assert [row.lower_bound for row in rows] == pytest.approx(
            point_forecasts - margins, abs=1e-4
        )
        assert [row.upper_bound for row in rows] == pytest.approx(
            point_forecasts + margins, abs=1e-4
        )


def test_backtest_fits_on_training_data_only(spark, data_dir):
    rows = forecasts.forecast_backtest(spark, data_dir).collect()
    assert {row.route_name for row in rows} == {
        name for name in SERIES if len(SERIES[name]) >= 44
    }
    for row in rows:
        training, holdout = np.split(SERIES[row.route_name], [-30])
        if np.ptp(training):
            [[model]] = fit([np.diff(training).astype(float)], [(1, 1)])
            assert [row.phi, row.theta] == pytest.approx(model["ar"] + model["ma"])
        else:
            assert row.phi == row.theta == 0
        predictions = (
            dense_arma.forecast(training, row.phi, row.theta, 30),
            training[-1],
            np.resize(training[-7:], 30),
        )
        assert row.train_days == len(training)
        assert row[-3:] == pytest.approx(
            [np.abs(holdout - pred).mean() for pred in predictions]
        )


def test_order_search(spark, data_dir):
    results = group_rows(forecasts.route_arima_order_search(spark, data_dir), "aic")
    eligible_routes = {
        name for name, series in SERIES.items() if len(series) >= 28 and np.ptp(series)
    }
    assert set(results) == eligible_routes
    for name, rows in results.items():
        differences = np.diff(SERIES[name])
        fits = {(row.ar_order, row.ma_order): row for row in rows}
        assert sorted(fits) == list(product(range(3), repeat=2))
        assert [row.is_best for row in rows] == [True] + [False] * 8
        for (p, q), row in fits.items():
            expected = dense_arma.precise_log_likelihood(differences, row.ar, row.ma)
            assert row.log_likelihood == pytest.approx(expected, abs=1e-4)
            assert row.aic == pytest.approx(2 * (p + q + 1 - row.log_likelihood))
            assert_is_local_maximum(differences, row.ar, row.ma, row.log_likelihood)
            roots = [*np.roots([1, *np.negative(row.ar)]), *np.roots([1, *row.ma])]
            assert all(abs(root) < 1 for root in roots)
            for nested_order in product(range(p + 1), range(q + 1)):
                assert row.log_likelihood >= fits[nested_order].log_likelihood - 1e-6
            if max(p, q) <= 1:
                assert (
                    row.log_likelihood
                    >= max_grid_log_likelihood(differences, p, q) - 1e-6
                )


def test_optimizer_reaches_local_maximum_on_narrow_likelihood_ridges():
    rng = np.random.default_rng(1)
    series = [
        np.diff(rng.poisson([40] * 5 + [25, 9], (6, 7)).ravel()) for _ in range(12)
    ]
    for differences, [model] in zip(series, fit(series, [(2, 2)])):
        assert_is_local_maximum(
            differences, model["ar"], model["ma"], model["log_likelihood"]
        )


def test_likelihood_does_not_decrease_with_model_order():
    rng = np.random.default_rng(0)
    orders = list(product(range(3), repeat=2))
    series = [np.diff(rng.poisson(3, 28)).astype(float) for _ in range(150)]
    for models in fit(series, orders):
        log_likelihoods = np.reshape(
            [model["log_likelihood"] for model in models], (3, 3)
        )
        assert (
            min(
                np.diff(log_likelihoods, axis=0).min(),
                np.diff(log_likelihoods, axis=1).min(),
            )
            > -1e-6
        )


def test_weekday_forecasts_match_least_squares_fit(spark, data_dir):
    results = group_rows(forecasts.route_weekday_forecast(spark, data_dir))
    assert set(results) == {name for name in SERIES if len(SERIES[name]) >= 14}
    for name, rows in results.items():
        days = np.arange(len(SERIES[name]) + 30)
        design_matrix = np.column_stack([days, np.eye(7)[days % 7]])
        coeffs = np.linalg.lstsq(design_matrix[:-30], SERIES[name])[0]
        assert [row.forecast for row in rows] == pytest.approx(
            design_matrix[-30:] @ coeffs, abs=1e-6
        )
        assert [row.forecast_date for row in rows] == [
            day(int(index)) for index in days[-30:]
        ]
        assert rows[0].daily_trend == pytest.approx(coeffs[0], abs=1e-8)


def test_chart_date_filter_is_applied_after_fitting_full_series(spark, data_dir):
    history_rows = [
        (name, "history", day(index), int(passengers), None)
        for name, series in SERIES.items()
        for index, passengers in enumerate(series)
    ]
    forecast_rows = [
        (row.route_name, "forecast", row.forecast_date, None, row.forecast)
        for row in forecasts.route_demand_forecast(spark, data_dir).collect()
    ]
    assert_same_rows(
        steps.history_with_forecast(spark, data_dir).collect(),
        history_rows + forecast_rows,
    )

    first_day = datetime.date(2023, 11, 5)
    expected = [
        (*row, row[2].replace(day=1), f"{row[2]:%b}")
        for row in history_rows + forecast_rows
        if first_day <= row[2] <= datetime.date(2023, 12, 31)
    ]
    chart_df = forecasts.forecast_chart_series(spark, data_dir, first_day=first_day)
    assert_same_rows(chart_df.collect(), expected)


def test_forecast_rejects_zero_horizon(spark):
    with pytest.raises(ValueError):
        forecast.with_forecast_days(spark.range(1), horizon=0)


def test_returns_route_forecast_for_each_request_with_data(spark, awkward_dir):
    requests = run_sql(awkward_dir, render_statement("requested_route_status"))
    all_forecasts = forecasts.route_demand_forecast(
        spark, awkward_dir, horizon=3
    ).collect()
    expected = [
        (request_id, *row[:5])
        for request_id, route, *_ in requests
        for row in all_forecasts
        if row.route_name == route
    ]
    assert 0 < len(expected) < 3 * len(requests)
    assert_same_rows(
        forecasts.requested_route_forecasts(spark, awkward_dir, 3).collect(), expected
    )
