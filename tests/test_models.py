"""Validate fitted models and estimates against brute-force references or held-out days."""

import datetime
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from farestage.operators import (
    cleaning,
    destinations,
    distribution,
    profiles,
    reconciliation,
)
from farestage.plans import forecasts, planning, revenue, ridership
from farestage.plans.sql import render_statement
from tests import made_up
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import ticket

FACTS_SUBQUERY = f"({render_statement('ticket_facts')})"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def clean(spark, rows: list[dict]):
    return cleaning.clean_tickets(made_up.make_df(spark, "tickets", rows))


def run_reconciled_forecast(spark, rows: list[dict], **options):
    daily_pairs_df = reconciliation.aggregate_daily_pairs(clean(spark, rows))
    return reconciliation.build_reconciled_forecast(daily_pairs_df, **options)


def totals_by_endpoint(axis: int, counts: dict) -> Counter:
    totals = Counter()
    for pair, count in counts.items():
        totals[pair[axis]] += count
    return totals


def test_balancing_matches_iterative_proportional_fitting(spark, data_dir):
    current = {
        (a, b): count
        for a, b, count in run_sql(data_dir, render_statement("od_counts"))
    }
    targets = [totals_by_endpoint(axis, current) for axis in (0, 1)]
    seed_query = "SELECT from_stage, to_stage, sum(passenger_count) FROM stored_pairs GROUP BY ALL"
    seed_counts = {
        (a, b): count
        for a, b, count in run_sql(data_dir, seed_query)
        if min(count, targets[0][a], targets[1][b]) > 0
    }
    cells = seed_counts
    for axis in (0, 1) * 20:
        sums = totals_by_endpoint(axis, cells)
        cells = {
            pair: cells[pair] * targets[axis][pair[axis]] / sums[pair[axis]]
            for pair in cells
        }
    expected = [(*pair, seed_counts[pair], cells[pair]) for pair in cells]
    assert_same_rows(planning.od_growth_balancing(spark, data_dir).collect(), expected)


def test_balancing_broadcasts_factors_but_not_pairs(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    counts = {(f"S{a}", f"S{b}"): 80 * a + b + 1 for a in range(80) for b in range(80)}
    pairs_df = made_up.make_pair_counts_df(spark, counts)
    seed_df = pairs_df.withColumnRenamed("ticket_count", "passenger_count")
    assert distribution.balance_to_totals(seed_df, pairs_df, sweeps=4).count() == len(
        counts
    )
    broadcasts = re.findall(
        r"(?s)BroadcastExchange.*?FileScan parquet \[(.*?)\]", "".join(plans)
    )
    assert broadcasts and not any("stored_count" in columns for columns in broadcasts)


def test_gravity_model_matches_least_squares_fit(spark, data_dir):
    pairs = run_sql(
        data_dir,
        f"""SELECT from_stage, to_stage, count(*), avg(distance) FROM {FACTS_SUBQUERY}
        WHERE etd_ticket_no IS NOT NULL AND from_stage <> to_stage AND distance > 0 GROUP BY ALL""",
    )
    counts = {(a, b): count for a, b, count, _ in pairs}
    outflow, inflow = (totals_by_endpoint(axis, counts) for axis in (0, 1))
    design = np.log([[math.e, outflow[a], inflow[b], kms] for a, b, _, kms in pairs])
    log_counts = np.log(list(counts.values()))
    coefficients, [residual], *_ = np.linalg.lstsq(design, log_counts)
    expected = (
        len(pairs),
        *coefficients,
        1 - residual / (log_counts.var() * len(pairs)),
    )
    assert_same_rows(planning.gravity_model_fit(spark, data_dir).collect(), [expected])


@pytest.mark.parametrize(
    "rides",
    [
        [("A", "B", 1), ("A", "C", 2), ("B", "C", 4)],
        [(a, b, 0.1) for a, b in "AB AB AB AC BC BD CD CD DA DB".split()],
        [("HUB", stage, kms) for kms, stage in enumerate("ABBCCCDE", start=1)],
    ],
    ids=["too few pairs", "one distance", "one origin"],
)
def test_gravity_model_is_null_without_unique_solution(spark, rides):
    rows = [
        ticket(ticket_no=ticket_no, origin=a, destination=b, kms=kms)
        for ticket_no, (a, b, kms) in enumerate(rides)
    ]
    n_pairs = len({ride[:2] for ride in rides})
    assert distribution.fit_gravity_model(clean(spark, rows)).first() == (
        n_pairs,
        *[None] * 5,
    )


def test_gravity_model_r_squared_is_null_for_constant_counts(large_spark):
    pairs = [(a, b) for a, b in combinations(range(14), 2) if (a + b) % 5]
    rows = [
        ticket(ticket_no=ticket_no, origin=a, destination=b, kms=1 + a * b % 7)
        for a, b in pairs
        for ticket_no in range(7)
    ]
    result_df = distribution.fit_gravity_model(clean(large_spark, rows))
    assert_same_rows(
        result_df.collect(), [(len(pairs), math.log(7), 0.0, 0.0, 0.0, None)]
    )


def test_stage_clustering_converges(spark, data_dir):
    boardings = defaultdict(lambda: np.zeros(24))
    query = (
        f"SELECT from_stage, hour(clock) FROM {FACTS_SUBQUERY} WHERE clock IS NOT NULL"
    )
    for stage, hour in run_sql(data_dir, query):
        boardings[stage][hour] += 1
    rows = planning.stage_profile_clusters(spark, data_dir).collect()
    stages, totals, shares, clusters, distances = map(np.array, zip(*rows))
    assert dict(zip(stages, totals)) == {
        stage: hours.sum() for stage, hours in boardings.items()
    }
    assert shares * totals[:, None] == pytest.approx(
        np.array([boardings[s] for s in stages])
    )
    assert set(clusters) == set(range(6))
    centroids = np.array(
        [shares[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    centroid_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        centroid_distances[range(len(rows)), clusters], abs=1e-12
    )
    assert centroid_distances.min(axis=1).sum() >= 0.995 * distances.sum()


def test_one_cluster_per_profile_when_fewer_profiles_than_clusters(spark):
    rows = [ticket(origin=f"S{n}", time=f"0{n % 3}:15") for n in range(12)]
    result = profiles.cluster_profiles(
        profiles.build_hourly_profiles(clean(spark, rows))
    ).collect()
    assert Counter(row.cluster_id for row in result) == {0: 4, 1: 4, 2: 4}
    assert {row.squared_distance for row in result} == {0}


def test_approx_card_riders_are_within_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in run_sql(data_dir, render_statement("exact_card_riders"))
    }
    rows = ridership.approx_card_riders(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, exact[key][0]) for key in exact]
    )
    assert all(
        row.riders == pytest.approx(exact[row[:2]][1], rel=0.05, abs=2) for row in rows
    )


def test_network_rider_count_deduplicates_cards_across_routes(spark, tmp_path):
    rows = [
        ticket(route=route, date="2023-10-02", card_no=card)
        for route, first_card in (("A", 1), ("B", 10_001))
        for card in range(first_card, first_card + 20_000)
    ]
    result_df = ridership.approx_card_riders(
        spark, made_up.write_tables(tmp_path, tickets=rows)
    )
    riders = {row.route_name: row.riders for row in result_df.collect()}
    assert riders == pytest.approx({"A": 20_000, "B": 20_000, None: 30_000}, rel=0.03)


def test_fare_quantile_rank_error_is_within_half_a_percentile(spark, data_dir):
    rates = dict(
        run_sql(
            data_dir,
            f"""SELECT etd_bus_type_name, list_sort(list(etd_amount / etd_kms)) FROM {FACTS_SUBQUERY}
            WHERE isfinite(etd_amount) AND isfinite(etd_kms) AND etd_kms > 0 GROUP BY 1""",
        )
    )
    rows = revenue.approx_fare_quantiles(spark, data_dir).collect()
    expected = [
        (key, pct, len(rates[key])) for key in rates for pct in (5, 25, 50, 75, 95, 99)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for bus_type, pct, count, estimate in rows:
        min_rank = max(math.floor((pct - 0.5) * count / 100), 1)
        max_rank = min(math.ceil((pct + 0.5) * count / 100), count)
        assert (
            rates[bus_type][min_rank - 1] <= estimate <= rates[bus_type][max_rank - 1]
        )


def test_destination_prediction_beats_most_frequent_baseline(spark, sample_dir):
    rides = run_sql(
        sample_dir,
        f"""SELECT ticket_date >= max(ticket_date) OVER () - 13,
            etd_rfid_cardno, route_name, etd_trip_direction, from_stage, to_stage
        FROM {FACTS_SUBQUERY} WHERE etd_rfid_cardno > 0 AND ticket_date IS NOT NULL ORDER BY to_stage""",
    )
    train = defaultdict(Counter)
    holdout = defaultdict(Counter)
    for is_holdout, *boarding, destination in rides:
        (holdout[tuple(boarding)] if is_holdout else train[boarding[-1]])[
            destination
        ] += 1
    rows = ridership.destination_prediction(spark, sample_dir).collect()
    assert_same_rows(
        [row[:5] for row in rows], [(*key, holdout[key].total()) for key in holdout]
    )
    assert all(row.hits == holdout[row[:4]][row.predicted_stage] for row in rows)
    assert {row.predicted_stage for row in rows} <= set().union(*train.values())
    most_frequent = {
        origin: max(counts, key=counts.get) for origin, counts in train.items()
    }
    baseline = sum(holdout[key][most_frequent.get(key[-1])] for key in holdout)
    assert sum(row.hits for row in rows) > 1.5 * baseline


def test_predictions_use_card_history_and_return_trips_without_label_leakage(spark):
    train = [(1, "HOME", "WORK")] * 3 + [
        (card, "HOME", "MALL") for card in (2, 3, 4, 5)
    ]
    train += [(2, "MALL", "HOME"), (6, "MISSPELT", "WORK")]
    holdout = [(1, "HOME"), (1, "WORK"), (6, "WORK"), (9, "HOME"), (9, "UNSEEN")]
    rows = [
        ticket(
            ticket_no=ticket_no,
            card_no=card,
            origin=a,
            destination=b,
            date="2023-10-01",
        )
        for ticket_no, (card, a, b) in enumerate(train)
    ]
    rows += [
        ticket(card_no=card, origin=a, destination="NEW", date="2023-10-15")
        for card, a in holdout
    ]
    result_df = destinations.evaluate(clean(spark, rows)).orderBy(
        "card_no", "from_stage"
    )
    assert [row.predicted_stage for row in result_df.collect()] == [
        "WORK",
        "HOME",
        *["MALL"] * 3,
    ]


def weekday_medians(data_dir: str, as_of: datetime.date) -> list[float]:
    """Return the weighted median network passenger count per weekday, with a 3-week half-life."""
    totals = dict(
        run_sql(
            data_dir,
            rf"""SELECT ticket_date, sum(people) FROM (
                SELECT *,
                    TRY_CAST(regexp_extract(etd_last_upd_date, '^\d+-\d\d-\d\d$') AS DATE) AS up
                FROM {FACTS_SUBQUERY} WHERE ticket_date IS NOT NULL
                QUALIFY ticket_date <= least(coalesce(up, max(up) OVER ()), DATE '{as_of}')
            ) GROUP BY ALL""",
        )
    )
    start = min(totals)
    end = max(totals)
    medians = [0.0] * 7
    weeks = {(end - day).days // 7 for day in totals}
    for offset in range(7):
        decay = {
            end - datetime.timedelta(7 * week + offset): 0.5 ** (week / 3)
            for week in weeks
        }
        weighted = [
            (max(totals.get(day, 0), 0), decay[day]) for day in decay if day >= start
        ]
        counts, weights = zip(*sorted(weighted, reverse=True))
        median_index = np.argmax(2 * np.cumsum(weights) >= sum(weights))
        medians[(end.weekday() - offset) % 7] = float(counts[median_index])
    return medians


def test_reconciled_forecast_is_coherent_across_hierarchy_levels(spark, data_dir):
    as_of = datetime.date(2023, 11, 28)
    rows = forecasts.reconciled_demand_forecast(spark, data_dir, as_of=as_of).collect()
    depths = {"network": 0, "depot": 1, "route": 2, "stage_pair": 4}
    for parent_level, child_level in zip(depths, list(depths)[1:]):
        parent_forecasts, child_totals = {}, Counter()
        for row in rows:
            key = (*row[1 : 1 + depths[parent_level]], row.forecast_date)
            if row.group_level == parent_level:
                parent_forecasts[key] = row.forecast
            elif row.group_level == child_level:
                child_totals[key] += row.forecast
        assert parent_forecasts == pytest.approx(dict(child_totals))
    network = sorted(
        (row.step, row.forecast) for row in rows if row.group_level == "network"
    )
    medians = weekday_medians(data_dir, as_of)
    assert any(medians)
    assert_same_rows(
        network, [(n, medians[(as_of.weekday() + n) % 7]) for n in range(1, 31)]
    )
    assert min(row.forecast for row in rows) >= 0


def test_short_history_is_not_padded_with_empty_weeks(spark):
    rows = [ticket(date=f"2023-10-{day:02}", adults=12) for day in range(1, 11)]
    result_df = run_reconciled_forecast(spark, rows, horizon=7)
    assert [row.forecast for row in result_df.collect()] == pytest.approx([12] * 4 * 7)


def test_misdated_tickets_are_reported_and_do_not_affect_forecast(spark, tmp_path):
    days = [f"2023-10-{day:02}" for day in range(1, 15)]
    rows = [ticket(date=day, upload_date=day, adults=20) for day in days]
    rows.append(ticket(date="1970-01-01", upload_date=days[0], adults=1))
    rows += [
        ticket(
            date="2099-01-01", upload_date=upload_date, adults=500, destination="NEW"
        )
        for upload_date in (days[3], None)
    ]
    made_up.add_file(tmp_path, "tickets", rows)
    result_df = forecasts.reconciled_demand_forecast(
        spark, str(tmp_path), 7, output_dir=str(tmp_path)
    )
    next_week = [(datetime.date(2023, 10, day), 20.0) for day in range(15, 22)]
    assert_same_rows(
        result_df.select("to_stage", "forecast_date", "forecast").collect(),
        [(stage, *row) for stage in (None, None, None, "B") for row in next_week],
    )
    [misdated] = spark.read.parquet(str(tmp_path / "misdated_tickets")).collect()
    assert misdated[3:] == ("NEW", datetime.date(2099, 1, 1), 2, 1000)


@pytest.mark.parametrize(("half_life_weeks", "expected"), [(3, 8.0), (math.inf, 100.0)])
def test_forecast_includes_low_volume_and_older_weeks(spark, half_life_weeks, expected):
    start = datetime.date(2023, 9, 1)
    counts = enumerate([100] * 42 + [8] * 28)
    rows = [
        ticket(date=start + datetime.timedelta(day), adults=count)
        for day, count in counts
    ]
    result_df = run_reconciled_forecast(
        spark, rows, horizon=1, half_life_weeks=half_life_weeks
    )
    assert_same_rows(
        result_df.select("forecast_date", "forecast").collect(),
        [(datetime.date(2023, 11, 10), expected)] * 4,
    )


def test_reconciled_forecast_preserves_weekly_seasonality_despite_missing_day(spark):
    monday = datetime.date(2023, 10, 2)
    weekly_patterns = {
        ("CITY", "B"): [30] * 5 + [6, 3],
        ("CITY", "C"): [10] * 5 + [2, 1],
    }
    weekly_patterns[None, "BEACH"] = [0] * 5 + [20, 25]
    demand = [
        (route, stage, monday + datetime.timedelta(day), pattern[day % 7])
        for (route, stage), pattern in weekly_patterns.items()
        for day in range(72)
        if day != 38
    ]
    rows = [
        ticket(route=r, destination=s, date=day, adults=n)
        for r, s, day, n in demand
        if n
    ]
    as_of = monday + datetime.timedelta(41)
    pairs_df = (
        run_reconciled_forecast(spark, rows, as_of=as_of)
        .filter("group_level = 'stage_pair'")
        .select("route_name", "to_stage", "forecast_date", "forecast")
    )
    holdout = [
        (*key, float(passengers)) for *key, passengers in demand if key[2] > as_of
    ]
    assert_same_rows(pairs_df.collect(), holdout, tolerance=1e-6)
