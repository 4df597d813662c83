"""Check stage charts against dense least squares and withdrawals against breadth-first search."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from farestage.operators import withdrawal
from farestage.plans import planning
from farestage.plans.sql import render_statement
from tests import made_up
from tests.comparison import assert_same_rows, run_sql
from tests.volumes import measure_shuffle_bytes

FACTS_SUBQUERY = f"({render_statement('ticket_facts')})"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def expected_min_rides(routes: list[set], origin: str, dest: str) -> int | None:
    reached = {origin}
    for rides in range(1, len(routes) + 1):
        reached = reached.union(*(stages for stages in routes if stages & reached))
        if dest in reached:
            return rides
    return None


def test_withdrawal_impact_matches_breadth_first_search(large_spark, data_dir):
    rows = run_sql(
        data_dir, "SELECT route_ucode, list(stage_ucode) FROM route_stages GROUP BY 1"
    )
    routes = {route: set(stages) for route, stages in rows}
    expected = Counter()
    for route, origin, dest in run_sql(
        data_dir, f"SELECT COLUMNS('_ucode') FROM {FACTS_SUBQUERY}"
    ):
        if origin != dest and {origin, dest} <= routes.get(route, set()):
            remaining = [stages for name, stages in routes.items() if name != route]
            expected[route, expected_min_rides(remaining, origin, dest)] += 1
    actual = planning.route_withdrawal_impact(large_spark, data_dir).collect()
    assert expected and {row[:2]: row.n_tickets for row in actual} == expected


def assert_withdrawal_impact(spark, directory, routes: dict, sales: list) -> None:
    rows = [
        (name, *stop, 0.0)
        for name, stages in routes.items()
        for stop in enumerate(stages)
    ]
    tickets = [
        made_up.ticket(route_code=r, origin_code=a, destination_code=b)
        for r, a, b in sales
    ]
    data_dir = made_up.write_tables(directory, tickets=tickets, route_stages=rows)
    remaining = {
        route: [set(routes[name]) for name in routes if name != route]
        for route in routes
    }
    expected = Counter(
        (route, expected_min_rides(remaining[route], *od)) for route, *od in sales
    )
    actual = planning.route_withdrawal_impact(spark, data_dir).collect()
    assert {row[:2]: row.n_tickets for row in actual} == expected


def test_withdrawal_impact_avoids_per_route_fan_out_at_hubs(large_spark, tmp_path):
    routes = {
        f"R{n}": ["hub", *(f"{n}-{stop}" for stop in range(4))] for n in range(300)
    }
    sales = [(name, "hub", stages[1]) for name, stages in routes.items()]
    sales += [(name, dest, origin) for name, origin, dest in sales]
    shuffle_bytes = measure_shuffle_bytes(
        large_spark,
        lambda: assert_withdrawal_impact(large_spark, tmp_path, routes, sales),
    )
    assert shuffle_bytes < 4000 * len(routes)


def test_withdrawal_impact_finds_transfers_at_non_hub_stages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(withdrawal, "LIKELY_CHANGES", 1)
    rng = random.Random(3)
    stages = [str(code) for code in range(30)]
    routes = {f"R{n}": rng.sample(stages, 4) for n in range(18)}
    sales = [(name, *od) for name in routes for od in permutations(routes[name], 2)]
    assert_withdrawal_impact(spark, tmp_path, routes, sales)


def test_stage_chart_matches_dense_least_squares(large_spark, data_dir):
    rides = run_sql(
        data_dir,
        rf"""SELECT etd_route_no_ucode, etd_trip_direction, distance,
            TRY_CAST(regexp_extract(COLUMNS('stage_ucode'), '^ *(\+?\d+)(\.\d*)? *$', 1) AS INTEGER)
        FROM {FACTS_SUBQUERY}
        WHERE etd_trip_direction IN ('UP', 'DOWN') AND distance > 0 AND isfinite(distance)""",
    )
    routes = defaultdict(lambda: defaultdict(list))
    expected = []
    for route, direction, kms, start, end in rides:
        if route and start and end and start != end:
            routes[route][(start, end) if direction == "UP" else (end, start)].append(
                kms
            )
    for route, pairs in routes.items():
        codes = np.unique(list(pairs))
        design = np.array(
            [1.0 * (codes == second) - (codes == first) for first, second in pairs]
        )
        weights = np.sqrt([len(distances) for distances in pairs.values()])
        medians = [statistics.median(distances) for distances in pairs.values()]
        positions = np.linalg.lstsq(design * weights[:, None], weights * medians)[0]
        connected = np.linalg.matrix_power(design.T @ design != 0, len(codes))
        expected += [
            (
                route,
                int(code),
                int(codes[component].min()),
                float(pos - positions[component].min()),
            )
            for code, pos, component in zip(codes, positions, connected)
        ]
    actual_df = planning.route_stage_chart(large_spark, data_dir).drop("filed_km")
    assert expected
    assert_same_rows(actual_df.collect(), expected, tolerance=1e-6)
