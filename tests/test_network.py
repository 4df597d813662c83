"""Compare the graph algorithms with dense reference implementations on small graphs."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from farestage.operators import cleaning, network, zones
from farestage.plans import planning
from farestage.plans.sql import render_statement
from tests import made_up
from tests.comparison import assert_same_rows, run_sql
from tests.side_by_side import run_cases_concurrently

CHAIN = [f"S{number:02}" for number in random.Random(2).sample(range(40), 40)]

GRAPHS = {
    "dead ends, loops and an island": {
        ("A", "B"): 5,
        ("A", "A"): 2,
        ("B", "C"): 1,
        ("B", ""): 3,
        ("D", "A"): 0,
        ("X", "Y"): 4,
        ("Y", "X"): 9,
    },
    "one-way chain": dict.fromkeys(pairwise(CHAIN[:14]), 1),
    "ring": dict.fromkeys(pairwise("ABCDEFA"), 2),
    "single stage": {("A", "A"): 1},
}


def read_sample_counts(data_dir) -> dict:
    return {
        (a, b): count
        for a, b, count in run_sql(data_dir, render_statement("od_counts"))
    }


def as_matrix(counts: dict, stages: list[str]) -> np.ndarray:
    return np.array(
        [[counts.get((a, b), 0) for b in stages] for a in stages], dtype=float
    )


def assert_is_pagerank(rows, counts: dict) -> None:
    stages = sorted({stage for pair in counts for stage in pair})
    flows = as_matrix(counts, stages)
    outflow = flows.sum(axis=1)
    flows[outflow == 0] = 1
    transition_matrix = 0.85 * flows / flows.sum(axis=1, keepdims=True) + 0.15 / len(
        stages
    )
    scores = np.linalg.matrix_power(transition_matrix, 512)[0]
    assert_same_rows(rows, zip(stages, map(int, outflow), scores), tolerance=1e-10)


def assert_zones_near_local_optimum(rows, counts: dict, catchments_df) -> None:
    edges = {(a, b): count for (a, b), count in counts.items() if a != b and count}
    stages, degrees, names, modularities = map(list, zip(*sorted(rows)))
    assert stages == sorted({stage for pair in edges for stage in pair})
    adjacency = as_matrix(edges, stages) + as_matrix(edges, stages).T
    assert degrees == adjacency.sum(axis=1).tolist()
    modularity_matrix = (
        adjacency / adjacency.sum() - np.outer(degrees, degrees) / adjacency.sum() ** 2
    )

    def modularity(labels) -> float:
        return modularity_matrix[np.equal.outer(labels, labels)].sum()

    assert modularities == pytest.approx([modularity(names)] * len(stages), abs=1e-12)
    catchments = dict(catchments_df.select("stage", "catchment").collect())
    assert modularities[0] >= max(
        0, modularity([catchments[stage] for stage in stages]) - 0.01
    )
    assert all(stages[names.index(name)] == name for name in names)
    moves = [
        [*names[:index], zone, *names[index + 1 :]]
        for index in range(len(stages))
        for zone in {*names, "a new zone"}
    ]
    merges = [
        [a if name == b else name for name in names]
        for a, b in combinations(set(names), 2)
    ]
    assert max(map(modularity, moves + merges)) <= modularities[0] + 0.004


@pytest.mark.parametrize("name", GRAPHS)
def test_pagerank_matches_dense_reference(request, spark, name):
    def check(name: str) -> None:
        result_df = network.compute_stage_pagerank(
            made_up.make_pair_counts_df(spark, GRAPHS[name])
        )
        assert_is_pagerank(result_df.collect(), GRAPHS[name])

    run_cases_concurrently(request, check)


def test_stage_importance_matches_pagerank_on_sample_data(spark, sample_dir):
    result_df = planning.stage_importance(spark, sample_dir)
    assert_is_pagerank(result_df.collect(), read_sample_counts(sample_dir))


def test_catchments_follow_long_chains_and_cycles(spark):
    path_into_cycle = [*CHAIN[:25], CHAIN[12]]
    chain = CHAIN[25:]
    counts = dict.fromkeys([*pairwise(path_into_cycle), *pairwise(chain)], 2)
    counts |= {(CHAIN[0], chain[0]): 1, ("ALONE", "ALONE"): 9}
    result_df = network.find_catchments(
        made_up.make_pair_counts_df(spark, counts)
    ).drop("main_destination")
    groups = (CHAIN[:25], chain, ["ALONE"])
    expected = [(stage, min(group), len(group)) for group in groups for stage in group]
    assert_same_rows(result_df.collect(), expected)


def test_hub_reach_minimizes_hops_and_distance_independently(spark):
    hub, *_, terminus = path = CHAIN[:12]
    rides = [(a, b, 1) for a, b in pairwise(path)]
    rides += [
        (hub, terminus, 40),
        (hub, terminus, 60),
        (hub, "NO KMS", "NaN"),
        ("UPSTREAM", hub, 1),
    ]
    rides += [(" ", hub, kms) for kms in range(9)]
    rows = [made_up.ticket(origin=a, destination=b, kms=kms) for a, b, kms in rides]
    result_df = network.compute_hub_reach(
        cleaning.clean_tickets(made_up.make_df(spark, "tickets", rows))
    )
    expected = [(stage, hub, hops, float(hops)) for hops, stage in enumerate(path[:-1])]
    expected += [(terminus, hub, 1, 11.0)]
    expected += [("NO KMS", hub, None, None), ("UPSTREAM", hub, None, None)]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_hub_reach_matches_bellman_ford(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pairs = run_sql(
        data_dir,
        f"""SELECT from_stage, to_stage, count(*), avg(distance) FILTER (distance > 0)
        FROM ({render_statement("ticket_facts")}) WHERE '' NOT IN (from_stage, to_stage) GROUP BY ALL""",
    )
    stages = {stage for pair in pairs for stage in pair[:2]}
    outflow = Counter()
    for origin, _, ticket_count, _ in pairs:
        outflow[origin] += ticket_count
    hub = min(outflow, key=lambda stage: (-outflow[stage], stage))
    distances = {hub: (0, 0.0)}
    for a, b, _, kms in pairs * len(stages):
        if a in distances and kms:
            candidate = (distances[a][0] + 1, distances[a][1] + kms)
            distances[b] = tuple(map(min, candidate, distances.get(b, candidate)))
    expected = [(stage, hub, *distances.get(stage, (None, None))) for stage in stages]
    assert_same_rows(planning.hub_reach(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("name", ["dead ends, loops and an island", "ring"])
def test_zone_modularity_is_near_local_optimum(spark, name):
    pairs_df = made_up.make_pair_counts_df(spark, GRAPHS[name])
    zones_df = zones.detect_travel_zones(pairs_df)
    assert_zones_near_local_optimum(
        zones_df.collect(), GRAPHS[name], network.find_catchments(pairs_df)
    )


def test_zone_modularity_is_near_local_optimum_on_sample_data(spark, sample_dir):
    zones_df = planning.travel_zones(spark, sample_dir)
    catchments_df = planning.stage_catchments(spark, sample_dir)
    assert_zones_near_local_optimum(
        zones_df.collect(), read_sample_counts(sample_dir), catchments_df
    )


def test_zone_flows_can_use_stored_zones(spark, tmp_path):
    made_up.add_file(tmp_path, "tickets", [made_up.ticket()])
    spark.sql("SELECT 'B' AS stage, 'EAST' AS zone_name").write.parquet(
        str(tmp_path / "zones")
    )
    flows_df = planning.od_zone_flows(spark, str(tmp_path), str(tmp_path / "zones"))
    assert flows_df.collect() == [("A", "EAST", 1, 1.0)]


def test_shortest_path_search_stops_at_farthest_target(spark):
    edges_df = made_up.make_pair_counts_df(spark, dict.fromkeys(pairwise(CHAIN), 1))
    targets_df = spark.createDataFrame(
        [(CHAIN[0], CHAIN[2])], "start string, stage string"
    )
    sources_df = targets_df.selectExpr("start AS stage")
    result_df = network.compute_shortest_distances(
        edges_df, sources_df, ["ticket_count"], targets_df
    )
    assert_same_rows(
        result_df.collect(), [(CHAIN[0], CHAIN[hops], hops) for hops in range(3)]
    )


def test_zone_detection_finds_communities_spanning_multiple_catchments(spark):
    towns = ["ABCD", "EFGH", "IJKL"]
    counts = {pair: 10 for town in towns for pair in combinations(town, 2)}
    counts |= {
        (t[a], t[b]): 11 for t in towns for a, b in [(0, 1), (1, 0), (2, 3), (3, 2)]
    }
    counts |= {("D", "E"): 1, ("H", "I"): 1}
    pairs_df = made_up.make_pair_counts_df(spark, counts | {("Z", "Z"): 3})
    zones_df = zones.detect_travel_zones(pairs_df)
    expected = [(stage, town[0]) for town in towns for stage in town]
    assert_same_rows(zones_df.select("stage", "zone_name").collect(), expected)
    assert_same_rows(
        zones.aggregate_zone_flows(pairs_df, zones_df).collect(),
        [
            ("A", "A", 84, 84 / 85),
            ("A", "E", 1, 1 / 85),
            ("E", "E", 84, 84 / 85),
            ("E", "I", 1, 1 / 85),
            ("I", "I", 84, 1.0),
            ("Z", "Z", 3, 1.0),
        ],
    )
