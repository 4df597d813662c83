"""Test link loads against a brute-force enumeration of all shortest paths."""

from collections import Counter
from itertools import pairwise, product

import pytest

from farestage.operators import assignment, cleaning
from farestage.plans import planning
from farestage.plans.sql import render_statement
from tests import made_up
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import INFINITY, NAN

# A 3x3 grid with many tied paths, an equal-cost shortcut, a disconnected component and invalid links.
ROUTES = [
    list(zip(codes, [0.0, 0.1, 0.2]))
    for codes in ("abc", "def", "ghi", "adg", "beh", "cfi")
]
ROUTES += [
    [("a", 5.0), ("e", 4.8)],
    [("a", 0.0), ("b", 0.7)],
    [("x", 0.0), ("y", 1.0004)],
    [
        ("i", 0.0),
        ("i", 1.0),
        ("x", 1.0),
        ("c", None),
        ("y", NAN),
        ("g", 1.0),
        ("x", INFINITY),
    ],
]
LINKS = {
    pair: 100 for route in ROUTES[:6] for pair in pairwise(code for code, _ in route)
}
LINKS |= {("a", "e"): 200, ("x", "y"): 1000}
LINKS |= {(b, a): metres for (a, b), metres in LINKS.items()}


def brute_force_link_loads(links: dict, od_pairs: list) -> list:
    stages = {stage for link in links for stage in link}
    distance = {
        (a, b): 0 if a == b else INFINITY for a, b in product(stages, stages)
    } | links
    for via, a, b in product(stages, repeat=3):
        distance[a, b] = min(distance[a, b], distance[a, via] + distance[via, b])

    def find_shortest_paths(start: str, end: str) -> list[list]:
        if start == end:
            return [[]]
        return [
            [(a, b), *subpath]
            for (a, b), metres in links.items()
            if a == start and metres + distance[b, end] == distance[a, end]
            for subpath in find_shortest_paths(b, end)
        ]

    loads = Counter()
    for od_pair, ticket_count in Counter(od_pairs).items():
        paths = (
            find_shortest_paths(*od_pair)
            if distance.get(od_pair, INFINITY) < INFINITY
            else []
        )
        for path in paths:
            loads.update(dict.fromkeys(path, ticket_count / len(paths)))
    return [(*link, metres, float(loads[link])) for link, metres in links.items()]


@pytest.mark.parametrize(
    "max_broadcast_links", [1000, 0], ids=["in tasks", "in groups by joins"]
)
def test_tickets_split_equally_over_all_shortest_paths(spark, max_broadcast_links):
    od_pairs = [*product([*"abcdefghixyz", None], repeat=2), *[("a", "i")] * 5]
    rows = [
        made_up.ticket(
            ticket_no=ticket_no, origin_code=origin, destination_code=destination
        )
        for ticket_no, (origin, destination) in enumerate(od_pairs)
    ]
    stages = [
        (f"R{route_index}", 3 * stage_index + 1, code, km)
        for route_index, route in enumerate(ROUTES)
        for stage_index, (code, km) in enumerate(route)
    ]
    result = assignment.assign_to_links(
        cleaning.clean_tickets(made_up.make_df(spark, "tickets", rows)),
        made_up.make_df(spark, "route_stages", stages),
        max_broadcast_links,
        max_search_states=70,
    )
    assert_same_rows(result.collect(), brute_force_link_loads(LINKS, od_pairs))


def test_sample_link_loads_when_origins_span_arrow_batches(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = planning.od_link_assignment(session, sample_dir).collect()
    tickets_sql = render_statement("clean_tickets")
    od_pairs = run_sql(
        sample_dir, f"SELECT COLUMNS('stage_ucode') FROM ({tickets_sql})"
    )
    assert sum(row.assigned_tickets for row in rows) > len(od_pairs)
    assert_same_rows(
        rows, brute_force_link_loads({row[:2]: row.metres for row in rows}, od_pairs)
    )
