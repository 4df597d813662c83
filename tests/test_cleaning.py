"""Test cleaning and report metrics against hand-computed results for twelve synthetic tickets."""

import datetime

import pytest

from farestage import fields
from farestage.operators import cleaning, demand, flows, kpis, validation
from tests import made_up
from tests.comparison import assert_same_rows
from tests.made_up import INFINITY, NAN, ticket

COLUMNS = "ticket_no date route origin destination adults children amount kms".split()
OUTCOMES = [
    ((1, "2023-06-01", "NORTH", "A", "B", 1, 0, 15, 10), "kept"),
    ((1, "2023-06-01", "NORTH", "A", "B", 1, 0, 15, 10), "duplicate"),
    ((1, "2023-06-01", "NORTH", " a ", "B", 1, 0, 15, 10), "kept"),
    ((2, "2023-06-01", "NORTH", "A", "C", 2, None, 30, 20), "kept"),
    (("X", "2023-06-04", "NORTH", "D", "B", 1, 1, 15, 5), "kept"),
    ((3, "2023-06-04", "NORTH", "B", "B", 1.9, 0, 0, 0), "kept"),
    ((None, "2023-06-02", "NORTH", "A", "B", 1, 0, 15, 10), "incomplete"),
    ((4, "2023-06-02", "NORTH", "A", "B", 1, 0, -5, 10), "negative_amount"),
    ((5, "2023-06-02", "NORTH", "A", "B", 1, 0, "abc", 10), "unreadable_amount"),
    ((6, "2023-06-03", "NORTH", "A", "B", 1, 0, 15, -1), "negative_kms"),
    ((7, "2023-06-02", "SOUTH", "B", "C", 1, 0, "NaN", 5), "kept"),
    ((8, None, "SOUTH", "A", "B", 1, 0, 15, 10), "kept"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [ticket(**dict(zip(COLUMNS, values))) for values, _ in OUTCOMES]
    return made_up.make_df(spark, "tickets", rows)


@pytest.fixture(scope="module")
def tickets(raw):
    return cleaning.clean_tickets(raw)


def figures(spark, *rows: dict) -> list:
    tickets = cleaning.clean_tickets(made_up.make_df(spark, "tickets", rows))
    return kpis.network_kpis(tickets).collect()


def test_keeps_rows_that_are_duplicates_only_after_normalization(tickets):
    assert_same_rows(
        tickets.select(
            fields.TICKET_NO, fields.ORIGIN, fields.ADULTS, fields.AMOUNT
        ).collect(),
        [
            (1, "A", 1, 15.0),
            (1, "A", 1, 15.0),
            (2, "A", 2, 30.0),
            (None, "D", 1, 15.0),
            (3, "B", 1, 0.0),
            (7, "B", 1, NAN),
            (8, "A", 1, 15.0),
        ],
    )


def test_dropped_rows_are_quarantined_with_reason(raw):
    assert_same_rows(
        validation.dropped_rows(raw).select(fields.AMOUNT, "outcome").collect(),
        [
            (str(values[7]), outcome)
            for values, outcome in OUTCOMES
            if outcome != "kept"
        ],
    )


def test_fingerprints_distinguish_same_value_in_different_columns(spark):
    optional_fields = [name for name in fields.ALL if name not in fields.REQUIRED]
    rows = [ticket() | {name: "1"} for name in optional_fields]
    rows += [
        ticket(conductor="ab", bus_no="c"),
        ticket(conductor="a", bus_no="bc"),
        ticket(),
    ]
    empty_string_duplicate = ticket(conductor="")
    raw = made_up.make_df(spark, "tickets", [*rows, *rows, empty_string_duplicate])
    assert cleaning.select_clean_columns(raw, [fields.AMOUNT]).count() == len(rows)
    assert cleaning.clean_tickets(raw).count() == len(rows)


def test_undeclared_columns_are_preserved_and_used_for_deduplication(spark):
    columns = [*fields.REQUIRED, "remark.by `crew`"]
    rows = [("1", "2", "3", "a", "b", remark) for remark in ("late", "late", "full")]
    raw = spark.createDataFrame(rows, columns)
    assert sorted(row[-1] for row in cleaning.clean_tickets(raw).collect()) == [
        "full",
        "late",
    ]
    assert cleaning.select_clean_columns(raw, [fields.KMS]).count() == 2


def test_declared_schema_rejects_missing_column(raw):
    with pytest.raises(ValueError, match=fields.AGE):
        validation.apply_declared_schema(raw.drop(fields.AGE))


def test_network_kpis(tickets):
    assert_same_rows(kpis.network_kpis(tickets).collect(), [(0.025, 60.0, 2400.0, 1.5)])


def test_network_kpis_with_custom_fare_and_seats(tickets):
    result = kpis.network_kpis(tickets, kpis.KpiAssumptions(fare_per_km=3, seats=10))
    assert_same_rows(result.collect(), [(0.05, 30.0, 600.0, 1.5)])


def test_ratios_are_zero_when_distance_is_zero(spark):
    assert_same_rows(figures(spark, ticket(kms=0)), [(0.0, 10.0, 0.0, 0.0)])


def test_keeps_positive_infinite_amount(spark):
    result = figures(spark, ticket(amount="Infinity"), ticket(amount="-Infinity"))
    assert_same_rows(result, [(INFINITY, INFINITY, 400.0, INFINITY)])


@pytest.mark.parametrize("fare_per_km, seats", [(0, 40), (1.5, -1), (NAN, 40)])
def test_fare_and_seats_must_be_positive(fare_per_km, seats):
    with pytest.raises(ValueError):
        kpis.KpiAssumptions(fare_per_km, seats)


def test_pair_count_is_zero_when_all_ticket_numbers_are_unparseable(tickets):
    assert_same_rows(
        flows.pair_counts(tickets).collect(),
        [("A", "B", 3), ("A", "C", 1), ("B", "B", 1), ("B", "C", 1), ("D", "B", 0)],
    )


def test_daily_series_uses_per_route_date_range(tickets):
    series = demand.build_daily_series(demand.daily_route_passengers(tickets))
    north_rows = zip(range(1, 5), [4, 0, 0, 3], [None, -4, 0, 3])
    expected = [
        ("NORTH", datetime.date(2023, 6, day), *values) for day, *values in north_rows
    ]
    assert_same_rows(
        series.collect(), [*expected, ("SOUTH", datetime.date(2023, 6, 2), 1, None)]
    )


@pytest.mark.parametrize(
    "routes, count", [("SOUTH", 2), ("south", 0), (["NORTH", "A"], 5), ([], 0)]
)
def test_routes_are_matched_exactly(tickets, routes, count):
    assert demand.filter_routes(tickets, routes).count() == count
