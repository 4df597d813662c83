"""Tests for boarding counts over sliding windows."""

import datetime
from collections import Counter

import pytest

from farestage.operators import activity, cleaning
from tests import made_up

SALE_MINUTES = (0, 14, 15, 15, 59, 60, 1439)


@pytest.fixture(scope="module")
def tickets(spark):
    rows = [
        made_up.ticket(
            ticket_no=n,
            adults=2,
            date="2023-10-01",
            time=f"{minute // 60:02}:{minute % 60:02}",
        )
        for n, minute in enumerate(SALE_MINUTES)
    ]
    clean_df = cleaning.clean_tickets(
        made_up.make_df(spark, "tickets", [*rows, made_up.ticket()])
    )
    return spark.createDataFrame(clean_df.toArrow())


@pytest.mark.parametrize("minutes, every", [(60, 15), (50, 20)])
def test_counts_ticket_in_every_overlapping_window(tickets, minutes, every):
    expected = Counter(
        datetime.datetime(2023, 10, 1) + datetime.timedelta(minutes=start)
        for sale_minute in SALE_MINUTES
        for start in range(
            sale_minute - sale_minute % every, sale_minute - minutes, -every
        )
    )
    actual = activity.sliding_boardings(tickets, minutes, every).collect()
    assert sorted(actual) == sorted(
        ("A", start, n, 2 * n) for start, n in expected.items()
    )


def test_expanded_windows_are_shuffled_before_aggregation(tickets):
    plan = (
        activity.sliding_boardings(tickets)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    expand_stage_plan = plan.split("Expand")[0].split("Exchange")[-1]
    assert "Expand" in plan and "Aggregate" not in expand_stage_plan
