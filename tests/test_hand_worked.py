"""Edge cases for each job, using small synthetic inputs and hand-calculated expected results."""

import datetime
from dataclasses import dataclass, field

import pytest

from farestage.cli import discover_jobs
from tests import made_up
from tests.comparison import assert_same_rows
from tests.made_up import NAN, ticket
from tests.side_by_side import run_cases_concurrently

JOBS = discover_jobs()


@dataclass
class Case:
    tickets: list[dict]
    expected: list[tuple]
    tables: dict = field(default_factory=dict)


def sales(columns: str, *rows: tuple, **defaults) -> list[dict]:
    """Build one ticket per row of values, defaulting the ticket number to the row index."""
    return [
        ticket(
            **{
                "ticket_no": index,
                **defaults,
                **dict(zip(columns.split(), row, strict=True)),
            }
        )
        for index, row in enumerate(rows)
    ]


def october(day: int) -> datetime.date:
    return datetime.date(2023, 10, day)


def make_route_stages(**routes: str) -> dict:
    """Build route stages from one-digit stage codes, spaced 1 km and 10 sequence numbers apart."""
    return {
        "route_stages": [
            (route, 10 * (index + 1), code, float(index))
            for route, codes in routes.items()
            for index, code in enumerate(codes)
        ]
    }


TARIFFS = {
    "bus_fares": [
        ("CITY", october(1), 1.0, 8.0, 50),
        ("CITY", october(10), 2.0, 8.0, 30),
        ("CITY", october(11), NAN, 8.0, 30),
    ]
}
# The route visits stage 2 twice; its first occurrence is used.
LOOP_ROUTE = make_route_stages(R="12324")
LOOP_RIDES = sales(
    "origin_code destination_code adults children",
    (1, 3, 30, None),
    (2, 4, 9, 1),
    (3, 2, 1, 0),
    (1, 9, 99, 0),
    route_code="R",
    waybill_no=1,
    trip_no=1,
)
STAGE_NAME_VARIANTS = sales(
    "origin origin_code", ("MILL", 7), ("mill ", 7), ("MIL", 7), ("MIL", None)
)

CASES = {
    "card_journey_od": Case(
        sales(
            "card_no date time origin destination",
            (1, october(2), "23:00", "A", "B"),
            (1, october(3), "00:30", "B", "C"),
            (1, october(3), "02:01", "C", "D"),
            (1, october(3), "02:05", "A", "C"),
            (0, october(3), "02:05", "A", "C"),
        ),
        [("A", "C", 2, 1, 3), ("C", "D", 1, 0, 1)],
    ),
    "card_balance_audit": Case(
        sales(
            "card_counter card_balance",
            *((1, 90), (1, 90), (2, 80), (3, 170), (4, 150), (5, 140), (5, 1), (6, 0)),
            card_no=7,
            amount=10,
        ),
        [(7, 5, 3, 1, 100.0, 1, 10.0)],
    ),
    "trip_peak_loads": Case(LOOP_RIDES, [("R", 1, 1, 41, 20, 1)], LOOP_ROUTE),
    "route_segment_loads": Case(
        LOOP_RIDES,
        [
            *(("R", 10, 20, "UP", 1, 30), ("R", 10, 20, "DOWN", 0, 0)),
            *(("R", 20, 30, "UP", 2, 40), ("R", 20, 30, "DOWN", 1, 1)),
            *(("R", 30, 40, "UP", 1, 10), ("R", 30, 40, "DOWN", 0, 0)),
            *(("R", 40, 50, "UP", 1, 10), ("R", 40, 50, "DOWN", 0, 0)),
        ],
        LOOP_ROUTE,
    ),
    "route_peak_hour": Case(
        sales(
            "time adults",
            ("23:30", 4),
            ("00:29", 3),
            ("00:30", 1),
            ("12:00", 6),
            route="R",
        ),
        [("R", "23:30", 7, 14, 0.5)],
    ),
    "stage_headways": Case(
        sales(
            "waybill_no date time",
            (1, october(2), "08:00"),
            (1, october(2), "08:05"),
            (2, october(2), "08:10"),
            (3, october(2), "08:10"),
            (4, october(2), "08:40"),
            (5, october(3), "08:00"),
            trip_no=1,
        ),
        [("A", 3, 40 / 3, 30, 12.5)],
    ),
    "od_weekly_change": Case(
        sales(
            "date destination", (october(2), "B"), (october(8), "B"), (october(23), "C")
        ),
        [(october(9), "A", "B", 0, 2, -1.0), (october(23), "A", "C", 1, 0, None)],
    ),
    "ticket_number_gaps": Case(
        sales(
            "ticket_no amount",
            ("0012", 1),
            ("12.0", 1),
            (13, -1),
            (17, 1),
            ("x", 1),
            waybill_no=1,
        ),
        [(1, 14, 16, 3)],
    ),
    "ticket_number_conflicts": Case(
        sales(
            "ticket_no amount",
            *((1, 10), (1, 10), (1, "10.0"), (1, 25), (1, "NaN"), (2, 5)),
            waybill_no=1,
        ),
        [(1, 1, 4, 3, 20.0)],
    ),
    "conductor_fare_audit": Case(
        sales(
            "date kms children amount",
            (october(9), 10, None, 9.995),
            (october(10), 10, None, 10),
            (october(12), 1, 1, 11),
            ("2023-09-30", 10, 0, 1),
            conductor="C",
            bus_type="CITY",
            ticket_kind="PASSENGER",
            adults=1,
        ),
        [("C", 3, 2, 2 / 3, 11.0)],
        TARIFFS,
    ),
    "kpis_at_actual_fares": Case(
        sales(
            "date",
            *([october(day)] for day in (9, 10, 12)),
            [None],
            bus_type="CITY",
            amount=6,
        ),
        [(None, 4, 1, 16.0, 1500.0, 0.6, 16 / 1500)],
        TARIFFS,
    ),
    "ticket_measures": Case(
        sales("children amount", (1, 15), (None, "NaN"), adults=2, luggage=5),
        [(None, 0, 3, 10.0, 400.0), (None, 1, None, NAN, 400.0)],
    ),
    "stage_running_times": Case(
        sales(
            "trip_no time origin",
            *((1, "08:00", "A"), (1, "08:03", "A"), (1, "08:10", "B")),
            *(
                (2, "09:00", "A"),
                (2, "09:20", "B"),
                (2, "09:30", "C"),
                (2, "09:30", "D"),
            ),
            route="R",
            waybill_no=1,
            date=october(2),
        ),
        [("R", "A", "B", 2, 10, 15.0, 20)],
    ),
    "upload_delays": Case(
        sales(
            "upload_date",
            *([october(day)] for day in (1, 2, 2, 9)),
            ["soon"],
            date=october(2),
        ),
        [(None, -1, 1, 0.25), (None, 0, 2, 0.75), (None, 7, 1, 1.0)],
    ),
    "route_name_variants": Case(
        sales("route", ["1 Mill"], ["1 Mill"], ["1 Mill"], [" 1  MILL"], ["1 Mil"]),
        [(" 1  MILL", "1 Mill", 1, 0.25)],
    ),
    "od_counts_by_usual_name": Case(
        STAGE_NAME_VARIANTS, [("MILL", "B", 3, 1), ("MIL", "B", 1, 0)]
    ),
    "observed_timetable": Case(
        sales(
            "waybill_no time",
            *(
                (1, "23:52"),
                (2, "23:57"),
                (3, "23:58"),
                (3, "23:59"),
                (4, "00:03"),
                (5, "00:04"),
            ),
            schedule_no=4,
            trip_no=1,
            date=october(2),
        ),
        [(4, 1, "A", 5, "23:58", 3.6, 1, 1)],
    ),
    "ticket_date_recovery": Case(
        sales(
            "trip_no date",
            *((1, "03/10/2023"), (1, "3/10/2023"), (1, "31/02/2023")),
            *((2, october(3)), (2, october(4)), (2, None), (None, None)),
            waybill_no=1,
            adults=1,
        ),
        [
            (None, october(3), "dd/MM/yyyy", 1, 1, 15.0),
            (None, october(3), "trip", 2, 2, 30.0),
            (None, october(3), "yyyy-MM-dd", 1, 1, 15.0),
            (None, october(4), "yyyy-MM-dd", 1, 1, 15.0),
            (None, None, "undated", 2, 2, 30.0),
        ],
    ),
    # Distances 1-2, 2-3 and 1-3 are inconsistent by 2 km; the single-ticket pair absorbs half.
    "route_stage_chart": Case(
        sales(
            "origin_code destination_code direction kms",
            *((1, 2, "UP", 2), (2, 1, "DOWN", 4), (2, 3, "UP", 4), (2, 3, "UP", 4)),
            *((1, 3, "UP", 9), (9, 8, "UP", 5), (1, 4, "up", 1), (1, 4, "UP", 0)),
            route_code="R",
        ),
        [
            *(("R", 1, 1, 0.0, 0.0), ("R", 2, 1, 3.5, 1.0), ("R", 3, 1, 8.0, 2.0)),
            *(("R", 8, 8, 5.0, None), ("R", 9, 8, 0.0, None)),
        ],
        LOOP_ROUTE,
    ),
    "route_withdrawal_impact": Case(
        sales(
            "route_code origin_code destination_code",
            *(
                ("R", 2, 1),
                ("R", 1, 3),
                ("R", 4, 1),
                ("R", 1, 5),
                ("R", 1, 6),
                ("R", 1, 1),
            ),
            ("U", 6, 4),
            adults=2,
        ),
        [
            *(("R", rides, 1, 2, 15.0, 0.25) for rides in (1, 2, 3, None)),
            ("U", 2, 1, 2, 15.0, 1.0),
        ],
        make_route_stages(R="123415", S="12", T="236", U="64"),
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(request, spark, tmp_path, name):
    def check(name: str) -> None:
        case = CASES[name]
        data_dir = made_up.write_tables(
            tmp_path / name, tickets=case.tickets, **case.tables
        )
        assert_same_rows(JOBS[name](spark, data_dir).collect(), case.expected)

    run_cases_concurrently(request, check)


def test_daily_totals_use_recovered_dates(spark, tmp_path):
    made_up.add_file(tmp_path, "tickets", CASES["ticket_date_recovery"].tickets)
    JOBS["ticket_date_recovery"](spark, str(tmp_path), str(tmp_path), ["MM/dd/yyyy"])
    totals_df = JOBS["stage_boardings_alightings"](
        spark, str(tmp_path / "dated_tickets")
    )
    assert {row.ticket_date for row in totals_df.collect()} == {
        datetime.date(2023, 3, 10)
    }
    assert spark.read.parquet(str(tmp_path / "undated_tickets")).count() == 4
