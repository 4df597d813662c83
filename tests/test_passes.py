"""Check that jobs avoid unnecessary full scans of the tickets without dropping edge-case rows."""

import pytest

from farestage import fields
from farestage.plans import quality, report, streams
from tests import made_up
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import ticket, upload
from tests.volumes import count_scanned_rows

NUM_TICKETS = 2000
SALE_FIELDS = {
    "waybill_no": 1,
    "trip_no": 1,
    "route": "R",
    "date": "2023-10-01",
    "adults": 1,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tickets = [
        ticket(**SALE_FIELDS, ticket_no=ticket_no) for ticket_no in range(NUM_TICKETS)
    ]
    tickets += [*tickets[:5], ticket(**SALE_FIELDS | {"date": None}), ticket()]
    void_upload = upload(1, "2023-12-19", **SALE_FIELDS, ticket_no=7, amount=-1)
    base_dir = tmp_path_factory.mktemp("sales")
    return made_up.write_tables(base_dir, tickets=tickets, ticket_uploads=[void_upload])


def count_scans(job, *args) -> int:
    return round(count_scanned_rows(lambda: job(*args)) / NUM_TICKETS)


def test_report_refresh_scans_stored_tickets_three_times(spark, data_dir, tmp_path):
    report.report_refresh(spark, data_dir, str(tmp_path))
    assert count_scans(report.report_refresh, spark, data_dir, str(tmp_path)) == 3


def test_report_refresh_handles_edge_cases_before_and_after_uploads(
    large_spark, tmp_path
):
    tickets = [
        *[ticket(**SALE_FIELDS)] * 2,
        ticket(**SALE_FIELDS, ticket_no=2, destination="GONE", amount="Infinity"),
        ticket(**SALE_FIELDS | {"route": "CLOSED"}, ticket_no="2.0", amount="1e30"),
        ticket(**SALE_FIELDS, ticket_no="?", destination="UNNUMBERED", kms="NaN"),
        ticket(**SALE_FIELDS | {"date": "never"}, ticket_no=3, amount="NaN"),
        ticket(ticket_no=2, origin=" "),
    ]
    uploads = [
        upload(1, "2023-12-19", **SALE_FIELDS, ticket_no=2, amount=-1),
        upload(2, "2023-12-19", **SALE_FIELDS),
        upload(
            3,
            "2023-12-19",
            **SALE_FIELDS | {"route": "NEW", "adults": None},
            ticket_no=4,
            origin="N",
        ),
        upload(4, "2023-12-19", ticket_no=2, amount=-1),
    ]
    data_dir = made_up.write_tables(tmp_path, tickets=tickets, ticket_uploads=uploads)
    changes_df = report.report_refresh(large_spark, data_dir, data_dir)
    assert_matches_sql(changes_df, data_dir, "report_refresh")

    def read_output(table: str) -> list:
        return large_spark.read.parquet(f"{data_dir}/{table}").drop("id").collect()

    assert_same_rows(read_output("network_kpis"), [(0.025, 40.0, 1600.0, 1.5)])
    expected_pairs = [
        ("A", "B", 2),
        ("A", "UNNUMBERED", 0),
        ("", "B", 1),
        ("N", "B", 1),
    ]
    assert_same_rows(read_output("od_table"), expected_pairs)


def test_date_recovery_scans_tickets_seven_times(spark, data_dir):
    assert count_scans(quality.ticket_date_recovery, spark, data_dir) == 7


def test_date_recovery_writes_edge_case_tickets_to_correct_tables(
    large_spark, tmp_path
):
    sales = [
        *[(1, "1", "03/10/2023"), (1, "2", "")] * 2,
        *(
            (1, "2.0", None),
            (2, "3", "2023-10-03"),
            (2, "4", "2023-10-04"),
            (2, "5", "soon"),
        ),
        *((None, "6", "2023-10-05"), (None, "7", None), (3, "8", "0000-01-01")),
    ]
    tickets = [
        ticket(waybill_no=1, trip_no=trip, ticket_no=n, date=day)
        for trip, n, day in sales
    ]
    refunded = ticket(waybill_no=1, trip_no=3, date="2023-10-06", amount=-1)
    data_dir = made_up.write_tables(tmp_path / "in", tickets=[*tickets, refunded])
    totals_df = quality.ticket_date_recovery(large_spark, data_dir, str(tmp_path))
    assert_matches_sql(totals_df, data_dir, "ticket_date_recovery")

    def read_output(table: str) -> list:
        df = large_spark.read.parquet(str(tmp_path / table))
        assert df.columns == [*fields.ALL, "date_source"]
        return df.select(fields.TICKET_NO, fields.DATE, "date_source").collect()

    iso_dated = [
        (n, f"2023-10-0{day}", "yyyy-MM-dd") for n, day in ((3, 3), (4, 4), (6, 5))
    ]
    recovered = [(1, "2023-10-03", "dd/MM/yyyy"), *[(2, "2023-10-03", "trip")] * 2]
    assert_same_rows(
        read_output("dated_tickets/clean_tickets.parquet"), iso_dated + recovered
    )
    undated = [
        (5, "soon", "undated"),
        (7, None, "undated"),
        (8, "0000-01-01", "undated"),
    ]
    assert_same_rows(read_output("undated_tickets"), undated)


def test_first_batch_does_not_write_and_rescan_duplicates(spark, tmp_path):
    made_up.add_file(
        tmp_path, "tickets", [ticket(ticket_no=n // 2) for n in range(NUM_TICKETS)]
    )
    n_scanned = count_scanned_rows(
        lambda: streams.stream_clean_tickets(spark, str(tmp_path))
    )
    n_fingerprints = n_stored = NUM_TICKETS // 2
    assert 0 < n_scanned <= 3 * NUM_TICKETS + 2 * n_fingerprints + n_stored


def test_deduplicates_edge_case_tickets_within_and_across_batches(
    large_spark, tmp_path
):
    undated = ticket()
    unnumbered = ticket(**SALE_FIELDS, ticket_no="?")
    batch_1 = [
        undated,
        ticket(date=""),
        ticket(origin="a"),
        ticket(kms=None),
        *[unnumbered] * 300,
    ]
    batch_2 = [undated, unnumbered, *[ticket(**SALE_FIELDS)] * 2]
    data_dir = made_up.write_tables(tmp_path)
    for batch, expected_count in ((batch_1, 3), (batch_2, 4)):
        made_up.add_file(data_dir, "tickets", batch)
        stored_df = streams.stream_clean_tickets(large_spark, data_dir, data_dir)
        assert_matches_sql(stored_df, data_dir, "clean_tickets")
        assert stored_df.count() == expected_count
