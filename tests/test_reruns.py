"""Incremental loads and reruns of jobs that maintain stored tables."""

import pytest
from pyspark.sql import DataFrameWriter

from farestage.operators import forecast
from farestage.plans import flows, forecasts, loading, report
from farestage.sources.ticket_csv import read_clean_csv
from tests import made_up
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import ticket, upload
from tests.side_by_side import run_cases_concurrently

DUTY_FIELDS = {"waybill_no": 1, "route": "R", "adults": 1}
EXPORT = [
    ticket(**DUTY_FIELDS, ticket_no=1, date="2023-10-01"),
    ticket(**DUTY_FIELDS, ticket_no="1.0", date="2023-10-02"),
    ticket(**DUTY_FIELDS, ticket_no=2, date="2023-10-03"),
    ticket(**DUTY_FIELDS, ticket_no=3, date="never"),
    ticket(**DUTY_FIELDS, ticket_no=4, date="2023-10-09"),
]
FIRST_UPLOADS = [
    upload(1, "2023-12-19 08:00", **DUTY_FIELDS, ticket_no=1, date="2023-10-04"),
    upload(
        2, "2023-12-20 08:00", **DUTY_FIELDS, ticket_no=2, date="2023-10-03", amount=-15
    ),
    upload(3, "2023-12-20 09:00", **DUTY_FIELDS, ticket_no="?", date="2023-10-03"),
]
LATER_UPLOADS = [
    upload(4, "2023-12-20 23:00", **DUTY_FIELDS, ticket_no=1, date="2023-10-05"),
    upload(5, "2023-12-19 09:00", **DUTY_FIELDS, ticket_no=2, date="2023-10-03"),
    upload(6, "2023-12-21 09:00", **DUTY_FIELDS, ticket_no=3, date="2023-10-06"),
    upload(7, "2023-12-21 09:00", **DUTY_FIELDS, ticket_no="?", date="2023-10-03"),
]
# A new ticket, and one that first arrived as an upload.
LATER_EXPORT = [
    ticket(**DUTY_FIELDS, ticket_no=9, date="2023-10-20"),
    ticket(**DUTY_FIELDS, ticket_no=3, date="2023-10-06"),
]


@pytest.mark.parametrize(
    "job",
    [
        loading.ticket_incremental_load,
        loading.ticket_corrections_upsert,
        loading.daily_totals_backfill,
    ],
)
def test_uploads_and_exports_load_incrementally_and_idempotently(
    request, spark, tmp_path, job
):
    def check(job) -> None:
        job_dir = tmp_path / job.__name__
        data_dir = made_up.write_tables(
            job_dir, tickets=EXPORT, ticket_uploads=FIRST_UPLOADS
        )

        def run() -> set:
            assert_matches_sql(
                job(spark, data_dir, str(job_dir)), data_dir, job.__name__
            )
            return set(job_dir.glob("**/data/*/*.parquet"))

        untouched_files = {
            file for file in run() if file.parent.name == "ticket_date=2023-10-09"
        }
        made_up.add_file(data_dir, "ticket_uploads", LATER_UPLOADS)
        files = run()
        assert untouched_files and untouched_files <= files
        assert run() == files
        made_up.add_file(data_dir, "tickets", LATER_EXPORT)
        assert run() == run()

    run_cases_concurrently(request, check)


def test_uploads_are_appended_in_daily_batches(spark, tmp_path):
    uploads = [
        upload(day, f"2023-12-{day} 08:00", ticket_no=day) for day in (19, 20, 21)
    ]
    data_dir = made_up.write_tables(tmp_path, ticket_uploads=uploads)
    loading.ticket_incremental_load(spark, data_dir, data_dir)
    assert len(list(tmp_path.glob("ticket_store/data/*/*.parquet"))) == 3


def test_correction_writes_only_one_row_until_compaction(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, tickets=EXPORT, ticket_uploads=LATER_UPLOADS[:1]
    )
    store_dir = tmp_path / "corrected_tickets"

    def run(**options) -> set:
        result_df = loading.ticket_corrections_upsert(
            spark, data_dir, data_dir, **options
        )
        assert_matches_sql(result_df, data_dir, "ticket_corrections_upsert")
        return set(store_dir.glob("tickets/data/*/*.parquet"))

    files = run()
    made_up.add_file(data_dir, "ticket_uploads", FIRST_UPLOADS[1:2])
    assert (
        run() == files
        and spark.read.parquet(str(store_dir / "corrections/data")).count() == 2
    )
    compacted_files = run(compact=True)
    assert len(compacted_files & files) == 2
    # Late-arriving uploads must not overwrite newer ones that were already compacted.
    made_up.add_file(data_dir, "ticket_uploads", [FIRST_UPLOADS[0], *LATER_UPLOADS[1:]])
    assert run() == compacted_files


def test_backfill_without_new_data_writes_nothing(spark, tmp_path, monkeypatch):
    data_dir = made_up.write_tables(
        tmp_path, tickets=EXPORT, ticket_uploads=FIRST_UPLOADS
    )
    loading.daily_totals_backfill(spark, data_dir, data_dir)
    monkeypatch.delattr(DataFrameWriter, "parquet")
    rerun_df = loading.daily_totals_backfill(spark, data_dir, data_dir)
    assert not any("tickets.parquet" in file for file in rerun_df.inputFiles())
    assert_matches_sql(rerun_df, data_dir, "daily_totals_backfill")


def test_uploads_without_valid_ticket_key_are_quarantined(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path / "in", ticket_uploads=FIRST_UPLOADS)
    loading.ticket_corrections_upsert(spark, data_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "unidentified_uploads"))
    assert [row.upload_id for row in quarantined_df.collect()] == [3]


def test_od_table_merge_is_idempotent_per_period(spark, tmp_path):
    stored_pairs = [(7, "A", "B", 10), (4, "A", "B", 5), (9, "a", "B", 1)]
    october = [ticket(), ticket(destination="C")]
    november = [ticket(destination="C"), ticket(destination="D")]
    oct_dir = made_up.write_tables(
        tmp_path / "october", tickets=october, stored_pairs=stored_pairs
    )
    nov_dir = made_up.write_tables(tmp_path / "november", tickets=november)
    for data_dir in (oct_dir, nov_dir, oct_dir, nov_dir):
        merged_df = flows.od_table_merge(
            spark, data_dir, str(tmp_path), period=data_dir[-7:]
        )
    assert_same_rows(
        merged_df.drop("stored_id").collect(),
        [
            ("A", "B", 16, 0, 16, "unchanged"),
            ("a", "B", 1, 0, 1, "unchanged"),
            ("A", "C", 1, 1, 2, "updated"),
            ("A", "D", 0, 1, 1, "inserted"),
        ],
    )
    ids = {
        row.id
        for row in spark.read.parquet(str(tmp_path / "merged_od_table/data")).collect()
    }
    assert len(ids) == 4 and sorted(ids)[:2] == [4, 9]


def test_od_table_merge_replaces_rerun_period_and_adds_identical_new_period(
    spark, tmp_path
):
    def merge(name: str, period: str, tickets: list) -> dict:
        stored_pairs = [(1, "A", "B", 100)]
        data_dir = made_up.write_tables(
            tmp_path / name, tickets=tickets, stored_pairs=stored_pairs
        )
        merged_df = flows.od_table_merge(spark, data_dir, str(tmp_path), period)
        return dict(merged_df.select("to_stage", "passenger_count").collect())

    tickets = [ticket(ticket_no=number) for number in range(11)]
    assert merge("early", "May", [*tickets[:10], ticket(destination="C")]) == {
        "B": 110,
        "C": 1,
    }
    assert merge("late", "May", tickets) == {"B": 111}
    assert merge("next", "June", tickets) == {"B": 122}
    with pytest.raises(ValueError, match="period"):
        merge("unnamed", None, tickets)


def test_refresh_forecasts_only_changed_routes(spark, tmp_path, monkeypatch):
    def make_sale(number: int, route: str, **overrides) -> dict:
        return dict(
            DUTY_FIELDS,
            ticket_no=number,
            route=route,
            origin=route,
            date="2023-10-01",
            **overrides,
        )

    export = [ticket(**make_sale(number, route)) for number, route in enumerate("PQR")]
    data_dir = made_up.write_tables(tmp_path, tickets=export)
    report.report_refresh(spark, data_dir, data_dir)
    changes = [make_sale(0, "P", amount=-1), make_sale(1, "Q", adults=5)]
    uploads = [
        upload(number, "2023-12-19", **row) for number, row in enumerate(changes)
    ]
    made_up.add_file(data_dir, "ticket_uploads", uploads)
    training_rows = []
    original_fit = forecast.fit_models
    monkeypatch.setattr(
        forecast,
        "fit_models",
        lambda df: training_rows.extend(df.collect()) or original_fit(df),
    )
    assert_matches_sql(
        report.report_refresh(spark, data_dir, data_dir), data_dir, "report_refresh"
    )

    def read_distinct(table: str, *columns: str) -> set:
        return set(spark.read.parquet(f"{data_dir}/{table}").select(*columns).collect())

    assert [row.route_name for row in training_rows] == ["Q"]
    assert read_distinct("route_demand_forecast", "route_name", "forecast") == {
        ("Q", 5),
        ("R", 1),
    }
    for table in ("od_table", "od_heatmap_cells", "origin_stage_list"):
        assert read_distinct(table, "from_stage") == {("Q",), ("R",)}


def test_report_counts_tickets_from_csv_output(spark, awkward_dir, monkeypatch):
    write_csv = report.write_ticket_csv
    monkeypatch.setattr(
        report, "write_ticket_csv", lambda df, path: write_csv(df.limit(3), path)
    )
    assert (
        dict(report.ticket_report(spark, awkward_dir).collect())["clean_tickets"] == 3
    )


def test_stale_clean_tickets_do_not_shadow_raw_export(spark, tmp_path):
    made_up.add_file(tmp_path, "tickets", [ticket()])
    loading.clean_tickets(spark, str(tmp_path), str(tmp_path))
    made_up.add_file(tmp_path, "tickets", [ticket(ticket_no=2)])
    assert (tmp_path / "clean_tickets.parquet").exists()
    assert flows.od_counts(spark, str(tmp_path)).collect() == [("A", "B", 2)]


def test_report_outputs_match_standalone_jobs(spark, sample_dir, awkward_dir, tmp_path):
    report.ticket_report(spark, sample_dir, str(tmp_path))
    counts = dict(report.ticket_report(spark, awkward_dir, str(tmp_path)).collect())
    outputs = {"clean_tickets": read_clean_csv(spark, str(tmp_path / "clean_tickets"))}
    outputs |= {
        name: spark.read.parquet(str(tmp_path / name))
        for name in counts.keys() - outputs
    }
    assert len(counts) == 6 and counts == {
        name: df.count() for name, df in outputs.items()
    }
    expected_df = forecasts.route_demand_forecast(spark, awkward_dir)
    assert_same_rows(
        outputs.pop("route_demand_forecast").collect(), expected_df.collect()
    )
    for name, df in outputs.items():
        assert_matches_sql(df, awkward_dir, name)


def test_report_for_selected_routes_and_heatmap_block_requires_only_tickets(
    spark, tmp_path
):
    rows = [
        ticket(route=route, destination=route, date="2023-10-01") for route in "PQR"
    ]
    made_up.add_file(tmp_path, "tickets", rows)
    path = str(tmp_path)
    counts = report.ticket_report(
        spark, path, path, routes=["Q", "A"], start_col=-2
    ).collect()
    assert {("od_heatmap_cells", 2), ("route_demand_forecast", 30)} <= set(counts)
    status_df = spark.read.parquet(f"{path}/requested_route_status").select(
        "route_name", "status"
    )
    assert dict(status_df.collect()) == {"Q": "ok", "A": "no_data"}
