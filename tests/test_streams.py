"""Streaming jobs must match their batch equivalents across micro-batches and restarts."""

import re
import threading
import time

import pytest
from pyspark.sql import DataFrameWriter

from farestage import fields
from farestage.plans import flows, streams
from tests import made_up
from tests.comparison import assert_matches_sql
from tests.side_by_side import run_cases_concurrently

STATEMENTS = {
    streams.stream_clean_tickets: "clean_tickets",
    streams.stream_od_counts: "od_counts",
    streams.stream_daily_route_totals: "daily_route_totals",
    streams.stream_network_kpis: "depot_kpis",
    streams.stream_stage_boardings: "sliding_boardings",
    streams.stream_machine_sessions: "machine_sessions",
    streams.stream_latest_uploads: "latest_upload_versions",
}


def delete_checkpoint_commit(output_dir, batch_id: int) -> None:
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    [commits_dir] = output_dir.glob("*/checkpoint/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STATEMENTS)
def test_stream_matches_sql_on_sample_tables(request, spark, sample_dir, job):
    def check(job) -> None:
        assert_matches_sql(
            job(spark.newSession(), sample_dir), sample_dir, STATEMENTS[job]
        )

    run_cases_concurrently(request, check)


@pytest.mark.parametrize("job", STATEMENTS)
def test_stream_matches_sql_across_batches_restarts_and_replays(
    request, spark, tmp_path, job
):
    tables = made_up.make_edge_case_tables()

    def check(job) -> None:
        session = spark.newSession()
        output_dir = tmp_path / job.__name__
        data_dir = made_up.write_tables(output_dir / "in")
        assert job(session, data_dir, str(output_dir)).isEmpty()
        for offset in (0, 1):
            for table in ("tickets", "ticket_uploads"):
                made_up.add_file(data_dir, table, tables[table][offset::2])
            job(session, data_dir, str(output_dir))
        delete_checkpoint_commit(output_dir, batch_id=2)
        assert_matches_sql(
            job(session, data_dir, str(output_dir)), data_dir, STATEMENTS[job]
        )

    run_cases_concurrently(request, check)


def test_deduplicates_before_shuffle_without_udfs_or_state_store(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    made_up.add_file(tmp_path, "tickets", [made_up.ticket()] * 1000)
    assert (
        streams.stream_od_counts(spark, str(tmp_path), str(tmp_path))
        .first()
        .ticket_count
        == 1
    )
    assert re.search(
        r"Exchange hashpartitioning\(row.*\n.*HashAggregate\(keys=\[row", plans[0]
    )
    assert not re.search("Python|Arrow|Pandas", "".join(plans))
    assert not list(tmp_path.glob("*/checkpoint/state"))
    with pytest.raises(ValueError, match="16-buckets"):
        streams.stream_od_counts(spark, str(tmp_path), str(tmp_path), buckets=64)


def test_crash_before_storing_fingerprints_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    def run() -> int:
        return (
            streams.stream_od_counts(spark, str(tmp_path), str(tmp_path))
            .first()
            .ticket_count
        )

    def crash(*_):
        raise InterruptedError

    made_up.add_file(tmp_path, "tickets", [made_up.ticket()])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr("farestage.sources.stored_table.StoredTable.append", crash)
        run()
    made_up.add_file(
        tmp_path, "tickets", [made_up.ticket(), made_up.ticket(ticket_no=2)]
    )
    assert run() == 2


def test_csv_with_swapped_columns_is_read_by_header_or_rejected(spark, tmp_path):
    def write_csv(name: str, header: list[str]) -> None:
        row = ",".join(made_up.ticket().get(field, "") for field in header)
        (tmp_path / "tickets.csv" / name).write_text(f"{','.join(header)}\n{row}")

    (tmp_path / "tickets.csv").mkdir()
    column_swaps = dict([fields.STAGES, fields.STAGES[::-1]])
    write_csv("swapped.csv", [column_swaps.get(name, name) for name in fields.ALL])
    assert flows.od_counts(spark, str(tmp_path)).collect() == [("A", "B", 1)]
    with pytest.raises(Exception, match="header does not conform"):
        streams.stream_od_counts(spark, str(tmp_path))
    write_csv("usual.csv", list(fields.ALL))
    with pytest.raises(Exception, match="header does not conform"):
        flows.od_counts(spark, str(tmp_path)).collect()


def test_late_ticket_merges_two_sessions_across_week_boundary(spark, tmp_path):
    def ingest_and_sessionize(*timestamps: str) -> list:
        tickets = [
            made_up.ticket(machine_no=1, date=ts[:10], time=ts[11:])
            for ts in timestamps
        ]
        made_up.add_file(tmp_path, "tickets", tickets)
        sessions = streams.stream_machine_sessions(
            spark, str(tmp_path), str(tmp_path)
        ).collect()
        return [
            (f"{row[1]:%a %H:%M}", f"{row[2]:%a %H:%M}", row[3])
            for row in sorted(sessions)
        ]

    assert (
        len(
            ingest_and_sessionize(
                "2023-10-08 23:40", "2023-10-09 00:40", "2023-10-09 01:11"
            )
        )
        == 3
    )
    assert ingest_and_sessionize("2023-10-09 00:10") == [
        ("Sun 23:40", "Mon 00:40", 3),
        ("Mon 01:11", "Mon 01:11", 1),
    ]


def test_new_csv_files_are_ingested_until_query_is_stopped(spark, tmp_path):
    def write_csv_and_await_commit(number: int) -> None:
        row = made_up.ticket(ticket_no=number)
        temp_file = tmp_path / "draft"
        temp_file.write_text(f"{fields.HEADER}\n{','.join(made_up.csv_fields(row))}")
        temp_file.rename(tmp_path / "tickets.csv" / f"{number}.csv")
        deadline = time.monotonic() + 120
        while not (
            tmp_path / "live_od_counts" / "checkpoint" / "commits" / str(number)
        ).exists():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    def run_stream() -> None:
        results.append(
            streams.stream_od_counts(spark, str(tmp_path), str(tmp_path), "1 second")
        )

    (tmp_path / "tickets.csv").mkdir()
    results = []
    stream_thread = threading.Thread(target=run_stream)
    stream_thread.start()
    try:
        write_csv_and_await_commit(0)
        write_csv_and_await_commit(1)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
    assert results[0].collect() == [("A", "B", 2)]
