"""Tests for the command-line interface."""

import datetime
from pathlib import Path

from farestage import cli
from tests import made_up
from tests.comparison import assert_matches_sql


def test_option_types_match_job_parameters():
    parse = cli.build_parser().parse_args
    chart_args = parse(["forecast_chart_series", "data", "--last-day", "2024-02-01"])
    assert chart_args.first_day == datetime.date(2023, 1, 1)
    assert chart_args.last_day == datetime.date(2024, 2, 1)
    report_args = parse(
        ["ticket_report", "data", "--routes", "A", "B", "--start-row", "-5"]
    )
    assert (report_args.routes, report_args.start_row, report_args.output_dir) == (
        ["A", "B"],
        -5,
        None,
    )
    assert parse(
        ["clean_ticket_files", "export.csv", "--names-from-header"]
    ).names_from_header


def test_result_is_printed_or_written_to_parquet(spark, tmp_path, capsys):
    data_dir = made_up.write_tables(tmp_path, tickets=[made_up.ticket()])
    cli.main(["network_kpis", data_dir, "--seats", "20"])
    assert "200.0" in capsys.readouterr().out
    cli.main(["od_counts", data_dir, "--result", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [("A", "B", 1)]


def test_jobs_read_materialized_clean_tickets(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "clean_tickets",
            awkward_dir,
            "--result",
            str(tmp_path / "clean_tickets.parquet"),
        ]
    )
    for name in ("route_od_flows", "stage_headways"):
        assert_matches_sql(
            cli.discover_jobs()[name](spark, str(tmp_path)), awkward_dir, name
        )


def test_all_jobs_are_listed_in_help_and_readme():
    readme = (
        Path(__file__).parent.parent.joinpath("README.md").read_text(encoding="utf-8")
    )
    help_text = cli.build_parser().format_help()
    assert [
        name
        for name in cli.discover_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
