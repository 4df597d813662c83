"""CSV reading, writing and validation for ticket exports and clean tickets."""

import datetime
from inspect import signature
from pathlib import Path

import pytest

from farestage import fields
from farestage.cli import discover_jobs
from farestage.operators import validation
from farestage.plans import loading, quality, revenue, steps
from farestage.sources.ticket_csv import (
    read_clean_csv,
    read_numbered_lines,
    read_ticket_csv,
)
from tests import made_up
from tests.comparison import (
    assert_matches_sql,
    assert_matches_query,
    assert_same_rows,
    run_sql,
)
from tests.side_by_side import run_cases_concurrently

JOBS = discover_jobs()
DATE_PARSING_JOBS = {
    name
    for name, job in JOBS.items()
    if {"data_dir", "date_pattern"} <= {*signature(job).parameters}
}


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def exports(data_dir, tmp_path) -> str:
    """Split the raw tickets across three CSV files and return their directory."""
    rows = (dict(zip(fields.ALL, row)) for row in run_sql(data_dir, "FROM tickets"))
    lines = [",".join(made_up.csv_fields(row)) for row in rows]
    (tmp_path / "exports").mkdir()
    for number in range(3):
        text = "\n".join([fields.HEADER, *lines[number::3]])
        (tmp_path / "exports" / f"{number}.csv").write_text(text, encoding="utf-8")
    return str(tmp_path / "exports")


def test_exports_are_read_as_strings(spark, data_dir, exports):
    expected_query = "SELECT nullif(COLUMNS(*), '') FROM tickets"
    assert_matches_query(read_ticket_csv(spark, exports), data_dir, expected_query)


def test_blank_lines_are_skipped_and_ragged_rows_padded_or_truncated(spark, tmp_path):
    Path(tmp_path, "export.csv").write_text("any header\n\n   \n a ,b\n" + "x," * 40)
    rows = read_ticket_csv(spark, str(tmp_path)).collect()
    assert_same_rows(rows, [(" a ", "b", *[None] * 35), ("x",) * 37])


def test_second_load_overwrites_first(spark, data_dir, exports, tmp_path):
    loading.clean_ticket_files(spark, exports, str(tmp_path))
    tickets_df = loading.clean_ticket_files(spark, exports, str(tmp_path))
    stored_df = read_clean_csv(spark, str(tmp_path / "clean_tickets"))
    assert_matches_sql(tickets_df, data_dir, "clean_tickets")
    assert_matches_sql(stored_df, data_dir, "clean_tickets")


def test_csv_round_trip_preserves_clean_tickets(spark, data_dir):
    assert_matches_sql(
        steps.clean_tickets_read_back(spark, data_dir), data_dir, "clean_tickets"
    )


def test_csv_round_trip_preserves_backslashes_and_line_breaks(spark, tmp_path):
    values = [
        "A\\",
        "A,\\",
        '\\"',
        "A\\\\B,",
        "TWO\nLINES",
        "CR\r\nLF",
        '"',
        "#1",
        "NULL",
    ]
    rows = [made_up.ticket(depot=value, origin=value) for value in values]
    data_dir = made_up.write_tables(tmp_path, tickets=rows)
    assert_matches_sql(
        steps.clean_tickets_read_back(spark, data_dir), data_dir, "clean_tickets"
    )


def test_load_refuses_to_overwrite_its_input(spark, tmp_path):
    export_file = tmp_path / "clean_tickets" / "export.csv"
    export_file.parent.mkdir()
    export_file.write_text(fields.HEADER)
    with pytest.raises(ValueError, match="would replace the input"):
        loading.clean_ticket_files(
            spark, str(tmp_path / "*" / "export.csv"), str(tmp_path)
        )
    assert export_file.exists()


def test_jobs_accept_csv_columns_in_any_order(spark, tmp_path):
    header = ",".join([fields.KMS, fields.AMOUNT, *fields.STAGES, fields.TICKET_NO])
    Path(tmp_path, "tickets.csv").write_text(f"{header}\n10,30,A,B,1\n10,30,A,B,1\n")
    assert revenue.network_kpis(spark, str(tmp_path)).first() == (
        0.05,
        20.0,
        400.0,
        3.0,
    )


def test_dates_in_custom_pattern_are_normalized_to_iso(spark, tmp_path):
    rows = [
        made_up.ticket(date=text) for text in ("02/10/2023", "2023-10-03", "31/02/2023")
    ]
    data_dir = made_up.write_tables(tmp_path, tickets=rows)
    tickets = loading.clean_tickets(
        spark, data_dir, date_pattern="dd/MM/yyyy"
    ).collect()
    assert sorted(row[fields.DATE] for row in tickets) == [
        "2023-10-02",
        "2023-10-03",
        "31/02/2023",
    ]


@pytest.mark.parametrize("name", sorted(DATE_PARSING_JOBS))
def test_custom_date_pattern_gives_same_results_as_iso_dates(
    request, spark, tmp_path, name
):
    def write_export(subdir: str, fmt: str) -> str:
        days = [
            datetime.date(2023, 10, 1) + datetime.timedelta(day)
            for day in range(0, 45, 4)
        ]
        sale = {"route": "A", "machine_no": 1, "time": "08:00"}
        rows = [
            made_up.ticket(**sale, date=f"{day:{fmt}}", adults=day.day) for day in days
        ]
        return made_up.write_tables(
            tmp_path / subdir, tickets=rows, report_requests=[(1, "A")]
        )

    def check(name: str) -> None:
        job = JOBS[name]
        raw_cols = [fields.DATE] if name == "ticket_date_readings" else []
        expected = job(spark.newSession(), iso_dir).drop(*raw_cols).collect()
        actual_df = job(spark.newSession(), dmy_dir, date_pattern="dd/MM/yyyy").drop(
            *raw_cols
        )
        assert_same_rows(actual_df.collect(), expected)

    iso_dir = write_export("standard", "%Y-%m-%d")
    dmy_dir = write_export("day_first", "%d/%m/%Y")
    run_cases_concurrently(request, check)


def test_field_count_ignores_quoted_delimiters(spark):
    counts = {
        ",": 2,
        '"a,b",c': 2,
        'a"b,c"d': 2,
        '"a\\",b",c': 2,
        'a,"open,to the end': 2,
    }
    counts |= {'"",""': 2, '"a"b,"c,d"': 2, ' "a,b"': 2, '"' + "x," * 50_000 + '"': 1}
    lines_df = made_up.make_df(
        spark, "ticket_file_lines", [("a.csv", 2, line) for line in counts]
    )
    actual_df = validation.classify_lines(lines_df).select("line_text", "n_fields")
    assert_same_rows(actual_df.collect(), counts.items())


def test_malformed_lines_are_quarantined_with_file_and_line_number(
    spark, awkward_dir, tmp_path
):
    quality.ticket_file_audit(spark, awkward_dir, str(tmp_path))
    quarantined = spark.read.parquet(str(tmp_path / "malformed_lines")).collect()
    assert sorted(line.n_fields for line in quarantined) == [5, 35, 38, 39]
    assert {line[:3] for line in quarantined} <= set(
        run_sql(awkward_dir, "FROM ticket_file_lines")
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"Ö{n}" * (n % 5) for n in range(900)],
        "short.csv": ["a", "", "a"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    numbered_lines = read_numbered_lines(session, str(tmp_path)).collect()
    assert_same_rows(
        [(Path(file).name, line_no, text) for file, line_no, text in numbered_lines],
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, start=1)
        ],
    )


def test_audit_falls_back_to_raw_files_when_lines_table_is_missing(spark, tmp_path):
    valid_line = ",".join(made_up.csv_fields(made_up.ticket()))
    lines = [
        fields.HEADER,
        valid_line,
        "",
        "too,few",
        fields.HEADER,
        f"{valid_line},one more",
    ]
    (tmp_path / "tickets.csv").write_text("\n".join(lines))
    [audit] = quality.ticket_file_audit(spark, str(tmp_path), str(tmp_path)).collect()
    assert audit[1:] == (True, 5, 1, 1, 1, 1, 1)
    quarantined_df = spark.read.parquet(str(tmp_path / "malformed_lines")).select(
        "line_no", "line_class"
    )
    assert_same_rows(quarantined_df.collect(), [(4, "short"), (6, "long")])
