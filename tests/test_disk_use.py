"""Test that jobs writing clean tickets as CSV compress the output and leave no intermediate copy."""

import csv
import gzip
from pathlib import Path

import pytest
from pyarrow import parquet

from farestage import fields, scratch
from farestage.plans import loading, report, steps
from tests import made_up

NUM_TICKETS = 2000

# (job, expected number of Parquet output tables containing all ticket columns)
CASES = [
    (loading.clean_tickets, 1),
    (report.ticket_report, 1),
    (steps.clean_tickets_read_back, 0),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tickets = [made_up.ticket(ticket_no=ticket_no) for ticket_no in range(NUM_TICKETS)]
    return made_up.write_tables(
        tmp_path_factory.mktemp("sales"), tickets=tickets + tickets[:20]
    )


@pytest.fixture
def shared(tmp_path, monkeypatch) -> Path:
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    return tmp_path


def ticket_numbers(csv_contents: list[bytes]) -> list[int]:
    rows = (
        row
        for content in csv_contents
        for row in csv.DictReader(content.decode().splitlines())
    )
    return sorted(int(row[fields.TICKET_NO]) for row in rows)


@pytest.mark.parametrize("job, n_tables", CASES)
def test_csv_is_gzipped_and_no_intermediate_copy_remains(
    spark, data_dir, shared, job, n_tables
):
    job(spark, data_dir).collect()

    compressed_contents = [file.read_bytes() for file in shared.rglob("part-*.csv.gz")]
    csv_contents = list(map(gzip.decompress, compressed_contents))
    assert ticket_numbers(csv_contents) == list(range(NUM_TICKETS))
    assert sum(map(len, compressed_contents)) < sum(map(len, csv_contents)) / 5

    file_metadata = map(parquet.read_metadata, shared.rglob("part-*.parquet"))
    ticket_row_counts = [
        meta.num_rows for meta in file_metadata if meta.num_columns >= len(fields.ALL)
    ]
    assert sum(ticket_row_counts) == n_tables * NUM_TICKETS


def test_uncompressed_csv_option_overwrites_gzipped_files(spark, data_dir, tmp_path):
    session = spark.newSession()
    loading.clean_tickets(session, data_dir, str(tmp_path))
    session.conf.set("spark.farestage.csv.compression", "none")
    loading.clean_tickets(session, data_dir, str(tmp_path))
    csv_contents = [file.read_bytes() for file in tmp_path.glob("clean_tickets/part-*")]
    assert ticket_numbers(csv_contents) == list(range(NUM_TICKETS))
