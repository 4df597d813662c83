"""Full ticket rows are shuffled at most once, and only for a date-partitioned write."""

import random

import pytest

from farestage.plans import loading, quality, report, steps, streams
from tests import made_up
from tests.volumes import measure_shuffle_bytes

TICKETS, TEXT_BYTES = 1000, 2000

# (job, allowed shuffles of the full ticket table, expected output row count)
CASES = [
    (quality.ticket_date_recovery, 0, 2),
    (loading.ticket_incremental_load, 1, 2),
    (loading.clean_tickets, 0, TICKETS),
    (report.ticket_report, 0, 6),
    (streams.stream_clean_tickets, 1, TICKETS),
    (loading.ticket_corrections_upsert, 1, TICKETS - 1),
    (steps.clean_tickets_read_back, 0, TICKETS),
    (report.report_refresh, 1, 5),
    (steps.distinct_rows, 0, TICKETS),
    (quality.ticket_quarantine, 0, 2),
]


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory) -> str:
    # Use random synthetic document numbers so shuffle compression cannot shrink them.
    rng = random.Random(1)
    tickets = [
        made_up.ticket(
            waybill_no=1, trip_no=1, ticket_no=n, date="2023-10-01" if n else None
        )
        | {"etd_doc_no": rng.randbytes(TEXT_BYTES // 2).hex()}
        for n in range(TICKETS)
    ]
    void_upload = made_up.upload(1, "2023-12-19", waybill_no=1, ticket_no=7, amount=-1)
    path = tmp_path_factory.mktemp("wide")
    return made_up.write_tables(
        path, tickets=tickets + tickets[:20], ticket_uploads=[void_upload]
    )


@pytest.mark.parametrize("job, shuffles, n_rows", CASES)
def test_jobs_avoid_unnecessary_full_row_shuffles(
    large_spark, wide_dir, job, shuffles, n_rows
):
    rows = []
    shuffle_bytes = measure_shuffle_bytes(
        large_spark, lambda: rows.extend(job(large_spark, wide_dir).collect())
    )
    assert len(rows) == n_rows
    assert shuffle_bytes < (shuffles + 0.5) * TICKETS * TEXT_BYTES
