"""Compare the origin-destination matrix with a dense NumPy reference and test its output formats."""

import csv
import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farestage.operators.matrix import COLUMN_CHUNK_SIZE, MatrixSlice, ODMatrix
from farestage.plans import flows, heatmaps
from farestage.plans.sql import render_statement
from tests import made_up
from tests.comparison import assert_same_rows, run_sql

N_ROWS, N_COLS = 300, 2 * COLUMN_CHUNK_SIZE + 5


@pytest.fixture(scope="module")
def dense() -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.integers(1, 50, (N_ROWS, N_COLS)) * (rng.random((N_ROWS, N_COLS)) < 0.1)


@pytest.fixture(scope="module")
def matrix(spark, dense) -> ODMatrix:
    counts = {
        (f"O{row:03}", f"D{col:03}"): int(dense[row, col])
        for row, col in np.argwhere(dense)
    }
    return ODMatrix(made_up.make_pair_counts_df(spark, counts))


def intensities(spark, counts: dict) -> list:
    cells_df = ODMatrix(made_up.make_pair_counts_df(spark, counts)).all_cells()
    return [cell.intensity for cell in cells_df.orderBy("row_pos", "col_pos").collect()]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.builds(MatrixSlice, *[st.integers(-150, 150), st.integers(-150, 350)] * 2))
def test_block_matches_dense_matrix_slice(matrix, dense, bounds):
    expected = [
        (
            f"O{row:03}",
            f"D{col:03}",
            int(dense[row, col]),
            row,
            col,
            dense[row, col] / dense.max(),
        )
        for row in range(N_ROWS)[bounds.start_row : bounds.end_row]
        for col in range(N_COLS)[bounds.start_col : bounds.end_col]
    ]
    assert_same_rows(matrix.block(bounds).collect(), expected)


def test_all_cells_and_wide_format_match_dense_matrix(matrix, dense):
    cells_pdf = (
        matrix.all_cells()
        .orderBy("row_pos", "col_pos")
        .select("ticket_count")
        .toPandas()
    )
    assert cells_pdf["ticket_count"].tolist() == dense.ravel().tolist()
    assert [
        row.ticket_counts for row in sorted(matrix.wide().collect())
    ] == dense.tolist()


def test_intensity_scales_from_zero_when_pairs_are_missing(spark):
    assert intensities(spark, {("A", "B"): 2, ("C", "D"): 4}) == [0.5, 0, 0, 1]


def test_intensity_scales_from_min_count_when_matrix_is_full(spark):
    counts = {("A", "A"): 2, ("A", "B"): 4, ("B", "A"): 6, ("B", "B"): 10}
    assert intensities(spark, counts) == [0, 0.25, 0.5, 1]


def test_intensity_is_null_for_constant_matrix(spark):
    assert intensities(spark, {("A", "B"): 3, ("A", "C"): 3}) == [None, None]


def test_each_wide_csv_has_one_named_column_per_destination(
    spark, awkward_dir, tmp_path
):
    rows = heatmaps.od_wide_table(spark, awkward_dir, str(tmp_path)).collect()
    destinations = sorted(
        {pair[1] for pair in run_sql(awkward_dir, render_statement("od_counts"))}
    )
    csv_rows = []
    for file in (tmp_path / "od_wide").glob("part-*"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            header, *lines = csv.reader(csv_file)
        assert header == ["from_stage", *destinations]
        csv_rows += [(origin, list(map(int, counts))) for origin, *counts in lines]
    assert_same_rows(csv_rows, [(row.from_stage, row.ticket_counts) for row in rows])


def test_od_table_is_overwritten_and_has_unique_ids(
    large_spark, sample_dir, awkward_dir, tmp_path
):
    flows.od_table_store(large_spark, sample_dir, str(tmp_path))
    rows = flows.od_table_store(large_spark, awkward_dir, str(tmp_path)).collect()
    assert len({row.id for row in rows if row.id > 0}) == len(rows)
    assert_same_rows(
        [row[1:] for row in rows], run_sql(awkward_dir, render_statement("od_counts"))
    )


def test_json_export_has_keys_required_by_table_viewer(spark, awkward_dir, tmp_path):
    flows.od_json_export(spark, awkward_dir, str(tmp_path))
    files = (tmp_path / "od_json").glob("part-*")
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert set(map(tuple, records)) == {
        ("etd_from_stage_name", "etd_to_stage_name", "0")
    }
    assert_same_rows(
        map(dict.values, records), run_sql(awkward_dir, render_statement("od_counts"))
    )
