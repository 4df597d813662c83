"""Jobs that present origin-destination (OD) counts as a matrix."""

from pyspark.sql import DataFrame, SparkSession

from farestage.fields import ORIGIN
from farestage.functions import ticket
from farestage.operators.matrix import MatrixSlice, ODMatrix, index_origins
from farestage.plans.flows import od_counts
from farestage.scratch import output_path
from farestage.sources.outputs import write_wide_csv
from farestage.sources.tables import read_accepted_tickets, read_table


def od_heatmap_cells(
    spark: SparkSession,
    data_dir: str,
    start_row: int = MatrixSlice.start_row,
    end_row: int = MatrixSlice.end_row,
    start_col: int = MatrixSlice.start_col,
    end_col: int = MatrixSlice.end_col,
) -> DataFrame:
    """Return one heatmap block, scaled over the whole network. Bounds work like Python slices."""
    bounds = MatrixSlice(start_row, end_row, start_col, end_col)
    return ODMatrix(od_counts(spark, data_dir)).block(bounds)


def requested_heatmap_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested heatmap block for each row of ``report_requests``."""
    requests = read_table(spark, data_dir, "report_requests")
    return ODMatrix(od_counts(spark, data_dir)).requested_blocks(requests, "request_id")


def od_scaled_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of the zero-filled matrix with its scaled intensity."""
    return ODMatrix(od_counts(spark, data_dir)).all_cells()


def od_wide_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the matrix in wide format, with one row per origin.

    It is also written to ``od_wide`` as CSV, with one column per destination.
    """
    matrix = ODMatrix(od_counts(spark, data_dir))
    wide_table = matrix.wide()
    path = output_path(spark, output_dir, "od_wide")
    write_wide_csv(wide_table.drop("row_pos"), matrix.headings(), path)
    return wide_table


def origin_stage_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the report's selectable origins with their matrix row index and the default choice."""
    return index_origins(
        read_accepted_tickets(spark, data_dir, ORIGIN).select(ticket.origin())
    )
