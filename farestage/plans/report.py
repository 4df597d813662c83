"""Full ticket report pipeline and its daily refresh."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from farestage.concurrency import run_concurrently
from farestage.fields import AMOUNT, DATE, KMS, PASSENGERS, ROUTE, STAGES, TICKET_NO
from farestage.filesystem import resolve_location
from farestage.functions.arithmetic import constant_array
from farestage.operators import changes, cleaning, demand, flows, forecast, kpis
from farestage.operators.matrix import MatrixSlice, ODMatrix, with_default_origin
from farestage.scratch import materialize, output_path, scratch_scope
from farestage.sources.corrected_tickets import CorrectedTickets
from farestage.sources.outputs import require_no_path_overlap, store_parquet
from farestage.sources.tables import has_table, read_raw_tickets, read_table
from farestage.sources.ticket_csv import read_clean_csv, write_ticket_csv


def ticket_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    routes: Sequence[str] | None = None,
    start_row: int = MatrixSlice.start_row,
    end_row: int = MatrixSlice.end_row,
    start_col: int = MatrixSlice.start_col,
    end_col: int = MatrixSlice.end_col,
    fare_per_km: float = kpis.FARE_PER_KM,
    seats: int = kpis.SEATS,
    date_pattern: str | None = None,
) -> DataFrame:
    """Clean the ticket export once, write all report tables, and return each table's row count.

    Cleaned tickets are written as both CSV and Parquet, and the five result tables as Parquet.
    Each run overwrites all outputs, so an interrupted run is safe to retry. ``routes`` filters the
    forecasts and is also the fallback when ``data_dir`` has no ``report_requests`` table.
    """
    assumptions = kpis.KpiAssumptions(fare_per_km, seats)
    csv_path = output_path(spark, output_dir, "clean_tickets")
    require_no_path_overlap(spark, data_dir, csv_path, f"{csv_path}.parquet")
    with scratch_scope(spark):
        cleaned_df = cleaning.clean_tickets(
            read_raw_tickets(spark, data_dir), date_pattern
        )
        tickets_df = store_parquet(cleaned_df, f"{csv_path}.parquet")
    store = partial(_write_tables_concurrently, spark, output_dir)

    def store_tickets_csv() -> dict[str, int]:
        write_ticket_csv(tickets_df, csv_path)
        return {"clean_tickets": read_clean_csv(spark, csv_path).count()}

    def store_result_tables() -> dict[str, int]:
        od_matrix, daily_demand_df = run_concurrently(
            spark,
            lambda: ODMatrix(flows.pair_counts(tickets_df)),
            lambda: materialize(demand.daily_route_passengers(tickets_df)),
        )
        filtered_demand_df = demand.filter_routes(daily_demand_df, routes, "route_name")
        tables = store(
            route_demand_forecast=lambda: forecast.point_forecasts(
                forecast.fit_models(filtered_demand_df)
            ),
            od_heatmap_cells=lambda: od_matrix.block(
                MatrixSlice(start_row, end_row, start_col, end_col)
            ),
            origin_stage_list=lambda: with_default_origin(od_matrix.origins),
            network_kpis=lambda: kpis.network_kpis(tickets_df, assumptions),
            requested_route_status=lambda: demand.route_status(
                _build_report_requests(spark, data_dir, routes),
                daily_demand_df,
                od_matrix.pairs,
            ),
        )
        return dict(
            zip(tables, run_concurrently(spark, *(df.count for df in tables.values())))
        )

    csv_counts, table_counts = run_concurrently(
        spark, store_tickets_csv, store_result_tables
    )
    row_counts = [
        {"table_name": name, "row_count": n}
        for name, n in (csv_counts | table_counts).items()
    ]
    row_counts_array = constant_array(
        row_counts, "struct<table_name: string, row_count: long>"
    )
    return spark.range(1, numPartitions=1).select(inline(row_counts_array))


def report_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the uploads to the stored report and return its differences from the original export.

    Tickets are stored in ``report_tickets``. The KPIs, origin-destination table, heatmap and origin
    list are overwritten. Forecasts are recomputed only for routes whose time series changed since
    the last run.
    """
    corrected_tickets = CorrectedTickets(
        spark, data_dir, output_path(spark, output_dir, "report_tickets")
    )
    corrected_tickets.update()
    columns = (ROUTE, DATE, *STAGES, TICKET_NO, *PASSENGERS, AMOUNT, KMS)
    summary = changes.summarize(corrected_tickets.read(columns, by_side=True))
    od_matrix = ODMatrix(summary.pairs_after)
    forecast_dir = resolve_location(
        spark, output_path(spark, output_dir, "route_demand_forecast")
    )
    previous_df = (
        spark.read.parquet(forecast_dir.path)
        if (forecast_dir / "_SUCCESS").exists()
        else None
    )

    def build_refreshed_forecasts() -> DataFrame:
        refreshed_df = changes.refresh_forecasts(summary.daily_after, previous_df)
        # Materialize first: the previous forecasts are read from the directory being overwritten.
        return refreshed_df if previous_df is None else materialize(refreshed_df)

    _write_tables_concurrently(
        spark,
        output_dir,
        network_kpis=lambda: summary.figures_after,
        od_table=lambda: flows.to_pair_table(od_matrix.pairs),
        od_heatmap_cells=od_matrix.block,
        origin_stage_list=lambda: with_default_origin(od_matrix.origins),
        route_demand_forecast=build_refreshed_forecasts,
    )
    return changes.differences(summary)


def _write_tables_concurrently(
    spark: SparkSession, output_dir: str | None, **tables: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and write the tables to Parquet concurrently, and return the stored DataFrames by name."""

    def store(name: str) -> DataFrame:
        return store_parquet(tables[name](), output_path(spark, output_dir, name))

    return dict(
        zip(tables, run_concurrently(spark, *(partial(store, name) for name in tables)))
    )


def _build_report_requests(
    spark: SparkSession, data_dir: str, routes: Sequence[str] | None
) -> DataFrame:
    if has_table(spark, data_dir, "report_requests"):
        return read_table(spark, data_dir, "report_requests")
    request_rows = list(enumerate(routes or [], start=1))
    return spark.createDataFrame(request_rows, "request_id long, route_name string")
