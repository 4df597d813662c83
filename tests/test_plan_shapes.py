"""Check that batch jobs avoid non-scalable query plan operators and handle empty tables."""

import re
from contextvars import ContextVar

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import to_date

from farestage.cli import discover_jobs
from farestage.operators import cleaning, dating, uploads, validation
from tests.side_by_side import run_cases_concurrently

JOBS = discover_jobs()
BATCH_JOBS = [
    name for name in JOBS if not name.startswith(("stream_", "clean_ticket_files"))
]

FORBIDDEN_PLAN_PATTERNS = {
    "a join without keys": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a row-by-row Python function": r"BatchEvalPython",
    "a window over a single partition": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
}
ALL_COLUMNS_SCAN_PATTERN = r"Output \[37\].*\n.*\nLocation: .*/tickets\.parquet"

# Methods above this bytecode size are interpreted, not JIT-compiled, and run several times slower.
JIT_METHOD_SIZE_LIMIT = 8000


def explain(df, mode: str) -> str:
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), mode)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_scale_and_scan_all_columns_at_most_once(
    request, spark, empty_dir, monkeypatch, name
):
    written_dfs = ContextVar("written")
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        written_dfs.get().append(writer._df)
        original_write(writer, *args, **kwargs)

    def check(name: str) -> None:
        written_dfs.set([])
        result_df = JOBS[name](spark, empty_dir)
        plans, formatted_plans = (
            "\n".join(explain(df, mode) for df in [*written_dfs.get(), result_df])
            for mode in ("simple", "formatted")
        )
        assert [
            label
            for label, pattern in FORBIDDEN_PLAN_PATTERNS.items()
            if re.search(pattern, plans)
        ] == []
        assert len(re.findall(ALL_COLUMNS_SCAN_PATTERN, formatted_plans)) <= 1
        result_df.collect()

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    run_cases_concurrently(request, check)


def test_forbidden_patterns_match_non_scalable_plan(spark, empty_dir):
    spark.udf.register("same", lambda value: value)
    tickets_df = spark.read.parquet(f"{empty_dir}/tickets.parquet")
    unscalable_df = tickets_df.crossJoin(spark.range(2)).selectExpr(
        "*", "rank() OVER (ORDER BY same(id))"
    )
    assert all(
        re.search(pattern, explain(unscalable_df, "simple"))
        for pattern in FORBIDDEN_PLAN_PATTERNS.values()
    )
    assert (
        len(re.findall(ALL_COLUMNS_SCAN_PATTERN, explain(unscalable_df, "formatted")))
        == 1
    )


def test_column_pruning_and_filter_are_applied_before_shuffle(spark, empty_dir):
    route_df = JOBS["daily_route_passengers"](spark, empty_dir, route="NIGHT LINE")
    plan = explain(route_df, "formatted")
    before_shuffle, exchange_details, *_ = re.split(r"\(\d+\) Exchange\n", plan)
    assert "NIGHT LINE" in before_shuffle
    assert exchange_details.startswith("Input [6]")


def test_pagination_uses_top_k_instead_of_global_sort(spark, awkward_dir):
    plan = explain(JOBS["od_page"](spark, awkward_dir, page_no=2), "simple")
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_heatmap_spark_job_count_is_bounded(spark, awkward_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "heatmap")
    try:
        JOBS["od_heatmap_cells"](spark, awkward_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("heatmap")) <= 12


def test_codegen_for_full_ticket_schema_stays_within_jit_limit(spark, empty_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    raw_df, uploads_df = (
        session.read.parquet(f"{empty_dir}/{table}.parquet")
        for table in ("tickets", "ticket_uploads")
    )
    for df in (
        cleaning.clean_tickets(raw_df),
        dating.normalize_dates(
            cleaning.clean_tickets(dating.with_parsed_date(raw_df), reread=True)
        ),
        validation.apply_declared_schema(raw_df),
        validation.dropped_rows(raw_df),
        uploads.get_latest_uploads(uploads_df),
        uploads.loadable_tickets(uploads_df, to_date("received_at")),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT
