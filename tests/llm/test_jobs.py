"""Tests shared by all corpus jobs: CLI registration and query plan scalability."""

import re
from contextvars import ContextVar
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from farestage import cli
from farestage.llm import jobs
from tests.side_by_side import run_cases_concurrently
from tests.test_plan_shapes import FORBIDDEN_PLAN_PATTERNS, explain

JOBS = cli.discover_jobs([jobs])
JVM_ONLY_JOBS = {"document_licenses", "benchmark_leaks"}


def test_every_job_has_cli_command_and_readme_entry():
    readme = Path(__file__).parents[2].joinpath("README.md").read_text(encoding="utf-8")
    parse = cli.build_parser([jobs]).parse_args
    assert all(
        parse([name, "data"]).job is JOBS[name] and f"`{name}`" in readme
        for name in JOBS
    )
    assert parse(["near_duplicate_documents", "data", "--percent", "90"]).percent == 90


@pytest.mark.parametrize("name", JOBS)
def test_plans_have_no_forbidden_patterns(
    request, spark, sample_dir, monkeypatch, name
):
    plans = ContextVar("plans")
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.get().append(explain(writer._df, "simple"))
        original_write(writer, *args, **kwargs)

    def check_plans(name: str) -> None:
        plans.set([])
        result_df = JOBS[name](spark.newSession(), sample_dir)
        plan_text = "\n".join([*plans.get(), explain(result_df, "simple")])
        assert [
            label
            for label, pattern in FORBIDDEN_PLAN_PATTERNS.items()
            if re.search(pattern, plan_text)
        ] == []
        if name in JVM_ONLY_JOBS:
            assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan_text)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    run_cases_concurrently(request, check_plans)
