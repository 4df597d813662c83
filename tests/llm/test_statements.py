"""Tests comparing corpus jobs with their reference SQL queries, where one exists."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farestage.llm import jobs, statements
from tests.comparison import assert_matches_query, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_random_words, random_text
from tests.side_by_side import run_cases_concurrently

SQL_BY_JOB = {
    "embedding_groups": statements.EMBEDDING_GROUPS_SQL,
    "near_duplicate_documents": statements.NEAR_DUPLICATE_DOCUMENTS_SQL,
    "repeated_string_removal": statements.REPEATED_STRING_REMOVAL_SQL,
}


@pytest.fixture(scope="module")
def borderline_dir(tmp_path_factory) -> str:
    """Write synthetic texts and vectors on both sides of each threshold and return the directory."""
    words = [f"w{n}" for n in range(24)]
    long_text = random_text("long", 400)
    passage = random_text("passage", 60)
    texts = [
        " ".join(words),
        "\t".join(words[:21]).upper(),
        " ".join(words[4:]),
        f"1{passage[:200]}2",
        f"3{passage[:200]}4",
        f"5{passage[:199]}6",
        *(
            long_text,
            long_text,
            replace_random_words(long_text, 3, 1),
            replace_random_words(long_text, 40, 2),
        ),
        *("é" * 101, "É" * 100, "A b", "a B", "ä b", "Ä b"),
        *EDGE_CASE_TEXTS,
    ]
    threshold_angle = math.acos(0.95)
    angles = [
        0,
        threshold_angle - 1e-4,
        2 * threshold_angle - 2e-4,
        3 * threshold_angle,
    ]
    vectors = [
        *([math.cos(angle), math.sin(angle)] for angle in angles),
        *([-1, 0], [-1, 0], [-1e30, 0], [1, 0, 0]),
        *(None, [], [0, 0], [0, 0], [1, None], [1, math.nan], [math.inf, 0]),
    ]
    embeddings = pa.array(vectors, pa.list_(pa.float32()))
    data_dir = tmp_path_factory.mktemp("borderline")
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "embeddings": {"vec_id": range(len(vectors)), "embedding": embeddings},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_sql_check(spark, data_dir):
    def assert_job_matches_sql(name: str) -> None:
        result_df = getattr(jobs, name)(spark.newSession(), data_dir)
        assert_matches_query(result_df, data_dir, SQL_BY_JOB[name])

    return assert_job_matches_sql


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql_on_sample_tables(request, spark, sample_dir, name):
    run_cases_concurrently(request, make_sql_check(spark, sample_dir))


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql_on_boundary_cases(request, spark, borderline_dir, name):
    run_cases_concurrently(request, make_sql_check(spark, borderline_dir))


@pytest.mark.parametrize(
    ("name", "column", "first_values"),
    [
        ("embedding_groups", "n_links", [1, 2, 1, 0, 2, 2, 2, 0]),
        ("embedding_groups", "component_id", [0, 0, 0, 3, 4, 4, 4, 7]),
        ("near_duplicate_documents", "n_shingles", [20, 17, 16]),
        ("near_duplicate_documents", "component_id", [0, 0, 2]),
        ("repeated_string_removal", "n_removed", [0, 0, 0, 200, 200, 0]),
    ],
)
def test_reference_sql_matches_hand_computed_values(
    borderline_dir, name, column, first_values
):
    rows = run_sql(
        borderline_dir, f"SELECT #1, {column} FROM ({SQL_BY_JOB[name]}) ORDER BY 1"
    )
    assert [value for _, value in rows[: len(first_values)]] == first_values
