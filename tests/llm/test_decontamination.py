"""Tests for benchmark decontamination. All questions and people are fictional."""

import re

import pyarrow as pa
import pytest

from farestage.llm import jobs
from farestage.llm.decontamination import drop_contaminated, flag_contaminated
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    make_df,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and buys fresh bread for {}. On the way back {} meets {} near the"
    " old bridge and walks {} {} more. How far has {} walked in all?"
)
LONG_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", 3, "miles", "Ben", "Ada", "Ben", 4, "miles", "Ada"
)
SHORT_QUESTION = "Which river flows through Quell?"
BENCHMARK_ITEMS = [
    (1, LONG_QUESTION),
    (1, LONG_QUESTION),
    (2, SHORT_QUESTION),
    (3, None),
    (4, "of the"),
    (5, "1 2 3 4 5 6 7 8 9"),
]


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return make_df(spark, rows, item_id=pa.int64(), text=pa.string())


def test_sample_leaks_match_13_gram_overlap(spark, sample_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_rows = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    item_ngrams = {item_id: extract_ngrams(text) for item_id, text in benchmark_rows}
    expected = [
        (
            doc_id,
            sorted(
                item_id for item_id in item_ngrams if item_ngrams[item_id] & doc_ngrams
            ),
        )
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
        for doc_ngrams in [extract_ngrams(text)]
    ]
    assert any(matched_ids for _, matched_ids in expected)
    leaks_df = jobs.benchmark_leaks(spark, sample_dir)
    assert_same_rows(leaks_df.select("doc_id", "items").collect(), expected)


@pytest.mark.parametrize("hashes_per_pass", [30, 1000])
def test_flags_substituted_values_when_slots_are_consistent(
    large_spark, hashes_per_pass
):
    consistent_variant = QUESTION_TEMPLATE.format(
        "Zoë", "1,200.5", "km", "Ada", "Zoë", "Ada", "ten", "km", "Zoë"
    )
    inconsistent_variant = QUESTION_TEMPLATE.format(
        "Cy", 3, "km", "Di", "Ed", "Flo", 4, "hours", "Gus"
    )
    cases = {
        f"{random_text(1, 100_000)} {LONG_QUESTION}": ([1], 1.0, False),
        LONG_QUESTION.upper().replace(" ", "!!\n"): ([1], 1.0, False),
        LONG_QUESTION.lower(): ([1], 1.0, False),
        LONG_QUESTION.title(): ([1], 1.0, False),
        f"{consistent_variant} {SHORT_QUESTION}": ([1, 2], 1.0, True),
        "So, which river flows through Oster, then?": ([2], 1.0, True),
        " ".join(LONG_QUESTION.split()[:13]): (
            [1],
            13 / len(LONG_QUESTION.split()),
            False,
        ),
        "see 1 2 3 4 5 6 7 8 9": ([5], 1.0, False),
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        inconsistent_variant,
        " ".join(LONG_QUESTION.split()[:12]),
        "of the",
        "9 8 7 6 5 4 3 2 1",
    ]
    cases |= dict.fromkeys(clean_texts, ([], 0.0, False))
    rows = [
        *enumerate(cases),
        (None, SHORT_QUESTION),
        (None, SHORT_QUESTION),
        (1, "clean"),
    ]
    cases |= {SHORT_QUESTION: ([2], 1.0, False), "clean": ([], 0.0, False)}
    result_df = flag_contaminated(
        documents(large_spark, rows),
        benchmark(large_spark),
        hashes_per_pass=hashes_per_pass,
    )
    assert_same_rows(
        result_df.collect(),
        [(doc_id, bool(cases[text][0]), *cases[text]) for doc_id, text in rows],
    )


def test_flags_number_heavy_questions_with_substituted_values(large_spark):
    prefix = random_text("intro", 15)
    plain_words = random_text("plain", 20).split()
    items = [
        (1, "Tom ran 5 km in 30 minutes. How fast did he run?"),
        (2, "What is the mean of 12, 15, 18, 21, 24, 27 and 30?"),
        (3, "What is 12 + 15 + 18?"),
        (4, f"{prefix} 1 2 3 4 5 6 7 8 9 10"),
        (5, " ".join(plain_words)),
    ]
    cases = {
        "Sam ran 8 km in 45 minutes. How fast did he run?": ([1], 1.0, True),
        f"{random_text(1, 9)} What is the mean of 2, 3, 5, 7, 11, 13 and 17?": (
            [2],
            1.0,
            True,
        ),
        "So what is 7 + 9 + 40?": ([3], 1.0, True),
        f"{prefix} 11 12 13 14 15 16 17 18 19 20": ([4], 1.0, True),
        f"{prefix} 1 2 3 4 0 0 0 0 0 0": ([4], 19 / 25, False),
    }
    clean_texts = [
        "What is the mean of 2, 3, 5, 7, 7, 7 and 7?",
        "the primes up to here are 2, 3, 5, 7, 11, 13 and 17",
        "What is the mean of 2, 3, 5, 7, said nobody of 2, 3, 5, 7, 11, 13 and 17",
        " ".join([*plain_words[:10], random_text(2, 10)]).title(),
    ]
    cases |= dict.fromkeys(clean_texts, ([], 0.0, False))
    rows = [*enumerate(cases), (None, next(iter(cases)))]
    result_df = flag_contaminated(
        documents(large_spark, rows), benchmark(large_spark, items)
    )
    assert_same_rows(
        result_df.collect(),
        [(doc_id, bool(cases[text][0]), *cases[text]) for doc_id, text in rows],
    )


def test_handles_many_items_and_a_long_item(spark):
    items = [
        *((n, random_text(f"item {n}", 20)) for n in range(100)),
        (100, random_text("long item", 2000)),
    ]
    suffix = " ".join(items[100][1].split()[-500:])
    docs_df = documents(
        spark,
        [(1, f"{items[7][1]}. {items[93][1]}"), (2, suffix), (3, random_text(3, 50))],
    )
    result_df = flag_contaminated(docs_df, benchmark(spark, items)).select(
        "doc_id", "items", "coverage"
    )
    assert_same_rows(
        result_df.collect(), [(1, [7, 93], 1.0), (2, [100], 0.25), (3, [], 0.0)]
    )


def test_drops_contaminated_rows_and_preserves_schema(spark):
    docs_df = documents(
        spark, [(1, LONG_QUESTION), (1, "clean"), (None, SHORT_QUESTION), (None, None)]
    )
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, [(1, LONG_QUESTION), (None, SHORT_QUESTION)])
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(
        clean_df.select("doc_id", "text").collect(), [(1, "clean"), (None, None)]
    )


def test_handles_empty_tables(spark):
    assert flag_contaminated(documents(spark, []), benchmark(spark)).collect() == []
    assert (
        drop_contaminated(
            documents(spark, [(1, LONG_QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )
