"""Tests for substring deduplication against a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farestage.llm import jobs
from farestage.llm.suffix_dedup import remove_repeated_text, remove_repeated_bytes
from farestage.llm.suffix_sort import sort_suffixes
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, read_sample_rows


def brute_force_dedup(rows, length: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + length]
        for _, data in encoded
        for i in range(len(data) - length + 1)
    )
    results = []
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(data), spans, kept_bytes))
    return results


def assert_matches_brute_force(spark, rows, length: int = 200, **options) -> None:
    result_rows = remove_repeated_bytes(
        documents(spark, rows), min_length=length, **options
    ).collect()
    actual = [
        (*row[:2], list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert_same_rows(actual, brute_force_dedup(rows, length))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"a", b"\xff", b"\0", b"ab" * 12, b"a" * 21]), max_size=25
    ),
    st.integers(8, 45),
    st.integers(1, 3),
)
def test_suffix_sort_matches_builtin_sort(parts, depth, n_buckets):
    text = b"".join(parts) + b"a" * depth
    starts = np.arange(len(text) - depth + 1)
    data = np.frombuffer(text, np.uint8)
    suffixes, is_new_key = sort_suffixes(data, starts, starts % n_buckets, depth)
    keys = [(start % n_buckets, text[start : start + depth]) for start in suffixes]
    assert sorted(suffixes) == list(starts) and keys == sorted(keys)
    assert list(is_new_key) == [
        key != prev_key for key, prev_key in zip(keys, [None, *keys])
    ]


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(rows, 200)
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(
        jobs.repeated_string_removal(spark, sample_dir).collect(), expected
    )


def test_edge_cases_and_min_length_boundary(large_spark):
    at_threshold, too_short, split_text, in_doc_repeat = (
        random_text(seed, 100) for seed in range(4)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{sep}{at_threshold[:200]}{sep}{too_short[:199]}{sep}" for sep in "<>"),
        *(split_text[:150], split_text[150:300], split_text[:300]),
        f"{in_doc_repeat}|{random_text(5, 60_000)}|{in_doc_repeat}",
        *("q" * 200, "r" * 201, "st" * 101, random_text(6, 30)[:90] * 4, "é" * 70_000),
    ]
    duplicate_row = (77, random_text(7, 80))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (77, random_text(8, 80)),
        (None, at_threshold),
        (None, None),
    ]
    assert_matches_brute_force(large_spark, rows)


@pytest.mark.parametrize("length", [8, 40])
def test_splits_skewed_buckets_without_missing_duplicates(large_spark, length):
    rng = random.Random(length)
    common_substrings = [
        random_text(seed, 12)[:size] for seed, size in enumerate((14, 33, 39, 40, 70))
    ]
    texts = [
        "".join(
            rng.choice(common_substrings) + random_text(rng.random(), 2, "ab")
            for _ in range(4)
        )
        for _ in range(150)
    ]
    assert_matches_brute_force(
        large_spark, list(enumerate(texts)), length, bucket_segments=2
    )


def test_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_removes_whole_utf8_characters_and_preserves_schema(spark):
    shared_text = random_text(1, 60)
    # In UTF-8, é and è share their first byte; é and ĩ share their last byte.
    rows = [
        (1, f"Aé{shared_text}éB"),
        (2, f"Cĩ{shared_text}èD"),
        (3, shared_text),
        (4, None),
        (5, ""),
        (6, "own"),
    ]
    docs = documents(spark, rows)
    deduped_df = remove_repeated_text(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text").filter("row = 'extra'").collect(),
        [(1, "AB"), (2, "CD"), *rows[3:]],
    )
