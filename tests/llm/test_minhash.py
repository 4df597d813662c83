"""Tests for MinHash near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farestage.llm import jobs
from farestage.llm.arrays import flatten_bytes
from farestage.llm.components import find_connected_components
from farestage.llm.minhash import drop_near_duplicates, near_duplicate_groups
from farestage.llm.shingles import SimilarityConfig, compute_shingle_sets
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    read_sample_rows,
    connected_components,
)

FRAGMENTS = [*"aA \n\x0b\0É\x1c", "abcdefgh", "b " * 4]


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_groups(rows, percent: int) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= percent * (len(set_a) + len(set_b) - overlap)
    ]
    root_ids = [rows[index][0] for index in connected_components(len(rows), edges)]
    return [
        (doc_id, len(shingle_set), root_id, doc_id == root_id)
        for (doc_id, _), shingle_set, root_id in zip(rows, shingle_sets, root_ids)
    ]


def assert_matches_brute_force(spark, rows, percent: int = 85, **options) -> None:
    groups_df = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(percent), **options
    )
    assert_same_rows(
        groups_df.drop("text_hash").collect(), brute_force_groups(rows, percent)
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_hashing_preserves_shingle_set_sizes_and_overlap(texts):
    hashed_sets = compute_shingle_sets(*flatten_bytes(pa.array(texts, pa.string())), 5)
    assert [len(hashes) for hashes in hashed_sets] == [
        len(shingles(text)) for text in texts
    ]
    for (a, hashes_a), (b, hashes_b) in combinations(zip(texts, hashed_sets), 2):
        assert len(np.intersect1d(hashes_a, hashes_b)) == len(shingles(a) & shingles(b))


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = brute_force_groups(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 85
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(
        jobs.near_duplicate_documents(spark, sample_dir).collect(), expected
    )


def test_edge_cases_and_similarity_threshold_boundary(large_spark):
    def make_prefix(seed: int, n_shingles: int) -> str:
        return " ".join(random_text(seed, 1100).split()[: n_shingles + 4])

    long_text = random_text(9, 50_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("Two  WORDS", "two\twords", "Été", "été"),
        *(
            make_prefix(1, 20),
            make_prefix(1, 17),
            make_prefix(2, 1000),
            make_prefix(2, 850),
        ),
        *(
            make_prefix(3, 1000),
            make_prefix(3, 849),
            long_text,
            replace_random_words(long_text, 300, 1),
        ),
    ]
    duplicate_row = (500, random_text(4, 50))
    null_id_rows = [(None, long_text), (None, random_text(5, 9)), (None, None)]
    assert_matches_brute_force(
        large_spark,
        [
            *enumerate(texts, -3),
            duplicate_row,
            duplicate_row,
            (500, "other"),
            *null_id_rows,
        ],
    )


def test_large_sparse_groups_keep_edges_across_blocks(large_spark):
    rng = random.Random(1)
    base_text = random_text(1, 200)
    passage = random_text(2, 150)
    texts = [
        replace_random_words(base_text, rng.randint(1, 6), seed) for seed in range(90)
    ]
    texts += [
        replace_random_words(rng.choice(texts), 1, -seed) for seed in range(1, 60)
    ]
    texts += [
        f"{passage} {random_text(seed, rng.randint(8, 50))}" for seed in range(100, 150)
    ]
    chain_text = random_text(3, 200)
    texts += [
        chain_text := replace_random_words(chain_text, 3, seed)
        for seed in range(200, 240)
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(large_spark, list(enumerate(texts)), block_nodes=8)


def test_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = random_text(1, 200)
    rows = [
        (2, text),
        (2, text),
        (3, replace_random_words(text, 2, 1)),
        (None, text),
        (4, None),
        (5, None),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(), [(2, text), (4, None), (5, None)]
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_of_path_and_star_graphs(spark, shuffled):
    nodes = list(range(300))
    if shuffled:
        random.Random(1).shuffle(nodes)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[299], leaf) for leaf in nodes[150:]),
    ]
    roots = find_connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    expected = enumerate(connected_components(len(nodes), edges))
    assert_same_rows(roots, [(node, root) for node, root in expected if node != root])
