"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from farestage.llm import jobs
from farestage.llm.embedding_dedup import near_duplicate_vectors, find_similar_pairs
from tests.comparison import assert_same_rows
from tests.llm.corpora import read_sample_rows, connected_components, make_df


def make_embeddings_df(spark, rows):
    return make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def all_links(points: np.ndarray) -> list[list[int]]:
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return np.argwhere(unit_vectors @ unit_vectors.T >= 0.95).tolist()


def brute_force_groups(points: np.ndarray) -> list[tuple]:
    edges = all_links(points)
    degrees = Counter(a for a, b in edges if a != b)
    roots = connected_components(len(points), edges)
    return [
        (index, degrees[index], root, index == root) for index, root in enumerate(roots)
    ]


def make_clustered_points(dimensions: int, num_points: int) -> np.ndarray:
    """Generate clusters with cosine similarities near the threshold, plus exact duplicates."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(30, dimensions))[
        np.minimum(rng.integers(45, size=num_points), 29)
    ]
    points = centroids + 0.25 * rng.normal(size=centroids.shape)
    return np.vstack((points, points[rng.integers(20, size=60)], 3 * points[:5]))


@pytest.mark.parametrize("dimensions", [1, 2, 7, 64])
def test_early_termination_finds_all_similar_pairs(dimensions):
    points = make_clustered_points(dimensions, 900)
    principal_axes = np.linalg.svd(points, full_matrices=False).Vh.T
    actual_pairs = np.hstack(
        [
            np.stack(pairs)
            for pairs in find_similar_pairs(points, points, principal_axes, 0.95)
        ]
    )
    assert sorted(actual_pairs.T.tolist()) == all_links(points)


@pytest.mark.parametrize("dimensions", [3, 32])
def test_counts_each_pair_once_across_cells_and_tiles(large_spark, dimensions):
    points = make_clustered_points(dimensions, 600)
    result_df = near_duplicate_vectors(
        make_embeddings_df(large_spark, enumerate(points.tolist())), tile_size=64
    )
    assert_same_rows(result_df.collect(), brute_force_groups(points))


def test_sample_embedding_groups_match_brute_force(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    expected = brute_force_groups(np.array([embedding for _, embedding in rows]))
    assert_same_rows(jobs.embedding_groups(spark, sample_dir).collect(), expected)


def test_handles_edge_case_vectors_and_ids(spark):
    def make_unit_vector(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]] * 2
    valid_cases = {
        (1, 3, 1, True): [1, 0],
        (2, 3, 1, False): [1e300, 0],
        (None, 3, 1, False): [1e-300, -0.0],
        (3, 4, 1, False): make_unit_vector(0.95 + 1e-12),
        (4, 1, 1, False): make_unit_vector(0.95 - 1e-12),
        (5, 1, 5, True): [1, 0, 0],
        (6, 1, 5, False): [1, 0, 0.1],
        (None, 0, None, True): [-1, 0],
    }
    rows = [
        *enumerate(invalid_vectors, 100),
        *((row[0], vector) for row, vector in valid_cases.items()),
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in range(100, 112)),
        *valid_cases,
    ]
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, [*rows, (7, [0, -1]), (7, [0, -1])])
    )
    assert_same_rows(result_df.collect(), [*expected, (7, 1, 7, True), (7, 1, 7, True)])


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []
