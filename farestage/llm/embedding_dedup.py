"""Exact near-duplicate search over embeddings, using tiled comparison and principal-axis pruning.

Identical vectors are deduplicated into one *node*. Each node is assigned to the Voronoi cell of its
nearest pivot (``home``) and replicated to every cell whose boundary is within half the distance
threshold (``visits``). If two linked nodes are in different cells, at least one is that close to
the boundary, so comparing each cell's home nodes with all of its members finds every link.
"""

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from farestage.functions.arithmetic import is_finite, zero_if_null
from farestage.llm.arrays import flatten_lists, sizes_to_offsets
from farestage.llm.components import find_connected_components, with_root
from farestage.llm.tiles import assign_tile_pairs
from farestage.operators.spreading import spread
from farestage.scratch import keeps_only_result, materialize

MIN_COSINE = 0.95

# Maximum number of elements in the principal-axes matrix and in the pivot matrix (32 MB each).
_MAX_MODEL_ELEMENTS = 1 << 22
_PRODUCTS_PER_CHUNK = 1 << 19
_NUM_PRUNING_STAGES = 4
# Margin for rounding error in the pruning bounds, which are computed in single precision.
_TOLERANCE = 1e-3


@keeps_only_result
def near_duplicate_vectors(
    vectors: DataFrame, *, min_cosine: float = MIN_COSINE, tile_size: int = 4096
) -> DataFrame:
    """Link and group vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked
    directly), ``component_id`` (the smallest id in the connected component) and ``kept`` (whether
    ``vec_id`` equals ``component_id``).

    An ``embedding`` that is null, empty, all zeros or has a null or non-finite element is never
    linked, and vectors of different dimensions never link. Duplicate rows link to each other. Null
    ids are ignored when choosing the smallest, so such a row is kept only if every id in its
    component is null. Empty input gives empty output. Each task compares two tiles of about
    ``tile_size`` vectors.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    is_valid = forall("embedding", lambda x: is_finite(x)) & exists(
        "embedding", lambda x: x != 0
    )
    nodes = materialize(
        rows.filter(is_valid)
        .groupBy("embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    matches = _compare_cells(nodes.drop("first_id"), min_cosine, tile_size)
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    roots = find_connected_components(
        matches.select(col("node").alias("a"), col("joins").alias("b"))
    )
    linked = with_root(nodes.join(link_counts, "node", "left"), roots).withColumn(
        "n_links", zero_if_null("links") + col("copies") - 1
    )
    linked = materialize(linked.filter(col("n_links") > 0))
    components = materialize(
        linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    component_id = coalesce("component_id", "vec_id")
    return rows.join(
        materialize(linked.join(components, "root")), "embedding", "left"
    ).select(
        "vec_id",
        zero_if_null("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, axes: np.ndarray | None, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``left`` and ``right`` row indices for pairs that reach ``min_cosine``.

    Dot products are accumulated over a quarter of the orthonormal ``axes`` at a time. The remaining
    axes contribute at most the product of the two suffix norms, so a vector is pruned once this
    upper bound is below the threshold for all of its pairs. Exact cosine similarities for the
    remaining candidates are computed from the original vectors.
    """
    left_stages = _project_by_stage(left, axes)
    right_stages = _project_by_stage(right, axes)
    chunk_size = max(_PRODUCTS_PER_CHUNK // len(right), 1)
    for start in range(0, len(left), chunk_size):
        rows = np.arange(start, min(start + chunk_size, len(left)))
        columns = np.arange(len(right))
        partial_dots = None
        for left_stage, right_stage in zip(left_stages, right_stages):
            bound = left_stage[rows] @ right_stage[columns].T
            if partial_dots is not None:
                bound += partial_dots
            is_candidate = bound >= min_cosine - _TOLERANCE
            row_mask = is_candidate.any(axis=1)
            col_mask = is_candidate.any(axis=0)
            rows, columns = rows[row_mask], columns[col_mask]
            if not len(rows):
                break
            partial_dots = bound[np.ix_(row_mask, col_mask)] - np.outer(
                left_stage[rows, -1], right_stage[columns, -1]
            )
        else:
            a, b = left[rows], right[columns]
            cosines = (
                a @ b.T / np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1)))
            )
            match_rows, match_columns = np.nonzero(cosines >= min_cosine)
            yield rows[match_rows], columns[match_columns]


def _project_by_stage(vectors: np.ndarray, axes: np.ndarray | None) -> list[np.ndarray]:
    """Return the projected coordinates of each stage but the last, with suffix norms appended."""
    projected = (
        _l2_normalize(vectors) if axes is None else _l2_normalize(vectors) @ axes
    ).astype(np.float32)
    offsets = [
        projected.shape[1] * stage // _NUM_PRUNING_STAGES
        for stage in range(_NUM_PRUNING_STAGES)
    ]
    return [
        np.column_stack(
            (projected[:, start:end], np.linalg.norm(projected[:, end:], axis=1))
        )
        for start, end in zip(offsets, offsets[1:])
    ]


def _compare_cells(nodes: DataFrame, min_cosine: float, tile_size: int) -> DataFrame:
    """Return the linked row count (``links``) and local root (``joins``) per node and tile pair."""
    model = nodes.sparkSession.sparkContext.broadcast(
        _fit_index_model(nodes, max(tile_size // 2, 1))
    )
    assign_cells_udf = arrow_udf(
        lambda embeddings: _assign_cells(model.value["pivots"], min_cosine, embeddings),
        "home int, visits array<int>",
    )
    assigned = materialize(nodes.withColumn("place", assign_cells_udf("embedding")))
    is_home_cell = col("cell") == col("home")
    members = (
        assigned.select(*nodes.columns, "place.*")
        .withColumn("cell", explode(array_append("visits", col("home"))))
        .withColumn("visits", when(is_home_cell, col("visits")))
    )
    group_cols = ["cell", "low_tile", "high_tile"]
    partitioned = spread(
        assign_tile_pairs(members, "cell", is_home_cell, lit(1 / tile_size)),
        *group_cols,
    )

    def compare(tiles: pa.Table) -> pa.Table:
        return _compare_tiles(tiles, model, min_cosine)

    matches = partitioned.groupBy(*group_cols).applyInArrow(
        compare, "node long, links long, joins long"
    )
    return materialize(matches)


def _fit_index_model(nodes: DataFrame, cell_size: int) -> dict:
    """Fit pivots and principal axes for the most common dimension. They only affect performance."""
    dim_counts = nodes.groupBy(size("embedding").alias("length")).count()
    dim, count = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
    vectors = nodes.filter(size("embedding") == dim).select("embedding")
    n_cells = min(ceil(count / cell_size), _MAX_MODEL_ELEMENTS // dim)
    if not n_cells:
        return {"pivots": np.zeros((1, 0)), "axes": None}
    sample_hash = xxhash64("embedding")
    hash_cutoff = (
        vectors.select(sample_hash.alias("lot")).orderBy("lot").take(n_cells)[-1]["lot"]
    )
    pivots = (
        vectors.filter(sample_hash <= hash_cutoff)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    axes = (
        _compute_principal_axes(vectors, dim) if dim**2 <= _MAX_MODEL_ELEMENTS else None
    )
    return {"pivots": _l2_normalize(_to_scaled_matrix(pivots)), "axes": axes}


def _compute_principal_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """Compute the principal axes of the normalised vectors, in descending eigenvalue order.

    The vectors are not centred, because that would change their cosine similarities.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch["embedding"]))
            moments += unit_vectors.T @ unit_vectors
        indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch({"entry": indices, "moment": moments.flat[indices]})

    sums = (
        vectors.mapInArrow(compute_moments, "entry long, moment double")
        .groupBy("entry")
        .sum("moment")
    )
    indices, totals = (column.to_numpy() for column in sums.toArrow().columns)
    lower_triangle = np.zeros((dim, dim))
    lower_triangle.flat[indices] = totals
    return np.linalg.eigh(lower_triangle).eigenvectors[:, ::-1].copy()


def _assign_cells(
    pivots: np.ndarray, min_cosine: float, embeddings: pa.Array
) -> pa.Array:
    """Return each vector's home cell and the cells it is replicated to.

    Vectors whose dimension differs from that of the pivots go to one dedicated cell per dimension.
    """
    margin = sqrt(2 - 2 * min_cosine) / 2
    dims = embeddings.value_lengths().to_numpy()
    home_cells = -dims
    counts = np.zeros(len(dims), np.int64)
    replica_cells = [np.zeros(0, np.int64)]
    indexable_rows = np.flatnonzero(dims == pivots.shape[1])
    chunk_size = max(_PRODUCTS_PER_CHUNK // max(pivots.shape), 1)
    for start in range(0, len(indexable_rows), chunk_size):
        rows = indexable_rows[start : start + chunk_size]
        cosines = _l2_normalize(_to_scaled_matrix(embeddings.take(rows))) @ pivots.T
        home_cells[rows] = cosines.argmax(axis=1)
        pivot_distances = np.sqrt(
            np.maximum(2 - 2 * pivots[home_cells[rows]] @ pivots.T, 0)
        )
        is_near = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= margin * pivot_distances + 1e-7
        )
        is_near[np.arange(len(rows)), home_cells[rows]] = False
        counts[rows] = is_near.sum(axis=1)
        replica_cells.append(np.nonzero(is_near)[1])
    cells = pa.ListArray.from_arrays(
        sizes_to_offsets(counts), np.concatenate(replica_cells).astype(np.int32)
    )
    return pa.StructArray.from_arrays([pa.array(home_cells), cells], ["home", "visits"])


def _compare_tiles(tiles: pa.Table, model: Broadcast, min_cosine: float) -> pa.Table:
    cell, low_tile, high_tile = (
        tiles[name][0].as_py() for name in ("cell", "low_tile", "high_tile")
    )
    nodes, copies, home_cells, tile_ids = (
        tiles[name].to_numpy() for name in ("node", "copies", "home", "tile")
    )
    vectors = _to_scaled_matrix(tiles["embedding"].combine_chunks())
    cells, offsets = flatten_lists(tiles["visits"].combine_chunks())
    replica_keys = (
        np.repeat(np.arange(len(tiles)), np.diff(offsets)) << 32 | cells.to_numpy()
    )
    left = np.flatnonzero(tile_ids == low_tile)
    right = np.flatnonzero(tile_ids == high_tile)
    n_links = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    axes = model.value["axes"] if cell >= 0 else None
    if len(left) and len(right):
        for rows, columns in find_similar_pairs(
            vectors[left], vectors[right], axes, min_cosine
        ):
            a, b = left[rows], right[columns]
            # Nodes replicated to each other's cells match twice; count the pair in the lower cell.
            counted_elsewhere = (home_cells[b] < cell) & np.isin(
                a << 32 | home_cells[b], replica_keys
            )
            should_count = ~counted_elsewhere & ((low_tile != high_tile) | (a < b))
            a, b = a[should_count], b[should_count]
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
            roots = _union_roots(roots, a, b)
    linked = n_links > 0
    return pa.table(
        {"node": nodes[linked], "links": n_links[linked], "joins": nodes[roots[linked]]}
    )


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the union-find root of every index after adding the edges between ``a`` and ``b``."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squares cannot overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
