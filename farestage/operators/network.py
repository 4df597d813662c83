"""Graph algorithms with stages as vertices and the flows between them as edges.

Each algorithm iterates over joins and aggregations. State is checkpointed to scratch space every
few iterations to keep query plans short and limit recomputation after an executor failure. Each
stage gets a self-loop, which preserves its state across an iteration without a second join.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, pairwise
from operator import mul

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from farestage import fields
from farestage.functions import ticket
from farestage.functions.arithmetic import max_by_weight, is_finite
from farestage.operators.flows import PAIR_KEYS, filter_interstage_pairs, get_stages
from farestage.operators.joins import with_group_totals
from farestage.scratch import LoopScratch, materialize

DAMPING = 0.85

_RANK_CHECKPOINT_INTERVAL = 10
_DISTANCE_CHECKPOINT_INTERVAL = 4


def compute_stage_pagerank(
    pairs: DataFrame, damping: float = DAMPING, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank per stage, iterating until no relative change exceeds ``tolerance``.

    Rank that reaches a dangling node is dropped. This has the same fixed point, up to scale, as
    redistributing it uniformly, so one final normalisation replaces a global sum per iteration.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    pairs = materialize(pairs)
    outgoing_tickets = when(col("end") == 0, col("ticket_count")).otherwise(0)
    stages = materialize(
        pairs.select(
            "ticket_count", posexplode(array(*PAIR_KEYS)).alias("end", "stage")
        )
        .groupBy("stage")
        .agg(F.sum(outgoing_tickets).alias("outgoing_tickets"))
    )
    edge_weight = damping * col("ticket_count") / col("outgoing_tickets")
    edges = _add_self_loops(
        pairs.filter(col("ticket_count") > 0)
        .join(stages, col("stage") == col("from_stage"))
        .select(*PAIR_KEYS, edge_weight.alias("share")),
        stages,
    )
    scores = _run_power_iteration(edges, stages, damping, tolerance)
    normalized_score = col("score") / scores.agg(F.sum("score")).scalar()
    return stages.join(scores, "stage").withColumn("score", normalized_score)


def find_catchments(pairs: DataFrame) -> DataFrame:
    """Link each stage to its top destination other than itself and find the connected components.

    Destinations are ranked by ticket count. ``pairs`` is read twice, so it should be materialized.
    """
    by_origin = filter_interstage_pairs(pairs).groupBy(col("from_stage").alias("stage"))
    links = get_stages(pairs).join(
        by_origin.agg(
            max_by_weight("to_stage", "ticket_count").alias("main_destination")
        ),
        "stage",
        "left",
    )
    return with_group_totals(
        _find_connected_components(links),
        ["group"],
        catchment=F.min("stage"),
        catchment_size=count("*"),
    ).drop("group")


def compute_hub_reach(tickets: DataFrame) -> DataFrame:
    """Compute the minimum rides and minimum kilometres from the busiest origin to every stage.

    A ride is a directed stage pair with at least one valid ticket distance, weighted by the mean
    distance. Unreachable stages get nulls. Tickets with an empty stage name are ignored.
    """
    kms = col(fields.KMS)
    pairs = materialize(
        tickets.filter((col(fields.ORIGIN) != "") & (col(fields.DESTINATION) != ""))
        .groupBy(ticket.origin(), ticket.destination())
        .agg(
            count("*").alias("tickets"),
            avg(when(is_finite(kms) & (kms > 0), kms)).alias("min_kms"),
        )
    )
    hub = materialize(
        pairs.groupBy(col("from_stage").alias("stage"))
        .agg(F.sum("tickets").alias("tickets"))
        .agg(max_by_weight("stage", "tickets").alias("stage"))
    )
    rides = pairs.dropna(subset="min_kms").select(
        *PAIR_KEYS, lit(1).alias("min_rides"), "min_kms"
    )
    return (
        get_stages(pairs)
        .join(
            compute_shortest_distances(rides, hub, ["min_rides", "min_kms"]),
            "stage",
            "left",
        )
        .select("stage", hub.scalar().alias("hub"), "min_rides", "min_kms")
    )


def compute_shortest_distances(
    edges: DataFrame,
    sources: DataFrame,
    cost_cols: Sequence[str],
    targets: DataFrame | None = None,
) -> DataFrame:
    """Compute shortest-path costs from each source (``start``) to every reachable ``stage``.

    ``edges`` has ``from_stage``, ``to_stage`` and the non-negative ``cost_cols``, each minimised
    independently. Uses Bellman-Ford, propagating only costs that improved in the last iteration.
    If ``targets`` (``start``, ``stage``) is given, a search that has reached all of its targets is
    pruned beyond the farthest one, measured by the first cost column.
    """
    edges = edges.select(*PAIR_KEYS, *cost_cols)
    edges = _add_self_loops(
        edges, get_stages(edges).union(sources.select("stage")).distinct()
    )
    distances = sources.select(
        col("stage").alias("start"),
        "stage",
        lit(True).alias("improved"),
        *(lit(0).alias(f"best_{cost}") for cost in cost_cols),
    )
    is_self_loop = col("carries")
    candidates = {f"best_{cost}": col(f"best_{cost}") + col(cost) for cost in cost_cols}
    best_costs = [
        F.min(candidate).alias(name) for name, candidate in candidates.items()
    ]
    previous_costs = [
        F.min(when(is_self_loop, candidate)).alias(name)
        for name, candidate in candidates.items()
    ]
    improved = ~struct(best_costs).eqNullSafe(struct(previous_costs))
    scratch = LoopScratch(edges.sparkSession)
    while True:
        for _ in range(_DISTANCE_CHECKPOINT_INTERVAL):
            distances = (
                distances.join(edges, "stage")
                .filter(col("improved") | is_self_loop)
                .groupBy("start", col("to_stage").alias("stage"))
                .agg(improved.alias("improved"), *best_costs)
            )
        with scratch.step():
            distances = materialize(distances)
            if targets is not None:
                distances = _prune_beyond_targets(
                    distances, targets, f"best_{cost_cols[0]}"
                )
        if distances.filter("improved").isEmpty():
            return distances.drop("improved").toDF("start", "stage", *cost_cols)


def _prune_beyond_targets(
    distances: DataFrame, targets: DataFrame, cost_col: str
) -> DataFrame:
    by_source = targets.join(distances, ["start", "stage"], "left").groupBy("start")
    radii = materialize(
        by_source.agg(
            when(count(cost_col) == count("*"), F.max(cost_col)).alias("radius")
        )
    )
    is_within_radius = col("radius").isNull() | (col(cost_col) <= col("radius"))
    return (
        distances.join(radii, "start", "left").filter(is_within_radius).drop("radius")
    )


def _add_self_loops(edges: DataFrame, stages: DataFrame) -> DataFrame:
    """Rename ``from_stage`` to ``stage`` and add zero-weight self-loops, flagged by ``carries``."""
    zeros = [lit(0).alias(name) for name in edges.columns if name not in PAIR_KEYS]
    self_loops = stages.select("stage", col("stage").alias("to_stage"), *zeros)
    return materialize(
        edges.withColumnRenamed("from_stage", "stage")
        .withColumn("carries", lit(False))
        .unionByName(self_loops.withColumn("carries", lit(True)))
    )


def _run_power_iteration(
    edges: DataFrame, stages: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run power iteration, accelerated by reduced rank extrapolation (Eddy, 1979).

    Each batch of iterations keeps one score column per iterate. The next batch starts from the
    linear combination that minimises the residual, or from the last iterate if its residual is
    smaller.
    """
    score_cols = [f"score_{step}" for step in range(_RANK_CHECKPOINT_INTERVAL + 1)]
    previous_scores = [
        F.max(when(col("carries"), col(name))).alias(name) for name in score_cols
    ]
    score_updates = [
        (1 - damping + F.sum(col("share") * col(prev_col))).alias(next_col)
        for prev_col, next_col in pairwise(score_cols)
    ]
    deltas = [
        col(next_col) - col(prev_col) for prev_col, next_col in pairwise(score_cols)
    ]
    dot_products = [F.sum(a * b) for a, b in combinations_with_replacement(deltas, 2)]
    scale = greatest(score_cols[-1], lit(1 - damping))

    scores = stages.select("stage", lit(1.0))
    scratch = LoopScratch(stages.sparkSession)
    while True:
        history = scores.toDF("stage", score_cols[0])
        for iteration, update in enumerate(score_updates, start=1):
            by_destination = history.join(edges, "stage").groupBy(
                col("to_stage").alias("stage")
            )
            history = by_destination.agg(*previous_scores[:iteration], update)
        with scratch.step():
            history = materialize(history)

        weights = _solve_extrapolation_weights(
            history.agg(*dot_products).fillna(0).first(), len(deltas)
        )
        candidates = [
            col(score_cols[-1]),
            sum(map(mul, weights, map(col, score_cols[1:]))),
        ]
        residuals = [F.abs(deltas[-1]), F.abs(sum(map(mul, weights, deltas)))]
        norms = history.agg(
            *(array(F.sum(residual), F.max(residual / scale)) for residual in residuals)
        ).first()
        _, max_relative_change = best_norms = min(norms)
        scores = history.select(
            "stage", candidates[norms.index(best_norms)].alias("score")
        )
        if max_relative_change is None or max_relative_change <= tolerance:
            return scores


def _solve_extrapolation_weights(
    dot_products: Sequence[float], size: int
) -> list[float]:
    """Solve for weights that sum to 1 and minimise the norm of a weighted sum of vectors.

    ``dot_products`` is the upper triangle of the vectors' Gram matrix.
    """
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = dot_products
    # Regularise the diagonal so the system stays solvable for parallel or zero vectors.
    gram_matrix = (
        upper + np.triu(upper, 1).T + np.diag(1e-13 * upper.diagonal() + 1e-60)
    )
    weights = np.linalg.solve(gram_matrix, np.ones(size))
    return (weights / weights.sum()).tolist()


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Assign the same ``group`` to all stages connected by ``main_destination`` links.

    Each stage has at most one outgoing link, so every path ends in its component's only cycle.
    Pointer jumping doubles the distance to ``ahead`` in each pass. Once every path covers the whole
    cycle, labels converge to the cycle's smallest stage name. This takes O(log n) passes.
    """
    successor = coalesce("main_destination", "stage")
    paths = materialize(
        links.withColumns({"ahead": successor, "smallest": col("stage")})
    )
    scratch = LoopScratch(links.sparkSession)
    while True:
        successor_paths = paths.select("stage", "ahead", "smallest").toDF(
            "ahead", "further", "group"
        )
        with scratch.step():
            paths = materialize(
                paths.drop("group")
                .join(successor_paths, "ahead")
                .withColumns(
                    {"ahead": col("further"), "smallest": least("smallest", "group")}
                )
                .drop("further")
            )
        destination_labels = paths.select("stage", "group").toDF(
            "main_destination", "linked_group"
        )
        mismatches = paths.join(destination_labels, "main_destination").filter(
            "group <> linked_group"
        )
        if mismatches.isEmpty():
            return paths.select("stage", "main_destination", "group")
