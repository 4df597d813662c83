"""Travel zone detection: cluster stages by modularity so that most rides stay within a zone.

Zones are initialized from the stages' catchments. Each iteration finds the best move for every
stage and the best merge for every zone, as in the Louvain method (Blondel et al., 2008), but in
parallel. Simultaneous moves can conflict, so an iteration that gains too little is retried using
only changes that share no zone. Their gains are additive, so modularity rises in every iteration.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from farestage.functions.arithmetic import zero_if_null
from farestage.operators.flows import PAIR_KEYS, filter_interstage_pairs
from farestage.operators.joins import with_group_totals, with_group_share
from farestage.operators.network import find_catchments
from farestage.scratch import LoopScratch, materialize

_CHANGE_COLUMNS = ["gain", "stage", "zone", "target"]
_EPSILON = 1e-13


@dataclass(frozen=True)
class _ZoningState:
    """An assignment of stages to zones and the candidate changes that would improve it.

    ``options`` has one row per stage, plus one row per zone with a null ``stage``. Each holds the
    current ``zone``, total edge ``weight``, best zone to join (``target``) and modularity ``gain``.
    """

    options: DataFrame
    modularity: float
    best_gain: float

    @property
    def members(self) -> DataFrame:
        return self.options.dropna(subset="stage").select("stage", "weight", "zone")

    @property
    def moves(self) -> DataFrame:
        return self.options.filter(col("stage").isNotNull() & (col("gain") > 0)).select(
            _CHANGE_COLUMNS
        )

    @property
    def mergers(self) -> DataFrame:
        return self.options.filter(col("stage").isNull() & (col("gain") > 0)).select(
            _CHANGE_COLUMNS
        )


def detect_travel_zones(pairs: DataFrame, tolerance: float = 0.004) -> DataFrame:
    """Assign each connected stage to a zone and report the final modularity.

    Each zone is named after its minimum ``stage`` value. The search converges when the last
    iteration gained at most ``tolerance`` and no single move or merge would gain more than that.
    """
    pairs = materialize(filter_interstage_pairs(pairs))
    both_directions = array(array(*PAIR_KEYS), array(*reversed(PAIR_KEYS)))
    edges = materialize(
        pairs.withColumn("ends", explode(both_directions))
        .groupBy(col("ends")[0].alias("stage"), col("ends")[1].alias("neighbour"))
        .agg(F.sum("ticket_count").alias("tickets"))
    )
    total_weight = float(edges.agg(F.sum("tickets")).first()[0] or 1)
    stage_weights = edges.groupBy("stage").agg(F.sum("tickets").alias("weight"))
    initial_zones = find_catchments(pairs).select(
        "stage", col("catchment").alias("zone")
    )

    scratch = LoopScratch(pairs.sparkSession)
    with scratch.step():
        state, last_gain = (
            _evaluate_changes(
                stage_weights.join(initial_zones, "stage"), edges, total_weight
            ),
            1.0,
        )
    while state.best_gain > _EPSILON and (
        max(last_gain, state.best_gain) > tolerance or state.modularity < 0
    ):
        with scratch.step():
            candidate_members = _apply_zone_changes(
                state.members,
                state.moves,
                _select_non_conflicting_changes(state.mergers),
            )
            next_state = _evaluate_changes(candidate_members, edges, total_weight)
            if next_state.modularity < state.modularity + state.best_gain / 2:
                disjoint_changes = _select_non_conflicting_changes(
                    state.moves.union(state.mergers)
                )
                fallback_members = _apply_zone_changes(
                    state.members,
                    disjoint_changes,
                    disjoint_changes.filter(col("stage").isNull()),
                )
                next_state = _evaluate_changes(fallback_members, edges, total_weight)
        state, last_gain = next_state, next_state.modularity - state.modularity

    return with_group_totals(state.members, ["zone"], zone_name=F.min("stage")).select(
        "stage",
        col("weight").alias("stage_weight"),
        "zone_name",
        lit(state.modularity).alias("modularity"),
    )


def aggregate_zone_flows(pairs: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate ticket counts by zone pair and add each flow's share of its origin zone's tickets.

    A stage with no zone, because it has no rides to or from other stages, acts as its own zone.
    """
    for stage_col, zone_col in zip(PAIR_KEYS, ("from_zone", "to_zone")):
        zone_lookup = zones.select(
            col("stage").alias(stage_col), col("zone_name").alias(zone_col)
        )
        pairs = pairs.join(zone_lookup, stage_col, "left").withColumn(
            zone_col, coalesce(zone_col, stage_col)
        )
    flows = materialize(
        pairs.groupBy("from_zone", "to_zone").agg(
            F.sum("ticket_count").alias("ticket_count")
        )
    )
    return with_group_share(flows, ["from_zone"], "ticket_count", "origin_share")


def _evaluate_changes(
    members: DataFrame, edges: DataFrame, total_weight: float
) -> _ZoningState:
    """Find the change with the highest modularity gain for every stage and every zone.

    The affinity of a node (a stage or a whole zone) to a zone is the ticket count between them
    minus the count expected from their weights. The gain is proportional to the node's affinity to
    the target zone minus its affinity to the rest of its current zone.
    """
    is_same_zone = col("target") == col("zone")
    weight_share = col("weight") / total_weight
    target_affinity = col("tickets") - weight_share * col("volume")
    is_zone_row = col("stage").isNull()
    remaining_volume = col("own_volume") - col("weight")
    current_affinity = when(is_zone_row, 0).otherwise(
        col("inside") - weight_share * remaining_volume
    )
    candidates = materialize(
        _compute_zone_link_weights(materialize(members), edges)
        .groupBy("stage", "weight", "zone", "own_volume")
        .agg(
            zero_if_null(F.sum(when(is_same_zone, col("tickets")))).alias("inside"),
            F.max(
                when(~is_same_zone, struct(target_affinity.alias("pull"), "target"))
            ).alias("best"),
        )
        .select("*", "best.*")
        .withColumn("gain", 2 * (col("pull") - current_affinity) / total_weight)
        .select(*_CHANGE_COLUMNS, "weight", "inside")
    )
    modularity_term = when(is_zone_row, col("inside") - weight_share * col("weight"))
    summary = candidates.agg(
        zero_if_null(F.sum(modularity_term) / total_weight), zero_if_null(F.max("gain"))
    )
    return _ZoningState(candidates, *summary.first())


def _compute_zone_link_weights(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Sum tickets between each stage or zone and each ``target`` zone, with both zone volumes."""
    neighbours = members.select(
        col("stage").alias("neighbour"), col("zone").alias("target")
    )
    zone_volumes = members.groupBy(col("zone").alias("target")).agg(
        F.sum("weight").alias("volume")
    )
    # Count each edge once for its stage and once for that stage's zone (the null entry).
    nodes = array(struct("stage", "weight"), lit(None))
    return (
        edges.join(neighbours, "neighbour")
        .join(members, "stage")
        .select("zone", "target", "tickets", inline(nodes))
        .groupBy("stage", "weight", "zone", "target")
        .agg(F.sum("tickets").alias("tickets"))
        .join(zone_volumes, "target")
        .join(zone_volumes.toDF("zone", "own_volume"), "zone")
        .withColumn("weight", coalesce("weight", "own_volume"))
    )


def _select_non_conflicting_changes(changes: DataFrame) -> DataFrame:
    """Select the changes that have the highest gain for both their source and target zones."""
    return (
        changes.withColumn("touched", explode(array("zone", "target")))
        .groupBy("touched")
        .agg(F.max(struct(_CHANGE_COLUMNS)).alias("change"))
        .groupBy("change")
        .count()
        .filter(col("count") == 2)
        .select("change.*")
    )


def _apply_zone_changes(
    members: DataFrame, moves: DataFrame, mergers: DataFrame
) -> DataFrame:
    """Apply stage moves, then zone merges, and return the updated zone assignments."""
    for join_key, changes in (("stage", moves), ("zone", mergers)):
        members = members.join(
            changes.select(join_key, "target"), join_key, "left"
        ).select("stage", "weight", coalesce("target", "zone").alias("zone"))
    return members
