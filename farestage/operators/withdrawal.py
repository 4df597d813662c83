"""Route withdrawal impact: how each route's passengers would travel if only it were withdrawn."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    lit,
    row_number,
    size,
    struct,
    when,
)

from farestage import fields
from farestage.functions import ticket
from farestage.functions.arithmetic import total
from farestage.operators.joins import with_group_share
from farestage.operators.spreading import spread
from farestage.scratch import LoopScratch, materialize

# Number of highest-degree neighbours per stage to try first as transfers. Affects performance only.
LIKELY_CHANGES = 32

_SEARCH = ["route_ucode", "start"]
_TOTALS = ("n_tickets", "passengers", "earning")


def compute_withdrawal_impact(tickets: DataFrame, route_stages: DataFrame) -> DataFrame:
    """Aggregate each route's tickets by ``min_rides``, the fewest rides needed on other routes.

    ``min_rides`` is null if the destination becomes unreachable. Only tickets between two stages of
    their own route are included.
    """
    direct_rides = _direct_rides(route_stages)
    sales = tickets.groupBy(fields.ROUTE_CODE, *fields.STAGE_CODES).agg(
        F.count("*"), F.sum(ticket.passengers()), total(fields.AMOUNT)
    )
    sales = materialize(sales.toDF(*direct_rides.columns, *_TOTALS))
    # Force a sort-merge join: Spark estimates ``direct_rides`` to be as small as ``route_stages``
    # and would broadcast it.
    demand = sales.join(direct_rides.hint("merge"), direct_rides.columns, "left_semi")
    only_route = when(F.count("*") == 1, F.min("route_ucode")).alias("only_route")
    rides = direct_rides.groupBy(col("start").alias("stage"), "goal").agg(only_route)
    rerouted_demand = _with_min_rides(demand, materialize(rides))
    sums = (F.sum(name).alias(name) for name in _TOTALS)
    totals = materialize(rerouted_demand.groupBy("route_ucode", "min_rides").agg(*sums))
    return with_group_share(totals, ["route_ucode"], "n_tickets", "ticket_share")


def _direct_rides(route_stages: DataFrame) -> DataFrame:
    """Return every ordered pair of distinct stages (``start``, ``goal``) on each route."""
    return (
        route_stages.groupBy("route_ucode")
        .agg(collect_set("stage_ucode").alias("stages"))
        .withColumn("start", explode("stages"))
        .select(*_SEARCH, explode(array_except("stages", array("start"))).alias("goal"))
    )


def _with_min_rides(demand: DataFrame, rides: DataFrame) -> DataFrame:
    """Return the route, totals and ``min_rides`` for each row of ``demand``.

    ``rides`` has one row per stage pair, with ``only_route`` set only if a single route serves it.
    In a dense network, nearly all pairs still have a direct ride or a single transfer at a hub.
    These cases are cheap to check, so only the remaining pairs need a full breadth-first search.
    """
    transfer_candidates = materialize(_find_transfer_candidates(rides))
    # Force a sort-merge join: millions of rides compress so well that Spark would broadcast them
    # on every iteration.
    rides = rides.hint("merge")
    pairs = demand.join(rides.withColumnRenamed("stage", "start"), ["start", "goal"])
    for endpoint in ("start", "goal"):
        remaining_transfers = F.filter(
            "changes", lambda ride: _is_served_by_other_route(ride["only_route"])
        )["goal"]
        pairs = (
            pairs.join(
                transfer_candidates.toDF(endpoint, f"{endpoint}_neighbours", "changes"),
                endpoint,
            )
            .withColumn(
                f"{endpoint}_changes",
                when(
                    ~_is_served_by_other_route(col("only_route")), remaining_transfers
                ),
            )
            .drop("changes")
        )
    has_common_transfer = arrays_overlap("start_changes", "goal_changes")
    min_rides = (
        when(_is_served_by_other_route(col("only_route")), 1)
        .when(has_common_transfer, 2)
        .alias("min_rides")
    )
    endpoints_by_degree = when(
        col("start_neighbours") <= col("goal_neighbours"), array("start", "goal")
    ).otherwise(array("goal", "start"))
    pairs = materialize(
        pairs.select(
            "route_ucode", *_TOTALS, min_rides, endpoints_by_degree.alias("ends")
        )
    )
    bfs_results = _bidirectional_bfs(pairs.filter(col("min_rides").isNull()), rides)
    return reduce(
        DataFrame.unionByName,
        bfs_results,
        pairs.dropna(subset="min_rides").drop("ends"),
    )


def _find_transfer_candidates(rides: DataFrame) -> DataFrame:
    """Return each stage's degree (``neighbours``) and rides to its highest-degree neighbours."""
    degrees = materialize(rides.groupBy("stage").agg(F.count("*").alias("neighbours")))
    degree_rank = row_number().over(
        Window.partitionBy("stage").orderBy(desc("neighbours"), "goal")
    )
    transfers = (
        rides.join(degrees.withColumnRenamed("stage", "goal"), "goal")
        .withColumn("place", degree_rank)
        .filter(col("place") <= LIKELY_CHANGES)
        .groupBy("stage")
        .agg(collect_list(struct("goal", "only_route")).alias("changes"))
    )
    return degrees.join(transfers, "stage")


def _bidirectional_bfs(pairs: DataFrame, rides: DataFrame) -> list[DataFrame]:
    """Run a BFS from both ``ends`` of each pair until the frontiers overlap or one is empty.

    Each side stores only its current frontier (``ring``) and the previous one (``inner``). Each
    iteration expands the smaller frontier, so a stage on a disconnected branch is found to be
    unreachable without traversing the whole network.
    """

    def build_side(
        source: Column, depth: Column, frontier: Column, prev_frontier: Column
    ) -> Column:
        columns = {
            "start": source,
            "radius": depth,
            "ring": frontier,
            "inner": prev_frontier,
        }
        return struct(*(column.alias(name) for name, column in columns.items()))

    def with_sides(df: DataFrame, near: Column, far: Column) -> DataFrame:
        return df.select("route_ucode", *_TOTALS, near.alias("near"), far.alias("far"))

    sources = (col("ends")[index] for index in (0, 1))
    pending = with_sides(
        pairs,
        *(
            build_side(source, lit(0), array(source), array(source))
            for source in sources
        ),
    )
    search_keys = [*_SEARCH, "radius"]
    frontier = col("ring")
    far = col("far")
    results = []
    scratch = LoopScratch(rides.sparkSession)
    for n_rides in count(1):
        if pending.isEmpty():
            return results
        neighbours = (
            pending.select("route_ucode", "near.*")
            .select(*search_keys, explode("ring").alias("stage"))
            .distinct()
            .transform(spread, "stage")
            .join(rides, "stage")
            .filter(_is_served_by_other_route(col("only_route")))
            .groupBy(search_keys)
            .agg(collect_set("goal").alias("onward"))
        )
        frontiers_overlap = arrays_overlap(frontier, "far.ring")
        expanded_side = build_side(
            col("start"), col("radius") + 1, frontier, col("near.ring")
        )
        sides_by_size = when(
            size(frontier) < size("far.ring"), array(expanded_side, far)
        ).otherwise(array(far, expanded_side))
        with scratch.step():
            expanded_pairs = materialize(
                pending.select("*", "near.start", "near.radius")
                .join(neighbours.hint("merge"), search_keys, "left")
                .withColumn(
                    "ring", array_except("onward", concat("near.ring", "near.inner"))
                )
                .select(
                    "route_ucode",
                    *_TOTALS,
                    when(frontiers_overlap, n_rides).alias("min_rides"),
                    when(
                        ~frontiers_overlap & (size(frontier) > 0), sides_by_size
                    ).alias("sides"),
                )
            )
        sides = col("sides")
        results.append(materialize(expanded_pairs.filter(sides.isNull()).drop("sides")))
        pending = with_sides(
            expanded_pairs.filter(sides.isNotNull()), sides[0], sides[1]
        )


def _is_served_by_other_route(only_route: Column) -> Column:
    return ~only_route.eqNullSafe(col("route_ucode"))
