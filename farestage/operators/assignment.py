"""All-or-nothing assignment: the load on each link if every ticket follows a shortest path.

Stages are identified by code. Origins are independent, so they are partitioned across tasks that
each search a broadcast copy of the links. A network too large to broadcast is searched with joins
instead, in bounded groups of origins, with the same result.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lead,
    lit,
    pmod,
    reverse,
    xxhash64,
)

from farestage import fields
from farestage.functions import routing
from farestage.functions.arithmetic import zero_if_null
from farestage.operators.flows import PAIR_KEYS
from farestage.operators.network import compute_shortest_distances
from farestage.operators.spreading import spread
from farestage.scratch import LoopScratch, materialize

# About 100 MB in each Python worker.
MAX_BROADCAST_LINKS = 500_000
# Maximum number of (origin, stage) pairs that the join-based search holds at a time.
MAX_SEARCH_STATES = 1_000_000_000


def assign_to_links(
    tickets: DataFrame,
    route_stages: DataFrame,
    max_broadcast_links: int = MAX_BROADCAST_LINKS,
    max_search_states: int = MAX_SEARCH_STATES,
) -> DataFrame:
    """Compute the load per directed link, splitting each ticket equally over its shortest paths."""
    links = materialize(build_route_links(route_stages))
    demand = (
        tickets.where(col(fields.ORIGIN_CODE) != col(fields.DESTINATION_CODE))
        .groupBy(*fields.STAGE_CODES)
        .count()
        .toDF("start", "stage", "tickets")
    )
    if links.count() <= max_broadcast_links:
        partial_loads = _loads_by_origin(links, demand)
    else:
        partial_loads = _loads_in_groups(links, demand, max_search_states)
    loads = partial_loads.groupBy(PAIR_KEYS).agg(F.sum("load").alias("load"))
    return links.join(loads, PAIR_KEYS, "left").select(
        col("from_stage").alias("from_ucode"),
        col("to_stage").alias("to_ucode"),
        "metres",
        zero_if_null("load").alias("assigned_tickets"),
    )


def build_route_links(route_stages: DataFrame) -> DataFrame:
    """Link adjacent stages in both directions, with the minimum length in whole ``metres``."""
    route_window = Window.partitionBy("route_ucode").orderBy("stage_seq")
    length_km = F.abs(lead("km_from_start").over(route_window) - col("km_from_start"))
    endpoints = col("ends")
    return (
        route_stages.select(
            array("stage_ucode", lead("stage_ucode").over(route_window)).alias("ends"),
            F.round(length_km * 1000).try_cast("long").alias("metres"),
        )
        .where((col("metres") > 0) & (endpoints[0] != endpoints[1]))
        .select(explode(array(endpoints, reverse(endpoints))).alias("ends"), "metres")
        .groupBy(endpoints[0].alias("from_stage"), endpoints[1].alias("to_stage"))
        .agg(F.min("metres").alias("metres"))
    )


def _loads_by_origin(links: DataFrame, demand: DataFrame) -> DataFrame:
    adjacency = defaultdict(list)
    for stage, neighbour, metres in links.collect():
        adjacency[stage].append((neighbour, metres))
    adjacency_bc = links.sparkSession.sparkContext.broadcast(dict(adjacency))

    def compute_partition_loads(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        # Loads are additive, so an origin split across two batches can safely be searched twice.
        loads = Counter()
        for batch in batches:
            for origin, rows in batch.groupby("start"):
                origin_demand = dict(zip(rows["stage"], rows["tickets"]))
                for stage, neighbour, load in routing.compute_link_loads(
                    adjacency_bc.value, origin, origin_demand
                ):
                    loads[stage, neighbour] += load
        if loads:
            yield pd.DataFrame([(*link, load) for link, load in loads.items()])

    partitioned_demand = spread(demand, "start").sortWithinPartitions("start")
    return partitioned_demand.mapInPandas(
        compute_partition_loads, "from_stage string, to_stage string, load double"
    )


def _loads_in_groups(links: DataFrame, demand: DataFrame, max_states: int) -> DataFrame:
    stages = materialize(links.select(col("from_stage").alias("stage")).distinct())
    demand = materialize(demand.join(stages, "stage", "left_semi"))
    n_groups = max(
        ceil(demand.select("start").distinct().count() * stages.count() / max_states), 1
    )
    loads = links.select(*PAIR_KEYS, lit(0.0).alias("load"))
    scratch = LoopScratch(links.sparkSession)
    for group in range(n_groups):
        with scratch.step():
            group_demand = demand.where(pmod(xxhash64("start"), n_groups) == group)
            combined_loads = loads.union(_loads_by_joins(links, group_demand))
            loads = materialize(
                combined_loads.groupBy(PAIR_KEYS).agg(F.sum("load").alias("load"))
            )
    return loads


def _loads_by_joins(links: DataFrame, demand: DataFrame) -> DataFrame:
    """Compute each link's load as its upstream path count times its downstream demand per path."""
    demand = materialize(demand)
    origins = demand.select(col("start").alias("stage")).distinct()
    distances = compute_shortest_distances(links, origins, ["metres"], demand)
    path_edges = materialize(
        distances.toDF("start", "from_stage", "before")
        .join(links, "from_stage")
        .join(distances.toDF("start", "to_stage", "after"), ["start", "to_stage"])
        .where(col("before") + col("metres") == col("after"))
        .select("start", *PAIR_KEYS)
    )
    path_counts = _propagate_amounts(
        origins.select("stage", "stage", lit(1.0)), path_edges
    )
    demand_per_path = demand.join(path_counts, ["start", "stage"]).select(
        "start", "stage", col("tickets") / col("amount")
    )
    downstream_demand = _propagate_amounts(
        demand_per_path, path_edges.select("start", *reversed(PAIR_KEYS))
    )
    return (
        path_edges.join(
            path_counts.toDF("start", "from_stage", "paths"), ["start", "from_stage"]
        )
        .join(
            downstream_demand.toDF("start", "to_stage", "beyond"), ["start", "to_stage"]
        )
        .select(*PAIR_KEYS, (col("paths") * col("beyond")).alias("load"))
    )


def _propagate_amounts(amounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate ``(start, stage, amount)`` along all paths of a DAG of ``(start, from, to)`` edges.

    Returns the total that reaches each stage, including its own initial amount.
    """
    edges = edges.toDF("start", "stage", "onward")
    frontier = accumulated = materialize(amounts.toDF("start", "stage", "amount"))
    while not frontier.isEmpty():
        frontier = materialize(
            frontier.join(edges, ["start", "stage"])
            .groupBy("start", col("onward").alias("stage"))
            .agg(F.sum("amount").alias("amount"))
        )
        accumulated = accumulated.union(frontier)
    return materialize(
        accumulated.groupBy("start", "stage").agg(F.sum("amount").alias("amount"))
    )
