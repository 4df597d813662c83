"""Network planning jobs: stage graph analysis, travel zones, demand models and link loads."""

from pyspark.sql import DataFrame, SparkSession

from farestage.fields import (
    AMOUNT,
    DIRECTION,
    KMS,
    ORIGIN,
    PASSENGERS,
    ROUTE_CODE,
    STAGE_CODES,
    STAGES,
    TICKET_NO,
    TIME,
)
from farestage.operators import (
    assignment,
    charts,
    distribution,
    network,
    profiles,
    withdrawal,
    zones,
)
from farestage.plans.flows import od_counts
from farestage.scratch import materialize
from farestage.sources.tables import read_clean_tickets, read_table


def stage_importance(
    spark: SparkSession, data_dir: str, damping: float = network.DAMPING
) -> DataFrame:
    """Compute each stage's PageRank in the flow network to identify key interchanges."""
    return network.compute_stage_pagerank(od_counts(spark, data_dir), damping)


def stage_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stages into catchment areas by following each stage's largest flow."""
    return network.find_catchments(materialize(od_counts(spark, data_dir)))


def hub_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rides and km from the busiest stage to every other, flagging unreachable stages."""
    return network.compute_hub_reach(read_clean_tickets(spark, data_dir, *STAGES, KMS))


def travel_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect zones within which most rides stay, to reduce the OD matrix to a readable size."""
    return zones.detect_travel_zones(od_counts(spark, data_dir))


def od_zone_flows(
    spark: SparkSession, data_dir: str, zones_path: str | None = None
) -> DataFrame:
    """Aggregate origin-destination (OD) counts by travel zone.

    ``zones_path`` points to a saved ``travel_zones`` result. If omitted, the zones are recomputed.
    """
    pair_counts = materialize(od_counts(spark, data_dir))
    zones_df = (
        spark.read.parquet(zones_path)
        if zones_path
        else zones.detect_travel_zones(pair_counts)
    )
    return zones.aggregate_zone_flows(pair_counts, zones_df)


def od_link_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets on each link of ``route_stages`` using shortest-path assignment."""
    tickets = read_clean_tickets(spark, data_dir, *STAGE_CODES)
    return assignment.assign_to_links(
        tickets, read_table(spark, data_dir, "route_stages")
    )


def route_stage_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's stage distances from tickets and compare them with ``route_stages``."""
    tickets = read_clean_tickets(
        spark, data_dir, ROUTE_CODE, DIRECTION, *STAGE_CODES, KMS
    )
    return charts.fit_stage_positions(
        tickets, read_table(spark, data_dir, "route_stages")
    )


def route_withdrawal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate who keeps a direct bus, must transfer or loses service if a route is withdrawn."""
    tickets = read_clean_tickets(
        spark, data_dir, ROUTE_CODE, *STAGE_CODES, *PASSENGERS, AMOUNT
    )
    return withdrawal.compute_withdrawal_impact(
        tickets, read_table(spark, data_dir, "route_stages")
    )


def od_growth_balancing(
    spark: SparkSession, data_dir: str, sweeps: int = distribution.BALANCING_ITERATIONS
) -> DataFrame:
    """Rescale the OD matrix in ``stored_pairs`` to the current origin and destination totals."""
    seed_pairs = read_table(spark, data_dir, "stored_pairs")
    return distribution.balance_to_totals(
        seed_pairs, od_counts(spark, data_dir), sweeps
    )


def gravity_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gravity model relating traffic between two stages to their size and distance."""
    tickets = read_clean_tickets(spark, data_dir, *STAGES, TICKET_NO, KMS)
    return distribution.fit_gravity_model(tickets)


def stage_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = profiles.DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Cluster stages by their hourly boarding profiles."""
    tickets = read_clean_tickets(spark, data_dir, ORIGIN, TIME)
    return profiles.cluster_profiles(profiles.build_hourly_profiles(tickets), clusters)
