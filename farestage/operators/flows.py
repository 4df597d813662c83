"""Flows between stages, in long format with one row per origin-destination pair.

``ticket_count`` always counts tickets with a parseable ticket number, not passengers or distinct
numbers. A pair whose ticket numbers are all unparseable has a count of 0.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    date_add,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_concat,
    map_filter,
    map_values,
    monotonically_increasing_id,
    negative,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    weekday,
    when,
)

from farestage import fields
from farestage.functions import ticket
from farestage.functions.arithmetic import zero_if_null, total
from farestage.operators.joins import with_group_share
from farestage.scratch import materialize

PAIR_KEYS = ["from_stage", "to_stage"]


def ticket_count() -> Column:
    """Return an aggregate expression that counts tickets with a non-null ticket number."""
    return count(fields.TICKET_NO).alias("ticket_count")


def pair_counts(tickets: DataFrame) -> DataFrame:
    """Compute ``ticket_count`` for every directed stage pair in ``tickets``."""
    return tickets.groupBy(ticket.origin(), ticket.destination()).agg(ticket_count())


def to_pair_table(pairs: DataFrame) -> DataFrame:
    """Map pair counts to the stage-pair table schema, where ``passenger_count`` counts tickets."""
    return pairs.select(
        (monotonically_increasing_id() + 1).alias("id"),
        *PAIR_KEYS,
        col("ticket_count").alias("passenger_count"),
    )


def busiest_pairs(pairs: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` pairs by ticket count, with 1-based rank and share of the total."""
    pairs = materialize(pairs)
    total_tickets = pairs.agg(F.sum("ticket_count")).scalar()
    sort_key = struct(
        negative("ticket_count").alias("order"), *PAIR_KEYS, "ticket_count"
    )
    top_pairs = pairs.select(sort_key.alias("pair")).orderBy("pair").limit(limit)
    return (
        top_pairs.agg(sort_array(collect_list("pair")).alias("leaders"))
        .select(posexplode("leaders").alias("position", "pair"))
        .select((col("position") + 1).alias("pair_rank"), "pair.*")
        .withColumn("ticket_share", try_divide("ticket_count", total_tickets))
        .drop("order")
    )


def heavy_hitter_pairs(pairs: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the pairs that account for at least ``1 / share_denominator`` of all tickets.

    ``estimated_count`` is actually exact: partial aggregation already leaves one row per pair and
    task, so a sketch would add error for negligible savings.
    """
    pairs = materialize(pairs.filter(col("ticket_count") > 0))
    return pairs.select(
        *PAIR_KEYS,
        col("ticket_count").alias("estimated_count"),
        pairs.agg(F.sum("ticket_count")).scalar().alias("total_tickets"),
    ).filter(col("estimated_count") * share_denominator >= col("total_tickets"))


def top_destinations(pairs: DataFrame, limit: int = 5) -> DataFrame:
    """Return each origin's top ``limit`` destinations and their share of its tickets."""
    pairs = materialize(pairs.filter(col("ticket_count") > 0))
    # Spark also applies the row_number limit before the shuffle, which avoids skew from hub stages.
    rank_window = Window.partitionBy("from_stage").orderBy(
        desc("ticket_count"), "to_stage"
    )
    return (
        with_group_share(pairs, ["from_stage"], "ticket_count", "origin_share")
        .withColumn("destination_rank", row_number().over(rank_window))
        .filter(col("destination_rank") <= limit)
        .select(
            "from_stage", "destination_rank", "to_stage", "ticket_count", "origin_share"
        )
    )


def direction_imbalance(pairs: DataFrame) -> DataFrame:
    """Compute each stage pair's ticket count per direction and its imbalance, from -1 to 1."""
    is_forward = col("from_stage") < col("to_stage")
    a_to_b, b_to_a = col("a_to_b"), col("b_to_a")
    return (
        filter_interstage_pairs(pairs)
        .groupBy(
            least(*PAIR_KEYS).alias("stage_a"), greatest(*PAIR_KEYS).alias("stage_b")
        )
        .agg(
            F.sum(when(is_forward, col("ticket_count")).otherwise(0)).alias("a_to_b"),
            F.sum(when(is_forward, 0).otherwise(col("ticket_count"))).alias("b_to_a"),
        )
        .withColumn("imbalance", (a_to_b - b_to_a) / (a_to_b + b_to_a))
    )


def filter_interstage_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs with a positive ticket count whose origin and destination differ."""
    return pairs.filter(
        (col("ticket_count") > 0) & (col("from_stage") != col("to_stage"))
    )


def get_stages(pairs: DataFrame) -> DataFrame:
    """Return each distinct ``stage`` that appears as an origin or destination."""
    return pairs.select(explode(array(*PAIR_KEYS)).alias("stage")).distinct()


def route_flows(tickets: DataFrame) -> DataFrame:
    """Aggregate flows by route and pair, with each row's share of its route and of its pair."""
    flows = materialize(
        tickets.dropna(subset=fields.ROUTE)
        .groupBy(ticket.route(), ticket.origin(), ticket.destination())
        .agg(
            ticket_count(),
            F.sum(ticket.passengers()).alias("passengers"),
            total(fields.AMOUNT).alias("earning"),
        )
    )
    flows = with_group_share(flows, ["route_name"], "ticket_count", "route_share")
    return with_group_share(flows, PAIR_KEYS, "ticket_count", "pair_share")


def hourly_flows(tickets: DataFrame) -> DataFrame:
    """Compute each pair's total and daily average demand by hour, for weekdays and weekends.

    The average is over all dates of that day type with at least one ticket across the network.
    """
    day_type = when(weekday("ticket_date") >= 5, "weekend").otherwise("weekday")
    group_keys = ["day_type", "hour_of_day", *PAIR_KEYS]
    timed_tickets = tickets.select(
        ticket.date(),
        ticket.hour_of_day(),
        ticket.origin(),
        ticket.destination(),
        ticket.passengers(),
        fields.TICKET_NO,
    ).dropna(subset=["ticket_date", "hour_of_day"])
    # Grouping sets give both the hourly aggregates (null date) and the service dates in one pass.
    grouped = materialize(
        timed_tickets.withColumn("day_type", day_type)
        .groupingSets(
            [group_keys, ["day_type", "ticket_date"]], *group_keys, "ticket_date"
        )
        .agg(ticket_count(), F.sum("passengers").alias("passengers"))
    )
    days = (
        grouped.dropna(subset="ticket_date")
        .groupBy("day_type")
        .agg(count("*").alias("days"))
    )
    daily_average = (col("passengers") / col("days")).alias("passengers_per_day")
    return (
        grouped.filter(col("ticket_date").isNull())
        .join(broadcast(days), "day_type")  # Safe to broadcast: at most two rows.
        .select(*group_keys, "ticket_count", "passengers", daily_average)
    )


def boardings_and_alightings(tickets: DataFrame) -> DataFrame:
    """Count boarding and alighting passengers per stage and day."""
    stage_events = (
        tickets.select(ticket.date(), ticket.passengers(), *fields.STAGES)
        .dropna(subset="ticket_date")
        .select("*", posexplode(array(*fields.STAGES)).alias("alights", "stage"))
    )
    return (
        stage_events.groupBy("stage", "ticket_date")
        .agg(
            F.sum(col("passengers") * (1 - col("alights"))).alias("boardings"),
            F.sum(col("passengers") * col("alights")).alias("alightings"),
        )
        .withColumn("net_inflow", col("alightings") - col("boardings"))
    )


def weekly_change(tickets: DataFrame) -> DataFrame:
    """Compute week-over-week ticket growth per pair, including flows that appear or disappear.

    The first calendar week in the data has no baseline and is excluded.
    """
    weekly = materialize(
        tickets.select(
            ticket.week_start(), ticket.origin(), ticket.destination(), fields.TICKET_NO
        )
        .dropna()
        .groupBy("week_start", *PAIR_KEYS)
        .agg(count("*").alias("tickets"))
    )
    first_week, last_week = (
        weekly.agg(agg_fn("week_start")).scalar() for agg_fn in (F.min, F.max)
    )
    # A week's tickets count once in their own week and once as the next week's baseline.
    week_offset = col("weeks_later")
    current = col("ticket_count")
    previous = col("previous_count")
    return (
        weekly.withColumn("weeks_later", explode(lit([0, 1])))
        .withColumn("week_start", date_add("week_start", week_offset * 7))
        .filter((col("week_start") > first_week) & (col("week_start") <= last_week))
        .groupBy("week_start", *PAIR_KEYS)
        .agg(
            F.sum(col("tickets") * (1 - week_offset)).alias("ticket_count"),
            F.sum(col("tickets") * week_offset).alias("previous_count"),
        )
        .withColumn("growth", try_divide(current - previous, previous))
    )


def to_running_table(pair_table: DataFrame) -> DataFrame:
    """Aggregate a pair table to one row per pair, with its minimum ``id`` and a ``by_period`` map.

    Existing counts are stored under the empty-string period key.
    """
    initial_counts = create_map(lit(""), zero_if_null(F.sum("passenger_count")))
    return pair_table.groupBy(PAIR_KEYS).agg(
        F.min("id").alias("id"), initial_counts.alias("by_period")
    )


def merge_period(running_table: DataFrame, pairs: DataFrame, period: str) -> DataFrame:
    """Upsert a period's pair counts into a running table and record each pair's ``merge_action``.

    Existing counts for the same period are replaced. New pairs have a null ``id``.
    """
    empty_map = create_map().cast("map<string, long>")
    other_periods = map_filter(
        coalesce("by_period", empty_map), lambda key, _: key != period
    )
    in_target = size(other_periods) > 0
    in_source = col("ticket_count").isNotNull()
    previous = aggregate(
        map_values(other_periods), lit(0).cast("long"), lambda acc, x: acc + x
    )
    added = zero_if_null("ticket_count")
    period_map = when(in_source, create_map(lit(period), "ticket_count")).otherwise(
        empty_map
    )
    action = (
        when(~in_target, "inserted").when(added > 0, "updated").otherwise("unchanged")
    )
    return (
        running_table.join(pairs, PAIR_KEYS, "full")
        .filter(in_target | in_source)
        .select(
            *PAIR_KEYS,
            when(in_target, col("id")).alias("stored_id"),
            previous.alias("previous_count"),
            added.alias("added_count"),
            (previous + added).alias("passenger_count"),
            action.alias("merge_action"),
            "id",
            map_concat(other_periods, period_map).alias("by_period"),
        )
    )
