"""Travel card analytics: balance audits, journey flows and distinct rider estimates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from farestage import fields
from farestage.functions import ticket
from farestage.functions.arithmetic import is_finite, total
from farestage.operators.flows import PAIR_KEYS
from farestage.scratch import materialize

TRANSFER_MINUTES = 90

# 2^14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def card_tickets(tickets: DataFrame) -> DataFrame:
    """Filter to tickets issued on a card and rename the card number column to ``card_no``."""
    return tickets.filter(col(fields.CARD_NO) > 0).withColumnRenamed(
        fields.CARD_NO, "card_no"
    )


def audit_balances(tickets: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Detect top-ups and unexplained losses per card from transactions with consecutive counters.

    Counters with conflicting transactions on a card are ambiguous and excluded. A self-join on card
    and counter finds each transaction's predecessor, which avoids skew from a very busy card.
    """
    amount = fields.AMOUNT
    balance = fields.CARD_BALANCE
    is_unambiguous = (F.min(amount) == F.max(amount)) & (
        F.min(balance) == F.max(balance)
    )
    transactions = materialize(
        card_tickets(tickets)
        .filter(
            col(fields.CARD_COUNTER).isNotNull()
            & is_finite(amount)
            & is_finite(balance)
        )
        .groupBy("card_no", col(fields.CARD_COUNTER).cast("long").alias("counter"))
        .agg(
            F.min(amount).alias("fare"),
            F.min(balance).alias("left"),
            is_unambiguous.alias("single"),
        )
        .filter("single")
    )
    previous_balances = transactions.select(
        "card_no",
        (col("counter") + 1).alias("counter"),
        col("left").alias("left_before"),
    )
    discrepancy = col("left") + col("fare") - col("left_before")
    return (
        transactions.join(previous_balances, ["card_no", "counter"], "left")
        .groupBy("card_no")
        .agg(
            count("*").alias("uses"),
            count("left_before").alias("checked_uses"),
            count_if(discrepancy > tolerance).alias("top_ups"),
            total(when(discrepancy > tolerance, discrepancy)).alias("top_up_amount"),
            count_if(discrepancy < -tolerance).alias("losses"),
            total(when(discrepancy < -tolerance, -discrepancy)).alias("loss_amount"),
        )
    )


def journey_flows(
    tickets: DataFrame, transfer_minutes: int = TRANSFER_MINUTES
) -> DataFrame:
    """Count card holders' journeys per stage pair, from first boarding to last alighting.

    A leg is a transfer if it starts where the previous leg ended, within ``transfer_minutes``.
    Legs are chained within each hour first. Only an hour's first and last chain can extend into
    another hour, so the window partitioned by card alone sorts at most two rows per hour.
    """
    leg = struct("hour", "issue_minute", *PAIR_KEYS)
    legs = (
        card_tickets(tickets)
        .select("card_no", ticket.issue_minute(), ticket.origin(), ticket.destination())
        .dropna(subset="issue_minute")
        .distinct()
        .withColumn("hour", floor(col("issue_minute") / 60))
        .select(
            "card_no",
            "hour",
            leg.alias("first"),
            leg.alias("last"),
            lit(1).alias("legs"),
        )
    )
    gap_minutes = col("first.issue_minute") - col("before.issue_minute")
    at_same_stage = col("first.from_stage") == col("before.to_stage")
    is_transfer = at_same_stage & (gap_minutes <= transfer_minutes)
    in_later_hour = col("first.hour") > col("before.hour")
    hourly_chains = materialize(
        _merge_journey_parts(legs, ["card_no", "hour"], is_transfer)
    )
    boundary_journeys = _merge_journey_parts(
        hourly_chains.filter("at_edge"), ["card_no"], is_transfer & in_later_hour
    )
    return (
        boundary_journeys.unionByName(
            hourly_chains.filter(~col("at_edge")).drop("hour")
        )
        .groupBy("first.from_stage", "last.to_stage")
        .agg(
            count("*").alias("journeys"),
            count_if(col("legs") > 1).alias("transfer_journeys"),
            F.sum("legs").alias("legs"),
        )
    )


def estimate_distinct_riders(tickets: DataFrame) -> DataFrame:
    """Count card tickets and estimate distinct cards over a cube of route and week.

    One HyperLogLog sketch is built per route and week; subtotals and the grand total merge them.
    """
    group_keys = ["route_name", "week_start"]
    sketch = hll_sketch_agg("card_no", _SKETCH_BITS)
    return (
        card_tickets(tickets)
        .select(ticket.route(), ticket.week_start(), "card_no")
        .dropna(subset=group_keys)
        .groupBy(group_keys)
        .agg(count("*").alias("tickets"), sketch.alias("cards"))
        .cube(group_keys)
        .agg(
            F.sum("tickets").alias("card_tickets"),
            hll_sketch_estimate(hll_union_agg("cards")).alias("riders"),
        )
    )


def _merge_journey_parts(
    parts: DataFrame, partition_keys: list[str], is_continuation: Column
) -> DataFrame:
    """Merge consecutive journey parts that share the same ``partition_keys``.

    A part spans its ``first`` to its ``last`` leg, and ``is_continuation`` compares it with the
    previous leg (``before``). ``at_edge`` flags the first and last result in each window partition.
    """
    window = Window.partitionBy(partition_keys).orderBy("first")
    return (
        parts.withColumn("before", lag("last").over(window))
        .withColumn("at_edge", isnull("before") | isnull(lead("legs").over(window)))
        .withColumn(
            "journey", F.sum(when(is_continuation, 0).otherwise(1)).over(window)
        )
        .groupBy(*partition_keys, "journey")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("legs").alias("legs"),
            bool_or("at_edge").alias("at_edge"),
        )
        .drop("journey")
    )
