"""Predict card holders' destinations from their boarding stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, greatest, struct, when

from farestage import fields
from farestage.functions import ticket
from farestage.functions.arithmetic import max_by_weight
from farestage.operators.cards import card_tickets
from farestage.operators.flows import PAIR_KEYS
from farestage.operators.joins import join_null_safe
from farestage.scratch import materialize

TEST_DAYS = 14
BOARDING_COLUMNS = ["card_no", "route_name", "trip_direction", "from_stage"]


def evaluate(tickets: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Hold out the last ``test_days`` days, train on the rest and count hits per boarding key."""
    dated_tickets = materialize(
        card_tickets(tickets)
        .select(
            "card_no",
            ticket.route(),
            col(fields.DIRECTION).alias("trip_direction"),
            ticket.origin(),
            ticket.destination(),
            ticket.date(),
        )
        .dropna(subset="ticket_date")
    )
    age_days = datediff(dated_tickets.agg(F.max("ticket_date")).scalar(), "ticket_date")
    rides = materialize(
        dated_tickets.withColumn("held_out", age_days < test_days)
        .groupBy("held_out", *BOARDING_COLUMNS, "to_stage")
        .agg(count("*").alias("rides"))
    )
    hits = when(col("to_stage") == col("predicted_stage"), col("rides")).otherwise(0)
    return (
        predict(rides.filter("held_out"), history=rides.filter(~col("held_out")))
        .groupBy(*BOARDING_COLUMNS, "predicted_stage")
        .agg(F.sum("rides").alias("test_tickets"), F.sum(hits).alias("hits"))
        .select(*BOARDING_COLUMNS, "test_tickets", "predicted_stage", "hits")
    )


def predict(boardings: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``predicted_stage`` to a DataFrame containing ``BOARDING_COLUMNS``.

    ``history`` has those columns, ``to_stage`` and a ``rides`` count. The most frequent destination
    is computed for four groupings: card, route, direction and origin; card and origin (including
    reversed rides, since commuters make return trips); route, direction and origin; and origin
    alone. The prediction with the highest confidence is used, falling back to the network's most
    frequent destination if no grouping matches. Only observed destinations are ever predicted.
    """
    return_rides = history.withColumns(
        dict(zip(PAIR_KEYS, map(col, reversed(PAIR_KEYS))))
    )
    return_rides = return_rides.join(
        history.select("to_stage").distinct(), "to_stage", "left_semi"
    )
    groupings = {
        "card_on_bus": (history, BOARDING_COLUMNS),
        "card_at_stage": (history.unionByName(return_rides), ["card_no", "from_stage"]),
        "anyone_on_bus": (history, ["route_name", "trip_direction", "from_stage"]),
        "anyone_at_stage": (history, ["from_stage"]),
    }
    scored = boardings
    for name, (rides, keys) in groupings.items():
        scored = join_null_safe(
            scored,
            materialize(_most_frequent_destination(rides, keys, name)),
            keys,
            "left",
        )
    prediction = coalesce(
        greatest(*groupings),
        _most_frequent_destination(history, [], "anywhere").scalar(),
    )
    return scored.select(
        *boardings.columns, prediction["stage"].alias("predicted_stage")
    )


def _most_frequent_destination(
    rides: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Return each key's top destination and its share, smoothed to discount small samples."""
    confidence = F.max("rides") / (F.sum("rides") + 1)
    prediction = struct(
        confidence.alias("confidence"),
        max_by_weight("to_stage", "rides").alias("stage"),
    )
    return (
        rides.groupBy(*keys, "to_stage")
        .agg(F.sum("rides").alias("rides"))
        .groupBy(keys)
        .agg(prediction.alias(output_col))
    )
