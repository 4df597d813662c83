"""Repair invalid ticket dates by parsing alternative formats or imputing from the same trip."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_format,
    lit,
    struct,
    try_to_date,
    when,
    year,
)

from farestage import fields
from farestage.functions import ticket
from farestage.functions.arithmetic import total
from farestage.scratch import materialize

DATE_PATTERNS = ("yyyy-MM-dd", "dd/MM/yyyy")
UNDATED = "undated"


def with_parsed_date(
    tickets: DataFrame, patterns: Sequence[str] = DATE_PATTERNS
) -> DataFrame:
    """Add the parsed date as ``found_date`` and its pattern as ``date_source``; null if no match.

    Both are strings derived only from the raw date, so they can be added before cleaning without
    affecting deduplication.
    """
    parsed = coalesce(*map(_parse_date_exact, patterns))
    return tickets.withColumns(
        {"found_date": parsed["day"].cast("string"), "date_source": parsed["pattern"]}
    )


def normalize_dates(
    tickets: DataFrame, patterns: Sequence[str] = DATE_PATTERNS
) -> DataFrame:
    """Normalize each ticket's date to ``yyyy-MM-dd`` and add its ``date_source``.

    The source is the first of ``patterns`` that matches exactly. If none does, it is ``trip`` when
    all parsed dates on the same trip agree, or else ``undated``, with the raw value unchanged.
    ``tickets`` is scanned three times, so materialize it first, ideally after calling
    :func:`with_parsed_date` with the same patterns. Only tickets without a parsed date are joined
    to their trips. These are materialized eagerly, so filtering on ``undated`` scans no others.
    """
    source = col("date_source")
    day = col("found_date").cast("date")
    parsed = (
        tickets
        if "found_date" in tickets.columns
        else with_parsed_date(tickets, patterns)
    )
    imputed_date = when(bool_or(day.isNull()) & (F.min(day) == F.max(day)), F.min(day))
    trip_dates = parsed.groupBy(*fields.TRIP).agg(
        imputed_date.cast("string").alias("found_date")
    )
    imputed = materialize(
        parsed.filter(source.isNull())
        .drop("found_date")
        .join(materialize(trip_dates.dropna()), list(fields.TRIP), "left")
        .withColumn("date_source", when(day.isNotNull(), "trip").otherwise(UNDATED))
    )
    # Listing the patterns lets Spark prune this side of the union when filtering on another source.
    has_parsed_date = reduce(or_, (source == pattern for pattern in patterns))
    return (
        parsed.filter(has_parsed_date)
        .unionByName(imputed)
        .withColumn(fields.DATE, coalesce("found_date", fields.DATE))
        .drop("found_date")
    )


def totals_by_source(normalized_tickets: DataFrame) -> DataFrame:
    """Aggregate tickets, passengers and revenue by route, date and ``date_source``."""
    day = when(col("date_source") != UNDATED, ticket.date()).alias("ticket_date")
    return normalized_tickets.groupBy(ticket.route(), day, "date_source").agg(
        count("*").alias("n_tickets"),
        F.sum(ticket.passengers()).alias("total_passengers"),
        total(fields.AMOUNT).alias("amount"),
    )


def _parse_date_exact(pattern: str) -> Column:
    day = try_to_date(fields.DATE, pattern)
    is_exact = (date_format(day, pattern) == col(fields.DATE)) & year(day).between(
        1, 9999
    )
    return when(is_exact, struct(day.alias("day"), lit(pattern).alias("pattern")))
