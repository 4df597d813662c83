"""Aliased column expressions over cleaned tickets, for use in ``select`` or ``groupBy``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    lit,
    make_dt_interval,
    next_day,
    unix_date,
)

from farestage import fields
from farestage.functions import parsing

MINUTES_PER_DAY = 24 * 60


def origin() -> Column:
    """Return the origin stage."""
    return col(fields.ORIGIN).alias("from_stage")


def destination() -> Column:
    """Return the destination stage."""
    return col(fields.DESTINATION).alias("to_stage")


def depot() -> Column:
    """Return the depot name, exactly as exported."""
    return col(fields.DEPOT).alias("depot_name")


def bus_type() -> Column:
    """Return the service class, exactly as exported."""
    return col(fields.BUS_TYPE).alias("bus_type_name")


def route() -> Column:
    """Return the route name, exactly as exported."""
    return col(fields.ROUTE).alias("route_name")


def date() -> Column:
    """Return the issue date, or null if it is invalid."""
    return parsing.date(col(fields.DATE)).alias("ticket_date")


def week_start() -> Column:
    """Return the Monday on or before the issue date."""
    return date_sub(next_day(date(), "Mon"), 7).alias("week_start")


def minute_of_day() -> Column:
    """Return the issue time in minutes since midnight, or null if it is invalid."""
    return parsing.minute_of_day(col(fields.TIME)).alias("minute_of_day")


def hour_of_day() -> Column:
    """Return the hour of issue, from 0 to 23."""
    return (minute_of_day() / 60).cast("int").alias("hour_of_day")


def issue_minute() -> Column:
    """Return the issue time in wall-clock minutes since 1970; null if date or time is invalid."""
    epoch_days = unix_date(date()).cast("long")
    return (epoch_days * MINUTES_PER_DAY + minute_of_day()).alias("issue_minute")


def issue_time() -> Column:
    """Return the issue timestamp without a time zone; null if date or time is invalid."""
    since_midnight = make_dt_interval(mins=minute_of_day())
    return (date().cast("timestamp_ntz") + since_midnight).alias("issue_time")


def passengers() -> Column:
    """Return adults plus children, treating null as 0. Luggage and other items are excluded."""
    adults, children = (coalesce(name, lit(0)) for name in fields.PASSENGERS)
    return (adults.cast("long") + children).alias("passengers")
