"""Parse raw export strings into typed values. Malformed input returns null instead of raising.

Each cast is guarded by a regex. Spark's own casts are more lenient (``1d``, ``0x1p3``,
``2023-6-1``) and differ between ANSI and legacy mode; the guard makes both modes behave the same.
"""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, trim, upper, when

_INTEGER_PATTERN = r"^ *+[+-]?+[0-9]++ *+\z"
_INTEGER_OR_DECIMAL_PATTERN = r"^ *+[+-]?+[0-9]++(?:\.[0-9]*+)?+ *+\z"
_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NUMBER_PATTERN = rf"^ *+(?:[+-]?+(?:{_DECIMAL_PATTERN}|Infinity)|NaN) *+\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_PATTERN = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]\z"


def text(raw: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return when(raw != "", raw)


def integer(raw: Column) -> Column:
    """Parse a 32-bit integer, truncating any fractional part: ``1.9`` returns 1."""
    return when(
        raw.rlike(_INTEGER_OR_DECIMAL_PATTERN),
        substring_index(raw, ".", 1).try_cast("int"),
    )


def strict_integer(raw: Column) -> Column:
    """Parse a 32-bit integer, rejecting any fractional part: ``2.0`` returns null."""
    return when(raw.rlike(_INTEGER_PATTERN), raw.try_cast("int"))


def number(raw: Column) -> Column:
    """Parse a double from decimal or scientific notation, ``NaN`` or ``Infinity``."""
    return when(raw.rlike(_NUMBER_PATTERN), raw.try_cast("double"))


def date(raw: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return when(raw.rlike(_DATE_PATTERN), raw.try_cast("date"))


def clock_time(raw: Column) -> Column:
    """Return the string if it is in strict ``HH:mm`` format, from 00:00 to 23:59."""
    return when(raw.rlike(_TIME_PATTERN), raw)


def minute_of_day(raw: Column) -> Column:
    """Convert an ``HH:mm`` string to minutes since midnight."""
    hours, minutes = (raw.substr(start, 2).try_cast("int") for start in (1, 4))
    return when(raw.rlike(_TIME_PATTERN), hours * 60 + minutes)


def stage_name(raw: Column) -> Column:
    """Trim and uppercase a stage name. A value containing only spaces becomes an empty string."""
    return upper(trim(text(raw)))
