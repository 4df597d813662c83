"""Clean and deduplicate raw ticket exports.

The order of the steps matters. Deduplication runs on the raw strings, so rows that differ only in a
stage name's case or in ``10`` versus ``10.0`` are distinct tickets. Completeness is also checked on
the raw strings, so a ticket with an unparseable number is kept, with a null number.
"""

from collections.abc import Iterable, Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, try_to_date

from farestage import fields
from farestage.functions import parsing
from farestage.operators import sieve
from farestage.scratch import materialize

# Stage codes are declared as integers but stay strings to match the route tables.
INTEGER_FIELDS = tuple(
    name
    for name, declared_type in fields.DECLARED_TYPES.items()
    if declared_type == "integer" and name not in fields.STAGE_CODES
)
MEASURE_FIELDS = tuple(
    name
    for name, declared_type in fields.DECLARED_TYPES.items()
    if declared_type == "number"
)
NON_NEGATIVE_FIELDS = (fields.AMOUNT, fields.KMS)
FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")

_FIELD_PARSERS = {
    **dict.fromkeys(INTEGER_FIELDS, parsing.integer),
    **dict.fromkeys(MEASURE_FIELDS, parsing.number),
    **dict.fromkeys(fields.STAGES, parsing.stage_name),
}


@cache
def clean_value(name: str) -> Column:
    """Parse a raw field, keeping its column name."""
    return _FIELD_PARSERS.get(name, parsing.text)(col(_quote_identifier(name))).alias(
        name
    )


@cache
def raw_value(name: str) -> Column:
    """Return a field's raw string for deduplication, with empty strings converted to null."""
    return parsing.text(col(_quote_identifier(name))).alias(name)


def raw_row(columns: Sequence[str]) -> Column:
    """Pack each column's :func:`raw_value` into a struct, a cheaper key than dozens of strings."""
    return struct(*map(raw_value, columns)).alias("raw_row")


@cache
def is_complete() -> Column:
    """True if every required field of a raw row is non-empty; false or null otherwise."""
    return reduce(and_, (col(name) != "" for name in fields.REQUIRED))


@cache
def is_acceptable() -> Column:
    """True if a raw row is complete and its amount and distance are each non-negative or NaN."""
    return reduce(
        and_, (clean_value(name) >= 0 for name in NON_NEGATIVE_FIELDS), is_complete()
    )


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Drop rows without a ticket number, amount, distance, origin or destination."""
    return raw.filter(is_complete())


def split_duplicate_candidates(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into duplicate candidates and known unique rows; empty strings become null."""
    normalized = raw.select(*map(raw_value, raw.columns))
    return sieve.split_repeats(
        normalized, [_quote_identifier(name) for name in raw.columns]
    )


def drop_copies(raw: DataFrame, *, reread: bool = False) -> DataFrame:
    """Deduplicate rows on all raw columns, after converting empty strings to null.

    ``raw`` is scanned eagerly. Only duplicate candidates are shuffled and compared. With
    ``reread``, they are deduplicated and materialized up front, so each later read is one pass.
    """
    candidates, unique_rows = split_duplicate_candidates(raw)
    deduplicated = (
        candidates.select(raw_row(raw.columns)).distinct().select("raw_row.*")
    )
    return unique_rows.union(materialize(deduplicated) if reread else deduplicated)


def cast_integers(raw: DataFrame) -> DataFrame:
    """Cast counts and serial numbers to integers, truncating fractions; null if unparseable."""
    return _clean_values(raw, INTEGER_FIELDS)


def cast_measures(raw: DataFrame) -> DataFrame:
    """Cast amount, card balance and distance to doubles; null if unparseable."""
    return _clean_values(raw, MEASURE_FIELDS)


def keep_non_negative(typed: DataFrame) -> DataFrame:
    """Keep rows whose typed amount and distance are each non-negative or NaN."""
    return typed.filter(reduce(and_, (col(name) >= 0 for name in NON_NEGATIVE_FIELDS)))


def standardize_stages(raw: DataFrame) -> DataFrame:
    """Trim spaces from both stage names and convert them to upper case."""
    return _clean_values(raw, fields.STAGES)


def standardize_dates(rows: DataFrame, pattern: str | None) -> DataFrame:
    """Reformat dates matching a Spark ``pattern``, such as ``dd/MM/yyyy``, as ``yyyy-MM-dd``."""
    if not pattern:
        return rows
    date_cols = [
        name for name in rows.columns if fields.DECLARED_TYPES.get(name) == "date"
    ]
    return rows.withColumns(
        {
            name: coalesce(try_to_date(name, pattern).cast("string"), name)
            for name in date_cols
        }
    )


def clean_tickets(
    raw: DataFrame, date_pattern: str | None = None, *, reread: bool = False
) -> DataFrame:
    """Return typed, valid, deduplicated tickets with all the columns of ``raw``.

    This materializes full rows; use :func:`select_clean_columns` if only some columns are needed.
    Dates matching ``date_pattern`` are reformatted as ``yyyy-MM-dd``. Set ``reread`` if the result
    is read more than once; see :func:`drop_copies`.
    """
    tickets = (
        raw.transform(drop_incomplete)
        .transform(drop_copies, reread=reread)
        .transform(cast_integers)
        .transform(cast_measures)
        .transform(keep_non_negative)
        .transform(standardize_stages)
    )
    return standardize_dates(tickets, date_pattern)


def select_clean_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows of :func:`clean_tickets` with only the given columns.

    Deduplication uses a 128-bit fingerprint of the raw strings, so the shuffle carries 16 bytes
    plus the selected values per ticket rather than the full row. Downstream filters on those
    values are pushed below the shuffle.
    """
    return (
        raw.filter(is_acceptable())
        .select(*fingerprint(raw.columns), *map(clean_value, columns))
        .distinct()
        .drop(*FINGERPRINT_COLUMNS)
    )


def select_accepted_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like :func:`select_clean_columns`, but without deduplication.

    Intended for jobs whose result is unaffected by duplicates. It needs no shuffle and reads only
    the selected and required fields.
    """
    return raw.filter(is_acceptable()).select(*map(clean_value, columns))


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Build ``FINGERPRINT_COLUMNS``: two differently seeded 64-bit hashes of the raw columns.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    # xxhash64 skips nulls, so (a, null) and (null, a) would collide. Empty strings are hashed.
    args = ", ".join(f"coalesce({_quote_identifier(name)}, '')" for name in columns)
    return [
        expr(f"xxhash64({seed}, {args})").alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]


def _clean_values(raw: DataFrame, names: Iterable[str]) -> DataFrame:
    existing_cols = set(raw.columns)
    return raw.withColumns(
        {name: clean_value(name) for name in names if name in existing_cols}
    )


def _quote_identifier(name: str) -> str:
    """Quote a column name, since export headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"
