"""Data quality checks for the raw export: file structure, schema and rows dropped by cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    struct,
    trim,
    when,
)

from farestage import fields
from farestage.functions import parsing
from farestage.functions.arithmetic import constant_array, zero_if_null
from farestage.operators import cleaning
from farestage.operators.spreading import explode_range

_PARSERS_BY_TYPE = {
    "string": parsing.text,
    "integer": parsing.strict_integer,
    "number": parsing.number,
    "date": parsing.date,
    "time": parsing.clock_time,
}

# Matches a quoted field up to the next unescaped quote, or to the end of the line if unterminated.
_QUOTED_FIELD_PATTERN = r'(?s)(^|,)"(?:.*?(?<!\\)"|.*)'

# Maps each line class (excluding those for a file's first line) to its audit count column.
_LINE_COUNT_COLUMNS = {
    "blank": "blank_lines",
    "repeated_header": "repeated_headers",
    "short": "short_lines",
    "long": "long_lines",
    "good": "good_lines",
}


def require_declared_fields(raw: DataFrame) -> DataFrame:
    """Select the declared fields in schema order. Raise ``ValueError`` listing any missing ones."""
    missing_fields = [name for name in fields.ALL if name not in raw.columns]
    if missing_fields:
        raise ValueError(
            f"The export lacks declared fields: {', '.join(missing_fields)}"
        )
    return raw.select(*fields.ALL)


def apply_declared_schema(raw: DataFrame) -> DataFrame:
    """Cast each field to its declared type, replacing invalid values with null.

    Unlike cleaning, this keeps every row, casts dates and stage codes, and treats fractional values
    in integer fields as invalid.
    """
    return require_declared_fields(raw).select(
        [
            _PARSERS_BY_TYPE[type_name](col(name)).alias(name)
            for name, type_name in fields.DECLARED_TYPES.items()
        ]
    )


def count_schema_violations(raw: DataFrame) -> DataFrame:
    """Count the missing, invalid, valid and distinct values of each declared field.

    Values are aggregated before parsing, so each distinct value is validated only once per field.
    """
    declared_types = constant_array(list(fields.DECLARED_TYPES.values()), "string")
    text, row_count = col("text"), col("rows")
    is_valid = coalesce(
        *(
            when(declared_types[col("field")] == type_name, parser(text).isNotNull())
            for type_name, parser in _PARSERS_BY_TYPE.items()
        )
    )
    is_present = coalesce(text != "", lit(False))
    is_invalid = is_present & ~col("fits")
    counts = (
        require_declared_fields(raw)
        .select(posexplode(array(*fields.ALL)).alias("field", "text"))
        .groupBy("field", "text")
        .agg(count("*").alias("rows"))
        .withColumn("fits", is_valid)
        .groupBy("field")
        .agg(
            F.sum(when(~is_present, row_count)).alias("missing_count"),
            F.sum(when(is_invalid, row_count)).alias("invalid_count"),
            F.sum(when(col("fits"), row_count)).alias("valid_count"),
            count_if(is_present).alias("distinct_count"),
            F.min(when(is_invalid, struct(-row_count, text)))["text"].alias(
                "commonest_invalid"
            ),
        )
    )
    field_names = constant_array(fields.ALL, "string")
    all_fields = raw.sparkSession.tvf.posexplode(field_names).toDF(
        "field", "field_name"
    )
    count_columns = ("missing_count", "invalid_count", "valid_count", "distinct_count")
    return all_fields.join(counts, "field", "left").select(
        "field_name",
        declared_types[col("field")].alias("declared_type"),
        *(zero_if_null(name).alias(name) for name in count_columns),
        "commonest_invalid",
    )


def dropped_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows dropped by cleaning, with the first matching reason as ``outcome``."""
    amount, kms = (cleaning.clean_value(name) for name in (fields.AMOUNT, fields.KMS))
    rejection_reason = (
        when(~coalesce(cleaning.is_complete(), lit(False)), "incomplete")
        .when(amount.isNull(), "unreadable_amount")
        .when(amount < 0, "negative_amount")
        .when(kms.isNull(), "unreadable_kms")
        .when(kms < 0, "negative_kms")
    )
    duplicate_candidates, unique_rows = cleaning.split_duplicate_candidates(raw)
    distinct_rows = (
        duplicate_candidates.groupBy(cleaning.raw_row(raw.columns))
        .agg(count("*").alias("copies"))
        .select("raw_row.*", "copies")
        .union(unique_rows.withColumn("copies", lit(1)))
        .withColumn("fault", rejection_reason)
    )
    first_dropped_index = col("fault").isNull().cast("long")
    use_rejection_reason = (col("copy") == 0) | (col("fault") == "incomplete")
    return explode_range(
        distinct_rows, first_dropped_index, col("copies"), "copy"
    ).select(
        *raw.columns,
        when(use_rejection_reason, col("fault"))
        .otherwise("duplicate")
        .alias("outcome"),
    )


def count_outcomes_by_depot(raw: DataFrame, dropped: DataFrame) -> DataFrame:
    """Count raw rows by depot and outcome. Rows not in ``dropped`` are counted as ``kept``."""
    depot = parsing.text(col(fields.DEPOT)).alias("depot_name")

    def to_count_deltas(df: DataFrame, outcome: Column, delta: int) -> DataFrame:
        return df.select(depot, outcome.alias("outcome"), lit(delta).alias("rows"))

    return (
        to_count_deltas(raw, lit("kept"), 1)
        .unionByName(to_count_deltas(dropped, lit("kept"), -1))
        .unionByName(to_count_deltas(dropped, col("outcome"), 1))
        .groupBy("depot_name", "outcome")
        .agg(F.sum("rows").alias("row_count"))
        .filter(col("row_count") > 0)
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``n_fields`` and ``line_class`` to CSV export lines. Field values are not validated."""
    text = col("line_text")
    n_fields = col("n_fields")
    is_first = col("line_no") == 1
    is_header = text == fields.HEADER
    line_class = (
        when(is_first & is_header, "header")
        .when(is_first, "wrong_header")
        .when(trim(text) == "", "blank")
        .when(is_header, "repeated_header")
        .when(n_fields < len(fields.ALL), "short")
        .when(n_fields > len(fields.ALL), "long")
        .otherwise("good")
    )
    unquoted_text = regexp_replace(text, _QUOTED_FIELD_PATTERN, "$1")
    n_delimiters = octet_length(unquoted_text) - octet_length(
        replace(unquoted_text, lit(","))
    )
    return lines.withColumn("n_fields", n_delimiters + 1).withColumn(
        "line_class", line_class
    )


def count_lines_by_class(classified_lines: DataFrame) -> DataFrame:
    """Count ``lines`` by file and class, keeping a separate row for each short or long line."""
    line = struct("line_no", "line_text", "n_fields")
    malformed = when(col("line_class").isin("short", "long"), line).alias("malformed")
    return classified_lines.groupBy("file_name", "line_class", malformed).agg(
        count("*").alias("lines")
    )


def malformed_lines(line_counts: DataFrame) -> DataFrame:
    """Return the lines with too few or too many fields."""
    return line_counts.dropna(subset="malformed").select(
        "file_name", "malformed.*", "line_class"
    )


def audit_files(line_counts: DataFrame) -> DataFrame:
    """Check each file's header against the declared one and count its other lines by class."""

    def count_lines(*classes: str) -> Column:
        return zero_if_null(F.sum(when(col("line_class").isin(*classes), col("lines"))))

    return line_counts.groupBy("file_name").agg(
        (count_lines("header") > 0).alias("header_ok"),
        count_lines(*_LINE_COUNT_COLUMNS).alias("data_lines"),
        *(
            count_lines(line_class).alias(name)
            for line_class, name in _LINE_COUNT_COLUMNS.items()
        ),
    )
