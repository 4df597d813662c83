"""Streaming file sources for tickets and uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from farestage import fields
from farestage.filesystem import resolve_location
from farestage.functions import ticket
from farestage.operators import cleaning
from farestage.sources.ticket_csv import EXPORT_DIALECT

UPLOAD_SCHEMA = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *fields.RAW_SCHEMA,
    ]
)

SALE_DAY = "sale_day"

# Process large backlogs in micro-batches of about this size to limit the work lost on a restart.
MAX_BYTES_PER_BATCH = 64 * 2**30


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    """Stream files from ``<table_name>.parquet``, falling back to ``<table_name>.csv``.

    A CSV file is rejected unless its header matches the field names and order of ``schema``.
    """
    base_dir = resolve_location(spark, data_dir)
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    csv_options = EXPORT_DIALECT | {"enforceSchema": False}
    for file_format, options in (("parquet", {}), ("csv", csv_options)):
        name = f"{table_name}.{file_format}"
        if (base_dir / name).exists():
            # The file source needs a directory or a glob; only a glob also matches a single file.
            return reader.load((base_dir / f"{{{name}}}").path, file_format, **options)
    raise FileNotFoundError(
        f"Neither {table_name}.parquet nor {table_name}.csv is in {data_dir}"
    )


def read_ticket_stream(
    spark: SparkSession, data_dir: str, *columns: str, date_pattern: str | None = None
) -> DataFrame:
    """Stream the given columns of the accepted tickets, cleaned but not deduplicated.

    The sinks deduplicate on the raw row's fingerprint, looked up in its ``SALE_DAY`` partition.
    """
    raw_df = read_table_stream(spark, data_dir, "tickets", fields.RAW_SCHEMA)
    cleaned_cols = map(cleaning.clean_value, dict.fromkeys([*columns, fields.DATE]))
    return (
        raw_df.filter(cleaning.is_acceptable())
        .select(*cleaning.fingerprint(fields.ALL), *cleaned_cols)
        .transform(cleaning.standardize_dates, date_pattern)
        .select(*columns, *cleaning.FINGERPRINT_COLUMNS, ticket.date().alias(SALE_DAY))
    )
