"""Read and write ticket exports as CSV files with a header row."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from farestage import fields
from farestage.operators.cleaning import clean_value
from farestage.scratch import materialize

# CSV with a header row, where a quote inside a quoted field is escaped as \". Files written by this
# module also escape backslashes in quoted fields; ticket machine exports do not.
_DIALECT = {"header": True, "quote": '"', "escape": "\\"}
EXPORT_DIALECT = _DIALECT | {"charToEscapeQuoteEscaping": "\0"}

COMPRESSION_CONF_KEY = "spark.farestage.csv.compression"


def read_ticket_csv(
    spark: SparkSession, path: str, names_from_header: bool = False
) -> DataFrame:
    """Read raw tickets from a CSV file, directory or glob, with all columns as strings.

    By default, fields map to the raw schema by position. For exports with reordered or extra
    columns, ``names_from_header`` takes column names from the header and rejects files whose
    headers differ. Blank lines are skipped, short rows are null-padded and extra fields dropped.
    """
    schema = None if names_from_header else fields.RAW_SCHEMA
    reader = spark.read.options(**EXPORT_DIALECT)
    return reader.csv(
        path, schema=schema, mode="PERMISSIVE", enforceSchema=not names_from_header
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are read in multiple splits. Lines are numbered within each split, then joined to
    a per-split offset to get their line number in the file.
    """
    lines_df = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets_df = materialize(
        lines_df.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_name", "split", (last_line_no - col("last_serial")).alias("shift")
        )
    )
    return lines_df.join(offsets_df, ["file_name", "split"]).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )


def write_ticket_csv(tickets: DataFrame, path: str) -> None:
    """Write tickets to a directory of CSV files with headers, overwriting any existing output.

    Leading and trailing whitespace is preserved because it is significant in route names.
    Uncompressed CSV is over ten times the size of the same data in Parquet, so files are gzipped
    unless the session sets ``COMPRESSION_CONF_KEY`` to another codec or ``none``.
    """
    compression = tickets.sparkSession.conf.get(COMPRESSION_CONF_KEY, "gzip")
    tickets.write.options(**_DIALECT, compression=compression).csv(
        path,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read clean tickets written by :func:`write_ticket_csv` and restore their column types."""
    df = spark.read.options(**_DIALECT).csv(path, multiLine=True)
    # CSV cannot distinguish an empty stage name from null, but clean tickets have no null stages.
    return df.select(*map(clean_value, df.columns)).fillna("", subset=fields.STAGES)
