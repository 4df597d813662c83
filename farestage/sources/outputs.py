"""Writers for job results. Each overwrites any existing output at the target path."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, replace, transform, when

from farestage.filesystem import resolve_location
from farestage.operators.spreading import row_index_in_partition


def require_no_path_overlap(spark: SparkSession, source: str, *targets: str) -> None:
    """Raise ``ValueError`` if overwriting any of ``targets`` would delete ``source``."""
    for target in targets:
        if resolve_location(spark, target).holds(resolve_location(spark, source)):
            raise ValueError(f"The output {target} would replace the input {source}")


def store_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines and return a DataFrame backed by the written files."""
    df.write.json(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def write_wide_csv(df: DataFrame, header_df: DataFrame, path: str) -> None:
    """Write (label, array) rows as CSV files with a header and one column per array element.

    ``header_df`` has one row holding the array of column names. Lines are built from the arrays
    because thousands of Spark columns are slow to compile and not every string is a valid name.
    """
    label_col, values_col = df.columns
    quoted_names = transform(header_df.columns[0], _quote_csv_field)
    header = header_df.select(concat_ws(",", lit(label_col), quoted_names)).scalar()
    line = concat_ws(
        ",", _quote_csv_field(col(label_col)), col(values_col).cast("array<string>")
    )
    write_lines_with_header(df, header, line, path)


def write_lines_with_header(
    df: DataFrame, header: Column, line: Column, path: str
) -> None:
    """Write one ``line`` of text per row, starting each file with ``header``."""
    text = when(row_index_in_partition() == 0, concat_ws("\n", header, line)).otherwise(
        line
    )
    df.select(text).write.option("maxRecordsPerFile", 0).mode("overwrite").text(path)


def _quote_csv_field(text: Column) -> Column:
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
