"""Readers and writers for CSV files that have a header and escape embedded quotes by doubling them.

A file is splittable only if every record is on a single line. Pass ``line_breaks`` for files with multiline
quoted fields; each such file is then read by a single task.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from foldstack.functions.csv_fields import full_match_sql
from foldstack.functions.sqltext import to_aliased_columns, quote
from foldstack.functions.values import MISSING_TOKENS
from foldstack.operators.cleaning import (
    nullify_missing,
    parse_boolean_tokens,
    parse_dates,
)
from foldstack.operators.columns import columns_except, with_sql_columns
from foldstack.operators.ordering import BUCKET, with_bucket_totals
from foldstack.sources.storage import checkpoint

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # By default NUL escapes the escape character, so it is dropped before a quote. U+FFFE is never used in text.
    "charToEscapeQuoteEscaping": "\ufffe",
    # Spark's CSV writer trims whitespace by default.
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Numeric formats accepted by type inference.
_INTEGER_PATTERN = " *[-+]?[0-9]+ *"
_NUMBER_PATTERN = (
    "(?i) *[-+]?(?:(?:[0-9]++[.]?[0-9]*|[.][0-9]+)(?:e[-+]?[0-9]+)?|inf|infinity|nan) *"
)


def write_gzip_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a directory of gzip CSV part files, one or more per task, each with a header."""
    df.write.partitionBy(*partition_by).options(**CSV_OPTIONS).csv(
        path, compression="gzip"
    )


def _strict_reader(spark: SparkSession, line_breaks: bool) -> DataFrameReader:
    return spark.read.options(
        **CSV_OPTIONS, multiLine=line_breaks, mode="FAILFAST", enforceSchema=False
    )


def read_csv_typed(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    missing: str = "",
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header or type mismatch."""
    return _strict_reader(spark, line_breaks).csv(path, schema, nullValue=missing)


def read_csv_encoded(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Read free-text CSV files in the given encoding, allowing multiline fields."""
    return spark.read.options(**CSV_OPTIONS).csv(
        path, encoding=encoding, multiLine=True
    )


def with_file_row_numbers(
    df: DataFrame, output_column: str, per_file: bool
) -> DataFrame:
    """Prepend ``file_name`` and a 1-based row number to a file scan's columns, without sorting the rows.

    Large files are read in blocks by multiple tasks. Rows are numbered within each block, then offset by the row
    count of earlier blocks: from the same file if ``per_file`` is set, otherwise from all files in path order.
    """
    with_metadata = df.selectExpr(
        "*",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        f"struct(_metadata.file_path, _metadata.file_block_start) AS {BUCKET}",
        "monotonically_increasing_id() AS _counter",
    )
    group_columns = ["file_name"] if per_file else []
    with_offsets = with_bucket_totals(
        checkpoint(with_metadata), group_columns, extra={"_first": "min(_counter)"}
    )
    row_number_expr = f"rows_earlier + _counter - _first + 1 AS {quote(output_column)}"
    return with_offsets.selectExpr(
        "file_name", row_number_expr, *map(quote, df.columns)
    )


def infer_numeric_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each string column to bigint, or else double, if all its values parse. All-null columns become double."""
    type_exprs = {
        name: f"""CASE WHEN count({column}) = 0 THEN 'double'
            WHEN count(try_cast(if({full_match_sql(column, _INTEGER_PATTERN)}, {column}, NULL) AS bigint)) = count({column})
            THEN 'bigint' WHEN bool_and({full_match_sql(column, _NUMBER_PATTERN)}) THEN 'double' END"""
        for name, column in zip(columns, map(quote, columns))
    }
    if not type_exprs:
        return df
    types = df.agg(*to_aliased_columns(type_exprs)).first()
    return with_sql_columns(
        df,
        {
            name: f"try_cast({quote(name)} AS {types[name]})"
            for name in columns
            if types[name]
        },
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    missing: Sequence[str] = MISSING_TOKENS,
    dates: Collection[str] = ("date",),
    text: Collection[str] = (),
    booleans: bool = True,
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files and infer each column's type from all of its values.

    Spark's built-in schema inference supports only one missing-value token, so any other would cause a numeric
    column to be read as a string. Columns in ``dates`` become timestamps, and those in ``text`` (case-insensitive)
    remain strings. If ``booleans`` is set, columns containing only boolean tokens become booleans.
    """
    raw = nullify_missing(_strict_reader(spark, line_breaks).csv(path), missing)
    text_columns = {name.lower() for name in text}
    typed = infer_numeric_types(
        raw,
        [
            name
            for name in columns_except(raw, dates)
            if name.lower() not in text_columns
        ],
    )
    typed = parse_dates(typed, dates)
    return (
        parse_boolean_tokens(
            typed, [name for name in typed.columns if name.lower() in text_columns]
        )
        if booleans
        else typed
    )
