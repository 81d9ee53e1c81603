"""Data dictionary lookups for the columns of the credit tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.functions.sqltext import to_aliased_columns, quote
from foldstack.sources.csv_files import read_csv_encoded
from foldstack.sources.tables import read_table

# Encoding of the dictionary file, and the mapping from output column name to CSV header.
DICTIONARY_ENCODING = "ISO-8859-1"
DICTIONARY_HEADERS = {
    "column_name": "Row",
    "table_file": "Table",
    "description": "Description",
}


def read_dictionary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the data dictionary from a Latin-1 CSV file. Empty strings become null; other values are unchanged."""
    column_exprs = {
        name: f"nullif({quote(header)}, '')"
        for name, header in DICTIONARY_HEADERS.items()
    }
    return read_csv_encoded(spark, path, DICTIONARY_ENCODING).select(
        *to_aliased_columns(column_exprs)
    )


def describe_columns(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("DAYS_TERMINATION", "AMT_CREDIT"),
) -> DataFrame:
    """Look up the descriptions of the named columns for every table that contains them."""
    dictionary_df = read_table(
        spark, data_dir, "column_dictionary", read_dictionary_csv
    )
    table_name = F.expr("left(table_file, length(table_file) - length('.csv'))")
    return dictionary_df.filter(F.col("column_name").isin(list(names))).select(
        "column_name",
        table_name.alias("table_name"),
        "description",
        F.concat(table_name, F.lit(" - "), "description").alias("entry"),
    )
