"""Readers and shared constants for the eight consumer credit tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldstack.concurrency import map_concurrently
from foldstack.functions.values import MISSING_TOKENS
from foldstack.operators.cleaning import nullify_missing
from foldstack.operators.columns import rename_columns, text_columns
from foldstack.operators.encoding import Vocabulary, one_hot
from foldstack.operators.joins import union_keys
from foldstack.sources.csv_files import read_csv_inferred
from foldstack.sources.tables import read_table

CLIENT = "sk_id_curr"
LOAN = "sk_id_prev"
OUTSIDE_CREDIT = "sk_id_bureau"
LABEL = "target"
LABELLED = f"{LABEL} IN (0, 1)"
SPLIT, SPLITS = "split", ("train", "test")

# Sentinel value for "not applicable" in day-offset columns.
DAYS_SENTINEL = 365243

APPLICATION_TABLES = ("application_train", "application_test")
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)
CREDIT_TABLES = APPLICATION_TABLES + HISTORY_TABLES

# The jobs expect these columns to be strings, even if a CSV file has only digits or missing values in them.
_FORCED_STRING_COLUMNS = (
    "name_contract_type",
    "name_contract_status",
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    "emergencystate_mode",
    "organization_type",
    "flag_last_appl_per_contract",
    "credit_active",
    "status",
)


def _read_credit_csv(spark: SparkSession, path: str) -> DataFrame:
    return rename_columns(
        read_csv_inferred(spark, path, text=_FORCED_STRING_COLUMNS, booleans=False),
        str.lower,
    )


def read_credit_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a credit table from Parquet or CSV, lowercasing CSV column names."""
    return read_table(spark, data_dir, name, _read_credit_csv)


def read_credit_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> list[DataFrame]:
    """Read multiple credit tables, inferring their schemas concurrently."""
    return map_concurrently(
        spark, lambda name: read_credit_table(spark, data_dir, name), names
    )


def read_tables_with_client_keys(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Return the named tables, followed by the client keys found in either application table."""
    *tables, train_df, test_df = read_credit_tables(
        spark, data_dir, [*names, *APPLICATION_TABLES]
    )
    return [*tables, union_keys([train_df, test_df], CLIENT)]


def clean_history_table(
    history_df: DataFrame, one_hot_encode: bool = True
) -> DataFrame:
    """Convert missing values to null and optionally one-hot encode categorical columns, keeping the originals."""
    cleaned_df = nullify_missing(history_df, MISSING_TOKENS)
    return (
        one_hot(
            cleaned_df,
            Vocabulary.fit(cleaned_df, text_columns(cleaned_df)),
            keep_source=True,
        )
        if one_hot_encode
        else cleaned_df
    )
