"""Clean the training and test applications and union them into one table."""

from pyspark.sql import DataFrame, SparkSession

from foldstack.functions.values import MISSING_TOKENS, parse_boolean_token, map_values
from foldstack.operators.cleaning import nullify_missing, split_label
from foldstack.operators.joins import union_tagged
from foldstack.plans.credit_tables import (
    APPLICATION_TABLES,
    CLIENT,
    LABEL,
    DAYS_SENTINEL,
    SPLIT,
    SPLITS,
    read_credit_tables,
)
from foldstack.sources.storage import resolve_output_dir, write_table

# Integer codes for the two contract types, and the columns that contain boolean tokens.
CONTRACT_CODES = {"Cash loans": 1, "Revolving loans": 0}
YES_NO_COLUMNS = (
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    "emergencystate_mode",
)


def normalize_missing_values(applications: DataFrame) -> DataFrame:
    """Replace missing-value tokens, non-finite numbers and the ``days_employed`` sentinel with null."""
    return nullify_missing(
        applications, MISSING_TOKENS, {"days_employed": DAYS_SENTINEL}
    )


def clean_application_table(applications: DataFrame) -> DataFrame:
    """Normalize missing values and encode the contract type and the yes/no columns as 0/1."""
    encoded_columns = {
        name: parse_boolean_token(name).cast("int") for name in YES_NO_COLUMNS
    }
    encoded_columns["name_contract_type"] = map_values(
        "name_contract_type", CONTRACT_CODES
    )
    return normalize_missing_values(applications.withColumns(encoded_columns))


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union and clean both tables, tagged by ``split``, so that they get the same features and schema."""
    return clean_application_table(
        union_tagged(dict(zip(SPLITS, [train, test])), SPLIT)
    )


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training and test applications as one cleaned DataFrame."""
    return union_train_test(*read_credit_tables(spark, data_dir, APPLICATION_TABLES))


def clean_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union and clean the training and test applications, and write ``labels`` as a separate table."""
    train, test = read_credit_tables(spark, data_dir, APPLICATION_TABLES)
    _, labels = split_label(train, CLIENT, LABEL)
    write_table(
        labels, f"{resolve_output_dir(spark, output_dir, 'applications')}/labels"
    )
    return union_train_test(train, test)
