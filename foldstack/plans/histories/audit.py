"""Data quality checks on the credit tables and their join keys, to run before building features."""

from pyspark.sql import DataFrame, SparkSession

from foldstack.functions.sqltext import to_aliased_columns
from foldstack.functions.values import MISSING_TOKENS
from foldstack.operators.cleaning import nullify_missing
from foldstack.operators.joins import union_all, union_tagged
from foldstack.operators.keys import audit_key, estimate_key_cardinality
from foldstack.operators.profile import summarize_table
from foldstack.plans.credit_tables import (
    APPLICATION_TABLES,
    CLIENT,
    CREDIT_TABLES,
    LOAN,
    OUTSIDE_CREDIT,
    SPLIT,
    SPLITS,
    read_credit_tables,
)

# The parent tables that define each join key.
PARENT_TABLES_BY_KEY = {
    CLIENT: APPLICATION_TABLES,
    LOAN: ["previous_application"],
    OUTSIDE_CREDIT: ["bureau"],
}


def _read_all_credit_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return dict(zip(CREDIT_TABLES, read_credit_tables(spark, data_dir, CREDIT_TABLES)))


def credit_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row, column and missing value counts of every credit table."""
    tables = _read_all_credit_tables(spark, data_dir)
    summaries = {
        name: summarize_table(nullify_missing(df, MISSING_TOKENS))
        for name, df in tables.items()
    }
    return union_tagged(summaries, "table_name")


def known_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per client with train and test membership flags. A client in both indicates data leakage."""
    applications_df = union_tagged(
        dict(zip(SPLITS, read_credit_tables(spark, data_dir, APPLICATION_TABLES))),
        SPLIT,
    )
    membership_exprs = {
        f"in_{split}": f"bool_or({SPLIT} = '{split}')" for split in SPLITS
    }
    return applications_df.groupBy(CLIENT).agg(*to_aliased_columns(membership_exprs))


def credit_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, null keys, key skew and orphaned keys of every credit table."""
    tables = _read_all_credit_tables(spark, data_dir)
    return union_all(
        audit_key(tables, key, parent_tables)
        for key, parent_tables in PARENT_TABLES_BY_KEY.items()
    )


def key_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct client, loan and bureau credit keys per table and across all tables."""
    return estimate_key_cardinality(
        _read_all_credit_tables(spark, data_dir), list(PARENT_TABLES_BY_KEY)
    )
