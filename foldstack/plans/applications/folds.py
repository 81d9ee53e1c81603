"""Validation splits of the labelled applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.operators.splits import (
    DEFAULT_NUM_FOLDS,
    DEFAULT_SEED,
    assign_stratified_folds,
    exact_holdout,
)
from foldstack.plans.credit_tables import CLIENT, LABEL, SPLIT, read_credit_table


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_credit_table(spark, data_dir, "application_train").select(CLIENT, LABEL)


def application_holdout_split(
    spark: SparkSession, data_dir: str, fraction: float = 0.15, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Deterministically assign an exact fraction of the labelled applications to the ``holdout`` split."""
    labels = _read_labels(spark, data_dir)
    is_holdout = exact_holdout(labels, CLIENT, fraction, seed)
    return labels.withColumn(SPLIT, F.when(is_holdout, "holdout").otherwise("train"))


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    folds: int = DEFAULT_NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign the labelled applications to deterministic stratified folds that preserve the loan default rate."""
    return assign_stratified_folds(
        _read_labels(spark, data_dir), CLIENT, LABEL, folds, seed
    )
