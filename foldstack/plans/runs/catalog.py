"""Jobs that read, list and save model runs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.concurrency import run_concurrently
from foldstack.functions.values import finite_or_null
from foldstack.operators.cleaning import nullify_missing
from foldstack.operators.joins import broadcast_if_small
from foldstack.operators.metrics import roc_auc
from foldstack.plans.credit_tables import CLIENT, LABEL
from foldstack.sources.runs import (
    OUT_OF_FOLD_NAME_PATTERN,
    OUT_OF_FOLD_PREFIX,
    RunName,
    read_run_files,
    format_score_digits,
    write_run_files,
)
from foldstack.sources.storage import resolve_output_dir
from foldstack.sources.tables import read_table, create_small_dataframe

FILE, PREDICTION = "file_name", "prediction"

# File name substrings that identify the outputs of five-fold runs.
OUT_OF_FOLD_MARK = "train_5x"
SUBMISSION_MARK = "submission_5x"

# Capture groups: out-of-fold run name, submission run name, the score's integer digit and decimals, and timestamp.
_RUN_FILE_NAME_PATTERN = r"(?s)\A(?:train_(.+)-oof|submission_(.+))_(\d)(\d*)_((?!0000)\d{4}(?:-\d\d){4})\.csv\.gz\z"


def read_runs(
    spark: SparkSession,
    data_dir: str,
    name_contains: str = "",
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Read predictions from ``files`` if given, otherwise from files whose name includes ``name_contains``.

    The source is the ``saved_predictions`` table, or a directory of run files with that name.
    Non-finite numbers are converted to null.
    """
    runs_df = read_table(spark, data_dir, "saved_predictions", read_run_files)
    return nullify_missing(
        runs_df.filter(
            F.col(FILE).contains(name_contains)
            if files is None
            else F.col(FILE).isin(*files)
        )
    )


def saved_run_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the saved files with their row counts and the run, claimed score and timestamp parsed from each name."""
    file_name = F.col(FILE)
    score = F.when(
        file_name.startswith(OUT_OF_FOLD_PREFIX), finite_or_null(PREDICTION)
    ).otherwise(finite_or_null(LABEL))
    count_exprs = [
        F.count("*").alias("row_count"),
        F.count_if(score.isNull()).alias("unscored"),
    ]
    oof_run, submission_run, integer_part, decimal_part, timestamp = (
        F.regexp_extract(file_name, _RUN_FILE_NAME_PATTERN, i) for i in range(1, 6)
    )
    saved_at = F.regexp_replace(timestamp, "-(..)-(..)$", " $1:$2:00").try_cast(
        "timestamp_ntz"
    )
    file_type = F.when(file_name.contains(OUT_OF_FOLD_MARK), "oof").when(
        file_name.contains(SUBMISSION_MARK), "submission"
    )
    is_valid_name = saved_at.isNotNull()
    return (
        read_runs(spark, data_dir)
        .groupBy(FILE)
        .agg(*count_exprs)
        .select(
            FILE,
            file_type.otherwise("other").alias("kind"),
            F.when(is_valid_name, F.concat(oof_run, submission_run)).alias("run"),
            F.when(
                is_valid_name,
                F.concat_ws(".", integer_part, decimal_part).try_cast("double"),
            ).alias("claimed_score"),
            saved_at.alias("saved_at"),
            "row_count",
            "unscored",
        )
    )


def _build_names_with_measured_auc(runs_df: DataFrame) -> dict[RunName, RunName]:
    """Map each run name to a new name containing its measured AUC, skipping runs whose AUC is undefined.

    If new names collide, only the first run in file name order is kept.
    """
    auc_df = roc_auc(
        runs_df.filter(F.col(FILE).rlike(rf"\A{OUT_OF_FOLD_NAME_PATTERN}\z")),
        LABEL,
        PREDICTION,
        [FILE],
    )
    new_to_old_names = {}
    for file_name, auc in sorted(
        auc_df.filter("auc IS NOT NULL").select(FILE, "auc").collect()
    ):
        new_to_old_names.setdefault(
            replace(RunName.parse(file_name), digits=format_score_digits(auc)),
            RunName.parse(file_name),
        )
    return {old: new for new, old in new_to_old_names.items()}


def save_prediction_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each run under a name containing its measured AUC, then read back and return the saved rows."""
    predictions_dir = (
        f"{resolve_output_dir(spark, output_dir, 'runs')}/saved_predictions"
    )
    runs_df = read_runs(spark, data_dir)
    run_renames = _build_names_with_measured_auc(runs_df).items()
    file_renames = [
        (getattr(old, file_type), getattr(new, file_type))
        for old, new in run_renames
        for file_type in ("out_of_fold", "submission")
    ]
    name_lookup_df = broadcast_if_small(
        create_small_dataframe(
            spark, file_renames, "source_file string, saved_name string"
        )
    )
    joined_df = runs_df.withColumnRenamed(FILE, "source_file").join(
        name_lookup_df, "source_file"
    )
    output_df = joined_df.withColumnRenamed("saved_name", FILE)
    is_out_of_fold = F.col(FILE).startswith(OUT_OF_FOLD_PREFIX)
    run_concurrently(
        spark,
        lambda: write_run_files(
            output_df.filter(is_out_of_fold).select(FILE, CLIENT, LABEL, PREDICTION),
            predictions_dir,
        ),
        lambda: write_run_files(
            output_df.filter(~is_out_of_fold).select(FILE, CLIENT, LABEL),
            predictions_dir,
        ),
    )
    saved_df = (
        read_run_files(spark, predictions_dir)
        .withColumnRenamed(FILE, "saved_name")
        .join(name_lookup_df, "saved_name")
    )
    return saved_df.select("source_file", CLIENT, "saved_name", LABEL, PREDICTION)
