"""Jobs that blend saved runs without fitting a model. Each blend uses all five-fold runs unless ``files`` is given."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldstack.operators import blending
from foldstack.operators.columns import rename_columns
from foldstack.plans.credit_tables import CLIENT, LABEL
from foldstack.plans.runs.catalog import (
    FILE,
    OUT_OF_FOLD_MARK,
    PREDICTION,
    SUBMISSION_MARK,
    read_runs,
)
from foldstack.sources.csv_files import write_gzip_csv
from foldstack.sources.storage import checkpoint, resolve_output_dir, replacing

# Run files to align when the caller does not specify any.
DEFAULT_RUN_FILES = (
    "train_5x-amber-oof_0781406_2031-03-04-09-15.csv.gz",
    "train_5x-birch-oof_080213_2031-03-11-22-40.csv.gz",
    "train_5x-cedar-oof_0742957_2031-03-05-07-02.csv.gz",
    "train_5x-dune-oof_0766381_2031-03-04-13-58.csv.gz",
)


def align_saved_runs(
    spark: SparkSession, data_dir: str, files: Sequence[str] = DEFAULT_RUN_FILES
) -> DataFrame:
    """Pivot out-of-fold predictions into one column per selected run, taking the label from the first run."""
    column_sources = {"label": (files[0], LABEL)} | {
        f"target_{i}": (file_name, PREDICTION) for i, file_name in enumerate(files)
    }
    return blending.align_predictions(
        read_runs(spark, data_dir), CLIENT, FILE, column_sources
    )


def pivot_normalized_ranks(
    runs_df: DataFrame, files: Sequence[str], score_column: str
) -> DataFrame:
    """Return one row per client with a normalized ``rank_<i>`` for each file and the first file's ``target``."""
    ranks_df = blending.with_normalized_rank(
        runs_df.filter(runs_df[FILE].isin(list(files))), CLIENT, FILE, score_column
    )
    column_sources = {LABEL: (files[0], LABEL)} | {
        f"rank_{i}": (file_name, "rank") for i, file_name in enumerate(files)
    }
    return blending.align_predictions(ranks_df, CLIENT, FILE, column_sources)


def publish_submission(
    scores_df: DataFrame, score_column: str, submission_dir: str
) -> None:
    """Write ``score_column`` as a submission and publish it as the current version of ``submission_dir``.

    A rerun replaces the previous submission; see :func:`~foldstack.sources.storage.replacing`.
    """
    with replacing(scores_df.sparkSession, submission_dir) as path:
        write_gzip_csv(
            rename_columns(
                scores_df.select(CLIENT, scores_df[score_column].alias(LABEL)),
                str.upper,
            ),
            path,
        )


def saved_runs_normalized_ranks(
    spark: SparkSession, data_dir: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Return each client's normalized rank in every run, or null if the run did not score the client."""
    ranks_df = blending.rank_all_keys(
        read_runs(spark, data_dir, OUT_OF_FOLD_MARK, files), CLIENT, FILE, PREDICTION
    )
    return ranks_df.withColumnRenamed("rank", "normalized_rank")


def saved_runs_mean_blend(
    spark: SparkSession, data_dir: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Blend the submissions using the unweighted mean of each client's available scores."""
    blend_df = blending.mean_blend(
        read_runs(spark, data_dir, SUBMISSION_MARK, files), CLIENT, LABEL
    )
    return blend_df.withColumnRenamed("blend", PREDICTION)


def saved_runs_rank_blend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Blend the submissions by normalized rank and publish the result as the current ``rank_blend``."""
    blend_df = blending.rank_blend(
        read_runs(spark, data_dir, SUBMISSION_MARK, files), CLIENT, FILE, LABEL
    )
    blend_df = checkpoint(blend_df.withColumnRenamed("blend", LABEL))
    publish_submission(
        blend_df, LABEL, f"{resolve_output_dir(spark, output_dir, 'blend')}/rank_blend"
    )
    return blend_df


def rank_blend_approx(
    spark: SparkSession,
    data_dir: str,
    error: float = 0.005,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Blend the submissions by approximate rank to avoid a sort."""
    runs_df = read_runs(spark, data_dir, SUBMISSION_MARK, files)
    return blending.approximate_rank_blend(
        runs_df, CLIENT, FILE, LABEL, error
    ).withColumnRenamed("blend", LABEL)
