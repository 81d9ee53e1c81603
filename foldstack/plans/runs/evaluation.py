"""Evaluation metrics for saved runs, computed from their out-of-fold predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.functions.sqltext import to_aliased_columns
from foldstack.operators import metrics
from foldstack.operators.blending import mean_blend
from foldstack.operators.ordering import with_average_ranks
from foldstack.plans.credit_tables import CLIENT, LABEL
from foldstack.plans.runs.catalog import FILE, OUT_OF_FOLD_MARK, PREDICTION, read_runs
from foldstack.sources.storage import checkpoint

_GROUP_COLUMNS = (FILE, "fold")


def _read_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_pooled_fold(read_runs(spark, data_dir, OUT_OF_FOLD_MARK))


def roc_auc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC, per fold and pooled."""
    return metrics.roc_auc(
        _read_fold_predictions(spark, data_dir), LABEL, PREDICTION, _GROUP_COLUMNS
    )


def average_precision_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's average precision, per fold and pooled."""
    scores = metrics.compute_ranking_metrics(
        _read_fold_predictions(spark, data_dir), LABEL, PREDICTION, _GROUP_COLUMNS
    )
    return scores.select(*_GROUP_COLUMNS, "positives", "average_precision")


def rmse_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's root mean squared error, per fold and pooled."""
    return metrics.rmse(
        _read_fold_predictions(spark, data_dir), LABEL, PREDICTION, _GROUP_COLUMNS
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's full ROC curve, per fold and pooled."""
    return metrics.roc_curve(
        _read_fold_predictions(spark, data_dir), LABEL, PREDICTION, _GROUP_COLUMNS
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's full precision-recall curve, per fold and pooled."""
    return metrics.precision_recall_curve(
        _read_fold_predictions(spark, data_dir), LABEL, PREDICTION, _GROUP_COLUMNS
    )


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's pooled ROC AUC and average precision, with their standard deviations across folds."""
    scores = metrics.compute_ranking_metrics(
        _read_fold_predictions(spark, data_dir), LABEL, PREDICTION, _GROUP_COLUMNS
    )
    return metrics.summarize_fold_scores(
        scores, ["roc_auc", "average_precision"], [FILE]
    )


def roc_auc_approx(
    spark: SparkSession, data_dir: str, error: float = 0.002
) -> DataFrame:
    """Estimate each run's pooled ROC AUC in a single scan, with bounded error."""
    return metrics.approximate_roc_auc(
        read_runs(spark, data_dir, OUT_OF_FOLD_MARK), LABEL, PREDICTION, [FILE], error
    )


def rank_blend_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's ROC AUC with that of the rank blend of all runs, using only the rows the run scored."""
    runs = read_runs(spark, data_dir, OUT_OF_FOLD_MARK).filter(
        F.col(PREDICTION).isNotNull()
    )
    blend = mean_blend(with_average_ranks(runs, PREDICTION, [FILE]), CLIENT, "rank")
    joined = checkpoint(
        runs.join(blend, CLIENT).select(
            FILE, LABEL, F.col(PREDICTION).alias("run"), "blend"
        )
    )
    unpivoted = joined.unpivot([FILE, LABEL], ["run", "blend"], "scorer", PREDICTION)
    agg_exprs = {
        "n": "max(positives + negatives)",
        "run_auc": "max(auc) FILTER (WHERE scorer = 'run')",
        "blend_auc": "max(auc) FILTER (WHERE scorer = 'blend')",
    }
    scores = (
        metrics.roc_auc(unpivoted, LABEL, PREDICTION, [FILE, "scorer"])
        .groupBy(FILE)
        .agg(*to_aliased_columns(agg_exprs))
    )
    return scores.withColumn("blend_wins", F.col("blend_auc") > F.col("run_auc"))
