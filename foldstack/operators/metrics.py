"""Per-group evaluation metrics and curves for any DataFrame of labels and predictions.

Classification metrics use only rows with a 0 or 1 label and a finite prediction. They are exact unless
their name says otherwise: tied predictions share a threshold and no binning is applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldstack.functions.sqltext import to_aliased_columns, literal, quote
from foldstack.functions.values import finite_or_null_sql
from foldstack.operators.columns import with_sql_columns
from foldstack.operators.ordering import with_running_totals
from foldstack.sources.storage import checkpoint

POOLED_FOLD = "all"


def with_pooled_fold(df: DataFrame) -> DataFrame:
    """Emit each row twice: with its own ``fold`` cast to string, and with ``POOLED_FOLD``.

    Grouping by ``fold`` then gives per-fold and pooled metrics. Rows with a null fold are only pooled.
    """
    exploded_df = with_sql_columns(
        df, {"fold": f"explode(array(string(fold), {literal(POOLED_FOLD)}))"}
    )
    return exploded_df.filter("fold IS NOT NULL")


def _select_scores_and_labels(
    df: DataFrame, label: str, prediction: str, by: Sequence[str]
) -> DataFrame:
    valid_df = df.filter(
        f"{quote(label)} IN (0, 1) AND {finite_or_null_sql(prediction)} IS NOT NULL"
    )
    return valid_df.selectExpr(
        *map(quote, by),
        f"double({quote(prediction)}) AS score",
        f"{quote(label)} = 1 AS hit",
    )


def compute_ranking_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives``, ``roc_auc`` and ``average_precision`` for each group.

    ROC AUC is the fraction of correctly ordered positive-negative pairs, with ties counting as half. Average
    precision is the mean of the precision obtained by using each positive's prediction as the threshold.
    Each metric is null if a class it requires is absent.
    """
    class_indicators = {"positives": "int(hit)", "negatives": "int(NOT hit)"}
    totals_df = with_running_totals(
        _select_scores_and_labels(df, label, prediction, by),
        "score",
        class_indicators,
        by,
        descending=True,
    )
    # Count in half-pairs and sum as decimals to keep the pair count exact regardless of the number of rows.
    half_pairs = "CAST(2 * (negatives_total - negatives_before) - negatives_tied AS decimal(28, 0))"
    true_positives = "(positives_before + positives_tied)"
    false_positives = "(negatives_before + negatives_tied)"
    metric_exprs = {
        "positives": "count_if(hit)",
        "negatives": "count_if(NOT hit)",
        "roc_auc": f"try_divide(double(sum({half_pairs}) FILTER (WHERE hit)), 2D * count_if(hit) * count_if(NOT hit))",
        "average_precision": f"avg({true_positives} / ({true_positives} + {false_positives})) FILTER (WHERE hit)",
    }
    return totals_df.groupBy(*map(quote, by)).agg(*to_aliased_columns(metric_exprs))


def roc_auc(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and exact ``auc`` per group; see :func:`compute_ranking_metrics`."""
    metrics_df = compute_ranking_metrics(df, label, prediction, by)
    return metrics_df.selectExpr(
        *map(quote, by), "positives", "negatives", "roc_auc AS auc"
    )


def approximate_roc_auc(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    error: float = 0.002,
) -> DataFrame:
    """Compute exact class counts and an ``auc_estimate`` within ``error`` for each group, in a single scan.

    Each class is summarized by evenly spaced quantiles, which are then ranked against each other. The AUC
    error is bounded by the error in the two distributions, even when predictions are tied or clustered.
    """
    if not 0 < error < 1:
        raise ValueError(f"error must lie between 0 and 1, not {error}")
    num_quantiles = round(2 / error)
    group_columns = list(map(quote, by))
    probabilities = ", ".join(
        f"{(i + 0.5) / num_quantiles!r}D" for i in range(num_quantiles)
    )
    summary_exprs = {
        "members": "count(1)",
        "quantiles": f"percentile_approx(score, array({probabilities}), {5 * num_quantiles})",
    }
    summary_df = (
        _select_scores_and_labels(df, label, prediction, by)
        .groupBy(*group_columns, "hit")
        .agg(*to_aliased_columns(summary_exprs))
    )
    quantiles_df = summary_df.selectExpr(
        *group_columns, "hit", "members", "explode(quantiles) AS score"
    )
    # Groups have only ``2 * num_quantiles`` rows here. Ties count as half in the fraction of negatives below a score.
    window = Window.partitionBy(*group_columns)
    negative_count = F.count_if(~F.col("hit"))
    at_or_below = negative_count.over(window.orderBy("score"))
    at_or_above = negative_count.over(window.orderBy(F.desc("score")))
    ranked_df = quantiles_df.withColumn(
        "beaten", (at_or_below + num_quantiles - at_or_above) / (2 * num_quantiles)
    )
    metric_exprs = {
        "positives": "max(if(hit, members, 0))",
        "negatives": "max(if(hit, 0, members))",
        "auc_estimate": "if(bool_and(hit), NULL, avg(beaten) FILTER (WHERE hit))",
    }
    return ranked_df.groupBy(*group_columns).agg(*to_aliased_columns(metric_exprs))


def compute_threshold_curves(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC and precision-recall curves: ``tp``, ``fp``, ``fpr``, ``tpr`` and ``precision`` per ``threshold``.

    ``point`` numbers the distinct predictions in descending order. Point 0 is the origin: its threshold is
    null, no row is predicted positive and precision is defined as 1.
    """
    group_columns = list(map(quote, by))
    count_exprs = to_aliased_columns(
        {"hits": "count_if(hit)", "misses": "count_if(NOT hit)"}
    )
    counts_df = checkpoint(
        _select_scores_and_labels(df, label, prediction, by)
        .groupBy(*group_columns, "score")
        .agg(*count_exprs)
    )
    totals_df = with_running_totals(
        counts_df,
        "score",
        {"rows": "1", "tp": "hits", "fp": "misses"},
        by,
        descending=True,
    )
    point_sql = "struct(rows_before + 1 AS point, score AS threshold, tp_before + hits AS tp, fp_before + misses AS fp)"
    origin_sql = "struct(0L AS point, double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    curve_sql = f"inline(if(rows_before = 0, array({origin_sql}, {point_sql}), array({point_sql})))"
    return totals_df.selectExpr(
        *group_columns, "tp_total", "fp_total", curve_sql
    ).selectExpr(
        *group_columns,
        "point",
        "threshold",
        "tp",
        "fp",
        "try_divide(fp, fp_total) AS fpr",
        "try_divide(tp, tp_total) AS tpr",
        "coalesce(try_divide(tp, tp + fp), 1D) AS precision",
    )


def roc_curve(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``fpr`` and ``tpr`` at every threshold; see :func:`compute_threshold_curves`."""
    return compute_threshold_curves(df, label, prediction, by).drop(
        "tp", "fp", "precision"
    )


def precision_recall_curve(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``precision`` and ``recall`` at every threshold; see :func:`compute_threshold_curves`."""
    curves_df = compute_threshold_curves(df, label, prediction, by)
    return curves_df.selectExpr(
        *map(quote, by), "point", "threshold", "precision", "tpr AS recall"
    )


def rmse(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the root mean squared error per group, over the ``n`` rows where both values are finite."""
    errors_df = df.selectExpr(
        *map(quote, by),
        f"{finite_or_null_sql(label)} - {finite_or_null_sql(prediction)} AS _error",
    )
    grouped = errors_df.filter("_error IS NOT NULL").groupBy(*map(quote, by))
    return grouped.agg(
        *to_aliased_columns({"n": "count(1)", "rmse": "sqrt(avg(_error * _error))"})
    )


def summarize_fold_scores(
    scores_df: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per-``fold`` scores, computed after :func:`with_pooled_fold`, into one row per ``metric``.

    ``pooled`` is the score over all rows, not the mean of the fold scores. ``fold_std`` is the population
    standard deviation over the ``folds`` in which the metric is defined.
    """
    group_columns = list(map(quote, by))
    unpivoted_df = scores_df.unpivot(
        [*group_columns, "fold"], list(metrics), "metric", "value"
    )
    is_pooled = f"fold = {literal(POOLED_FOLD)}"
    summary_exprs = {
        "pooled": f"max(value) FILTER (WHERE {is_pooled})",
        "folds": f"int(count(value) FILTER (WHERE NOT {is_pooled}))",
        "fold_std": f"stddev_pop(value) FILTER (WHERE NOT {is_pooled})",
    }
    return unpivoted_df.groupBy(*group_columns, "metric").agg(
        *to_aliased_columns(summary_exprs)
    )
