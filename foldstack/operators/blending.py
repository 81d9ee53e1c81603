"""Blend the predictions of multiple models.

The input is in long format: one row per model and key, with columns named by ``key``, ``model`` and ``score``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldstack.functions.sqltext import (
    Constant,
    to_aliased_columns,
    literal,
    literals_sql,
    quote,
)
from foldstack.functions.values import finite_or_null_sql
from foldstack.operators.columns import select_columns
from foldstack.operators.ordering import with_approximate_ranks, with_average_ranks

# Maximum number of models that can be pivoted into columns.
MAX_MODELS = 2_000


def collect_model_names(predictions: DataFrame, model: str) -> list[Constant]:
    """Collect the sorted, distinct model names to pivot into columns. Filter out unwanted models first."""
    rows = (
        select_columns(predictions, [model]).distinct().limit(MAX_MODELS + 1).collect()
    )
    if len(rows) > MAX_MODELS:
        raise ValueError(
            f"{model} has over {MAX_MODELS} values; choose the models to combine first"
        )
    return sorted(row[0] for row in rows)


def align_predictions(
    predictions: DataFrame,
    key: str,
    model: str,
    column_sources: Mapping[str, tuple[Constant, str]],
) -> DataFrame:
    """Pivot predictions to one row per key, like a full outer join of the models but with a single shuffle.

    ``column_sources`` maps each output column to its source model and input column. Missing and non-finite
    values become null.
    """
    models_sql = literals_sql(
        dict.fromkeys(name for name, _ in column_sources.values())
    )
    agg_exprs = {
        output: f"max({finite_or_null_sql(column)}) FILTER (WHERE {quote(model)} = {literal(name)})"
        for output, (name, column) in column_sources.items()
    }
    return (
        predictions.filter(f"{quote(model)} IN ({models_sql})")
        .groupBy(quote(key))
        .agg(*to_aliased_columns(agg_exprs))
    )


def mean_blend(predictions: DataFrame, key: str, score: str) -> DataFrame:
    """Return the count (``runs``) and mean (``blend``) of finite scores per key. The mean is null if there are none."""
    agg_exprs = {
        "runs": f"int(count({finite_or_null_sql(score)}))",
        "blend": f"avg({finite_or_null_sql(score)})",
    }
    return predictions.groupBy(quote(key)).agg(*to_aliased_columns(agg_exprs))


def _key_count(predictions: DataFrame, key: str) -> Column:
    return predictions.agg(F.count_distinct(quote(key))).scalar()


def with_normalized_rank(
    predictions: DataFrame, key: str, model: str, score: str
) -> DataFrame:
    """Add ``rank``: the score's average rank within its model, divided by the distinct key count across all models.

    Ranking puts differently calibrated models on a common scale.
    """
    ranked_df = with_average_ranks(predictions, score, [model])
    return ranked_df.withColumn("rank", F.col("rank") / _key_count(predictions, key))


def rank_all_keys(
    predictions: DataFrame, key: str, model: str, score: str
) -> DataFrame:
    """Return every ``model`` and ``key`` pair with its rank from :func:`with_normalized_rank`, or null if unscored."""
    ranks_df = with_normalized_rank(predictions, key, model, score).selectExpr(
        quote(key), f"{quote(model)} AS _model", "rank"
    )
    all_models = predictions.agg(F.collect_set(quote(model))).scalar()
    by_key_df = (
        ranks_df.groupBy(quote(key))
        .agg(F.expr("collect_list(struct(_model, rank)) AS _own"))
        .withColumn("_all", all_models)
    )
    missing_sql = "transform(array_except(_all, _own._model), name -> struct(name AS _model, double(NULL) AS rank))"
    exploded_df = by_key_df.selectExpr(
        quote(key), f"inline(concat(_own, {missing_sql}))"
    )
    return exploded_df.selectExpr(f"_model AS {quote(model)}", quote(key), "rank")


def rank_blend(predictions: DataFrame, key: str, model: str, score: str) -> DataFrame:
    """Compute the :func:`mean_blend` of the normalized ranks (see :func:`with_normalized_rank`).

    Ranks are averaged before normalization, so mathematically equal blends tie exactly.
    """
    blend_df = mean_blend(with_average_ranks(predictions, score, [model]), key, "rank")
    return blend_df.withColumn("blend", F.col("blend") / _key_count(predictions, key))


def approximate_rank_blend(
    predictions: DataFrame, key: str, model: str, score: str, error: float = 0.005
) -> DataFrame:
    """Approximate :func:`rank_blend` to within ``error`` without sorting the scores."""
    blend_df = mean_blend(
        with_approximate_ranks(predictions, score, error, [model]), key, "rank"
    )
    return blend_df.withColumn("blend", F.col("blend") / _key_count(predictions, key))
