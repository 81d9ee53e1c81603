"""Stacking ensembles trained on the out-of-fold predictions of saved runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.concurrency import run_concurrently
from foldstack.models.linear import fit_linear_stack
from foldstack.models.logistic import (
    LogisticFit,
    fit_by_accuracy,
    fit_regularization_path,
)
from foldstack.operators.blending import (
    align_predictions,
    collect_model_names,
    rank_blend,
)
from foldstack.operators.cleaning import fill_missing
from foldstack.operators.splits import assign_stratified_folds
from foldstack.plans.credit_tables import CLIENT, LABEL, LABELLED
from foldstack.plans.runs.blends import publish_submission, pivot_normalized_ranks
from foldstack.plans.runs.catalog import (
    FILE,
    OUT_OF_FOLD_MARK,
    PREDICTION,
    SUBMISSION_MARK,
    read_runs,
)
from foldstack.sources.storage import checkpoint, resolve_output_dir
from foldstack.sources.tables import create_small_dataframe

# Normalized rank to impute when a run has no prediction for a client.
NEUTRAL_RANK = 0.5

# (out-of-fold file name, submission file name)
RunPair = tuple[str, str]

# Manually selected runs to ensemble when the caller does not specify any.
DEFAULT_RUN_PAIRS = tuple(
    (
        f"{OUT_OF_FOLD_MARK}-{run}-oof_{suffix}.csv.gz",
        f"{SUBMISSION_MARK}-{run}_{suffix}.csv.gz",
    )
    for run, suffix in {
        "birch": "080213_2031-03-11-22-40",
        "amber": "0781406_2031-03-04-09-15",
        "dune": "0766381_2031-03-04-13-58",
    }.items()
)


def find_run_pairs(runs: DataFrame) -> list[RunPair]:
    """Pair each five-fold out-of-fold file with its submission, sorted by name. Unmatched files are skipped."""
    file_names = runs.select(FILE).distinct()
    suffix = F.replace(F.substr(FILE, F.lit(len(OUT_OF_FOLD_MARK) + 1)), F.lit("-oof"))
    oof_files = file_names.filter(F.col(FILE).startswith(OUT_OF_FOLD_MARK))
    candidate_pairs = oof_files.select(
        F.col(FILE).alias("trained"),
        F.concat(F.lit(SUBMISSION_MARK), suffix).alias(FILE),
    )
    pairs = candidate_pairs.join(file_names, FILE, "semi").select(
        F.struct("trained", FILE).alias("run")
    )
    return list(map(tuple, collect_model_names(pairs, "run")))


def _rank_column_names(count: int) -> list[str]:
    return [f"rank_{i}" for i in range(count)]


def _build_rank_features(
    runs: DataFrame, files: Sequence[str], score_column: str
) -> DataFrame:
    return fill_missing(
        pivot_normalized_ranks(runs, files, score_column),
        dict.fromkeys(_rank_column_names(len(files)), NEUTRAL_RANK),
    )


def _build_training_ranks(runs: DataFrame, files: Sequence[str]) -> DataFrame:
    return _build_rank_features(runs, files, PREDICTION).filter(LABELLED)


def fit_predict_logistic_stack(runs: DataFrame, pairs: Sequence[RunPair]) -> DataFrame:
    """Fit a logistic stacking model and score each client in the submissions.

    Return the probability as ``target`` and the regularization parameter as ``c``, or an empty DataFrame if no
    model can be fitted. Labels come from the first pair's out-of-fold file.
    """
    empty_result = runs.selectExpr(CLIENT, "double(NULL) AS c", LABEL).limit(0)
    if not pairs:
        return empty_result
    (oof_files, submission_files), feature_columns = zip(*pairs), _rank_column_names(
        len(pairs)
    )

    def fit_stack() -> LogisticFit | None:
        labels = (
            runs.filter(F.col(FILE) == oof_files[0])
            .filter(LABELLED)
            .select(CLIENT, LABEL)
        )
        train_ranks, folds = run_concurrently(
            runs.sparkSession,
            lambda: _build_training_ranks(runs, oof_files),
            lambda: assign_stratified_folds(labels, CLIENT, LABEL).drop(LABEL),
        )
        return fit_by_accuracy(
            checkpoint(train_ranks.join(folds, CLIENT)), feature_columns, LABEL
        )

    model, test_ranks = run_concurrently(
        runs.sparkSession,
        fit_stack,
        lambda: _build_rank_features(runs, submission_files, LABEL),
    )
    if model is None:
        return empty_result
    return test_ranks.select(
        CLIENT,
        F.lit(model.c).alias("c"),
        model.probability(feature_columns).alias(LABEL),
    )


def saved_runs_linear_stack(
    spark: SparkSession, data_dir: str, pairs: Sequence[RunPair] | None = None
) -> DataFrame:
    """Fit least-squares weights on the runs' out-of-fold predictions and use them to combine the submissions."""
    runs = read_runs(spark, data_dir)
    pairs = find_run_pairs(runs) if pairs is None else pairs
    if not pairs:
        return runs.select(CLIENT, PREDICTION).limit(0)
    oof_columns = {f"run_{i}": (name, PREDICTION) for i, (name, _) in enumerate(pairs)}
    submission_columns = {
        f"run_{i}": (name, LABEL) for i, (_, name) in enumerate(pairs)
    }
    training_data = align_predictions(
        runs, CLIENT, FILE, oof_columns | {LABEL: (pairs[0][0], LABEL)}
    )
    stacked_prediction = fit_linear_stack(training_data, list(oof_columns), LABEL)
    return align_predictions(runs, CLIENT, FILE, submission_columns).select(
        CLIENT, stacked_prediction.alias(PREDICTION)
    )


def saved_runs_logistic_stack(
    spark: SparkSession, data_dir: str, pairs: Sequence[RunPair] | None = None
) -> DataFrame:
    """Stack the runs' ranks with regularized logistic regression, selecting ``c`` by cross-validation."""
    runs = read_runs(spark, data_dir)
    return fit_predict_logistic_stack(
        runs, find_run_pairs(runs) if pairs is None else pairs
    )


def chosen_runs_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pairs: Sequence[RunPair] = DEFAULT_RUN_PAIRS,
) -> DataFrame:
    """Rank-blend and stack the selected runs, and publish the ``rank_blend`` and ``stack`` submissions.

    Each pair names an out-of-fold file and its submission. A missing file contributes no predictions. The ``stack``
    column is null if there are too few labels to fit the model.
    """
    runs = read_runs(spark, data_dir, files=[name for pair in pairs for name in pair])
    submissions = runs.filter(F.col(FILE).isin([name for _, name in pairs]))
    blend, stack = run_concurrently(
        spark,
        lambda: rank_blend(submissions, CLIENT, FILE, LABEL),
        lambda: fit_predict_logistic_stack(runs, pairs),
    )
    predictions = checkpoint(
        blend.join(stack.withColumnRenamed(LABEL, "stack"), CLIENT, "left")
    )
    ensemble_dir = resolve_output_dir(spark, output_dir, "ensemble")
    publish_submission(predictions, "blend", f"{ensemble_dir}/rank_blend")
    publish_submission(predictions, "stack", f"{ensemble_dir}/stack")
    return predictions


def logistic_stack_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic stack's regularization path: each run's coefficient at ten values of ``c``."""
    runs = read_runs(spark, data_dir, OUT_OF_FOLD_MARK)
    files = collect_model_names(runs, FILE)
    models = (
        fit_regularization_path(
            checkpoint(_build_training_ranks(runs, files)),
            _rank_column_names(len(files)),
            LABEL,
        )
        if files
        else []
    )
    rows = (
        (c_index, term, model.c, weight, model.objective)
        for c_index, model in enumerate(models)
        for term, weight in zip(
            ["intercept", *files], [model.intercept, *model.weights]
        )
    )
    return create_small_dataframe(
        spark, rows, "c_no int, term string, c double, weight double, objective double"
    )
