"""Test shuffles, holdouts and folds for exact sizes, reproducibility and independence from input order."""

import math

import pytest
from pyspark.sql import functions as F

from foldstack.operators import splits
from foldstack.plans.applications.folds import (
    application_holdout_split,
    stratified_folds,
)
from foldstack.plans.cars.preparation import (
    car_shared_folds,
    car_shuffle,
    holdout_split_approx,
)
from tests.support import physical_plan, to_pandas, collect_sorted_rows

SPLIT_FUNCTIONS = {
    "shuffle": lambda df, seed: splits.shuffle_rows(df, "id", seed),
    "holdout": lambda df, seed: df.withColumn(
        "held", splits.exact_holdout(df, "id", 0.15, seed)
    ),
    "stable": lambda df, seed: df.withColumn(
        "held", splits.stable_holdout("id", 0.15, seed)
    ),
    "folds": lambda df, seed: splits.assign_folds(df, "id", holdout=0.1, seed=seed),
    "stratified": lambda df, seed: splits.assign_stratified_folds(
        df, "id", "label", seed=seed
    ),
}


@pytest.mark.parametrize("draw", SPLIT_FUNCTIONS.values(), ids=SPLIT_FUNCTIONS)
def test_split_depends_on_seed_not_row_order_or_partitioning(spark, configure, draw):
    df = spark.range(500).selectExpr(
        "concat('key ', id) AS id", "nullif(id % 3, 0) AS label"
    )
    baseline = collect_sorted_rows(draw(df, 42))
    configure({"spark.sql.shuffle.partitions": "37"})
    assert (
        collect_sorted_rows(draw(df.orderBy(F.desc("id")).repartition(5), 42))
        == baseline
    )
    assert collect_sorted_rows(draw(df, 43)) != baseline


@pytest.mark.parametrize(
    ("rows", "fraction", "size"),
    [(0, 0.1, 0), (1, 0.1, 1), (100, 0.07, 7), (101, 0.07, 8)],
)
def test_exact_holdout_rounds_size_up_and_avoids_shuffle(spark, rows, fraction, size):
    holdout_df = spark.range(rows).where(
        splits.exact_holdout(spark.range(rows), "id", fraction)
    )
    assert "Exchange" not in physical_plan(holdout_df)
    assert len(collect_sorted_rows(holdout_df)) == size
    folds_df = splits.assign_folds(spark.range(rows), "id", holdout=fraction)
    assert collect_sorted_rows(
        folds_df.where(f"fold = {splits.HOLDOUT_FOLD}").select("id")
    ) == collect_sorted_rows(holdout_df)


@pytest.mark.parametrize(
    ("rows", "sizes"), [(12, [3, 3, 2, 2, 2]), (10, [2] * 5), (3, [1, 1, 1])]
)
def test_folds_are_contiguous_with_larger_folds_first(spark, rows, sizes):
    assignments = collect_sorted_rows(
        splits.assign_folds(spark.range(rows), "id").select("row_no", "fold")
    )
    assert assignments == list(
        enumerate(fold for fold, size in enumerate(sizes, start=1) for _ in range(size))
    )


def test_rejects_invalid_split_parameters(spark):
    with pytest.raises(ValueError, match="two folds"):
        splits.assign_folds(spark.range(9), "id", folds=1)
    with pytest.raises(ValueError, match="fraction"):
        splits.exact_holdout(spark.range(9), "id", 15)


def test_car_shuffle_is_independent_of_id_order(spark, small_dir):
    cars = to_pandas(car_shuffle(spark, small_dir)).sort_values("car_id")
    assert sorted(cars["row_no"]) == list(range(len(cars)))
    assert abs(cars["row_no"].corr(cars["car_id"].rank())) < 5 / math.sqrt(len(cars))
    assert 0.45 < (cars["row_no"].diff() > 0).mean() < 0.55


def test_cars_are_split_into_holdout_and_five_folds(spark, hostile_dir):
    cars = to_pandas(car_shared_folds(spark, hostile_dir))
    test = cars[cars["split"] == "test"]
    train = cars[cars["split"] == "train"].sort_values("row_no")
    assert cars["price"].map(math.isfinite).all()
    assert len(test) == math.ceil(len(cars) / 10)
    assert test[["row_no", "fold"]].isna().all(axis=None)
    assert train["row_no"].tolist() == list(range(len(train)))
    assert train["fold"].is_monotonic_increasing and set(train["fold"]) == {
        1,
        2,
        3,
        4,
        5,
    }


def test_stable_holdout_is_balanced_within_each_make(spark, small_dir):
    makes_df = spark.read.parquet(f"{small_dir}/cars.parquet").select("car_id", "make")
    cars = to_pandas(holdout_split_approx(spark, small_dir).join(makes_df, "car_id"))
    for group in [cars, *(group for _, group in cars.groupby("make"))]:
        assert (
            abs((group["split"] == "test").sum() - len(group) / 10)
            <= 1.5 * math.sqrt(len(group)) + 1
        )


def test_application_holdout_is_independent_of_id_order(spark, small_dir):
    is_holdout = (
        to_pandas(application_holdout_split(spark, small_dir)).sort_values(
            "sk_id_curr"
        )["split"]
        == "holdout"
    )
    assert is_holdout.sum() == math.ceil(15 * len(is_holdout) / 100)
    assert abs(is_holdout.iloc[: len(is_holdout) // 2].mean() - 0.15) < 2 / math.sqrt(
        len(is_holdout)
    )


def test_stratified_folds_balance_every_class(spark, small_dir):
    assignments = to_pandas(stratified_folds(spark, small_dir)).sort_values(
        "sk_id_curr"
    )
    for _, folds in assignments.groupby("target")["fold"]:
        sizes = folds.value_counts()
        assert sorted(sizes.index) == [1, 2, 3, 4, 5] and sizes.max() - sizes.min() <= 1
        assert 0.1 < (folds.diff() == 0).mean() < 0.3
