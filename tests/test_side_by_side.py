"""Test pivoting the predictions of both model pools to one row per car."""

from foldstack.plans.cars import pricing
from foldstack.sources.tables import create_small_dataframe
from tests.support import physical_plan, collect_sorted_rows


def test_pivots_predictions_without_per_row_string_concat(spark):
    rows = [
        ("trees", 0, 1, 10.0, 2, 9.0),
        ("trees", 1, 1, 10.0, 2, 8.0),
        ("trees", 2, 1, 10.0, 2, 99.0),
        ("ols", 0, 1, 10.0, 2, 7.0),
        ("ols", 1, 1, 10.0, 2, float("inf")),
        ("trees", 0, 2, 20.0, 0, 21.0),
        ("ols", 1, 2, 20.0, 0, 22.0),
    ]
    schema = (
        "pool string, model int, car_id long, price double, fold int, prediction double"
    )
    pivoted_df = pricing.pivot_predictions(
        create_small_dataframe(spark, rows, schema).repartition(2), models=2
    )
    assert "concat_ws" not in physical_plan(pivoted_df)
    assert pivoted_df.columns == [
        "car_id",
        "trees_0",
        "trees_1",
        "ols_0",
        "ols_1",
        "price",
        "fold",
    ]
    assert collect_sorted_rows(pivoted_df) == [
        (1, 9.0, 8.0, 7.0, None, 10.0, 2),
        (2, 21.0, None, None, 22.0, 20.0, 0),
    ]
