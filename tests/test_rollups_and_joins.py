import pytest

from foldstack.operators import joins
from foldstack.operators.encoding import Vocabulary, one_hot
from foldstack.operators.rollup import (
    RollupSpec,
    aggregate_by_key,
    unpivot_category_shares,
)
from foldstack.sources.tables import create_small_dataframe
from tests.support import physical_plan, collect_sorted_rows


def test_all_null_group_sums_to_zero_and_null_keys_are_dropped(spark):
    df = create_small_dataframe(
        spark, [(1, None), (1, None), (2, 5.0), (None, 1.0)], "id int, x double"
    )
    result = aggregate_by_key(
        df,
        "id",
        RollupSpec(
            "p", {"x": ["sum", "mean", "size", "nunique", "std"]}, count_rows=True
        ),
    )
    assert result.columns == [
        "id",
        "p_x_sum",
        "p_x_mean",
        "p_x_size",
        "p_x_nunique",
        "p_x_std",
        "p_count",
    ]
    assert collect_sorted_rows(result) == [
        (1, 0.0, None, 2, 0, None, 2),
        (2, 5.0, 5.0, 1, 1, None, 1),
    ]


def test_empty_segment_is_null_but_all_null_segment_sums_to_zero(spark):
    rows = [
        (1, "Approved", 3.0),
        (2, "Refused", None),
        (3, "Refused", 4.0),
        (3, None, 1.0),
    ]
    df = create_small_dataframe(spark, rows, "id int, status string, x double")
    result = aggregate_by_key(
        df,
        "id",
        RollupSpec(
            "all", {"x": ["sum", "size"]}, segments={"refused": "status = 'Refused'"}
        ),
    )
    assert physical_plan(result).count("Exchange") == 1
    assert collect_sorted_rows(result) == [
        (1, 3.0, 1, None, None),
        (2, 0.0, 1, 0.0, 1),
        (3, 5.0, 2, 4.0, 1),
    ]


def test_means_of_means_are_unweighted(spark):
    monthly_df = create_small_dataframe(
        spark, [(1, "a"), (2, "b"), (2, "b"), (2, "b")], "credit int, status string"
    )
    credits_df = create_small_dataframe(
        spark, [(1, 7), (2, 7), (3, 7)], "credit int, client int"
    )
    per_credit_df = aggregate_by_key(
        one_hot(monthly_df, Vocabulary.fit(monthly_df, ["status"])),
        "credit",
        RollupSpec("", {}),
    )
    per_client_df = aggregate_by_key(
        credits_df.join(per_credit_df, "credit", "left"), "client", RollupSpec("p", {})
    )
    assert per_client_df.columns[1] == "p_status_a_mean_mean"
    assert [
        row[2:]
        for row in collect_sorted_rows(unpivot_category_shares(per_client_df, "client"))
    ] == [("a", 0.5), ("b", 0.5), ("nan", 0)]


def test_rejects_unknown_statistics():
    with pytest.raises(ValueError, match="mode"):
        RollupSpec("p", {"x": ["mode"]})


def test_joined_features_preserve_types_and_are_null_for_unmatched_keys(spark):
    base_df = create_small_dataframe(
        spark, [("x", 1, 1.5), ("y", 2, None)], "name string, id int, amount double"
    )
    features_df = create_small_dataframe(
        spark,
        [(1, 9.0, 2**60 + 1), (3, 1.0, 1)],
        "id int, AMOUNT double, `a.count` bigint",
    )
    joined_df = joins.join_features(base_df, {"open": features_df}, "id")
    assert joined_df.columns == ["name", "id", "amount", "AMOUNT_open", "a.count"]
    assert collect_sorted_rows(joined_df) == [
        ("x", 1, 1.5, 9.0, 2**60 + 1),
        ("y", 2, None, None, None),
    ]
    assert "Broadcast" not in physical_plan(joined_df)


def test_filter_by_keys_does_not_duplicate_rows(spark):
    df = create_small_dataframe(spark, [(1,), (1,), (2,), (None,)], "id int")
    keys_df = joins.union_keys(
        [create_small_dataframe(spark, [(1,), (None,)], "id int")] * 2, "id"
    )
    assert collect_sorted_rows(joins.filter_by_keys(df, keys_df, "id")) == [(1,), (1,)]


def test_tagged_union_splits_into_tables_with_same_schema(spark):
    dfs_by_tag = {
        "train": create_small_dataframe(spark, [(1, 0)], "id int, label int"),
        "test": create_small_dataframe(spark, [(1,)], "id int"),
    }
    split_dfs = joins.split_tagged(
        joins.union_tagged(dfs_by_tag, "side"), "side", list(dfs_by_tag)
    )
    assert (
        collect_sorted_rows(split_dfs["train"]),
        collect_sorted_rows(split_dfs["test"]),
    ) == ([(1, 0)], [(1, None)])


@pytest.mark.parametrize(
    ("small_bytes", "strategy"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, monkeypatch, small_bytes, strategy
):
    monkeypatch.setattr(joins, "SMALL_BYTES", small_bytes)
    joined_df = spark.range(1_000).join(
        joins.broadcast_if_small(spark.range(100)), "id"
    )
    assert len(joined_df.collect()) == 100
    assert strategy in physical_plan(joined_df)
