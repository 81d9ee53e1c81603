"""Compare ranks, medians and row numbers with pandas on skewed and tied values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldstack.operators import joins, ordering
from foldstack.sources.tables import create_small_dataframe
from tests.support import physical_plan, to_pandas


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(1)
    edge_cases = [
        0.0,
        -0.0,
        0.3,
        math.nextafter(0.3, 1),
        5e-324,
        -1e300,
        1e300,
        math.nan,
        math.inf,
    ]
    values = np.concatenate(
        [rng.normal(size=3_000), np.full(3_000, 0.25), rng.choice(edge_cases, 3_000)]
    )
    groups = rng.choice(
        np.array(["hot", "hot", "hot", "cold", None], object), len(values)
    )
    return pd.DataFrame({"id": range(len(values)), "g": groups, "x": values})


@pytest.fixture
def df(spark, frame):
    return create_small_dataframe(
        spark, frame.itertuples(index=False), "id bigint, g string, x double"
    ).repartition(8, "id")


@pytest.fixture(params=["broadcast", "shuffled", "sampled edges"])
def strategy(request, monkeypatch, configure):
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "SMALL_BYTES", 0)
    elif request.param == "sampled edges":
        monkeypatch.setattr(ordering, "_SAMPLE_PER_BUCKET", 1)
        configure({"spark.sql.shuffle.partitions": "300"})


def group_finite_values(frame):
    return frame["x"].where(np.isfinite(frame["x"])).groupby(frame["g"].fillna("none"))


def test_average_ranks_are_exact(df, frame, strategy):
    ranks = to_pandas(ordering.with_average_ranks(df, "x", ["g"])).sort_values("id")
    np.testing.assert_array_equal(ranks["rank"], group_finite_values(frame).rank())


def test_medians_are_exact(df, frame, strategy):
    scaled_df = df.withColumn("x", F.col("x") * F.col("id"))
    medians = dict(
        ordering.compute_group_medians(scaled_df, "x", ["g"]).fillna("none").collect()
    )
    assert (
        medians
        == group_finite_values(frame.assign(x=frame["x"] * frame["id"]))
        .median()
        .to_dict()
    )


def test_weighted_running_totals_in_descending_order(df, frame):
    totals = to_pandas(
        ordering.with_running_totals(df, "x", {"w": "id % 7"}, descending=True)
    ).dropna(subset="w_total")
    weight_by_value = (
        (frame["id"] % 7)[np.isfinite(frame["x"])]
        .groupby(frame["x"])
        .sum()
        .sort_index(ascending=False)
    )
    assert totals["w_tied"].tolist() == totals["x"].map(weight_by_value).tolist()
    assert (
        totals["w_before"].tolist()
        == totals["x"].map(weight_by_value.cumsum() - weight_by_value).tolist()
    )
    assert set(totals["w_total"]) == {weight_by_value.sum()}


def test_skewed_value_is_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    df = spark.range(0, 60_000, numPartitions=60).selectExpr(
        "if(id % 2 = 0, 7.5, id) AS x"
    )
    partition_counts_df = (
        ordering.with_average_ranks(df, "x")
        .groupBy(F.spark_partition_id())
        .agg(F.count("rank"))
    )
    assert max(row[1] for row in partition_counts_df.collect()) < 60_000 / 6


def test_approximate_ranks_stay_within_error_bound_without_shuffle(spark, frame):
    df = create_small_dataframe(
        spark, frame.itertuples(index=False), "id bigint, g string, x double"
    )
    ranked_df = ordering.with_approximate_ranks(df, "x", 0.01, ["g"])
    ranks = to_pandas(ranked_df).sort_values("id")
    np.testing.assert_allclose(
        ranks["rank"], group_finite_values(frame).rank(), atol=0.01 * len(frame), rtol=0
    )
    assert "Exchange hashpartitioning" not in physical_plan(ranked_df)


@pytest.mark.parametrize("small_bytes", [joins.SMALL_BYTES, 0])
def test_row_numbers_follow_lexicographic_order(
    df, monkeypatch, configure, small_bytes
):
    monkeypatch.setattr(joins, "SMALL_BYTES", small_bytes)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered = to_pandas(
        ordering.with_row_numbers(
            df.selectExpr("g", "string(id) AS text"), ["text"], "place", ["g"]
        )
    )
    for _, group in numbered.sort_values("text").groupby("g", dropna=False):
        assert group["place"].tolist() == list(range(1, len(group) + 1))


def test_nulls_sort_last_in_both_directions(spark):
    df = create_small_dataframe(
        spark, [(None, 1), (2, None), (2, 5), (1, 1)], "a int, b int"
    )
    top_df = ordering.get_top_n_rows(
        df, ordering.build_sort_keys(["a", "b"], descending=["a"]), 3
    )
    assert top_df.collect() == [(1, 2, 5), (2, 2, None), (3, 1, 1)]
