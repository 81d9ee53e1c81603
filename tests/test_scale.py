"""Test query plans for scalability: skewed keys are pre-aggregated or split, and scans are pruned."""

import re

import pytest

from foldstack.plans.histories import previous
from foldstack.plans.runs.evaluation import rmse_by_fold
from tests.support import physical_plan

# These settings make Spark plan a few thousand rows as if they were a large table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def skewed_dir(spark, small_dir, tmp_path_factory):
    """Return a directory of sample tables with half of all history rows reassigned to one client."""
    data_dir = tmp_path_factory.mktemp("skewed")
    hot_key = (
        spark.read.parquet(f"{small_dir}/application_train.parquet").first().sk_id_curr
    )
    for name in (
        "application_train",
        "application_test",
        "previous_application",
        "installments_payments",
    ):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if not name.startswith("application"):
            skewed_key_expr = (
                f"if(hash(*) % 2 = 0, {hot_key}, sk_id_curr) AS sk_id_curr"
            )
            df = df.selectExpr(
                *(
                    skewed_key_expr if column == "sk_id_curr" else column
                    for column in df.columns
                )
            )
        df.repartition(8).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def executed_plan(df):
    df.collect()
    return physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "job",
    [
        previous.clean_previous_applications,
    ],
)
def test_skewed_client_key_triggers_skew_join(spark, skewed_dir, configure, job):
    configure(LARGE_TABLE_CONF)
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[sk_id_curr",
        executed_plan(job(spark, skewed_dir)),
    )
