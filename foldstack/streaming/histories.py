"""Incremental updates to per-client history features from incoming payments and snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foldstack.operators.cleaning import nullify_missing
from foldstack.plans.credit_tables import CLIENT
from foldstack.plans.histories.monthly import SNAPSHOTS_PER_CLIENT, with_progress
from foldstack.plans.histories.payments import PAYMENTS_PER_CLIENT, measure_payments
from foldstack.streaming.files import start
from foldstack.streaming.incremental import IncrementalRollup

PAYMENT_SCHEMA = """sk_id_prev bigint, sk_id_curr bigint, num_instalment_version bigint,
    num_instalment_number bigint, days_instalment double, days_entry_payment double,
    amt_instalment double, amt_payment double"""


def payment_features(spark: SparkSession, output_dir: str) -> IncrementalRollup:
    """Return the rollup that :func:`start_payment_features_stream` maintains in ``output_dir``."""
    return IncrementalRollup(
        spark, f"{output_dir}/payment_features", CLIENT, PAYMENTS_PER_CLIENT
    )


def start_payment_features_stream(
    payments_df: DataFrame,
    clients_df: DataFrame | None,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge a stream of payments into the given clients' repayment features.

    Late and duplicate payments are all counted. A micro-batch replayed after a restart is skipped, because
    its batch ID has already been merged.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        payment_features(batch_df.sparkSession, output_dir).merge(
            f"batch {batch_id}", measure_payments(batch_df), clients_df
        )

    return start(
        payments_df.writeStream.foreachBatch(merge_batch), output_dir, interval
    )


def _get_snapshot_rollup(spark: SparkSession, output_dir: str) -> IncrementalRollup:
    return IncrementalRollup(
        spark, f"{output_dir}/snapshot_features", CLIENT, SNAPSHOTS_PER_CLIENT
    )


def merge_snapshots(snapshots_df: DataFrame, delivery_id: str, output_dir: str) -> bool:
    """Merge a delivery of monthly loan snapshots into the stored features. Return False if it was already merged."""
    rollup = _get_snapshot_rollup(snapshots_df.sparkSession, output_dir)
    return rollup.merge(delivery_id, with_progress(nullify_missing(snapshots_df)))


def read_snapshot_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the features maintained by :func:`merge_snapshots`: statistics cast to double, followed by row counts."""
    features_df = _get_snapshot_rollup(spark, output_dir).read()
    count_columns = [
        name for name in features_df.columns if name.endswith(("_size", "_count"))
    ]
    stat_exprs = [
        f"double({name}) AS {name}"
        for name in features_df.columns
        if name not in (CLIENT, *count_columns)
    ]
    return features_df.selectExpr(CLIENT, *stat_exprs, *count_columns)
