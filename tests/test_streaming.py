"""Streaming and incremental merge results match batch results regardless of batching, replays and failures."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from foldstack.operators.rollup import STATISTIC_TEMPLATES, RollupSpec, aggregate_by_key
from foldstack.plans.applications.sql import CLEAN_APPLICATIONS
from foldstack.plans.credit_tables import (
    APPLICATION_TABLES,
    read_credit_table,
    read_credit_tables,
    read_tables_with_client_keys,
)
from foldstack.plans.histories.sql import INSTALLMENT_FEATURES, POS_CASH_STATISTICS
from foldstack.sources.deliveries import LINE_SCHEMA
from foldstack.sources.storage import get_current_version_path
from foldstack.sources.tables import create_small_dataframe
from foldstack.streaming import applications, deliveries, histories, incremental
from foldstack.streaming.files import read_parquet_stream
from foldstack.streaming.incremental import IncrementalRollup
from tests.support import assert_matches_sql, query, to_pandas, collect_sorted_rows

ALL_STATISTICS_ROLLUP = RollupSpec(
    "p", {"x": list(STATISTIC_TEMPLATES)}, count_rows=True
)


def write_landing_files(source_path, landing_dir, parts, of):
    """Split a table round-robin into `of` parts and write each selected part to its own landing file."""
    table = pq.read_table(source_path)
    landing_dir.mkdir(exist_ok=True)
    for part in parts:
        pq.write_table(
            table.take(list(range(part, len(table), of))),
            landing_dir / f"part-{part}.parquet",
        )


def delete_last_batch_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def stop(*_):
    raise RuntimeError("stopped")


def assert_same_rows(actual, expected):
    assert actual.dtypes == expected.dtypes
    np.testing.assert_allclose(
        *(np.array(collect_sorted_rows(df), float) for df in (actual, expected)),
        rtol=1e-6,
        atol=1e-12,
    )


def test_incremental_merges_match_batch_aggregation_across_compactions(spark, tmp_path):
    batches = [
        [(1, 1e9 + 1), (1, 1e9 + 2), (2, None), (3, 0.1), (None, 5.0)],
        [],
        [(1, 1e9 + 2), (3, 0.1), (3, 0.1), (4, 7.0)],
        [(1, None), (2, 3.0), (5, None)],
        [(1, 1e9 - 4), (2, 3.0), (2, -3.0), (3, 0.1)],
    ]
    rollup = IncrementalRollup(
        spark, str(tmp_path), "id", ALL_STATISTICS_ROLLUP, buckets=2
    )
    for batch_id, batch in enumerate(batches):
        assert rollup.merge(
            f"delivery {batch_id}",
            create_small_dataframe(spark, batch, "id int, x double"),
        )
        assert not rollup.merge(
            "delivery 0", create_small_dataframe(spark, batches[0], "id int, x double")
        )
        cumulative_df = create_small_dataframe(
            spark, sum(batches[: batch_id + 1], []), "id int, x double"
        )
        assert_same_rows(
            rollup.read(), aggregate_by_key(cumulative_df, "id", ALL_STATISTICS_ROLLUP)
        )
    assert len(rollup.read().inputFiles()) < len(
        list(tmp_path.glob("v*/rows/*/*.parquet"))
    )


def test_merge_writes_only_changed_keys(spark, tmp_path):
    rollup = IncrementalRollup(spark, str(tmp_path), "id", ALL_STATISTICS_ROLLUP)
    rollup.merge("all", spark.range(100).selectExpr("id", "1D AS x"))
    rollup.merge("few", spark.range(98, 101).selectExpr("id", "2D AS x"))
    assert (
        spark.read.parquet(
            f"{get_current_version_path(spark, str(tmp_path))}/rows"
        ).count()
        == 3
    )
    assert (rollup.read().count(), rollup.deliveries()) == (101, ["all", "few"])


def test_single_key_merge_reads_only_matching_bucket(spark, tmp_path):
    rollup = IncrementalRollup(
        spark, str(tmp_path), "id", ALL_STATISTICS_ROLLUP, buckets=4
    )
    rollup.merge("all", spark.range(100).selectExpr("id", "1D AS x"))
    (target_bucket,) = (
        spark.read.parquet(f"{tmp_path}/v00000001/rows")
        .where("id = 7")
        .select("bucket")
        .first()
    )
    other_files = {
        path: path.read_bytes()
        for path in tmp_path.rglob("*.parquet")
        if path.parent.name != f"bucket={target_bucket}"
    }
    assert len(other_files) == 6
    for path in other_files:
        # Corrupt the other buckets' files so the merge fails if it reads any of them.
        path.write_bytes(b"unreadable")
    rollup.merge("one", spark.range(7, 8).selectExpr("id", "2D AS x"))
    for path, content in other_files.items():
        path.write_bytes(content)
    assert collect_sorted_rows(
        rollup.read().where("p_count > 1").select("id", "p_x_nunique", "p_x_sum")
    ) == [(7, 2, 3.0)]


def test_failed_merge_preserves_previous_table_version(
    spark, hostile_dir, tmp_path, monkeypatch
):
    snapshots_df = read_credit_table(spark, hostile_dir, "pos_cash_balance")
    output_dir = str(tmp_path)
    old_df = snapshots_df.where("months_balance < -9")
    recent_df = snapshots_df.where("coalesce(months_balance, 0) >= -9")
    histories.merge_snapshots(old_df, "old", output_dir)
    rows_before = collect_sorted_rows(
        histories.read_snapshot_features(spark, output_dir)
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(incremental, "write_json", stop)
        histories.merge_snapshots(recent_df, "recent", output_dir)
    assert (
        collect_sorted_rows(histories.read_snapshot_features(spark, output_dir))
        == rows_before
    )
    assert [
        histories.merge_snapshots(recent_df, "recent", output_dir) for _ in range(2)
    ] == [True, False]
    assert_matches_sql(
        histories.read_snapshot_features(spark, output_dir),
        hostile_dir,
        POS_CASH_STATISTICS,
    )


def test_payment_features_stream_recovers_from_failed_and_replayed_batches(
    spark, hostile_dir, tmp_path, monkeypatch
):
    (clients_df,) = read_tables_with_client_keys(spark, hostile_dir)
    source_path = f"{hostile_dir}/installments_payments.parquet"
    landing_dir = tmp_path / "landing"

    def run_stream():
        stream_df = read_parquet_stream(
            spark, str(landing_dir), histories.PAYMENT_SCHEMA, files_per_batch=1
        )
        histories.start_payment_features_stream(
            stream_df, clients_df, str(tmp_path)
        ).awaitTermination()

    write_landing_files(source_path, landing_dir, [2, 0], of=3)
    run_stream()
    write_landing_files(source_path, landing_dir, [1], of=3)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(incremental, "write_json", stop)
        run_stream()
    run_stream()
    delete_last_batch_commit(tmp_path)
    run_stream()
    rollup = histories.payment_features(spark, str(tmp_path))
    assert len(rollup.deliveries()) == 3
    assert_matches_sql(rollup.read(), hostile_dir, INSTALLMENT_FEATURES)


def test_line_report_counts_late_duplicates_once(spark, tmp_path):
    # Synthetic CSV lines: symboling, normalized_losses and make vary; the other 23 fields are all 1.
    line_prefixes = {
        1: "a,b,c",
        2: '1,?,"x, y"',
        3: "1.5,2.5,",
        4: "1,1",
        5: '?,ten,"?"',
        6: '1,1,"open',
    }
    batches = [[1, 4], [2, 3, 3], [5, 6, 2]]
    reports = []
    for batch in batches:
        lines = [
            ("cars_1.csv", line_no, line_prefixes[line_no] + ",1" * 23)
            for line_no in batch
        ] + [("other.csv", 2, "," * 25)]
        create_small_dataframe(spark, lines, LINE_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/landing")
        stream_df = read_parquet_stream(spark, f"{tmp_path}/landing", LINE_SCHEMA)
        (
            streaming_query := deliveries.start_car_line_report_stream(
                stream_df, str(tmp_path)
            )
        ).awaitTermination()
        assert (
            "rocksdbPutCount"
            in streaming_query.lastProgress.stateOperators[0].customMetrics
        )
        delete_last_batch_commit(tmp_path)
        reports.append(
            {
                row[0]: row[1:]
                for row in deliveries.read_car_line_report(
                    spark, str(tmp_path)
                ).collect()
            }
        )
    assert [len(report) for report in reports] == [0, 26, 26]
    assert reports[1]["symboling"] == (2, 0, 1, 0)
    assert [
        reports[2][name] for name in ("symboling", "normalized_losses", "make", "price")
    ] == [
        (3, 1, 1, 1 / 3),
        (3, 1, 1, 1 / 3),
        (3, 2, 0, 2 / 3),
        (3, 0, 0, 0),
    ]


def replay_applications(spark, data_dir, output_dir, schema, start_query, model):
    for parts in ([0, 1], [2]):
        write_landing_files(
            f"{data_dir}/application_test.parquet", output_dir / "landing", parts, of=3
        )
        stream_df = read_parquet_stream(
            spark, f"{output_dir}/landing", schema, files_per_batch=1
        )
        start_query(stream_df, model, str(output_dir)).awaitTermination()
        delete_last_batch_commit(output_dir)


def test_streamed_applications_are_enriched_exactly_once_with_training_statistics(
    spark, hostile_dir, tmp_path
):
    applications.ApplicationEnricher.fit(
        read_credit_table(spark, hostile_dir, "application_train")
    ).save(spark, f"{tmp_path}/fit")
    enricher = applications.ApplicationEnricher.load(spark, f"{tmp_path}/fit")
    replay_applications(
        spark,
        hostile_dir,
        tmp_path,
        enricher.schema,
        applications.enrich_arrivals,
        enricher,
    )
    enriched_pdf = to_pandas(
        spark.read.parquet(f"{tmp_path}/applications")
    ).sort_values("sk_id_curr")

    clean_pdf = query(hostile_dir, CLEAN_APPLICATIONS).sort_values("sk_id_curr")
    train_pdf = clean_pdf[clean_pdf["split"] == "train"]
    test_pdf = clean_pdf[clean_pdf["split"] == "test"]
    medians = train_pdf.groupby("organization_type")["amt_income_total"].median()
    levels = sorted(train_pdf["organization_type"].fillna("__unknown__").unique())
    codes = (
        test_pdf["organization_type"]
        .fillna("__unknown__")
        .map({level: i + 1 for i, level in enumerate(levels)})
    )
    scores_std = (
        test_pdf.filter(like="ext_source")
        .std(axis=1)
        .fillna(train_pdf.filter(like="ext_source").std(axis=1).mean())
    )
    assert enriched_pdf["sk_id_curr"].tolist() == test_pdf["sk_id_curr"].tolist()
    assert codes.isna().any()
    np.testing.assert_array_equal(
        enriched_pdf["organization_type_code"], codes.fillna(0)
    )
    np.testing.assert_allclose(
        enriched_pdf["new_inc_by_org"], test_pdf["organization_type"].map(medians)
    )
    np.testing.assert_allclose(enriched_pdf["new_scores_std"], scores_std)


def test_streamed_scores_equal_batch_scores(spark, small_dir, tmp_path):
    train_df, test_df = read_credit_tables(spark, small_dir, APPLICATION_TABLES)
    applications.train_scorer(train_df, f"{tmp_path}/scorer")
    scorer = applications.ApplicationScorer.load(spark, f"{tmp_path}/scorer")
    replay_applications(
        spark, small_dir, tmp_path, test_df.schema, applications.score_arrivals, scorer
    )
    streamed_df = spark.read.parquet(f"{tmp_path}/scores")
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        scorer.score(test_df)
    )
    scores_pdf = to_pandas(streamed_df.join(test_df, "sk_id_curr"))
    assert scores_pdf.filter(like="fold_").stack().between(0, 1).all()
    assert scores_pdf["prediction"].corr(scores_pdf["ext_source_2"]) < -0.25
