"""Test that writes are atomic and never modify existing data."""

import threading
from pathlib import Path
from types import SimpleNamespace

import pytest

from foldstack.concurrency import map_concurrently
from foldstack.session import RUNTIME_DEFAULTS, apply_runtime_defaults
from foldstack.sources import storage


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(RuntimeError), storage.publishing(
        spark, f"{tmp_path}/table"
    ) as path:
        spark.range(3).write.parquet(path)
        raise RuntimeError("stopped")
    assert not list(tmp_path.iterdir())


def test_existing_path_is_not_overwritten(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        storage.write_table(spark.range(3), f"{tmp_path}/table")
    assert [path.name for path in tmp_path.rglob("*")] == ["table", "notes.txt"]


def test_existing_table_is_not_rebuilt(spark, tmp_path):
    assert (
        storage.read_or_build_table(
            spark, f"file://{tmp_path}/table", lambda: spark.range(3)
        ).count()
        == 3
    )
    assert (
        storage.read_or_build_table(
            spark, f"file://{tmp_path}/table", pytest.fail
        ).count()
        == 3
    )


def test_current_version_changes_only_after_successful_write(spark, tmp_path):
    report_dir = f"{tmp_path}/report"
    with pytest.raises(FileNotFoundError):
        storage.get_current_version_path(spark, report_dir)
    for text in ("first", "second"):
        with storage.replacing(spark, report_dir) as path:
            storage.write_json(spark, f"{path}/content.json", text)
    with pytest.raises(RuntimeError), storage.replacing(spark, report_dir) as path:
        storage.write_json(spark, f"{path}/content.json", "third")
        raise RuntimeError("stopped")
    assert (
        storage.read_json(
            spark, f"{storage.get_current_version_path(spark, report_dir)}/content.json"
        )
        == "second"
    )


def test_checkpoints_are_written_to_shared_dir(spark):
    shared_dir = Path(storage.get_shared_dir(spark).removeprefix("file:"))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    checkpointed_df = storage.checkpoint(spark.range(3))
    assert (
        checkpoint_dir.is_relative_to(shared_dir)
        and set(checkpoint_dir.iterdir()) - existing_paths
    )
    assert checkpointed_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_runtime_defaults_do_not_override_user_config(spark, configure):
    configure(dict.fromkeys(RUNTIME_DEFAULTS, "12345"))
    apply_runtime_defaults(spark)
    assert {spark.conf.get(key) for key in RUNTIME_DEFAULTS} == {"12345"}


def test_concurrent_steps_overlap_and_inherit_local_properties(spark):
    barrier = threading.Barrier(3, timeout=30)

    def read_owner_property(index):
        barrier.wait()
        return index, spark.sparkContext.getLocalProperty("owner")

    spark.sparkContext.setLocalProperty("owner", "test")
    assert map_concurrently(spark, read_owner_property, range(3)) == [
        (0, "test"),
        (1, "test"),
        (2, "test"),
    ]
