"""Tests for shard balance and data movement when a slot map is rebalanced."""

import numpy as np
import pytest

from foldstack.llm.sharding import SlotMap, write_shards
from tests.llm.texts import make_partitioned_df
from tests.support import to_pandas

SIZES = np.random.default_rng(1).lognormal(10, 1, 4_096).astype(int)


def compute_shard_loads(slot_map, sizes):
    return np.bincount(slot_map.owners, sizes, slot_map.shards)


@pytest.mark.parametrize(
    ("shards", "needed"), [(40, 0), (41, 1 / 41), (39, 1 / 40), (80, 1 / 2)]
)
def test_rebalancing_keeps_data_movement_near_minimum(shards, needed):
    initial_map = SlotMap.balanced(SIZES, 40)
    rebalanced_map = initial_map.rebalanced(SIZES, shards)
    np.testing.assert_allclose(
        compute_shard_loads(initial_map, SIZES), SIZES.sum() / 40, rtol=0.002
    )
    np.testing.assert_allclose(
        compute_shard_loads(rebalanced_map, SIZES), SIZES.sum() / shards, rtol=0.02
    )
    assert (
        SIZES[list(rebalanced_map.moves_from(initial_map))].sum()
        <= 1.2 * needed * SIZES.sum()
    )
    assert (initial_map.version, rebalanced_map.version) == (1, 2)


def test_rebalancing_reassigns_slots_from_overloaded_shard():
    initial_map = SlotMap.balanced(SIZES, 40)
    skewed_sizes = SIZES * np.where(np.array(initial_map.owners) == 3, 2, 1)
    rebalanced_map = initial_map.rebalanced(skewed_sizes)
    assert skewed_sizes[list(rebalanced_map.moves_from(initial_map))].sum() <= 1.2 * (
        compute_shard_loads(initial_map, skewed_sizes)[3] - skewed_sizes.sum() / 40
    )
    np.testing.assert_allclose(
        compute_shard_loads(rebalanced_map, skewed_sizes),
        skewed_sizes.sum() / 40,
        rtol=0.02,
    )


def test_distributes_empty_slots_evenly_and_rejects_more_shards_than_slots():
    assert set(np.bincount(SlotMap.balanced([5] + [0] * 99, 4).owners)) == {25}
    with pytest.raises(ValueError, match="Can't deal"):
        SlotMap.balanced([1, 2], 3)


def test_second_write_rebalances_stored_slot_map(spark, tmp_path):
    # A third of the rows have the same text.
    docs = make_partitioned_df(
        spark,
        [
            (doc_id, "copy" * 50 if doc_id % 3 == 0 else "x" * (doc_id % 400))
            for doc_id in range(6_000)
        ],
    )
    assignments = []
    for shards in (8, 9):
        sharded_df = write_shards(
            docs, str(tmp_path), shards, slots=2_048, file_bytes=50_000
        )
        rows = to_pandas(
            sharded_df.selectExpr(
                "record.doc_id", "length(record.text) + 16 AS size", "shard", "position"
            )
        )
        np.testing.assert_allclose(
            rows.groupby("shard")["size"].sum(), rows["size"].sum() / shards, rtol=0.02
        )
        assert all(
            sorted(positions) == list(range(len(positions)))
            for _, positions in rows.groupby("shard")["position"]
        )
        assignments.append(rows.set_index("doc_id")["shard"].sort_index())
    assert 0 < (assignments[0] != assignments[1]).mean() < 0.25
    initial_map, latest_map = (
        SlotMap.load(spark, f"{tmp_path}/maps", version) for version in (1, None)
    )
    assert (initial_map.shards, latest_map.shards, latest_map.version) == (8, 9, 2)
    with pytest.raises(FileExistsError):
        initial_map.rebalanced([1] * 2_048).save(spark, f"{tmp_path}/maps")
