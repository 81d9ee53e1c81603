"""Tests for longest previous factors and for substring deduplication of frequent passages and periodic texts."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldstack.llm import corpus
from foldstack.llm.repeated_substrings import (
    _compute_anchored_runs,
    _extract_candidate_pieces,
    _SearchInput,
    remove_repeats,
)
from foldstack.llm.suffix_arrays import longest_previous_factors, find_minimizer_runs
from tests.llm import brute_force
from tests.llm.texts import assert_rows, make_partitioned_df, generate_prose
from tests.support import physical_plan, collect_sorted_rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 97, 255]), min_size=8, max_size=80), st.integers(1, 8)
)
def test_longest_previous_factors_match_brute_force(values, depth):
    prefixes = [
        values[start : start + depth] for start in range(len(values) - depth + 1)
    ]
    expected = [
        max(
            (
                len(os.path.commonprefix([current, previous]))
                for previous in prefixes[:position]
            ),
            default=0,
        )
        for position, current in enumerate(prefixes)
    ]
    assert (
        longest_previous_factors(
            np.array(values, np.uint8), np.arange(len(prefixes)), depth
        ).tolist()
        == expected
    )


def test_minimizers_depend_only_on_their_window_and_form_long_runs():
    def compute_anchors(data):
        runs = find_minimizer_runs(data, np.ones(len(data) - 99, bool), length=100)
        return np.repeat(runs.anchors, runs.counts).tolist(), runs.counts.mean()

    data = np.random.default_rng(0).integers(97, 123, 100_000, np.uint8)
    all_anchors, mean_run_length = compute_anchors(data)
    assert compute_anchors(data[777:5_000])[0] == all_anchors[777:4_901]
    # A random n-gram ordering would give a mean run length of 35 windows.
    assert mean_run_length > 38


def digests(result):
    return result.selectExpr(
        "doc_id", "n_bytes", "n_bytes - length(kept)", "size(spans)", "sha2(kept, 256)"
    )


@pytest.mark.parametrize(
    ("length", "pieces_per_salt", "broadcast_bytes"),
    [(100, 1_000, 2**20), (100, 2, -1), (12, 5, 2**20)],
)
def test_matches_reference_on_frequent_passages_and_periodic_texts(
    spark, monkeypatch, length, pieces_per_salt, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(length)
    passage = generate_prose(120, 1).replace("a", "ä")

    def generate_fragment():
        start = rng.randrange(len(passage))
        periodic_text = "".join(
            rng.choices("ab\0", k=rng.randint(1, 60))
        ) * rng.randint(1, 9)
        return rng.choice(
            [
                passage[start : start + rng.randint(60, 300)],
                periodic_text,
                generate_prose(8, rng.randrange(40)),
            ]
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(0, 5)))
        for _ in range(300)
    ] + ["xy" * 50_000, "z" * 101]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    result = remove_repeats(
        make_partitioned_df(spark, rows + rows[:40]), length, pieces_per_salt
    )
    assert_rows(
        digests(result),
        brute_force.reference_repeated_substrings(rows + rows[:40], length),
    )


def test_repeat_must_reach_min_length_within_one_document(spark):
    text = generate_prose(60, 1)[:200]
    rows = [
        (1, text[:100]),
        (2, text[100:]),
        (3, text[50:150]),
        (4, f"[{text[:99]}]"),
        (5, f"<{text[:100]}>"),
    ]
    result = remove_repeats(
        make_partitioned_df(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert collect_sorted_rows(result.filter("size(spans) > 0")) == [
        (5, 102, [(1, 101)], b"<>")
    ]


def test_deduplicates_passage_shared_by_texts_with_same_id(spark):
    passage = generate_prose(40, 1)
    result = remove_repeats(
        make_partitioned_df(spark, [(1, f"<{passage}>"), (1, f"[{passage}]")])
    )
    assert sorted(len(row.kept) for row in result.collect()) == [2, len(passage) + 2]


def test_duplicate_rows_are_searched_once(spark):
    text = generate_prose(400, 1)
    result = remove_repeats(
        make_partitioned_df(spark, [(1, text)] * 5_000 + [(2, f"{text}!")])
    )
    assert collect_sorted_rows(result.groupBy("doc_id", "kept").count()) == [
        (1, text.encode(), 5_000),
        (2, b"!", 1),
    ]


def test_texts_are_shuffled_once_across_all_joins(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", -1)
    rows = [
        (doc_id, f"{generate_prose(40, doc_id % 30)} {generate_prose(40, 99)}")
        for doc_id in range(50)
    ]
    make_partitioned_df(spark, [*rows, *rows[:5], (None, "no id")]).write.parquet(
        f"{tmp_path}/corpus"
    )
    result = remove_repeats(spark.read.parquet(f"{tmp_path}/corpus"))
    assert len(result.collect()) == 56
    final_plan = physical_plan(result).split("== Initial Plan ==")[0]
    assert (
        sum("FileScan" in line and "text#" in line for line in final_plan.splitlines())
        == 1
    )
    assert "Broadcast" not in final_plan


def test_long_periodic_runs_with_same_anchor_are_salted_across_groups(spark):
    periodic_expr = "binary(repeat('ab ', 2000 + int(id))) AS data"
    texts_df = spark.range(300).selectExpr(
        "struct(id AS doc_id, 0L AS text_hash) AS key", periodic_expr
    )
    search_inputs = [
        _SearchInput(_compute_anchored_runs(texts_df, length=100), texts_df)
    ]
    group_sizes_df = (
        _extract_candidate_pieces(search_inputs, length=100, pieces_per_salt=1_000)
        .groupBy("group")
        .agg(F.sum(F.length("piece")))
    )
    assert max(size for _, size in group_sizes_df.collect()) < 250_000
