"""Tests for contamination detection at document boundaries, with a tiny vocabulary, and around the threshold."""

import random

import pytest

from foldstack.llm import corpus, jobs
from foldstack.llm.decontamination import _apply_bloom_filter, find_contamination
from tests.llm import brute_force
from tests.llm.texts import assert_rows, make_partitioned_df, words, write_corpus
from tests.support import physical_plan, collect_sorted_rows


@pytest.mark.parametrize("broadcast_bytes", [corpus.BROADCAST_BYTES, -1])
def test_finds_every_occurrence_when_all_shingles_are_frequent(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 300))))
        for doc_id in range(120)
    ]
    items = [
        (item_id, "-".join(rng.choices("AB", k=rng.randint(9, 20))))
        for item_id in range(25)
    ]
    report = jobs.contamination_report(spark, write_corpus(tmp_path, rows, items))
    assert_rows(report, brute_force.reference_contamination(rows, items))
    plan = physical_plan(report)
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas", "NestedLoop", "Cartesian")
        if operator in plan
    ]


def test_large_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    def make_shingles(start, end):
        return spark.range(start, end).selectExpr(
            "xxhash64(id) AS shingle", "id >= 0 AS wanted"
        )

    pass_counts = dict(
        _apply_bloom_filter(
            make_shingles(-100_000, 100_000), make_shingles(0, 4_000_000)
        )
        .groupBy("wanted")
        .count()
        .collect()
    )
    assert pass_counts[True] == 100_000 and pass_counts[False] < 2_000


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = words(20, 1)
    texts = [
        item[:13] + words(247, 2),
        words(248, 2) + item[-13:],
        item[:12],
        item[:6] + item[7:18],
        item[::-1],
        item,
    ]
    docs = make_partitioned_df(spark, enumerate(map(" ".join, texts)))
    benchmark = [("q1", " ".join(item))]
    result = find_contamination(
        docs, make_partitioned_df(spark, benchmark, "item_id string, text string")
    )
    assert collect_sorted_rows(
        result.select("doc_id", "n_hit", "items", "contaminated")
    ) == [
        (0, 13, ["q1"], True),
        (1, 13, ["q1"], False),
        (2, 0, [], False),
        (3, 0, [], False),
        (4, 0, [], False),
        (5, 20, ["q1"], True),
    ]
