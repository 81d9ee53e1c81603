"""Brute-force comparisons and round-trip tests for each report on the edge-case, empty and sample corpora."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from foldstack.llm import jobs
from foldstack.llm.pieces import read_tokenizer
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.texts import assert_rows, read_rows


def test_license_report(spark, corpus):
    report = jobs.license_report(spark, corpus).checkpoint()
    assert_rows(
        report.drop("labels", "score"),
        brute_force.reference_licenses(read_rows(corpus)),
    )
    for row in report.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == 1 if row.n_base else 0 <= row.score <= 1


def test_quality_report(spark, corpus):
    report = jobs.quality_report(spark, corpus)
    assert_rows(
        report.drop("kept", "distance"),
        brute_force.reference_quality(read_rows(corpus)),
    )
    assert report.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_near_duplicate_report(spark, corpus):
    assert_rows(
        jobs.near_duplicate_report(spark, corpus),
        brute_force.near_duplicates(read_rows(corpus)),
    )


def test_language_report(spark, corpus):
    report = jobs.language_report(spark, corpus).checkpoint()
    expected = []
    for doc_id, text in read_rows(corpus):
        held_out = doc_id is not None and zlib.crc32(b"%d" % doc_id) % 3 == 1
        expected.append((doc_id, held_out, not any(map(str.isalpha, text or "")), True))
    assert_rows(
        report.selectExpr(
            "doc_id", "held_out", "lang_pred = 'und'", "score BETWEEN 0 AND 1"
        ),
        expected,
    )


def test_encoding_report(spark, corpus):
    tokenizer = Tokenizer.from_str(read_tokenizer(jobs.WORD_TOKENIZER))
    expected = []
    for doc_id, text in read_rows(corpus):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert_rows(jobs.encoding_report(spark, corpus), expected)


def test_contamination_report(spark, corpus):
    expected = brute_force.reference_contamination(
        read_rows(corpus), read_rows(corpus, "benchmark")
    )
    assert_rows(jobs.contamination_report(spark, corpus), expected)


def test_repeated_substring_report(spark, corpus):
    assert_rows(
        jobs.repeated_substring_report(spark, corpus),
        brute_force.reference_repeated_substrings(read_rows(corpus)),
    )


def test_shard_report(spark, corpus):
    report = jobs.shard_report(spark, corpus)
    texts = [(doc_id, (text or "").encode()) for doc_id, text in read_rows(corpus)]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "bytes", None)
        for doc_id, data in texts
    ]
    assert_rows(
        report.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    slots_by_shard = defaultdict(list)
    for row in report.collect():
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(40))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_pii_report(spark, corpus):
    report = jobs.pii_report(spark, corpus).checkpoint()
    assert_rows(report.drop("spans"), brute_force.reference_pii(read_rows(corpus)))
    reported_spans = {
        (row.doc_id, span) for row in report.collect() for span in row.spans.split(",")
    }
    for doc_id, text in read_rows(corpus):
        assert {
            (doc_id, ":".join(map(str, span)))
            for span in brute_force.reference_pii_spans(text)
        } <= reported_spans


def test_token_store_report(spark, corpus):
    tokenizer = Tokenizer.from_str(read_tokenizer(jobs.BYTE_TOKENIZER))
    expected = []
    for doc_id, text in read_rows(corpus):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))))
    report = jobs.token_store_report(spark, corpus)
    assert_rows(report.drop("start"), expected)
    sorted_rows = sorted(report.collect(), key=lambda row: row.start)
    assert [row.start for row in sorted_rows] == np.cumsum(
        [0, *(row.n_tokens for row in sorted_rows)]
    )[:-1].tolist()
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in sorted_rows]
    assert sort_keys == sorted(sort_keys)
