"""Tests for the PII tagger against exhaustive search and on unseen examples. All PII and credentials are synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldstack.llm.batches import lengths_to_offsets
from foldstack.llm.corpus import read_documents
from foldstack.llm.crf import CONTEXT_OFFSETS, Crf, PackedSequences
from foldstack.llm.pii import PiiTagger, find_pii, redact_pii
from foldstack.llm.pii_examples import (
    SPAN_TYPE,
    generate_example,
    generate_example_table,
)
from foldstack.llm.pii_patterns import pattern_spans
from tests.llm.brute_force import reference_pii_spans
from tests.llm.texts import make_partitioned_df, read_rows


@pytest.fixture(scope="module")
def tagger(spark):
    return PiiTagger.fit(generate_example_table(spark))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.-+ ()é\n",
                "0",
                "1",
                "25",
                "256",
                "4111",
                "1111",
                "1.2.",
                "x.y",
                "0" * 7,
            ]
        )
    )
)
def test_pattern_spans_match_reference(parts):
    assert pattern_spans("".join(parts)) == reference_pii_spans("".join(parts))


def test_patterns_handle_very_long_character_runs():
    assert pattern_spans(f"{'a' * 500_000} @ {'7' * 500_000} .1") == []
    assert [span.kind for span in pattern_spans(f"{'0' * 9_000}.1.2.3")] == ["ip"]


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(2)
    lengths = [3, 0, 6, 1, 6, 2]
    crf = Crf(
        {"a": 0, "b": 1, "edge": 2},
        rng.normal(size=(len(CONTEXT_OFFSETS), 3, 3)),
        2 * rng.normal(size=(3, 3)),
    )
    codes = rng.integers(0, 2, sum(lengths))
    offsets = lengths_to_offsets(lengths)
    labels = crf.viterbi(PackedSequences([("a",), ("b", "unknown")], codes, offsets))

    def score_path(path, shapes):
        shape_by_position = dict(enumerate(shapes))
        emission_scores = (
            crf.weights[
                context_index,
                label,
                shape_by_position.get(position + context_offset, 2),
            ]
            for position, label in enumerate(path)
            for context_index, context_offset in enumerate(CONTEXT_OFFSETS)
        )
        return sum(emission_scores) + sum(
            crf.transitions[pair] for pair in itertools.pairwise(path)
        )

    for start, end in itertools.pairwise(offsets):
        paths = itertools.product(range(3), repeat=end - start)
        assert tuple(labels[start:end]) == max(
            paths, key=lambda path: score_path(path, codes[start:end])
        )


def test_unseen_examples_are_tagged_accurately(tagger):
    texts, expected = zip(
        *(generate_example(random.Random(seed)) for seed in range(1, 2_000))
    )
    predicted_spans, expected_spans = (
        {
            (row_index, span)
            for row_index, row_spans in enumerate(spans)
            for span in row_spans
        }
        for spans in (tagger.reader()(pa.array(texts)), expected)
    )
    assert len(predicted_spans & expected_spans) > 0.97 * max(
        len(predicted_spans), len(expected_spans)
    )


def test_redaction_replaces_only_pii(spark, tagger):
    expected_redactions = {
        "Née 🙂 jo@example.org wrote from 10.1.2.3.": "Née 🙂 [EMAIL] wrote from [IP].",
        "Please ring (415) 555-0134 or\n+1 415 555 0199 today": "Please ring [PHONE] or\n[PHONE] today",
        "Her number is 000-12-3456, said Dr. Ada Quill.": "Her number is [SSN], said Dr. [NAME].",
        'set api_key = "0a1b2c3d4e5f60718293a4b5c6d7e8f9" first': 'set api_key = "[SECRET]" first',
        "write to ada [at] example [dot] com soon": "write to [EMAIL] soon",
        "4111111111111111@example.org pays by 4111-1111-1111-1111": "[EMAIL] pays by [CARD]",
    }
    clean_texts = [
        None,
        "",
        "On 2031-04-05 at 10:15, New Harbor Press sold 1200 copies (3.5%) of version 2.10.1.",
        "The secret of the key was a token gesture; see commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 "
        "and order 4111111111111112.",
    ]
    docs = make_partitioned_df(
        spark, enumerate([*expected_redactions, *clean_texts])
    ).selectExpr("doc_id AS row", "text", "doc_id")
    redacted_df = redact_pii(docs, tagger).orderBy("doc_id")
    assert redacted_df.collect() == [
        (doc_id, text, doc_id)
        for doc_id, text in enumerate([*expected_redactions.values(), *clean_texts])
    ]


def test_tagger_detects_credentials_and_ignores_prose_in_sample_corpus(
    spark, small_dir, tagger
):
    texts = dict(read_rows(small_dir))
    spans_by_doc = {
        row.doc_id: row.spans
        for row in find_pii(read_documents(spark, small_dir), tagger).collect()
    }
    ids_with_secret = [doc_id for doc_id, text in texts.items() if ' token = "' in text]
    assert ids_with_secret and all(
        "secret" in {span.kind for span in spans_by_doc[doc_id]}
        for doc_id in ids_with_secret
    )
    assert not [
        doc_id
        for doc_id, text in texts.items()
        if spans_by_doc[doc_id] and not any(map(str.isdigit, text))
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("plain words", None), (" ", [])]])
def test_falls_back_to_patterns_without_labelled_spans(spark, rows):
    untrained_tagger = PiiTagger.fit(
        make_partitioned_df(spark, rows, f"text string, spans {SPAN_TYPE}")
    )
    assert find_pii(
        make_partitioned_df(spark, [(1, "a@b.c 000-12-3456")]), untrained_tagger
    ).first().spans == [("email", 0, 5)]
