"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from foldstack.llm.corpus import read_documents
from foldstack.llm.jobs import WORD_TOKENIZER
from foldstack.llm.pieces import read_tokenizer
from tests.llm import brute_force
from tests.llm.texts import (
    BENCHMARK,
    BENCHMARK_QUESTION,
    assert_rows,
    make_edge_case_rows,
    generate_prose,
    write_corpus,
)
from tests.support import collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)


def apply_stage(spark, name, data_dir):
    docs = read_documents(spark, data_dir)
    result = STAGES[name](spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    return result.checkpoint()


def test_quality_stage_drops_base_rule_failures_in_small_corpus(spark, odd_corpus):
    expected = [
        row
        for row, stats in zip(
            make_edge_case_rows(), brute_force.reference_quality(make_edge_case_rows())
        )
        if not stats[-1]
    ]
    assert_rows(
        apply_stage(spark, "quality", odd_corpus).select("doc_id", "text"), expected
    )


def test_deduplication_stage_removes_near_duplicates_and_duplicate_rows(
    spark, odd_corpus
):
    expected = {
        row
        for row, reference_row in zip(
            make_edge_case_rows(), brute_force.near_duplicates(make_edge_case_rows())
        )
        if reference_row[-1]
    }
    assert_rows(
        apply_stage(spark, "near_duplicates", odd_corpus).select("doc_id", "text"),
        expected,
    )


def test_decontamination_stage_drops_only_contaminated_rows(spark, odd_corpus):
    reference_rows = brute_force.reference_contamination(
        make_edge_case_rows(), BENCHMARK
    )
    expected = [
        row
        for row, reference_row in zip(make_edge_case_rows(), reference_rows)
        if not reference_row[-1]
    ]
    assert_rows(
        apply_stage(spark, "decontamination", odd_corpus).select("doc_id", "text"),
        expected,
    )


def test_redaction_stage_changes_only_texts_with_pii(spark, odd_corpus):
    result = apply_stage(spark, "pii", odd_corpus)
    changed_rows = Counter(make_edge_case_rows()) - Counter(
        collect_sorted_rows(result.select("doc_id", "text"))
    )
    assert list(changed_rows) == [
        row for row in make_edge_case_rows() if brute_force.reference_pii_spans(row[1])
    ]
    assert result.filter("n_chars <=> length(text) AND row = 'extra'").count() == len(
        make_edge_case_rows()
    )


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_pipeline_cleans_injected_documents_and_resumes_from_saved_output(
    spark, tmp_path, monkeypatch
):
    clean_docs = {doc_id: generate_prose(150 + doc_id, doc_id) for doc_id in range(120)}
    pii_text = f"{generate_prose(200, 500)} Write to ada@example.org today."
    injected_docs = {
        200: "too short",
        201: generate_prose(200, 501).replace(" ", "$$$ "),
        202: clean_docs[3],
        203: f"{clean_docs[4]} The end.",
        204: f"{generate_prose(150, 502)} {BENCHMARK_QUESTION}",
        205: pii_text,
    }
    data_dir = write_corpus(tmp_path, [*clean_docs.items(), *injected_docs.items()])
    output_dir = f"{tmp_path}/out"
    tokens = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, output_dir).select("doc_id", "ids")
    )

    def read_remaining_injected_ids(stage):
        stage_df = spark.read.parquet(f"{output_dir}/{stage}")
        return sorted(row.doc_id for row in stage_df.filter("doc_id >= 200").collect())

    assert list(map(read_remaining_injected_ids, STAGES)) == [
        [202, 203, 204, 205],
        [204, 205],
        [205],
        [205],
        [205],
    ]
    tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    expected_texts = clean_docs | {205: pii_text.replace("ada@example.org", "[EMAIL]")}
    assert tokens == [
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in expected_texts.items()
    ]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, pytest.fail) for name in STAGES]
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, data_dir, output_dir).select("doc_id", "ids")
        )
        == tokens
    )
