"""Report jobs. Each applies one operator to the full ``documents`` table and returns one row per document."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.llm import bpe, licenses, sharding
from foldstack.llm.batches import Batches, map_batches, lengths_to_offsets
from foldstack.llm.corpus import read_documents, text_or_empty
from foldstack.llm.decontamination import find_contamination
from foldstack.llm.language import fit_language_model, predict_languages
from foldstack.llm.near_duplicates import cluster_near_duplicates
from foldstack.llm.pieces import read_tokenizer
from foldstack.llm.pii import PiiTagger, find_pii
from foldstack.llm.pii_examples import generate_example_table
from foldstack.llm.pii_patterns import PATTERN_KINDS
from foldstack.llm.quality import evaluate_quality
from foldstack.llm.repeated_substrings import remove_repeats
from foldstack.llm.token_store import TokenStore
from foldstack.sources.storage import resolve_output_dir
from foldstack.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(
        F.sort_array(F.array_distinct(values.cast("array<string>"))), ","
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, and the positions of the three base phrases."""
    scanned = licenses.scan_licenses(read_documents(spark, data_dir))
    base_spans = F.filter(
        "spans", lambda span: span.template < len(licenses.BASE_PHRASES)
    )
    return scanned.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").cast("bigint").alias("first_word"),
        F.array_max("base.start").cast("bigint").alias("last_word"),
        _join_sorted_distinct(F.col("base.label")).alias("base_labels"),
        _join_sorted_distinct(F.col("spans.label")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive, or outliers for their language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep from each cluster."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents, marked ``held_out``, are excluded from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    predictions = predict_languages(docs, fit_language_model(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def encoding_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of both results for comparison with another tokenizer."""
    tokenizer = read_tokenizer(WORD_TOKENIZER, tokenizer_dir)
    return bpe.encode_documents(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode(F.col("ids"), tokenizer), 256).alias("decoded_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark text, with a count and digest of the matching items."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    n_items = F.size("items").cast("bigint").alias("n_items")
    digest = F.sha2(_join_sorted_distinct(F.col("items")), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text in spans of 100+ bytes, with a digest of the rest."""
    return remove_repeats(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def shard_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_shards: int = 40,
) -> DataFrame:
    """Write the documents to size-balanced shards and report each one's shard and position within it (``slot``).

    ``law`` is always ``bytes``. Shard assignment depends on the sizes of all records, so ``grown_shard`` cannot be
    derived from an id and is null.
    """
    sharded = sharding.write_shards(
        read_documents(spark, data_dir),
        resolve_output_dir(spark, output_dir, "shards"),
        num_shards,
    )
    return sharded.select(
        "record.doc_id", "record.text", "shard", "position", "virtual_slot"
    ).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pattern-based PII matches in each document and list all spans, including those from the tagger."""

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("pattern_spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    detections = find_pii(
        read_documents(spark, data_dir), PiiTagger.fit(generate_example_table(spark))
    )
    digest = F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def _with_checksums(batches: Batches) -> Batches:
    for batch in batches:
        ids = batch["ids"].flatten().to_numpy().astype("<u4")
        offsets = lengths_to_offsets(batch["ids"].value_lengths().to_numpy())
        checksums = np.array(
            [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
            np.int64,
        )
        yield batch.drop_columns("ids").append_column("ids_crc32", pa.array(checksums))


def token_store_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to a token store, read them back, and report each document's offset, length and checksum."""
    path = f"{resolve_output_dir(spark, output_dir, 'tokens')}/store"
    store = TokenStore.write(
        read_documents(spark, data_dir),
        path,
        read_tokenizer(BYTE_TOKENIZER, tokenizer_dir),
    )
    return map_batches(
        store.documents(),
        _with_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )
