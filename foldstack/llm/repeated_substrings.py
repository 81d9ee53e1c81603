"""Deduplicate long substrings using longest-previous-factor (LPF) arrays over a partitioned suffix array.

A window of ``length`` bytes is a duplicate if its LPF is at least that long. Detecting this only requires comparing
suffixes that share their first ``length`` bytes, so the suffix array is partitioned by the minimizer of those bytes,
the *anchor*. Consecutive windows usually share an anchor and are shuffled together as one *piece* of text.

1. Exact duplicates of earlier documents are excluded from the search and removed entirely.
2. Anchors are counted. A window with a unique anchor can't be a duplicate, which prunes most of a corpus.
3. The remaining pieces are sorted by anchor, and each task builds suffix and LPF arrays one small block at a time.
4. The pieces of a hot anchor are salted across many blocks. The first occurrences within each block are then compared
   in a second pass, keyed by a digest of the full window, where each window occurs at most once per salt.

Anchors are only used for partitioning. Equality is checked on raw bytes within a block, on SHA-256 digests in step 1,
and on SHA-256 digests truncated to 128 bits in the second pass.

Every table joined with the texts grows with the corpus, so none is broadcast. Instead the texts are shuffled by key
just once: steps 2 to 4 form one query in which every join reads the same unfiltered texts, so Spark reuses the
exchange. Filtering the texts, or checkpointing between the steps, would cost another shuffle of the corpus.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldstack.llm.batches import (
    Batches,
    expand_ranges,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
)
from foldstack.llm.corpus import measured, row_key, write_scratch_table, text_or_empty
from foldstack.llm.suffix_arrays import longest_previous_factors, find_minimizer_runs

MIN_LENGTH = 100
PIECES_PER_SALT = 1_000

# The fields of the row key. Flattening them into top-level columns reduces shuffle size.
_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
_WINDOWS_PER_CHUNK = 2**15
_SUFFIXES_PER_BLOCK = 2**13


class _SearchInput(NamedTuple):
    """The minimizer ``runs`` of a set of documents, and a ``texts`` table with exactly one row for each of them."""

    runs: DataFrame
    texts: DataFrame


def _find_duplicate_documents(texts: DataFrame, length: int) -> DataFrame:
    """Return ``key`` and ``n_bytes`` of documents that duplicate an earlier one (``is_copy``) or have multiple rows."""
    eligible = texts.filter(f"key.doc_id IS NOT NULL AND length(data) >= {length}")
    digests = eligible.selectExpr(
        "key", "length(data) AS n_bytes", "unhex(sha2(data, 256)) AS digest"
    )
    digests = write_scratch_table(digests, "digests")
    groups = (
        digests.groupBy("digest")
        .agg(F.min("key").alias("first"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    members = digests.join(measured(groups.drop("rows"), row_bytes=96), "digest")
    row_counts = members.groupBy(
        "key", "n_bytes", F.expr("key != first").alias("is_copy")
    ).count()
    return write_scratch_table(
        row_counts.filter("is_copy OR count > 1").drop("count"), "copies"
    )


def _iter_window_chunks(offsets: np.ndarray, n_windows: int) -> Iterator[slice]:
    """Split a batch's windows into slices that fit in the CPU cache.

    A text is split only at fixed offsets from its own start, so a retried task finds the same runs in any row order.
    """
    within_texts = (
        np.arange(start, end, _WINDOWS_PER_CHUNK)[1:]
        for start, end in pairwise(offsets)
    )
    between_texts = offsets[np.diff(offsets // _WINDOWS_PER_CHUNK, prepend=-1) > 0]
    split_points = np.unique(
        np.concatenate([*within_texts, between_texts, offsets[-1:]]).clip(max=n_windows)
    )
    return (slice(start, end) for start, end in pairwise(split_points))


def _compute_anchored_runs(texts: DataFrame, length: int) -> DataFrame:
    """Group the windows of all texts with a non-null id into minimizer runs.

    Each row has the document key, ``anchor``, ``periodic`` and ``run`` (the packed start offset and window count).
    """

    def find_runs(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = flatten_bytes(batch["data"])
            valid = np.ones(len(data), bool)
            tail_lengths = np.minimum(np.diff(offsets), length - 1)
            valid[expand_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
            for chunk in _iter_window_chunks(offsets, len(data) - length + 1):
                runs = find_minimizer_runs(
                    data[chunk.start : chunk.stop + length - 1], valid[chunk], length
                )
                rows = (
                    np.searchsorted(offsets, chunk.start + runs.starts, side="right")
                    - 1
                )
                packed_runs = (
                    (chunk.start + runs.starts - offsets[rows]) * _WINDOWS_PER_CHUNK
                    + runs.counts
                    - 1
                )
                columns = {
                    "anchor": runs.anchors,
                    "periodic": runs.periodic,
                    "run": packed_runs,
                }
                yield pa.record_batch(
                    {name: batch[name].take(rows) for name in _DOCUMENT_KEY_COLUMNS}
                    | columns
                )

    schema = (
        "doc_id bigint, text_hash bigint, anchor bigint, periodic boolean, run bigint"
    )
    return map_batches(texts.select("key.*", "data"), find_runs, schema).filter(
        "doc_id IS NOT NULL"
    )


def _build_search_inputs(
    texts: DataFrame, duplicate_docs: DataFrame, length: int
) -> list[_SearchInput]:
    """Build search inputs, excluding copies of earlier documents. Only documents with multiple rows need a distinct."""
    unique = texts.join(duplicate_docs.hint("shuffle_hash"), "key", "anti")
    deduplicated = texts.join(
        duplicate_docs.filter("NOT is_copy").hint("shuffle_hash"), "key", "semi"
    ).distinct()
    return [
        _SearchInput(_compute_anchored_runs(unique, length), texts),
        _SearchInput(_compute_anchored_runs(deduplicated, length), deduplicated),
    ]


def _extract_candidate_pieces(
    inputs: Sequence[_SearchInput], length: int, pieces_per_salt: int
) -> DataFrame:
    """Return the document key, ``start``, ``piece``, ``group`` and ``salted`` for each run with a recurring anchor."""
    # A periodic run may contain its own duplicates, so it counts as multiple pieces, weighted by its length.
    weight = F.expr(
        f"sum(if(periodic, 2 + run % {_WINDOWS_PER_CHUNK} div {length}, 1)) AS count"
    )
    counts = (
        reduce(DataFrame.union, (source.runs for source in inputs))
        .groupBy("anchor")
        .agg(weight)
        .filter("count > 1")
    )
    # Spark's skew join optimization only splits a hot anchor if neither side comes directly from an aggregation.
    recurring_anchors = counts.select(
        "anchor", F.ceil(F.col("count") / pieces_per_salt).alias("salts")
    ).hint("rebalance")

    def extract_pieces(source: _SearchInput) -> DataFrame:
        candidates = source.runs.join(recurring_anchors.hint("merge"), "anchor")
        candidates = candidates.select(
            F.struct(*_DOCUMENT_KEY_COLUMNS).alias("key"), "anchor", "salts", "run"
        )
        joined = source.texts.join(candidates.hint("merge"), "key")
        return joined.withColumn(
            "start", F.expr(f"int(run div {_WINDOWS_PER_CHUNK})")
        ).selectExpr(
            "key.*",
            "start",
            f"substring(data, start + 1, int(run % {_WINDOWS_PER_CHUNK}) + {length}) AS piece",
            "anchor ^ pmod(xxhash64(key, start), salts) AS group",
            "salts > 1 AS salted",
        )

    return reduce(DataFrame.union, map(extract_pieces, inputs))


def _rebatch_by_group(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    """Rebatch pieces sorted by ``group`` into blocks of a few thousand suffixes, without splitting any group."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        group_boundaries = np.flatnonzero(np.diff(buffer["group"].to_numpy())) + 1
        suffix_offsets = lengths_to_offsets(
            np.diff(flatten_bytes(buffer["piece"])[1]) - length + 1
        )[group_boundaries]
        split_points = [
            0,
            *group_boundaries[
                np.diff(suffix_offsets // _SUFFIXES_PER_BLOCK, prepend=0) > 0
            ],
        ]
        yield from (
            buffer[start:end] for start, end in zip(split_points, split_points[1:])
        )
        buffer = buffer[split_points[-1] :]
    if buffer:
        yield buffer


def _find_block_repeats(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return a block's duplicate spans, plus spans that need a cross-salt check, with their bytes in ``undecided``."""
    block = block.sort_by(
        [(name, "ascending") for name in (*_DOCUMENT_KEY_COLUMNS, "start")]
    )
    data, offsets = flatten_bytes(block["piece"])
    positions = expand_ranges(offsets[:-1], np.diff(offsets) - length + 1)

    is_duplicate = (
        longest_previous_factors(data, positions, depth=length, shortest=length)
        >= length
    )
    span_starts = np.flatnonzero(
        np.r_[True, (np.diff(positions) > 1) | (is_duplicate[1:] != is_duplicate[:-1])]
    )
    sizes = np.diff(span_starts, append=len(positions)) + length - 1
    rows = np.searchsorted(offsets, positions[span_starts], side="right") - 1
    should_emit = (
        is_duplicate[span_starts] | block["salted"].to_numpy(zero_copy_only=False)[rows]
    )
    span_starts, sizes, rows = (
        span_starts[should_emit],
        sizes[should_emit],
        rows[should_emit],
    )

    spans = zip(
        is_duplicate[span_starts].tolist(),
        positions[span_starts].tolist(),
        sizes.tolist(),
    )
    undecided = [
        None if duplicate else data[offset : offset + size].tobytes()
        for duplicate, offset, size in spans
    ]
    start = (
        block["start"].to_numpy()[rows] + positions[span_starts] - offsets[rows]
    ).astype(np.int32)
    columns = {
        "start": start,
        "end": start + sizes.astype(np.int32),
        "undecided": pa.array(undecided, pa.binary()),
    }
    return pa.record_batch(
        {name: block[name].take(rows) for name in _DOCUMENT_KEY_COLUMNS} | columns
    )


def _find_local_repeats(pieces: DataFrame, length: int) -> DataFrame:
    def find_repeats(batches: Batches) -> Batches:
        return (
            _find_block_repeats(block, length)
            for block in _rebatch_by_group(batches, length)
        )

    sorted_pieces = pieces.repartition("group").sortWithinPartitions("group")
    return map_batches(
        sorted_pieces,
        find_repeats,
        "doc_id bigint, text_hash bigint, start int, end int, undecided binary",
    )


def _resolve_across_salts(spans: DataFrame, length: int) -> DataFrame:
    """Return confirmed duplicate spans, plus windows of undecided spans with an earlier occurrence in another block.

    Confirmed spans pass through, partitioned by document, because a separate branch would recompute every block.
    """
    shifts = f"explode(sequence(0, if(undecided IS NULL, 0, end - start - {length}))) AS shift"
    windows = spans.selectExpr("*", shifts).selectExpr(
        *_DOCUMENT_KEY_COLUMNS,
        "start + shift AS start",
        f"if(undecided IS NULL, end - start, {length}) AS size",
        f"unhex(left(sha2(substring(undecided, shift + 1, {length}), 256), 32)) AS digest",
    )
    by_digest = Window.partitionBy(
        "digest", F.expr("if(digest IS NULL, text_hash, 0)")
    ).orderBy(*_DOCUMENT_KEY_COLUMNS, "start")
    duplicates = windows.withColumn("rank", F.row_number().over(by_digest)).filter(
        "digest IS NULL OR rank > 1"
    )
    return duplicates.selectExpr(*_DOCUMENT_KEY_COLUMNS, "start", "start + size AS end")


def _find_repeated_spans(pieces: DataFrame, length: int) -> DataFrame:
    """Return the ``key`` and merged duplicate ``spans`` of each document that has any."""
    duplicates = _resolve_across_salts(_find_local_repeats(pieces, length), length)
    sorted_endpoints = (
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("start", "end")
    )
    # Merge intervals: with starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    merged_starts = "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1])"
    merged_ends = "filter(ends, (end, i) -> i = size(ends) - 1 OR starts[i + 1] > end)"
    spans = f"zip_with({merged_starts}, {merged_ends}, (low, high) -> struct(low AS start, high AS end)) AS spans"
    return (
        duplicates.groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(*sorted_endpoints)
        .select(F.struct(*_DOCUMENT_KEY_COLUMNS).alias("key"), F.expr(spans))
    )


def _bytes_outside_spans() -> Column:
    """Return the bytes of ``data`` outside ``spans``. They are concatenated as strings, which Spark doesn't validate."""
    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", F.length("data"))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring("data", start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary").alias("kept")


def remove_repeats(
    docs: DataFrame, length: int = MIN_LENGTH, pieces_per_salt: int = PIECES_PER_SALT
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document, overlaps included.
    Substrings never cross documents and are matched against the original input. For each row of ``docs`` the result has
    ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and exclusive ``end`` in UTF-8 bytes) and the
    remaining bytes in ``kept``. A span boundary may split a character; use ``make_valid_utf8(string(kept))`` to get
    text. ``pieces_per_salt`` bounds the memory used per block and has no effect on the result.

    A null text is treated as empty. A row with a null id can't be ordered, so it is left intact and never matched
    against. Duplicate rows count as one document and all get the same result. Different texts with the same id are
    separate documents, ordered by text hash.
    """
    if length < 8:
        raise ValueError(f"length must be at least 8 bytes, not {length}")
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    texts = rows.select(row_key(), text_or_empty().cast("binary").alias("data"))
    duplicate_docs = _find_duplicate_documents(texts, length)
    substring_spans = _find_repeated_spans(
        _extract_candidate_pieces(
            _build_search_inputs(texts, duplicate_docs, length), length, pieces_per_salt
        ),
        length,
    )
    full_doc_spans = duplicate_docs.filter("is_copy").selectExpr(
        "key", "array(struct(0 AS start, n_bytes AS end)) AS spans"
    )
    with_spans = texts.join(
        substring_spans.union(full_doc_spans).hint("shuffle_hash"), "key", "left"
    )
    with_spans = with_spans.withColumn("spans", F.coalesce("spans", F.array()))
    return with_spans.select(
        "key.doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        "spans",
        _bytes_outside_spans(),
    )
