"""Benchmark contamination detection with a prefix-filtered set join, using only built-in Spark functions.

Each window of a benchmark item is a set of shingles, and a document can contain the window only if it contains all of
them. With shingles ordered by corpus frequency, the prefix filter therefore reduces to the single rarest shingle, which
is used as the join key. Each candidate match determines the window's position in the document; if that position is in
bounds, the words there are compared with the window's. Common phrases produce no candidates unless a window has no
rarer shingle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldstack.llm.corpus import (
    normalized_words,
    count_normalized_words,
    fits_broadcast,
    with_join_hint,
    measured,
    row_key,
    drop_rows_by_key,
    explode_word_positions,
)
from foldstack.sources.storage import checkpoint

WINDOW_WORDS = 13
SHINGLE_WORDS = 3

_BLOOM_FILTER_BLOCKS = 2**20


def _shingle_hash(position_col: str, width_col: str) -> Column:
    """Hash the slice of ``words`` whose start and length are in the columns ``position_col`` and ``width_col``."""
    parts = (
        F.when(F.col(width_col) > i, F.get("words", F.col(position_col) + i))
        for i in range(SHINGLE_WORDS)
    )
    return F.xxhash64(*parts).alias("shingle")


def _window_shingles(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``item_id``, ``window``, ``offset``, ``width`` and ``shingle`` per shingle of each distinct window."""
    items = benchmark.select("item_id", normalized_words().alias("item")).filter(
        "size(item) > 0"
    )
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(item) - {window_words} + 1, 1))) AS start",
    )
    windows = starts.select(
        "item_id", F.slice("item", "start", window_words).alias("words")
    ).distinct()
    windows = windows.withColumn(
        "width", F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    )
    shingles = windows.selectExpr(
        "*", "explode(sequence(0, size(words) - width)) AS offset"
    )
    return shingles.select(
        "item_id",
        F.col("words").alias("window"),
        "offset",
        "width",
        _shingle_hash("offset", "width"),
    )


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one ``shingle`` per position and width. Smaller widths are only needed for one- and two-word items."""
    positions = explode_word_positions(docs).select(
        "*", F.explode(F.lit(widths or [SHINGLE_WORDS])).alias("width")
    )
    return positions.filter("place + width <= size(words)").select(
        "key", "words", "place", _shingle_hash("place", "width")
    )


def _apply_bloom_filter(shingles: DataFrame, targets: DataFrame) -> DataFrame:
    """Filter ``shingles`` with a blocked Bloom filter of ``targets``, keeping all matches and a few false positives.

    The filter has at most ``_BLOOM_FILTER_BLOCKS`` rows however large ``targets`` is, so it can always be broadcast.
    """
    block = F.expr(f"pmod(shiftright(shingle, 18), {_BLOOM_FILTER_BLOCKS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = F.broadcast(
        targets.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("bits"))
    )
    return shingles.join(
        bloom_filter,
        (block == F.col("block")) & (mask.bitwiseAND(F.col("bits")) == mask),
        "semi",
    )


def _filter_shingles(shingles: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep the rows whose ``shingle`` is in ``targets``. Apply a Bloom filter first if the join needs a shuffle."""
    targets = checkpoint(targets.select("shingle").distinct())
    size_bytes = 16 * targets.count()
    candidates = (
        shingles
        if fits_broadcast(size_bytes)
        else _apply_bloom_filter(shingles, targets)
    )
    return candidates.join(with_join_hint(targets, size_bytes), "shingle", "semi")


def _select_rarest_shingles(
    window_shingles: DataFrame, document_shingles: DataFrame
) -> DataFrame:
    """Select the rarest shingle of each window, dropping the window if that shingle appears in no document."""
    counts = (
        _filter_shingles(document_shingles.select("shingle"), window_shingles)
        .groupBy("shingle")
        .count()
    )
    with_counts = window_shingles.join(counts, "shingle", "left").fillna(0, ["count"])
    rarest = with_counts.groupBy("item_id", "window").agg(
        F.min(F.struct("count", "shingle", "offset")).alias("rarest")
    )
    return rarest.filter("rarest.count > 0").select(
        "item_id", "window", "rarest.shingle", "rarest.offset"
    )


def find_window_occurrences(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``key``, ``item_id`` and word offsets ``start`` and ``end`` for each occurrence of a benchmark window."""
    window_shingles = checkpoint(_window_shingles(benchmark, window_words))
    widths = sorted(
        row.width for row in window_shingles.select("width").distinct().collect()
    )
    shingles = _document_shingles(docs, widths)
    window_bytes = F.octet_length(F.array_join("window", "")) + 16 * window_words
    prefixes = measured(
        _select_rarest_shingles(window_shingles, shingles), window_bytes
    )

    # Carry only the words that a window around the match could cover, rather than the whole document.
    with_origin = shingles.withColumn(
        "origin", F.greatest(F.col("place") - (window_words - 1), F.lit(0))
    )
    context = F.slice("words", F.col("origin") + 1, 2 * window_words - 1).alias(
        "nearby"
    )
    matches = _filter_shingles(
        with_origin.select("key", "shingle", "place", "origin", context), prefixes
    ).join(prefixes, "shingle")
    candidate_spans = matches.selectExpr(
        "*", "place - offset AS start", "place - offset + size(window) AS end"
    )
    in_bounds = F.expr(
        "size(window) <= size(nearby) AND start >= origin AND end <= origin + size(nearby)"
    )
    is_exact_match = F.when(
        in_bounds, F.expr("slice(nearby, start - origin + 1, size(window)) = window")
    )
    return candidate_spans.filter(is_exact_match).select(
        "key", "item_id", "start", "end"
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc.end, span.end)
        return F.struct(
            (acc.words + end - F.greatest(acc.end, span.start)).alias("words"),
            end.alias("end"),
        )

    return F.aggregate(
        spans, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), merge_span
    ).words.cast("bigint")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = 5,
) -> DataFrame:
    """Measure overlap with ``benchmark`` (``item_id``, ``text``), returning one row per row of ``docs``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. ASCII case and
    punctuation are ignored. The output columns are ``key``, ``doc_id``, ``n_words``, ``spans`` (window occurrences),
    ``n_hit`` (the number of words they cover), ``items`` (the matching item ids) and ``contaminated``, which is true
    when at least one word is covered and the covered words make up at least ``min_percent`` of the document.

    A document or item with null or empty text has no words and matches nothing. Rows with a null or duplicate id are
    evaluated on their own text. Duplicate items count once. An item with a null id contributes to ``n_hit`` but is
    omitted from ``items``.
    """
    matches = (
        find_window_occurrences(docs, benchmark, window_words)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
    )
    word_counts = docs.select(
        row_key(), "doc_id", count_normalized_words().alias("n_words")
    )
    result = word_counts.join(matches.hint("merge"), "key", "left")
    result = result.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "items")}
    )
    result = result.withColumn("n_hit", _count_covered_words(F.col("spans")))
    return result.withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = 5,
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flags as contaminated, preserving all columns."""
    return drop_rows_by_key(
        docs,
        find_contamination(docs, benchmark, window_words, min_percent).filter(
            "contaminated"
        ),
    )
