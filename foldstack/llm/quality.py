"""Quality rules: two fixed ones, then robust outlier detection per language and source. Built-in functions only.

What is normal differs between languages and sources, so no fixed threshold on word length or punctuation suits them
all. Each document is instead described by a vector of transformed statistics, and rejected if its Mahalanobis distance
from the bulk of its own language and source is too large. The texts are read once, and are never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldstack.llm.corpus import (
    SPACED_WORD,
    row_key,
    write_scratch_table,
    text_or_empty,
    drop_rows_by_key,
    extract_words,
)
from foldstack.llm.mcd import Mcd, chi_square_quantile

# Each statistic, transformed to be roughly normal, and the spread that it is granted even where all documents agree.
FEATURE_MIN_SPREADS = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.07,
    "asin(sqrt(n_non_letters / word_chars))": 0.07,
    "asin(sqrt(n_dup_lines / n_lines))": 0.18,
    "asin(sqrt(n_repeat_words / n_words))": 0.25,
}


@dataclass(frozen=True)
class QualityRules:
    """The fixed limits, and ``confidence``: the share of a normal cloud of documents that the distance cut keeps."""

    min_words: int = 50
    max_repeat_percent: int = 50
    confidence: float = 0.99999
    estimator: Mcd = Mcd(tuple(FEATURE_MIN_SPREADS.values()))


def _filter_repeated_elements(
    ordered: str, value: Callable[[Column], Column]
) -> Column:
    """The elements of a sorted array column that have the same ``value`` as a neighbour."""

    def recurs(element: Column, place: Column) -> Column:
        before, after = (value(F.get(ordered, place + step)) for step in (-1, 1))
        return (value(element) == before) | (value(element) == after)

    return F.filter(ordered, recurs)


def _with_repeat_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many of ``words`` lie in a three-word window that occurs more than once.

    Sorting brings equal windows together. The first sort is of plain numbers, each half a window's hash and half its
    place. Only the few windows whose hash recurs are then sorted by their words, which makes the count exact.
    """

    def hashed(word: Column, place: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(word, F.get("words", place + 1), F.get("words", place + 2)), 32
        ).bitwiseOR(place)

    def spelled(number: Column) -> Column:
        place = number.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.array_join(F.slice("words", place + 1, 3), " ").alias("window"),
            place.alias("place"),
        )

    steps = {
        "hashed": F.transform("words", hashed),
        "spelled": F.transform(
            _filter_repeated_elements(
                "hashed", lambda number: F.shiftright(number, 32)
            ),
            spelled,
        ),
        "starts": _filter_repeated_elements(
            "spelled", lambda entry: entry.window
        ).place,
    }
    for name, array in steps.items():
        rows = rows.withColumn(name, F.sort_array(array))
    gains = F.transform(
        "starts",
        lambda start, place: F.least(F.lit(3), F.get("starts", place + 1) - start),
    )
    return rows.withColumn(
        "n_repeat_words", F.aggregate(gains, F.lit(0), lambda a, b: a + b)
    ).drop(*steps)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id``, ``lang``, ``source`` and the counts behind the rules, for each row.

    Words are runs between ASCII white space, characters are code points, and only lines with a word count.
    """

    def count(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    rows = docs.select(
        row_key(), "doc_id", "lang", "source", text_or_empty().alias("text")
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(SPACED_WORD))
    rows = _with_repeat_words(
        rows.withColumns(
            {"words": extract_words(F.col("text"), SPACED_WORD), "lines": lines}
        )
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size("lines"),
        "n_capitals": count(r"\p{Lu}"),
        "n_non_letters": count(r"[^\p{L}\x20\x09-\x0D\p{M}]"),
    }
    return rows.select(
        "key",
        "doc_id",
        "lang",
        "source",
        *(n.cast("bigint").alias(name) for name, n in counts.items()),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """:func:`text_statistics` of each row of ``docs``, with ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` documents are too short or too repetitive, as null and empty texts are; they have no distance and
    don't enter the estimates. The others are compared with their language and source, or with their whole language if
    that source has too few documents. If the language has too few as well, they have no distance and are kept.

    Null is a language or source like any other. Repeated rows each count, and each get their own row.
    """
    failed = f"n_words < {max(1, rules.min_words)} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    statistics = write_scratch_table(
        text_statistics(docs), "text-statistics"
    ).withColumn("base_failed", F.expr(failed))
    rows = statistics.withColumn(
        "x", F.expr(f"if(base_failed, NULL, array({', '.join(FEATURE_MIN_SPREADS)}))")
    )
    language = F.xxhash64(F.isnull("lang"), "lang")
    scopes = {
        "own": F.xxhash64(language, F.isnull("source"), "source"),
        "pooled": language,
    }

    points = rows.filter("NOT base_failed").select(
        F.explode(F.array(*scopes.values())).alias("group"), "x"
    )
    estimates = rules.estimator.fit(points)
    for scope, group in scopes.items():
        estimate = estimates.select("group", F.struct("center", "factor").alias(scope))
        rows = rows.withColumn("group", group).join(estimate, "group", "left")
    rows = rows.withColumn("estimate", F.coalesce(*scopes)).select(
        *statistics.columns, "x", "estimate.*"
    )

    cut = chi_square_quantile(rules.confidence, len(FEATURE_MIN_SPREADS))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= cut, F.lit(True))
    judged = rules.estimator.with_distance(rows)
    return judged.select(
        *statistics.columns, kept.alias("kept"), F.sqrt("distance").alias("distance")
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`judge_quality` keeps."""
    return drop_rows_by_key(docs, evaluate_quality(docs, rules).filter("NOT kept"))
