"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word is scored by the mean
over its known n-grams, using the highest order that has any. The language with the highest total is predicted.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldstack.llm.batches import (
    Batches,
    WordCache,
    Words,
    expand_ranges,
    map_batches,
    lengths_to_offsets,
)
from foldstack.llm.corpus import (
    measured,
    write_scratch_table,
    text_or_empty,
    extract_words,
)

UNDETERMINED = "und"

# Words and n-grams share one table. This prefix marks whole words; n-grams come from words space-padded on both sides.
_WORD_MARKER = "="
_MAX_STORED_WORD_LENGTH = 40
_LEVELS_PER_NAT = 20


def _extract_letter_words() -> Column:
    return extract_words(F.lower(text_or_empty()), r"\p{L}[\p{L}\p{M}]*")


def _compute_feature_costs(docs: DataFrame, max_order: int) -> DataFrame:
    """Return ``lang``, ``feature`` and ``cost``, the negative log relative frequency within each language and order.

    N-gram counts are derived from the aggregated word counts, which have far fewer rows than the raw words.
    """
    words = docs.filter("lang IS NOT NULL").select(
        "lang", F.explode(_extract_letter_words()).alias("word")
    )
    words = write_scratch_table(words.groupBy("lang", "word").count(), "word-counts")
    word_chars = words.selectExpr(
        "lang", "count", "split(concat(' ', word, ' '), '') AS letters"
    )
    positions = word_chars.selectExpr(
        "*", "explode(sequence(1, size(letters))) AS place"
    )
    orders = positions.selectExpr(
        "*",
        f"explode(sequence(1, least({max_order}, size(letters) - place + 1))) AS order",
    )
    ngrams = orders.selectExpr(
        "lang",
        "order",
        "array_join(slice(letters, place, order), '') AS feature",
        "count",
    )
    ngrams = (
        ngrams.filter("feature != ' '")
        .groupBy("lang", "order", "feature")
        .agg(F.sum("count").alias("count"))
    )
    word_features = words.selectExpr(
        "lang", "0 AS order", f"concat('{_WORD_MARKER}', word) AS feature", "count"
    )
    counts = word_features.unionByName(write_scratch_table(ngrams, "gram-counts"))
    totals = counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
    with_totals = counts.join(
        measured(totals, F.octet_length("lang") + 32), ["lang", "order"]
    )
    return with_totals.selectExpr("lang", "feature", "ln(total / count) AS cost")


def _select_most_frequent(feature_costs: DataFrame, max_entries: int) -> pa.Table:
    """Select the most frequent entries, using a histogram to find the loosest cutoff within ``max_entries``."""
    eligible = feature_costs.filter(
        F.length("feature") <= _MAX_STORED_WORD_LENGTH + len(_WORD_MARKER)
    )
    binned = eligible.withColumn("level", F.floor(F.col("cost") * _LEVELS_PER_NAT))
    cumulative_count, cutoff = 0, -1
    for level, count in sorted(binned.groupBy("level").count().collect()):
        cumulative_count += count
        if cumulative_count <= max_entries:
            cutoff = level
    return (
        binned.filter(F.col("level") <= cutoff)
        .drop("level")
        .toArrow()
        .sort_by("feature")
    )


def _get_word_features(
    word: str, vocabulary: Mapping[str, int], max_order: int
) -> tuple[int, ...]:
    """Return the word's own feature id if it is known, otherwise the ids of its longest known n-grams."""
    if (word_id := vocabulary.get(_WORD_MARKER + word)) is not None:
        return (word_id,)
    padded = f" {word} "
    for order in range(max_order, 0, -1):
        ngrams = (
            padded[start : start + order] for start in range(len(padded) - order + 1)
        )
        if ngram_ids := tuple(
            feature_id
            for feature_id in map(vocabulary.get, ngrams)
            if feature_id is not None
        ):
            return ngram_ids
    return ()


@dataclass(frozen=True)
class LanguageModel:
    """A sparse feature-by-language matrix in CSR layout: feature ``f`` has entries ``offsets[f]:offsets[f + 1]``.

    An entry's gain is the feature's log frequency in that language minus the log frequency assumed for unseen features.
    """

    languages: Sequence[str]
    features: Mapping[str, int]
    offsets: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray
    longest_gram: int

    def _word_gains(self, word_features: Sequence[Sequence[int]]):
        """Yield one array per language with the mean gain of each word's features."""
        counts = np.fromiter(map(len, word_features), np.int64, len(word_features))
        feature_ids = np.fromiter(
            (feature_id for ids in word_features for feature_id in ids), np.int64
        )
        sizes = self.offsets[feature_ids + 1] - self.offsets[feature_ids]
        entries = expand_ranges(self.offsets[feature_ids], sizes)
        word_indices = np.repeat(
            np.repeat(np.arange(len(word_features)), counts), sizes
        )
        gains = self.entry_gains[entries] / counts[word_indices]
        language_ids = self.entry_languages[entries]
        for language_id in range(len(self.languages)):
            mask = language_ids == language_id
            yield np.bincount(
                word_indices[mask], gains[mask], minlength=len(word_features)
            )

    def decide(
        self, words: Words, word_features: Sequence[Sequence[int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for each text in a batch."""
        lengths = np.diff(words.offsets)
        labels = np.full(len(lengths), UNDETERMINED, object)
        scores = np.zeros(len(lengths))
        non_empty = np.flatnonzero(lengths)
        if self.languages and len(non_empty):
            starts = words.offsets[non_empty]
            totals = np.array(
                [
                    np.add.reduceat(gains[words.codes], starts)
                    for gains in self._word_gains(word_features)
                ]
            )
            labels[non_empty] = np.array(self.languages, object)[totals.argmax(axis=0)]
            # Words are not independent, so temper the softmax by the square root of the word count.
            scores[non_empty] = 1 / np.exp(
                (totals - totals.max(axis=0)) / np.sqrt(lengths[non_empty])
            ).sum(axis=0)
        return labels, scores


def fit_language_model(
    docs: DataFrame, max_order: int = 4, max_entries: int = 400_000
) -> LanguageModel:
    """Fit a model on the word and n-gram counts of every ``text`` with a non-null ``lang``.

    All features are counted, but the model keeps at most ``max_entries``, ranked by relative frequency within their
    language, and excludes words longer than 40 characters. This bounds the broadcast size. Pruned words back off to
    n-grams like unseen words.
    """
    entries = _select_most_frequent(
        _compute_feature_costs(docs, max_order), max_entries
    )
    languages = sorted(entries["lang"].unique().to_pylist())
    features = entries["feature"].combine_chunks().dictionary_encode()
    costs = entries["cost"].to_numpy()
    return LanguageModel(
        languages=languages,
        features={
            feature: feature_id
            for feature_id, feature in enumerate(features.dictionary.to_pylist())
        },
        offsets=lengths_to_offsets(np.bincount(features.indices.to_numpy())),
        entry_languages=pc.index_in(
            entries["lang"], pa.array(languages, pa.string())
        ).to_numpy(),
        entry_gains=costs.max(initial=0) + math.log(2) - costs,
        longest_gram=max_order,
    )


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for each row of ``docs``, based only on its full text.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model is empty.
    Ties go to the first language in sorted order. Rows with a null or duplicate id are scored like any other.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict_batches(batches: Batches) -> Batches:
        local_model = LanguageModel(**broadcast_model.value)
        feature_cache = WordCache(
            lambda words: (
                _get_word_features(word, local_model.features, local_model.longest_gram)
                for word in words
            )
        )
        for batch in batches:
            words = Words.of(batch["words"])
            labels, scores = local_model.decide(words, feature_cache(words.distinct))
            columns = {
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array(labels, pa.string()),
                "score": scores,
            }
            yield pa.record_batch(columns)

    tokenized = docs.select(
        F.col("doc_id").cast("bigint"), _extract_letter_words().alias("words")
    )
    return map_batches(
        tokenized, predict_batches, "doc_id bigint, lang_pred string, score double"
    )
