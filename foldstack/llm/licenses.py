"""License notice detection by diagonal voting.

Documents are joined to templates on rolling word-trigram hashes. Each hit votes for its diagonal: the document position
minus the template position. An unmodified notice has all its hits on one diagonal, while each inserted or deleted word
shifts the remaining hits to an adjacent one. Nearby diagonals are therefore merged into bands, and each band is
verified against the template's words. Only the hits are shuffled, never the document text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldstack.llm.corpus import (
    normalized_words,
    count_normalized_words,
    ngram_hash,
    with_join_hint,
    row_key,
    explode_word_positions,
)
from foldstack.sources.tables import create_small_dataframe

NGRAM_WORDS = 3


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a license. ``min_score`` is the fraction of its words that a span must contain, in order.

    With the default of 1, the words must be consecutive and every occurrence is reported.
    """

    label: str
    text: str
    min_score: float = 1.0


BASE_PHRASES = (
    LicenseTemplate("mit", "under the mit license"),
    LicenseTemplate("apache-2", "apache license version 2"),
    LicenseTemplate("cc-by-nc", "cc by nc"),
)

# Common short names of public licenses and their standard notice text.
TEMPLATES = BASE_PHRASES + (
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        min_score=0.7,
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        min_score=0.8,
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        min_score=0.7,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        min_score=0.7,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        min_score=0.7,
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        min_score=0.8,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        min_score=0.8,
    ),
)


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return one row per template n-gram, with its position, words and hash."""
    rows = [
        (index, t.label, t.text, float(t.min_score))
        for index, t in enumerate(templates)
    ]
    template_df = create_small_dataframe(
        spark, rows, "template int, label string, text string, min_score double"
    )
    template_df = template_df.withColumn("words", normalized_words())
    if short_template := template_df.filter(F.size("words") < NGRAM_WORDS).first():
        raise ValueError(
            f"A template needs {NGRAM_WORDS} words or more: {short_template.text!r}"
        )
    ngrams = template_df.select(
        "*", F.explode(F.sequence(F.lit(0), F.size("words") - NGRAM_WORDS)).alias("at")
    ).select(
        F.struct(
            "template", "label", "min_score", F.size("words").alias("length")
        ).alias("notice"),
        "at",
        ngram_hash(NGRAM_WORDS, "at").alias("hash"),
        F.slice("words", F.col("at") + 1, NGRAM_WORDS).alias("expected"),
    )
    return with_join_hint(
        ngrams, size=40 * sum(len(template.text) for template in templates)
    )


def _group_hits_by_diagonal(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Group ``hits`` by document, template and diagonal, dropping diagonals with too few hits as chance matches."""
    doc_ngrams = explode_word_positions(docs).withColumn(
        "hash", ngram_hash(NGRAM_WORDS)
    )
    hits = doc_ngrams.join(_build_template_ngrams(docs.sparkSession, templates), "hash")
    words_match = F.slice("words", F.col("place") + 1, NGRAM_WORDS) == F.col("expected")
    hit = F.struct("place", "at", words_match.alias("same_words"))
    votes = hits.select(
        "key", "notice", F.expr("place - at AS diagonal"), hit.alias("hit")
    )
    diagonals = votes.groupBy("key", "notice", "diagonal").agg(
        F.collect_set("hit").alias("hits")
    )
    num_ngrams = F.col("notice.length") - (NGRAM_WORDS - 1)
    min_hits = F.when(F.col("notice.min_score") >= 1, num_ngrams).otherwise(
        F.least(num_ngrams, F.lit(2))
    )
    return diagonals.filter(F.size("hits") >= min_hits)


def _merge_diagonals(diagonals: DataFrame, max_gap: int) -> DataFrame:
    """Merge diagonals at most ``max_gap`` apart into bands, for templates that allow fuzzy matches."""
    window = Window.partitionBy("key", "notice").orderBy("diagonal")
    same_band = (F.col("diagonal") - F.lag("diagonal").over(window) <= max_gap) & (
        F.col("notice.min_score") < 1
    )
    flagged = diagonals.withColumn("opens", F.when(same_band, 0).otherwise(1))
    banded = flagged.withColumn("band", F.sum("opens").over(window))
    return banded.groupBy("key", "notice", "band").agg(
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits")
    )


def _verify_span(hits: Column) -> Column:
    """Chain hits into a span, skipping hash collisions and counting the words matched in order in both texts."""

    def make_span(
        start: Column, end: Column, template_end: Column, matched: Column
    ) -> Column:
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            template_end.alias("at"),
            matched.alias("matched"),
        )

    def extend_span(acc: Column, hit: Column) -> Column:
        end = hit.place + NGRAM_WORDS
        template_end = hit.at + NGRAM_WORDS
        num_new_words = F.least(
            F.lit(NGRAM_WORDS), end - acc.end, template_end - acc.at
        )
        extended = make_span(
            F.coalesce(acc.start, hit.place),
            end,
            template_end,
            acc.matched + num_new_words,
        )
        return F.when(hit.same_words & (num_new_words > 0), extended).otherwise(acc)

    return F.aggregate(
        hits,
        make_span(F.lit(None).cast("int"), F.lit(0), F.lit(0), F.lit(0)),
        extend_span,
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES, max_gap: int = 6
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``spans`` (detected notices, in text order) for each row of ``docs``.

    Each span has ``start`` and ``end`` (zero-based word offsets, end exclusive), the ``template`` index, its ``label``,
    and a ``score``, the fraction of the template's words matched. Fuzzy matches tolerate up to ``max_gap`` consecutive
    inserted or deleted words. ASCII case and punctuation are ignored.

    Null or empty text has no words and no spans. Rows with a null or duplicate id are scanned like any other.
    """
    bands = _merge_diagonals(
        _group_hits_by_diagonal(docs, templates), max_gap
    ).withColumn("found", _verify_span(F.col("hits")))
    scored = bands.withColumn("score", F.expr("found.matched / notice.length")).filter(
        "score >= notice.min_score"
    )
    span = F.struct(
        "found.start", "found.end", "notice.template", "notice.label", "score"
    )
    spans = scored.groupBy("key").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    result = docs.select(row_key(), count_normalized_words().alias("n_words")).join(
        spans.hint("merge"), "key", "left"
    )
    return result.select(
        "key.doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )
