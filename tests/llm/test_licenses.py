"""Tests for license detection on edited notices and on similar text that should not match."""

import pytest

from foldstack.llm.licenses import TEMPLATES, LicenseTemplate, scan_licenses
from tests.llm.brute_force import normalized_words
from tests.llm.texts import make_partitioned_df, words

MIT_LICENSE_WORDS = normalized_words(
    next(
        template.text
        for template in TEMPLATES
        if template.text.startswith("Permission is hereby")
    )
)


def collect_license_spans(spark, texts, **options):
    scanned_df = scan_licenses(
        make_partitioned_df(spark, enumerate(map(" ".join, texts))), **options
    ).orderBy("doc_id")
    return [
        [(span.label, span.start, span.end, span.score) for span in row.spans]
        for row in scanned_df.collect()
    ]


def test_matches_edited_notices_across_nearby_alignment_diagonals(spark):
    num_words = len(MIT_LICENSE_WORDS)
    texts = [
        [*words(7, 1), *MIT_LICENSE_WORDS, *words(5, 2)],
        [*MIT_LICENSE_WORDS[:9], "and", "for", "ever", *MIT_LICENSE_WORDS[9:]],
        [
            *MIT_LICENSE_WORDS[:9],
            *MIT_LICENSE_WORDS[11:20],
            "wholly",
            *MIT_LICENSE_WORDS[20:],
        ],
        [*MIT_LICENSE_WORDS, *MIT_LICENSE_WORDS],
        MIT_LICENSE_WORDS[: num_words // 2],
        [
            *MIT_LICENSE_WORDS[: num_words // 2],
            *words(40, 3),
            *MIT_LICENSE_WORDS[num_words // 2 :],
        ],
        [*MIT_LICENSE_WORDS[num_words // 2 :], *MIT_LICENSE_WORDS[: num_words // 2]],
    ]
    assert collect_license_spans(spark, texts) == [
        [("mit", 7, 7 + num_words, 1)],
        [("mit", 0, num_words + 3, 1)],
        [("mit", 0, num_words - 1, (num_words - 2) / num_words)],
        [("mit", 0, num_words, 1), ("mit", num_words, 2 * num_words, 1)],
        [],
        [],
        [],
    ]


def test_exact_template_reports_overlapping_matches_and_allows_no_gaps(spark):
    texts = ["la la la la la".split(), "la la la x la la la".split()]
    assert collect_license_spans(
        spark, texts, templates=[LicenseTemplate("song", "La la, la la")]
    ) == [
        [("song", 0, 4, 1), ("song", 1, 5, 1)],
        [],
    ]
    assert collect_license_spans(spark, texts, templates=[]) == [[], []]


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(
            make_partitioned_df(spark, []), [LicenseTemplate("gpl", "GPL v3")]
        )
