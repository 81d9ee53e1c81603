"""Brute-force reference implementations that compute each report's expected output from ``(doc_id, text)`` rows."""

import hashlib
import re
import string
from collections import Counter, defaultdict

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def word_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def reference_licenses(rows):
    license_phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    for doc_id, text in rows:
        words = normalized_words(text)
        matches = [
            (start, label)
            for phrase, label in license_phrases.items()
            for start, ngram in enumerate(word_ngrams(words, len(phrase.split())))
            if " ".join(ngram) == phrase
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        yield doc_id, len(words), len(matches), min(starts, default=None), max(
            starts, default=None
        ), labels


def reference_quality(rows):
    for doc_id, text in rows:
        words, text = split_on_whitespace(text), text or ""
        trigram_counts = Counter(word_ngrams(words, 3))
        repeat_starts = [
            start
            for start, trigram in enumerate(word_ngrams(words, 3))
            if trigram_counts[trigram] > 1
        ]
        repeated_word_count = len(
            {start + offset for start in repeat_starts for offset in range(3)}
        )
        lines = [line for line in text.split("\n") if split_on_whitespace(line)]
        symbol_count = sum(map(text.count, "#*$%&|<>"))
        failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
        yield doc_id, len(words), sum(map(len, words)), symbol_count, len(lines) - len(
            set(lines)
        ), repeated_word_count, failed


def shingle_set(text):
    words = split_on_whitespace((text or "").translate(_LOWER))
    return set(word_ngrams(words, min(5, len(words)))) if words else set()


def near_duplicates(rows):
    shingle_sets = [shingle_set(text) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    valid_indices = [
        index
        for index, (doc_id, _) in enumerate(rows)
        if shingle_sets[index] and doc_id is not None
    ]
    for position, i in enumerate(valid_indices):
        for j in valid_indices[:position]:
            overlap = len(shingle_sets[i] & shingle_sets[j])
            if (
                100 * overlap
                >= 75 * (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
                and j not in components[i]
            ):
                merged = components[i] | components[j]
                for index in merged:
                    components[index] = merged
    for (doc_id, _), shingles, members in zip(rows, shingle_sets, components):
        component_id = min(rows[index][0] for index in members)
        yield doc_id, len(shingles), component_id, doc_id == component_id


def reference_contamination(rows, benchmark_items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := normalized_words(text):
            for ngram in word_ngrams(words, min(13, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = normalized_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for n in ngram_sizes:
            for start, ngram in enumerate(word_ngrams(words, n)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + n))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        digest = sha256(",".join(sorted(map(str, matched_item_ids))))
        yield doc_id, len(words), len(matched_positions), len(
            matched_item_ids
        ), digest, bool(matched_positions) and 20 * len(matched_positions) >= len(words)


def reference_repeated_substrings(rows, min_length=100):
    """Yield the expected substring deduplication results. IDs must be unique, except for duplicate rows and nulls."""
    seen_windows, removal_masks = set(), {}
    for doc_id, text in sorted(
        {row for row in rows if row[0] is not None}, key=lambda row: row[0]
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen_windows:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen_windows.add(window)
        removal_masks[doc_id, text] = removal_mask
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = removal_masks.get((doc_id, text), bytes(len(data)))
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), len(
            re.findall(b"\1+", removal_mask)
        ), sha256(retained_bytes)


def passes_luhn(digits):
    weighted_digits = "".join(
        str(int(digit) * (1 + index % 2)) for index, digit in enumerate(digits[::-1])
    )
    return sum(map(int, weighted_digits)) % 10 == 0


def reference_pii_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = [
        (match.start(), priority, pii_type, match.end())
        for priority, (pii_type, (pattern, is_valid)) in enumerate(detectors.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(pii_type, start, end) for start, _, pii_type, end in sorted(matches)]


def reference_pii(rows):
    for doc_id, text in rows:
        spans = reference_pii_spans(text)
        counts = Counter(pii_type for pii_type, _, _ in spans)
        digest = sha256(",".join(":".join(map(str, span)) for span in spans))
        yield doc_id, counts["email"], counts["ip"], counts["card"], counts[
            "phone"
        ], digest
