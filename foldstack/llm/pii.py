"""PII detection and redaction using regex patterns, plus a conditional random field (CRF) for ambiguous cases.

The tagger labels each word in a line based on its shape and context. It detects national phone numbers, social security
numbers, credentials, IPv6 addresses, obfuscated email addresses and names that follow a title, and distinguishes them
from dates, versions and checksums. No shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldstack.llm.batches import Batches, WordCache, Words, map_batches
from foldstack.llm.corpus import SPACED_WORD
from foldstack.llm.crf import Crf, PackedSequences, Shape
from foldstack.llm.pii_examples import SPAN_TYPE
from foldstack.llm.pii_patterns import Span, pattern_spans

# Context keywords that indicate what kind of value follows, grouped by role.
CUES = {
    "title": ("mr", "mrs", "ms", "dr", "prof"),
    "phone": ("phone", "tel", "telephone", "mobile", "fax", "call"),
    "secret": ("token", "password", "passwd", "secret", "key", "apikey", "bearer"),
    "email": ("email", "e-mail", "contact"),
    "ssn": ("ssn",),
    "domain": ("com", "org", "net", "edu", "gov"),
}

_ROLE_BY_CUE = {word: role for role, words in CUES.items() for word in words}
_WORD_PATTERN = re.compile(SPACED_WORD)
_OPENING, _CLOSING = "\"'`<", "\"'`>.,;:!?#*$%&"
_CHAR_CLASSES = [
    (re.compile(pattern), symbol)
    for pattern, symbol in ((r"[^\W\d_]+", "a"), (r"\d", "9"), ("9{5,}", "9+"))
]
_FEATURE_PATTERNS = {
    "digit": re.compile(r"\d"),
    "mixed": re.compile(r"[^\W\d_]\d|\d[^\W\d_]"),
    "at": re.compile(r".@."),
    "spelled": re.compile(r"[\[(](?:at|dot)[\])]", re.IGNORECASE),
    "colons": re.compile(r"^[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){3,7}$", re.IGNORECASE),
}
_MAX_OUTLINE_LENGTH = 14
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def word_shape(word: str) -> Shape:
    """Extract a word's features: case or character-class outline, length, punctuation and cue role."""
    left_stripped = word.lstrip(_OPENING)
    stripped = left_stripped.rstrip(_CLOSING)
    features = [
        "word",
        f"length:{min(len(stripped).bit_length(), 6)}",
        f"closed:{left_stripped[len(stripped) : len(stripped) + 1]}",
    ]
    if len(left_stripped) < len(word):
        features.append("quoted")
    if stripped.isalpha():
        features.append(
            "lower"
            if stripped.islower()
            else "upper" if stripped.isupper() else "capital"
        )
    else:
        outline = stripped
        for pattern, symbol in _CHAR_CLASSES:
            outline = pattern.sub(symbol, outline)
        features.append(
            f"outline:{outline}" if len(outline) <= _MAX_OUTLINE_LENGTH else "tangled"
        )
        features.extend(
            name
            for name, pattern in _FEATURE_PATTERNS.items()
            if pattern.search(stripped)
        )
    if role := _ROLE_BY_CUE.get(stripped.lower().rpartition("_")[2]):
        features.extend(
            [f"cue:{role}", f"cue:{role}:{stripped.istitle()}:{features[2]}"]
        )
    return tuple(features)


def _trim_span(kind: str, text: str, start: int, end: int) -> Span:
    """Return the span with surrounding quotes and punctuation trimmed."""
    left_stripped = text[start:end].lstrip(_OPENING)
    return Span(
        kind,
        end - len(left_stripped),
        end - len(left_stripped) + len(left_stripped.rstrip(_CLOSING)),
    )


class _LineFeaturizer:
    """Converts batches of texts into one sequence of word shapes per line, caching the shape of each word.

    If ``known_features`` is given, all other features are dropped, which bounds the number of distinct shapes.
    """

    def __init__(self, known_features: dict[str, int] | None = None):
        self._numbers: dict[Shape, int] = {}
        self._known = known_features
        self._shape_numbers = WordCache(
            lambda words: map(self._number, map(word_shape, words))
        )

    def _number(self, shape: Shape) -> int:
        if self._known is not None and shape not in self._numbers:
            shape = tuple(name for name in shape if name in self._known)
        return self._numbers.setdefault(shape, len(self._numbers))

    def __call__(self, texts: pa.Array) -> tuple[PackedSequences, np.ndarray]:
        """Return the packed sequences and each text's offset into the flattened words."""
        lines = pc.split_pattern(texts, "\n")
        words = Words.between_spaces(lines.flatten())
        shape_ids, codes = np.unique(
            np.array(self._shape_numbers(words.distinct), np.int32), return_inverse=True
        )
        shapes = list(self._numbers)
        sequences = PackedSequences(
            [shapes[shape_id] for shape_id in shape_ids],
            codes[words.codes],
            words.offsets,
        )
        return sequences, words.offsets[lines.offsets.to_numpy()]


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF tagger. Label 0 is non-PII text, and label ``n`` is ``kinds[n - 1]``."""

    kinds: Sequence[str]
    crf: Crf

    @classmethod
    def fit(
        cls, labeled_df: DataFrame, max_rows: int = 5_000, max_chars: int = 2_000
    ) -> "PiiTagger":
        """Train on rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``), as in ``generate_example_table``.

        Training uses a hash-based sample of at most ``max_rows`` rows with 1 to ``max_chars`` characters each.
        Null ``spans`` are treated as empty.
        """
        eligible_df = labeled_df.select("text", "spans").filter(
            F.length("text").between(1, max_chars)
        )
        rows = (
            eligible_df.orderBy(F.xxhash64("text", "spans")).limit(max_rows).collect()
        )
        valid_spans = [
            [span for span in row.spans or [] if span and None not in span]
            for row in rows
        ]
        kinds = sorted({span.kind for spans in valid_spans for span in spans})

        def get_label(word: re.Match, spans: Sequence[Span]) -> int:
            return next(
                (
                    kinds.index(s.kind) + 1
                    for s in spans
                    if s.start < word.end() and word.start() < s.end
                ),
                0,
            )

        labels = [
            get_label(word, spans)
            for row, spans in zip(rows, valid_spans)
            for word in _WORD_PATTERN.finditer(row.text)
        ]
        sequences, _ = _LineFeaturizer()(
            pa.array([row.text for row in rows], pa.string())
        )
        return cls(
            kinds, Crf.fit(sequences, np.array(labels, np.int64), len(kinds) + 1)
        )

    def _spans(self, text: str, labels: np.ndarray) -> Iterator[Span]:
        """Yield a span for each run of consecutive words on a line that share a PII label."""
        labels, line_start = iter(labels.tolist()), 0
        for line in text.split("\n"):
            words = _WORD_PATTERN.finditer(text, line_start, line_start + len(line))
            for label, run in groupby(zip(words, labels), key=lambda pair: pair[1]):
                if label:
                    matches = [word for word, _ in run]
                    span = _trim_span(
                        self.kinds[label - 1],
                        text,
                        matches[0].start(),
                        matches[-1].end(),
                    )
                    if span.start < span.end:
                        yield span
            line_start += len(line) + 1

    def reader(self):
        """Return a function that predicts the PII spans of each text in a batch. Create one per task."""
        featurizer = _LineFeaturizer(self.crf.features)

        def predict_spans(texts: pa.Array) -> list[list[Span]]:
            sequences, offsets = featurizer(texts)
            labels = self.crf.viterbi(sequences)
            spans_by_row = [[] for _ in range(len(texts))]
            for row in np.unique(
                np.searchsorted(offsets, np.flatnonzero(labels), side="right") - 1
            ):
                spans_by_row[row] = list(
                    self._spans(
                        texts[row].as_py(), labels[offsets[row] : offsets[row + 1]]
                    )
                )
            return spans_by_row

        return predict_spans


def _merge_spans(text: str, certain: list[Span], tagged: list[Span]) -> list[Span]:
    """Return the regex spans (``certain``) plus the ``tagged`` spans that don't overlap them, sorted by start."""
    if certain and tagged:
        covered = np.zeros(len(text), bool)
        for span in certain:
            covered[span.start : span.end] = True
        tagged = [span for span in tagged if not covered[span.start : span.end].any()]
    return sorted(certain + tagged, key=lambda span: span.start)


def _scan_batches(
    batches: Batches, tagger: PiiTagger
) -> Iterator[tuple[pa.RecordBatch, list, list, list]]:
    """Yield each batch with its texts, their regex spans, and their merged regex and tagger spans."""
    predict_spans = tagger.reader()
    for batch in batches:
        texts = batch["text"].to_pylist()
        regex_spans = [pattern_spans(text or "") for text in texts]
        yield batch, texts, regex_spans, list(
            map(
                _merge_spans,
                texts,
                regex_spans,
                predict_spans(batch["text"].fill_null("")),
            )
        )


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Return ``doc_id``, ``pattern_spans`` (regex only) and ``spans`` (regex and tagger) for each row of ``docs``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by start, then by
    ``PATTERN_KINDS`` order. Null or empty texts have no spans. Rows with a null or duplicate id are scanned as usual.
    """

    def detect_spans(batches: Batches) -> Batches:
        for batch, _, regex_spans, spans in _scan_batches(batches, tagger):
            columns = {
                "pattern_spans": pa.array(regex_spans, _SPANS_ARROW_TYPE),
                "spans": pa.array(spans, _SPANS_ARROW_TYPE),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"]} | columns)

    input_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    return map_batches(
        input_df,
        detect_spans,
        f"doc_id bigint, pattern_spans {SPAN_TYPE}, spans {SPAN_TYPE}",
    )


def _redact_text(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def redact_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each span detected by :func:`find_pii` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. All rows and other columns are preserved, and null
    texts remain null.
    """

    def redact_batches(batches: Batches) -> Batches:
        for batch, texts, _, spans_by_row in _scan_batches(batches, tagger):
            redacted = [
                _redact_text(text, spans) if spans else text
                for text, spans in zip(texts, spans_by_row)
            ]
            yield pa.record_batch(
                {"text": pa.array(redacted, pa.string()), "row": batch["row"]}
            )

    packed_df = docs.select(
        "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    schema = StructType.fromDDL("text string").add(packed_df.schema["row"])
    redacted_row = F.col("row").withField("text", F.col("text")).alias("row")
    return (
        map_batches(packed_df, redact_batches, schema)
        .select(redacted_row)
        .select("row.*")
    )
