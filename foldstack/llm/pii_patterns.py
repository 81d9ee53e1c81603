"""Regex-based PII detection with checksum and range validation for email and IP addresses, card and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labeled text range in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_card_number(text: str) -> bool:
    """Return whether the text contains 14 to 19 digits that pass the Luhn check."""
    digits = _digits(text)
    weighted = (
        sum(divmod(int(digit) << (index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(weighted) % 10 == 0


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


# Maps each PII kind to (prefilter, pattern, validator). A pattern's second alternative, if any, consumes runs in which
# no match can start, which keeps the search linear on very long runs.
_RULES = {
    "email": (
        "@",
        re.compile(
            r"(?P<found>[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": (
        r"\.[0-9]",
        re.compile(r"(?P<found>[0-9]+(?:\.[0-9]+){3})|[0-9]+"),
        _is_ip_address,
    ),
    "card": ("", re.compile(r"(?P<found>[0-9](?:[ -]?[0-9])++)"), is_card_number),
    "phone": (
        r"\+",
        re.compile(r"(?P<found>\+[0-9][ ().0-9-]+[0-9])"),
        lambda text: 10 <= len(_digits(text)) <= 15,
    ),
}

PATTERN_KINDS = tuple(_RULES)


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, sorted by start, then by ``PATTERN_KINDS`` order."""
    spans = [
        Span(kind, *match.span())
        for kind, (prefilter, pattern, is_valid) in _RULES.items()
        if re.search(prefilter, text)
        for match in pattern.finditer(text)
        if match["found"] and is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)
