"""Strict parsing and type casting of individual CSV lines.

Spark's CSV reader is lenient about malformed quotes and numbers. Ingestion must instead reject each
invalid line with a reason, so these expressions accept only a strict format for each value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldstack.functions.sqltext import literals_sql, quote
from foldstack.functions.values import BOOLEAN_TOKENS, mapping_sql

# A field is either fully quoted with inner quotes doubled, or has no quotes. The possessive quantifiers keep
# the match iterative, so that a very long line can't overflow the stack.
_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'

# Accepted input format for each data type.
TYPE_PATTERNS = {
    "bigint": "-?[0-9]++",
    "double": "-?[0-9]++(?:[.][0-9]++)?",
    "timestamp_ntz": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?",
}


def full_match_sql(expr: str, pattern: str) -> str:
    """Build a SQL predicate that checks whether the SQL expression ``expr`` fully matches a regex."""
    return rf"{expr} RLIKE r'\A(?:{pattern})\z'"


def split_fields(name: str) -> Column:
    """Split a CSV line into an array of unquoted fields, or return null if its quoting is malformed."""
    line = quote(name)
    unquoted = """if(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    return F.expr(
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {full_match_sql(line, f"(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+")}
        THEN transform(regexp_extract_all(concat({line}, ','), r'({_FIELD_PATTERN}),', 1), f -> {unquoted}) END"""
    )


def null_if_missing_sql(expr: str, missing_tokens: Sequence[str]) -> str:
    """Build SQL that returns the SQL expression ``expr``, or null if it is a missing-value token."""
    return f"if({expr} IN ({literals_sql(missing_tokens)}), NULL, {expr})"


def try_cast_sql(expr: str, type_name: str) -> str:
    """Build SQL that casts the SQL expression ``expr`` to ``type_name``, returning null for invalid values."""
    if type_name == "string":
        return expr
    if type_name == "boolean":
        return mapping_sql(expr, BOOLEAN_TOKENS)
    return f"if({full_match_sql(expr, TYPE_PATTERNS[type_name])}, try_cast({expr} AS {type_name}), NULL)"
