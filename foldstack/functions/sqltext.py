"""Helpers for safely generating per-column SQL expressions.

Every ``Column`` method is a call into the JVM, which adds up to seconds on a table with hundreds of
columns. Operators on wide tables build SQL strings instead, and escape identifiers and literals with these helpers.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Constant = str | int | float | bool | list | None

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _.,:/?+()&-]*")


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Constant) -> str:
    """Format a constant as a SQL literal.

    Strings with special characters are hex-encoded, so escaping and variable substitution settings can't alter them.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, list):
        return f"array({literals_sql(value)})"
    return str(value)


def literals_sql(values: Iterable[Constant]) -> str:
    """Format constants as comma-separated SQL literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of alias to SQL expression into a list of columns."""
    return [F.expr(f"{expr} AS {quote(name)}") for name, expr in expressions.items()]


def inline_rows(rows: Iterable[Mapping[str, str]]) -> Column:
    """Explode each input row into the given rows, each a mapping of column name to SQL expression."""
    structs = (
        ", ".join(f"{literal(name)}, {expr}" for name, expr in row.items())
        for row in rows
    )
    return F.expr(
        "inline(array("
        + ", ".join(f"named_struct({fields})" for fields in structs)
        + "))"
    )
