"""Expressions for parsing and mapping raw values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldstack.functions.sqltext import Constant, literal, quote

# Missing-value and boolean tokens used in the credit extracts. F and M are the two values of the gender code.
MISSING_TOKENS = ("", "NA", "XNA", "XPA", "XAP", "nan")
TRUE_TOKENS = ("Y", "F", "Yes", "True")
FALSE_TOKENS = ("N", "M", "No", "False")
BOOLEAN_TOKENS = dict.fromkeys(TRUE_TOKENS, True) | dict.fromkeys(FALSE_TOKENS, False)


def finite_or_null_sql(name: str) -> str:
    """Build the SQL for :func:`finite_or_null`. Spark orders NaN above infinity, so one comparison excludes both."""
    value = f"double({quote(name)})"
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return F.expr(finite_or_null_sql(name))


def mapping_sql(expr: str, mapping: Mapping[Constant, Constant]) -> str:
    """Build SQL that applies ``mapping`` to the SQL expression ``expr``. Unmapped values become null."""
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {expr} {branches} END" if mapping else "NULL"


def map_values(name: str, mapping: Mapping[Constant, Constant]) -> Column:
    """Apply ``mapping`` to a column. Unmapped values become null."""
    return F.expr(mapping_sql(quote(name), mapping))


def parse_boolean_token(name: str) -> Column:
    """Parse a string column as boolean, returning null for unrecognized tokens."""
    return map_values(name, BOOLEAN_TOKENS)


def null_safe_not_equal(name: str, value: Constant) -> Column:
    """Test for null-safe inequality, so that filtering out one value doesn't also drop nulls."""
    return F.expr(f"NOT ({quote(name)} <=> {literal(value)})")
