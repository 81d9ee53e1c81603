"""Null-safe arithmetic for derived features.

Operands are cast to double first, so integer columns cannot overflow. A null operand produces null
unless documented otherwise.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldstack.functions.sqltext import quote


def _number(name: str) -> Column:
    return F.expr(f"double({quote(name)})")


def ratio(numerator: str, denominator: str, on_zero: str = "null") -> Column:
    """Divide one column by another.

    Division by zero returns null, because a single infinity would corrupt downstream means and variances.
    With ``on_zero="inf"`` it returns a signed infinity instead, though 0/0 is still null.
    """
    if on_zero not in ("null", "inf"):
        raise ValueError(f"on_zero must be 'null' or 'inf', not {on_zero!r}")
    dividend = _number(numerator)
    divisor = _number(denominator)
    quotient = F.try_divide(dividend, divisor)
    if on_zero == "null":
        return quotient
    return F.when((divisor == 0) & (dividend != 0), dividend * float("inf")).otherwise(
        quotient
    )


def smoothed_ratio(numerator: str, denominator: str) -> Column:
    """Return ``numerator / (1 + denominator)``, for denominators that are often zero, such as counts."""
    return F.try_divide(_number(numerator), 1 + _number(denominator))


def difference(left: str, right: str) -> Column:
    """Return ``left - right``."""
    return _number(left) - _number(right)


def excess(value: str, limit: str) -> Column:
    """Return ``max(value - limit, 0)``, e.g. days past due, or 0 if either operand is null."""
    return F.greatest(difference(value, limit), F.lit(0.0))


def product(*factors: str) -> Column:
    """Return the product of the columns."""
    return reduce(operator.mul, map(_number, factors))


def log_transform(name: str) -> Column:
    """Apply ``ln(1 + x)`` to reduce right skew. The result is null for ``x <= -1``."""
    return F.log1p(_number(name))
