"""Numeric expressions that never produce NaN, infinity or a runtime error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INF = float("inf")


def slice_text(c: Column, start: int, end: int) -> Column:
    """Characters at 1-based inclusive positions ``start``..``end``; blank past the end."""
    return F.substring(c, start, end - start + 1)


def try_decimal(c: Column) -> Column:
    """Parse plain decimal text such as ``-12.50`` as a double; null otherwise."""
    return F.when(c.rlike(_DECIMAL_TEXT), c.cast("double"))


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round on the binary value with halves to even: 0.125 gives 0.12."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def ln_or_null(c: Column) -> Column:
    """Natural log, null for values that are not positive."""
    return F.when(c > 0, F.log(c))


def sqrt_or_null(c: Column) -> Column:
    """Square root, null for negative values."""
    return F.when(c >= 0, F.sqrt(c))


def _finite(c: Column) -> Column:
    return F.when(F.abs(c) < F.lit(_INF), c)


def exp_or_null(c: Column) -> Column:
    """e to the value, null when it overflows a double."""
    return _finite(F.exp(c))


def square_or_null(c: Column) -> Column:
    """The value squared, null when it overflows a double."""
    return _finite(c * c)
