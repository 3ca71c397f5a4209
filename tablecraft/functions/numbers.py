"""Strict text-to-number parsing.

A cast alone would accept texts such as ``NaN``, ``Infinity`` or ``1d``; the
jobs here only take plain decimal numbers, so each value is checked against a
pattern before it is cast.  Under ANSI mode the cast can then never fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Whole number written with digits only.
WHOLE_PATTERN = r"^[0-9]{1,38}\z"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(text: Column | str) -> Column:
    """True when the text is a plain decimal number (NULL text gives false)."""
    return F.coalesce(_col(text).rlike(NUMBER_PATTERN), F.lit(False))


def strict_double(text: Column | str) -> Column:
    """The number as a double, NULL unless the text is a plain decimal number."""
    text = _col(text)
    return F.when(is_number(text), text.cast("double"))


def finite_double(text: Column | str) -> Column:
    """As :func:`strict_double`, but NULL when the value overflows to infinity."""
    value = strict_double(text)
    return F.when(F.abs(value) < F.lit(_INF), value)


def whole_number(text: Column | str, lo: int, hi: int) -> Column:
    """The digits-only number as a bigint when it lies in ``[lo, hi]``, else NULL."""
    text = _col(text)
    wide = F.when(F.coalesce(text.rlike(WHOLE_PATTERN), F.lit(False)), text.cast("decimal(38,0)"))
    return F.when((wide >= F.lit(lo)) & (wide <= F.lit(hi)), wide.cast("bigint"))


def signed_whole(text: Column | str) -> Column:
    """A signed whole number (``-?digits``) as a bigint; NULL for any other text or on overflow."""
    text = _col(text)
    wide = F.when(
        F.coalesce(text.rlike(r"^[+-]?[0-9]{1,38}\z"), F.lit(False)), text.cast("decimal(38,0)")
    )
    in_range = (wide >= F.lit(-(2**63))) & (wide <= F.lit(2**63 - 1))
    return F.when(in_range, wide.cast("bigint"))
