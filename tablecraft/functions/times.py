"""Timestamp parsing built from regular expressions and ``try_make_timestamp_ntz``.

Parsing through a zone-aware timestamp would shift clock times that fall in a
daylight-saving gap of the session time zone; assembling a ``timestamp_ntz``
from its parts keeps the local clock time exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations in calendar order, as written in access logs.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_LOG_STAMP = r"^\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"
_DAY_MONTH_YEAR = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_CLOCK = r"^([0-9]{1,2}):([0-9]{1,2}):([0-5]?[0-9])\z"


def _int_group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).cast("int")


def _make(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    return F.try_make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(8,6)"))


def log_timestamp(field: Column) -> Column:
    """``[dd/Mon/yyyy:HH:mm:ss`` as local clock time; NULL when unreadable."""
    ok = F.coalesce(field.rlike(_LOG_STAMP), F.lit(False))
    month_name = F.regexp_extract(field, _LOG_STAMP, 2)
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    month = F.array_position(months, month_name).cast("int")
    stamp = _make(
        _int_group(field, _LOG_STAMP, 3),
        month,
        _int_group(field, _LOG_STAMP, 1),
        _int_group(field, _LOG_STAMP, 4),
        _int_group(field, _LOG_STAMP, 5),
        _int_group(field, _LOG_STAMP, 6),
    )
    return F.when(ok & (month > 0), stamp)


def day_month_year_timestamp(date_text: Column, time_text: Column) -> Column:
    """``d/M/yyyy`` plus ``H:mm:ss`` (zero padding optional) as timestamp_ntz, else NULL."""
    ok = F.coalesce(date_text.rlike(_DAY_MONTH_YEAR) & time_text.rlike(_CLOCK), F.lit(False))
    stamp = _make(
        _int_group(date_text, _DAY_MONTH_YEAR, 3),
        _int_group(date_text, _DAY_MONTH_YEAR, 2),
        _int_group(date_text, _DAY_MONTH_YEAR, 1),
        _int_group(time_text, _CLOCK, 1),
        _int_group(time_text, _CLOCK, 2),
        _int_group(time_text, _CLOCK, 3),
    )
    return F.when(ok, stamp)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``, independent of any time zone.

    Built from the calendar fields, so a clock time inside a daylight-saving
    gap of the session time zone is not shifted.
    """
    day_us = F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(86_400_000_000)
    clock_us = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * F.lit(1_000_000)
    second_us = (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint")
    return day_us + clock_us + second_us


def whole_units_between(start: Column, end: Column, unit_seconds: int) -> Column:
    """Whole ``unit_seconds`` units from ``start`` to ``end`` (floor), zone-independent."""
    span = epoch_micros(end) - epoch_micros(start)
    return F.floor(span / F.lit(unit_seconds * 1_000_000)).cast("bigint")
