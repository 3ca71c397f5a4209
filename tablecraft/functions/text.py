"""String-splitting expressions with exact, documented semantics."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A space splits a log line only when an even number of double quotes follows
# it up to the end of the line, i.e. when it is not inside a quoted request.
OUTSIDE_QUOTES_SPACE = ' (?=(?:[^"]*"[^"]*")*[^"]*$)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(line: Column | str) -> Column:
    """Tokens of a line split at every single space character.

    Leading and inner empty tokens are kept, trailing empty tokens dropped:
    ``" p  q  "`` gives ``["", "p", "", "q"]``, an empty line gives ``[""]`` and
    a line of only spaces gives ``[]``.  Tabs, case and punctuation are untouched.
    """
    line = _col(line)
    trimmed = F.regexp_replace(line, r" +\z", "")
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_fields(value: Column | str, sep: str, keep_trailing: bool = True) -> Column:
    """Split at a literal separator.

    With ``keep_trailing`` every field counts, trailing empty ones included;
    otherwise trailing empty fields are dropped as a JVM ``String.split`` does.
    """
    value = _col(value)
    pattern = re.escape(sep)
    if keep_trailing:
        return F.split(value, pattern, -1)
    trimmed = F.regexp_replace(value, f"(?:{pattern})+\\z", "")
    return (
        F.when(value == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pattern, -1))
    )


# Marker written in place of separating spaces by the linear split below.
_MARK = "\u0001"


def split_outside_quotes(line: Column | str) -> Column:
    """Fields of a log line: split at spaces outside double quotes; empty fields kept.

    A space separates fields when an even number of double quotes follows it
    up to the end of the line.  Cutting the line at its quotes gives segments
    ``0..m``; a space in segment ``j`` has ``m - j`` quotes after it, so the
    spaces of every segment with even ``m - j`` are marked and the line is
    split at the marks.  This is linear in the line length, unlike the
    equivalent look-ahead pattern, which rescans the rest of the line at every
    space; that pattern is still used for the rare line that already holds
    the marker character.
    """
    line = _col(line)
    segs = F.split(line, '"', -1)
    last = F.size(segs) - 1
    marked = F.transform(
        segs,
        lambda seg, j: F.when((last - j) % 2 == 0, F.replace(seg, F.lit(" "), F.lit(_MARK))).otherwise(seg),
    )
    linear = F.split(F.array_join(marked, '"'), _MARK, -1)
    return F.when(F.instr(line, _MARK) > 0, F.split(line, OUTSIDE_QUOTES_SPACE, -1)).otherwise(linear)


def characters(value: Column | str) -> Column:
    """The Unicode code points of a string as an array of one-character strings.

    A character outside the Basic Multilingual Plane (an emoji) stays whole.
    """
    return F.regexp_extract_all(_col(value), F.lit("(?s)(.)"), 1)


def drop_prefix(value: Column | str, n: int) -> Column:
    """The string without its first ``n`` characters."""
    return F.substr(_col(value), F.lit(n + 1))


def emit_if(row: Column, keep) -> Column:
    """A generator yielding ``row``'s fields as columns when ``keep(row)`` holds, else nothing.

    Use with ``select(..., emit_if(...))``.  Parsing jobs keep valid lines this
    way instead of with a filter on parsed values: a filter would be pushed
    below any repartition, and with its parse expression inlined, evaluated
    before the lines are spread over tasks, once per reference.
    """
    return F.inline(F.filter(F.array(row), keep))
