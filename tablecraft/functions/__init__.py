"""Column expressions shared by the jobs; all run inside the JVM."""

from tablecraft.functions.text import (
    characters,
    drop_prefix,
    emit_if,
    split_fields,
    split_outside_quotes,
    split_words,
)
from tablecraft.functions.numbers import finite_double, is_number, signed_whole, strict_double, whole_number
from tablecraft.functions.times import day_month_year_timestamp, epoch_micros, log_timestamp, whole_units_between

__all__ = [
    "characters",
    "drop_prefix",
    "emit_if",
    "split_fields",
    "split_outside_quotes",
    "split_words",
    "strict_double",
    "finite_double",
    "whole_number",
    "signed_whole",
    "is_number",
    "log_timestamp",
    "day_month_year_timestamp",
    "epoch_micros",
    "whole_units_between",
]
