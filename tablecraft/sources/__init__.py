"""Typed access to the raw landing tables and generic line sources."""

from tablecraft.sources.tables import RAW_SCHEMAS, read_raw, raw_path
from tablecraft.sources.lines import read_delimited, read_lines

__all__ = [
    "RAW_SCHEMAS",
    "read_raw",
    "raw_path",
    "read_delimited",
    "read_lines",
]
