"""Extract lines, fields and regex groups from text. Line feed is the only line terminator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_group(text: Column, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match of ``pattern``, or an empty string if there is no match."""
    return F.regexp_extract(text, pattern, group)


def first_line_with(text: Column, substring: str) -> Column:
    """Return the first line containing ``substring``, or an empty string if there is none."""
    return extract_group(text, rf"(?md)^(?=.*?\Q{substring}\E).*", 0)


def first_line_without(text: Column, substring: str) -> Column:
    """Return the first line not containing ``substring``, or an empty string if there is none."""
    return extract_group(text, rf"(?md)^(?!.*?\Q{substring}\E).*", 0)


def line_after(text: Column, label: str) -> Column:
    """Return the line after the first line equal to ``label``, or an empty string if there is none."""
    return extract_group(text, rf"(?md)^\Q{label}\E\n(.*)")


def field(line: Column, position: int) -> Column:
    """Return the whitespace-delimited field at the 1-based ``position``, or an empty string if it is missing."""
    return extract_group(line, rf"\A\s*+(?:\S++\s++){{{position - 1}}}(\S+)")


def parse_integer(text: Column, data_type: str = "bigint", suffix: str = "") -> Column:
    """Parse ASCII digits followed by ``suffix`` as an integer, returning null on invalid input or overflow."""
    return extract_group(text, rf"\A(\d+)\Q{suffix}\E\z").try_cast(data_type)
