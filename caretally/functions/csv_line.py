"""Strict parsing of a single CSV line.

Spark's CSV parser is lenient: it closes unterminated quotes on truncated lines, accepts stray
quotes and drops some NUL characters. A load must reject malformed lines and preserve valid ones
byte for byte, so lines are split with string functions instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretally.functions.text import is_in

# Field values that are read as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "nan")

# A quoted field with its inner quotes doubled, or an unquoted field with no quotes or commas.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_BARE = r'[^",]*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED}"|{_BARE})'
# One field of a valid line and its trailing comma. The capture group excludes enclosing quotes.
_FIELD_CONTENT_PATTERN = rf'\G"?+((?<="){_QUOTED}|{_BARE})"?+,'


def parse_simple_quoted_fields(line: Column, num_fields: int) -> Column:
    """Parse a line of ``num_fields`` quoted fields with no embedded quotes; otherwise return null.

    Most published lines have this format, and this is much faster than :func:`parse_escaped_fields`.
    """
    line_bytes = line.cast("binary")
    fields = F.split(
        F.substring(line_bytes, 2, F.octet_length(line_bytes) - 2).cast("string"), '","'
    )
    has_expected_format = (
        line.startswith('"') & line.endswith('"') & (F.size(fields) == num_fields)
    )
    return F.when(has_expected_format & ~F.array_join(fields, "").contains('"'), fields)


def is_valid_record(line: Column, num_fields: int) -> Column:
    """Check whether the line consists of exactly ``num_fields`` well-formed fields."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z")


def has_odd_quotes(line: Column) -> Column:
    """Check for an odd number of quotes, meaning the line opens or closes a multi-line field."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def count_fields(text: Column) -> Column:
    """Count the fields in the text, or return null if any is malformed."""
    masked = F.regexp_replace(text, rf'"{_QUOTED}"|[^",]++', "x")
    comma_count = F.length(masked) - F.length(F.replace(masked, F.lit(",")))
    return F.when(~masked.contains("xx") & ~masked.contains('"'), comma_count + 1)


def parse_escaped_fields(line: Column, num_fields: int) -> Column:
    """Parse ``num_fields`` fields, leaving quotes escaped. Return null for an invalid line."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN), 1
    )
    return F.when(is_valid_record(line, num_fields), fields)


def unescape(value: Column) -> Column:
    return F.replace(value, F.lit('""'), F.lit('"'))


def replace_null_tokens(
    value: Column, null_tokens: Sequence[str] = NULL_TOKENS
) -> Column:
    """Replace values listed in ``null_tokens`` with null."""
    return F.when(~is_in(value, null_tokens), value)
