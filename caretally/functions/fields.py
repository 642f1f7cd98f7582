"""Parsing of the month, quantity, facility and care fields of an extract.

Unparseable fields return null and never raise an error, regardless of the session's ANSI mode.
The ``is_`` predicates return false for null.

The patterns below define what is valid. Those that allow arbitrary whitespace cost several times
as much as reading the field, so a regex-free fast path first tries the format of nearly all rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretally.functions.text import WHITE_SPACE, is_in
from caretally.model import STANDARD_CARE_CODES, STANDARD_CARE_TYPES

CODE_DIGITS = 7

_WHITESPACE_PATTERN = (
    "[" + "".join(f"\\x{{{ord(char):x}}}" for char in WHITE_SPACE) + "]"
)

# yyyyMM with a year of 0001 or later.
_MONTH_PATTERN = r"\A(?!0000)[0-9]{4}(?:0[1-9]|1[0-2])\z"
# Digits with an optional sign and optional surrounding whitespace.
_INTEGER_PATTERN = rf"\A{_WHITESPACE_PATTERN}*+([+-]?[0-9]++){_WHITESPACE_PATTERN}*+\z"
# A standard care code with optional surrounding whitespace.
_CARE_CODE_PATTERN = rf"\A{_WHITESPACE_PATTERN}*+(?:{'|'.join(STANDARD_CARE_CODES)}){_WHITESPACE_PATTERN}*+\z"
# The facility code, whitespace, and a single-line name that may be empty.
_FACILITY_PATTERN = rf"\A[0-9]{{{CODE_DIGITS}}}{_WHITESPACE_PATTERN}++([^\n]*+)\n?\z"

_MAX_SUBSTRING_LENGTH = 2**31 - 1


def _is_hex_digits(text: Column) -> Column:
    """Check for hexadecimal digits only, ruling out the signs and padding that a cast accepts."""
    return F.unhex(text).isNotNull()


def _is_digits(text: Column) -> Column:
    """Check whether the text contains only the digits 0 to 9 and fits in a 32-bit integer."""
    return _is_hex_digits(text) & text.try_cast("int").isNotNull()


def is_month(text: Column) -> Column:
    """Check whether the text is a six-digit yyyyMM month with a year of 0001 or later."""
    return text.isNotNull() & text.rlike(_MONTH_PATTERN)


def parse_month(text: Column) -> Column:
    """Parse yyyyMM as the first day of the month, e.g. ``202401`` as 2024-01-01."""
    year_month = text.try_cast("int")
    return F.when(
        is_month(text),
        F.make_date((year_month / 100).cast("int"), year_month % 100, F.lit(1)),
    )


def is_integer(text: Column) -> Column:
    """Check whether the text is an integer of any size; ``18.0`` and ``1_0`` are rejected."""
    return text.isNotNull() & (_is_digits(F.trim(text)) | text.rlike(_INTEGER_PATTERN))


def parse_quantity(text: Column) -> Column:
    """Parse the text as a 32-bit integer, ignoring surrounding whitespace."""
    unpadded = F.regexp_extract(text, _INTEGER_PATTERN, 1)
    digits = F.when(_is_hex_digits(F.trim(text)), text).when(
        text.rlike(_INTEGER_PATTERN), unpadded
    )
    return digits.try_cast("int")


def is_facility(text: Column) -> Column:
    """Check whether the text is a facility code followed by whitespace and a name."""
    has_separator = F.substring(text, CODE_DIGITS + 1, 1) == " "
    matches_fast_path = (
        has_separator & _is_digits(extract_facility_code(text)) & ~text.contains("\n")
    )
    return text.isNotNull() & (matches_fast_path | text.rlike(_FACILITY_PATTERN))


def extract_facility_code(text: Column) -> Column:
    """Extract the code from a field that passed :func:`is_facility`."""
    return F.substring(text, 1, CODE_DIGITS)


def extract_facility_name(text: Column) -> Column:
    """Extract the name from a field that passed :func:`is_facility`, keeping trailing spaces."""
    has_single_separator = F.substring(text, CODE_DIGITS + 2, 1).between("!", "~")
    name = F.substring(text, CODE_DIGITS + 2, _MAX_SUBSTRING_LENGTH)
    matches_fast_path = has_single_separator & ~text.endswith("\n")
    return F.when(matches_fast_path, name).otherwise(
        F.regexp_extract(text, _FACILITY_PATTERN, 1)
    )


def has_long_name(text: Column, max_length: int) -> Column:
    """Check whether the text is a well-formed facility whose name exceeds ``max_length``."""
    name = F.regexp_extract(text, _FACILITY_PATTERN, 1)
    return (
        text.isNotNull()
        & (F.octet_length(text) > max_length)
        & (F.length(name) > max_length)
    )


def is_standard_care(text: Column) -> Column:
    """Check whether the text is one of the seven standard care codes, with or without padding."""
    return text.isNotNull() & (
        is_in(text, STANDARD_CARE_CODES) | text.rlike(_CARE_CODE_PATTERN)
    )


def care_category(code: Column) -> Column:
    """Map a standard care code to its dashboard category. Other codes map to null."""
    map_args = [
        F.lit(item)
        for key, _, category in STANDARD_CARE_TYPES
        for item in (key, category)
    ]
    return F.try_element_at(F.create_map(*map_args), code)
