"""Whitespace trimming, length checks and comparison keys for string columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the four ASCII separator control characters U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

# Accented lowercase Portuguese letters and their unaccented equivalents.
_ACCENTED = "áàâãäçéèêëíìîïñóòôõöúùûü"
_UNACCENTED = "aaaaaceeeeiiiinooooouuuu"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace.

    Trimming against a set of characters is slow, so it is only used for the few values that do
    not start and end with a printable ASCII character after plain spaces are trimmed.
    """
    trimmed = F.trim(text)
    last_byte = F.substring(trimmed.cast("binary"), -1, 1)
    has_printable_ends = trimmed.between("!", "~") & last_byte.between(
        F.lit(b"!"), F.lit(b"~")
    )
    return F.when(has_printable_ends, trimmed).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def longer_than(text: Column, max_length: int) -> Column:
    """Check whether the text exceeds ``max_length`` code points. Null input returns null.

    The byte length is available without a scan and short-circuits the check for most values.
    """
    return (F.octet_length(text) > max_length) & (F.length(text) > max_length)


def is_in(text: Column, values: Sequence[str]) -> Column:
    """Test membership like ``isin``, but compile to a loop to keep per-row generated code small."""
    return F.array_contains(F.lit(list(values)).cast("array<string>"), text)


def caseless(text: Column) -> Column:
    """Return a comparison key matching a collation that ignores case and trailing spaces."""
    return F.lower(F.rtrim(text))


def words(text: Column) -> Column:
    """Tokenise the text into sorted, distinct lowercase words without accents or punctuation."""
    normalised = F.translate(F.lower(text), _ACCENTED, _UNACCENTED)
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]+"), 0))
    )


def hash_columns(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns, with null flags because ``xxhash64`` skips nulls."""
    return F.xxhash64(F.lit(seed), *map(F.isnull, columns), *columns)


def digest(value: Column) -> Column:
    """Return a 32-byte SHA-256 digest of an array or struct, to shuffle instead of the value."""
    return F.unhex(F.sha2(F.to_json(value), 256))
