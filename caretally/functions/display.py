"""Number and timestamp formatting for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_total(total: Column) -> Column:
    """Format a total with dots as thousands separators, e.g. ``1234567`` as ``1.234.567``."""
    return F.translate(F.format_number(total, 0), ",", ".")


def format_rate(rate: Column) -> Column:
    """Format a percentage to one decimal place, e.g. ``6.25`` as ``6.2%``.

    The exact binary value is rounded half to even, and ``-0.0`` is normalised to ``0.0``.
    """
    formatted = F.translate(F.format_number(rate, 1), ",", "")
    return F.concat(F.replace(formatted, F.lit("-0.0"), F.lit("0.0")), F.lit("%"))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as ``dd/MM/yyyy HH:mm:ss``.

    ``date_format`` would convert a local time through the session time zone and shift it by an
    hour if it falls in a daylight-saving gap, so its string representation is rearranged instead.
    """
    return F.regexp_replace(
        timestamp.cast("string"),
        r"^(\d+)-(\d\d)-(\d\d) (\d\d:\d\d:\d\d).*",
        "$3/$2/$1 $4",
    )
