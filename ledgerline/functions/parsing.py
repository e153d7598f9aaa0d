"""Typing raw text fields.

Every raw field arrives as text. These builders turn text into typed values and
return NULL for text that cannot be typed, so one bad field never fails a job.
All of them are plain Spark expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time of day written HH:MM:SS with hours 00-23.
TIME_OF_DAY_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

# An integral number, optionally written with a zero fraction such as 612.0.
INTEGRAL_PATTERN = r"^\s*[+-]?[0-9]+(\.0+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text: Column | str) -> Column:
    """A real calendar date written YYYY-MM-DD, else NULL."""
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def time_of_day(text: Column | str) -> Column:
    """The text itself when it is a valid HH:MM:SS time of day, else NULL."""
    c = _col(text)
    return F.when(c.rlike(TIME_OF_DAY_PATTERN), c)


def decimal_value(text: Column | str, precision: int, scale: int) -> Column:
    """The decimal value of the text, rounded half away from zero to ``scale``.

    NULL when the text is not a number or does not fit ``decimal(precision, scale)``.
    """
    return _col(text).try_cast(f"decimal({precision},{scale})")


def integral_value(text: Column | str) -> Column:
    """The integer value of the text; '612.0' gives 612, anything else NULL."""
    c = _col(text)
    return F.when(c.rlike(INTEGRAL_PATTERN), c.try_cast("decimal(38,0)").try_cast("int"))


def boolean_word(text: Column | str) -> Column:
    """True or false for the words 'true' and 'false' in any case, else NULL."""
    lowered = F.lower(_col(text))
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def unparseable(text: Column | str, parsed: Column) -> Column:
    """True when the raw text is present but its parsed value is NULL."""
    return _col(text).isNotNull() & parsed.isNull()
