"""Text-to-value parsing used on archive lines and on the run journal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer in text: an optional minus sign and digits; surrounding spaces
# are ignored. Anything else (12.0, NA, an empty field) is not an integer.
INTEGER_PATTERN = r"\A-?[0-9]+\z"


def is_integer_text(text: Column) -> Column:
    """True when the text is an integer in the sense of INTEGER_PATTERN."""
    return F.coalesce(F.trim(text).rlike(INTEGER_PATTERN), F.lit(False))


def parse_integer(text: Column, kind: str = "int") -> Column:
    """The integer in the text, NULL for anything else or when out of range."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast(kind))


def parse_date(text: Column, pattern: str = "dd.MM.yyyy") -> Column:
    """A date written with the given pattern, NULL when it does not parse."""
    return F.try_to_date(text, pattern)
