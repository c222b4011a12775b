"""Reading numbers that are stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.text import col

# An optional leading minus, digits, and an optional fractional part.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"


def is_decimal_text(c: Column | str) -> Column:
    """True when the text, surrounding blanks removed, is a plain decimal number."""
    return F.trim(col(c)).rlike(DECIMAL_TEXT)


def decimal_number(c: Column | str, scale: int, precision: int = 18) -> Column:
    """Text read as a number and rounded to ``scale`` decimals, halves away from zero.

    NULL when the text is NULL or not a plain decimal number. The cast works on
    the full text, so at scale 0 ``0.4999`` rounds to 0 and ``10.50`` to 11.
    """
    t = F.trim(col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def whole_number(c: Column | str, precision: int = 18) -> Column:
    """Text read as a number and rounded to a whole number."""
    return decimal_number(c, 0, precision)


def rounded_sum(a: Column | str, b: Column | str, scale: int = 0) -> Column:
    """Each part rounded to ``scale`` decimals before adding; NULL if either is unreadable."""
    return (decimal_number(a, scale) + decimal_number(b, scale)).cast(f"decimal(19,{scale})")
