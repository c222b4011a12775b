"""Text comparison rules of the billing data.

Identifiers arrive with stray trailing blanks and in mixed case, and the source
system compared them ignoring both. Every text predicate, join key, grouping key
and pivot label in this library goes through :func:`text_key`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: Column | str) -> Column:
    """Case- and trailing-blank-insensitive comparison key; NULL stays NULL."""
    return F.lower(F.rtrim(col(c)))


def text_eq(c: Column | str, value: str) -> Column:
    """``c`` equals ``value`` under the text rule; NULL never matches."""
    return text_key(c) == F.lit(value.rstrip(" ").lower())


def is_blank(c: Column | str) -> Column:
    """Empty after removing trailing blanks. NULL is not blank (the test yields NULL)."""
    return F.rtrim(col(c)) == F.lit("")


def concat_strict(*cols: Column | str) -> Column:
    """Undelimited concatenation that is NULL when any part is NULL."""
    return F.concat(*[col(c) for c in cols])


def concat_lenient(*cols: Column | str) -> Column:
    """Undelimited concatenation that reads NULL as empty and stringifies numbers."""
    return F.concat_ws("", *[col(c).cast("string") for c in cols])


def iso_from_day_key(c: Column | str) -> Column:
    """Hyphenate a ``yyyyMMdd`` text as ``yyyy-MM-dd`` without validating it."""
    c = col(c)
    return F.concat(F.left(c, F.lit(4)), F.lit("-"), F.substring(c, 5, 2), F.lit("-"),
                    F.right(c, F.lit(2)))
