"""Billing calendar: Sunday-to-Saturday weeks keyed by ``yyyyMMdd`` text.

Day keys are stored as ``yyyyMMdd`` text and report weeks are compared as
keys (text order), which also lets the comparison reach the Parquet scan as a
pushed filter. Weekday arithmetic uses ``dayofweek`` (Sunday = 1), which does
not depend on the session time zone or locale.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.text import col

KEY_FORMAT = "yyyyMMdd"
EIGHT_DIGITS = r"^[0-9]{8}$"


def to_key(d: dt.date) -> str:
    return d.strftime("%Y%m%d")


def from_key(key: str) -> dt.date:
    return dt.datetime.strptime(key.strip(), "%Y%m%d").date()


def _sunday_first_weekday(d: dt.date) -> int:
    """1 for Sunday through 7 for Saturday."""
    return d.isoweekday() % 7 + 1


@dataclass(frozen=True)
class Week:
    """An inclusive Sunday-to-Saturday billing week."""

    start: dt.date
    end: dt.date

    @property
    def start_key(self) -> str:
        return to_key(self.start)

    @property
    def end_key(self) -> str:
        return to_key(self.end)

    @classmethod
    def ending(cls, week_end: str | dt.date) -> "Week":
        end = from_key(week_end) if isinstance(week_end, str) else week_end
        return cls(end - dt.timedelta(days=6), end)

    def contains_key(self, key: Column | str) -> Column:
        """The day key falls in the week, compared as text."""
        return col(key).between(F.lit(self.start_key), F.lit(self.end_key))

    @property
    def month(self) -> int:
        return self.end.month


def billing_week(as_of: str | dt.date | None = None, weeks_back: int = 0) -> Week:
    """The last completed week before ``as_of``: it ends on the Saturday strictly
    before the run date (a week earlier when run on a Saturday), stepped back
    ``weeks_back`` further weeks. The clock is read only when ``as_of`` is None.
    """
    if as_of is None:
        as_of = dt.date.today()
    elif isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of) if "-" in as_of else from_key(as_of)
    end = as_of - dt.timedelta(days=_sunday_first_weekday(as_of) + 7 * weeks_back)
    return Week.ending(end)


def resolve_week(week_end: str | dt.date | None = None, as_of: str | dt.date | None = None,
                 weeks_back: int = 0) -> Week:
    """The week named by ``week_end``, else the billing week of ``as_of``."""
    if week_end is not None:
        return Week.ending(week_end)
    return billing_week(as_of, weeks_back)


def saturdays(first: str, last: str) -> list[str]:
    """Consecutive Saturday keys from ``first`` to ``last`` inclusive."""
    d, stop = from_key(first), from_key(last)
    out = []
    while d <= stop:
        out.append(to_key(d))
        d += dt.timedelta(days=7)
    return out


YEAR_2017 = saturdays("20170107", "20171230")


# ---- Column expressions -------------------------------------------------

def parse_day_key(c: Column | str) -> Column:
    """A ``yyyyMMdd`` text that is eight digits and a real date, as a DATE; else NULL."""
    c = col(c)
    return F.when(c.rlike(EIGHT_DIGITS), F.try_to_date(c, KEY_FORMAT))


def day_key(d: Column | str) -> Column:
    return F.date_format(col(d), KEY_FORMAT)


def saturday_on_or_after(d: Column | str) -> Column:
    """The Saturday that ends the Sunday-to-Saturday week holding the date."""
    d = col(d)
    return F.date_add(d, F.lit(7) - F.dayofweek(d))


def week_end_key_of_day_key(key: Column | str) -> Column:
    """Week-end key of a day key read as a date; NULL for an invalid key."""
    return day_key(saturday_on_or_after(parse_day_key(key)))


def billing_week_end(as_of: Column | str, weeks_back: int = 0) -> Column:
    """Column form of :func:`billing_week`: the Saturday strictly before ``as_of``."""
    d = col(as_of)
    return F.date_sub(d, F.dayofweek(d) + F.lit(7 * weeks_back))


def week_of_key(key: Column | str, week_ends: list[str]) -> Column:
    """The week end ``W`` among ``week_ends`` whose week holds ``key`` in text order.

    This is exactly the week a single-week report for ``W`` would select with
    ``key BETWEEN W-6 AND W``, junk keys included. Valid dates take the direct
    route; other keys are tested against the (bounded) list of week ranges.
    """
    key = col(key)
    weeks = sorted(week_ends)
    ranges = [(Week.ending(w).start_key, w) for w in weeks]
    contiguous = all(from_key(b) - from_key(a) == dt.timedelta(days=7)
                     for a, b in zip(weeks, weeks[1:]))
    table = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(e).alias("e")) for s, e in ranges])
    by_range = F.try_element_at(
        F.filter(table, lambda w: (w["s"] <= key) & (key <= w["e"])), F.lit(1))["e"]
    if not contiguous:
        return by_range
    direct = week_end_key_of_day_key(key)
    fast = F.when(direct.between(F.lit(weeks[0]), F.lit(weeks[-1])), direct)
    return F.coalesce(fast, by_range)
