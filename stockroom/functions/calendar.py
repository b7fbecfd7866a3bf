"""Calendar expressions: strict date parsing, completed years, month fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(value: Column | str | dt.date | None) -> Column:
    if value is None:
        return F.current_date()
    if isinstance(value, dt.date):
        return F.lit(value)
    return _col(value)


def strict_date(text: Column | str) -> Column:
    """The DATE that ``text`` spells exactly as yyyy-MM-dd, else NULL.

    Other layouts (``dd/MM/yyyy``, ``unknown``, single-digit fields) and
    impossible dates such as 30 February give NULL rather than an error.
    """
    t = _col(text)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd")
    )


def completed_years(start: Column | str, as_of: Column | str | dt.date | None = None) -> Column:
    """Whole years from ``start`` to ``as_of`` (today, fixed for the query, when None).

    The largest n whose n-th anniversary is on or before ``as_of``, where an
    anniversary falls on the same day of the month, or on the month's last day if
    that month is shorter (so 29 February anniversaries fall on 28 February).
    Negative for a start after ``as_of``; NULL if either date is NULL.
    """
    s = _col(start)
    e = _date(as_of)
    n = F.year(e) - F.year(s)
    anniversary = F.add_months(s, n * 12)
    return (n - F.when(anniversary > e, 1).otherwise(0)).cast("int")


def month_name(year: Column | str = "year", month: Column | str = "month_of_sale") -> Column:
    """Three-letter English month name (Jan to Dec) of a year and month number."""
    return F.monthname(F.make_date(_col(year), _col(month), F.lit(1)))
