"""Text rules: phone digits, bounded lengths, gender spellings, age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_long(text: Column | str) -> Column:
    """The integer spelled by ``text`` if, trimmed of surrounding white space, it
    is one or more ASCII digits; otherwise NULL. Leading zeros are lost, and a
    number too large for BIGINT is NULL too."""
    digits = F.regexp_extract(_col(text), r"^\s*([0-9]+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def stored_length(text: Column | str) -> Column:
    """Characters of ``text`` once trailing spaces are dropped (VARCHAR length)."""
    return F.length(F.rtrim(_col(text)))


def fold_gender(text: Column | str) -> Column:
    """Fold recorded gender spellings: f/female -> Female, m/male -> Male, any
    other value or NULL -> Unknown. Case and surrounding white space are ignored."""
    g = F.lower(F.regexp_replace(_col(text), r"^\s+|\s+$", ""))
    return (
        F.when(g.isin("f", "female"), "Female")
        .when(g.isin("m", "male"), "Male")
        .otherwise("Unknown")
    )


# Age bands of the customer reports, lowest first: (label, lowest age in band).
AGE_BANDS: list[tuple[str, int]] = [
    ("18-24", 18),
    ("25-34", 25),
    ("35-44", 35),
    ("45-54", 45),
    ("55-64", 55),
    ("65+", 65),
]


def age_band(age: Column | str) -> Column:
    """Band an age: 'under 18' (negative ages included), '18-24', ..., '65+', and
    'unknown' for NULL."""
    a = _col(age)
    expr = F.when(a.isNull(), "unknown").when(a < 18, "under 18")
    for i, (label, low) in enumerate(AGE_BANDS):
        high = AGE_BANDS[i + 1][1] if i + 1 < len(AGE_BANDS) else None
        expr = expr.when(a < high, label) if high is not None else expr.otherwise(label)
    return expr
