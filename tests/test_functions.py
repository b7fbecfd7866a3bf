"""Column functions on hand-picked values, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from stockroom.functions import (
    age_band,
    completed_years,
    digits_to_long,
    fold_gender,
    money,
    month_name,
    stored_length,
    strict_date,
    whole_pounds,
)


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2000-02-29", dt.date(2000, 2, 29)),
        ("2001-02-29", None),
        ("2021-02-30", None),
        ("04/11/1973", None),
        ("1990-1-01", None),
        ("unknown", None),
        (" 1990-01-01", None),
        (None, None),
    ],
)
def test_strict_date(spark, text, expected):
    assert one(spark, strict_date("x"), text, "x string") == expected


@pytest.mark.parametrize(
    "born,as_of,years",
    [
        (dt.date(2000, 2, 29), dt.date(2021, 2, 28), 21),
        (dt.date(2000, 2, 29), dt.date(2024, 2, 28), 23),
        (dt.date(2000, 2, 29), dt.date(2024, 2, 29), 24),
        (dt.date(1990, 1, 1), dt.date(2026, 6, 30), 36),
        (dt.date(1990, 7, 1), dt.date(2026, 6, 30), 35),
        (dt.date(1990, 6, 30), dt.date(2026, 6, 30), 36),
        (dt.date(2030, 1, 1), dt.date(2026, 6, 30), -4),
        (dt.date(2030, 12, 1), dt.date(2026, 6, 30), -5),
        (dt.date(2026, 7, 1), dt.date(2026, 6, 30), -1),
    ],
)
def test_completed_years(spark, born, as_of, years):
    assert one(spark, completed_years("x", as_of), born, "x date") == years


def test_completed_years_matches_anniversary_rule(spark):
    """Brute force over many birth dates: the largest n whose n-th anniversary
    (same day, or the month's last day) is on or before the as-of date."""
    import calendar

    def anniversary(b: dt.date, n: int) -> dt.date:
        y = b.year + n
        return dt.date(y, b.month, min(b.day, calendar.monthrange(y, b.month)[1]))

    def brute(b: dt.date, e: dt.date) -> int:
        n = e.year - b.year + 1
        while anniversary(b, n) > e:
            n -= 1
        return n

    as_of = dt.date(2024, 2, 28)
    births = [dt.date(1950, 1, 1) + dt.timedelta(days=37 * i) for i in range(700)]
    df = spark.createDataFrame([(b,) for b in births], "b date")
    got = dict(df.select("b", completed_years("b", as_of).alias("n")).collect())
    assert all(got[b] == brute(b, as_of) for b in births)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("007", 7),
        ("  07700900123 ", 7700900123),
        ("\t0123\n", 123),
        ("07637 593 663", None),
        ("+44 7705423710", None),
        ("x", None),
        ("n/a", None),
        ("", None),
        ("O7700900123", None),
        ("123456789012345678901234", None),
        (None, None),
    ],
)
def test_digits_to_long(spark, text, expected):
    assert one(spark, digits_to_long("x"), text, "x string") == expected


@pytest.mark.parametrize(
    "text,expected",
    [("Female", "Female"), ("female", "Female"), (" F ", "Female"), ("male ", "Male"), ("M", "Male"),
     ("Other", "Unknown"), ("", "Unknown"), (None, "Unknown")],
)
def test_fold_gender(spark, text, expected):
    assert one(spark, fold_gender("x"), text, "x string") == expected


@pytest.mark.parametrize(
    "age,band",
    [(-3, "under 18"), (0, "under 18"), (17, "under 18"), (18, "18-24"), (24, "18-24"), (25, "25-34"),
     (44, "35-44"), (54, "45-54"), (64, "55-64"), (65, "65+"), (120, "65+"), (None, "unknown")],
)
def test_age_band(spark, age, band):
    assert one(spark, age_band("x"), age, "x int") == band


def test_stored_length_ignores_trailing_spaces_only(spark):
    assert one(spark, stored_length("x"), "AB1 2CD   ", "x string") == 7
    assert one(spark, stored_length("x"), "  é✓", "x string") == 4


def test_money_rounds_decimal_half_away_from_zero(spark):
    value = spark.sql("SELECT CAST(19.99 AS DECIMAL(12,2)) * 50 AS v")
    assert value.select(whole_pounds("v")).first()[0] == 1000.0
    neg = spark.sql("SELECT CAST(-2.345 AS DECIMAL(12,3)) AS v")
    assert neg.select(money("v")).first()[0] == -2.35


def test_month_name(spark):
    df = spark.createDataFrame([(2026, 9), (None, None)], "year int, month_of_sale int")
    assert [r[0] for r in df.select(month_name()).collect()] == ["Sep", None]


def test_completed_years_defaults_to_today(spark):
    born = dt.date(dt.date.today().year - 30, 1, 1)
    assert one(spark, completed_years("x"), born, "x date") == 30


def test_recommended_settings_report(spark):
    from stockroom.session import RECOMMENDED_CONF, unset_recommendations

    missing = unset_recommendations(spark)
    assert set(missing) <= set(RECOMMENDED_CONF)
    assert "spark.sql.adaptive.enabled" not in missing
