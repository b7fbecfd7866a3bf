"""Property tests on generated catalogues and deliveries (all values made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

CODES = ["A", "B", "C", " A", "D"]

catalogue_rows = st.lists(
    st.tuples(
        st.sampled_from(CODES[:3]),
        st.sampled_from(["n1", "n2"]),
        st.just("d"),
        st.just("c"),
        st.sampled_from([Decimal("1.50"), Decimal("19.99")]),
        st.just("k"),
        st.integers(0, 50),
    ),
    max_size=5,
)

delivery_lines = st.lists(
    st.tuples(
        st.integers(1, 4),  # delivery id
        st.sampled_from(CODES),
        st.sampled_from([Decimal("2.00"), Decimal("3.25")]),
        st.integers(1, 9),
    ),
    max_size=8,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _staged(lines):
    when = {1: dt.datetime(2025, 1, 2), 2: dt.datetime(2025, 1, 1), 3: dt.datetime(2025, 1, 2), 4: dt.datetime(2025, 1, 3)}
    return [(d, when[d], code, f"n{d}", f"d{d}", f"c{d}", price, f"k{d}", q) for d, code, price, q in lines]


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.sampled_from(["a", "b", " a"]))),
        max_size=40,
    ),
    copies=st.integers(0, 30),
    split=st.integers(1, 9),
    ranges=st.integers(1, 7),
    start=st.integers(0, 1000),
)
def test_dense_keys_equal_a_global_row_number(spark, rows, copies, split, ranges, start):
    from stockroom.operators.prefix import dense_keys

    rows = rows + [(2, "b")] * copies  # a heavily repeated row
    df = spark.createDataFrame(rows, "d int, c string").repartition(split)
    got = sorted(tuple(r) for r in dense_keys(df, ["d", "c"], key="k", start=start, partitions=ranges).collect())

    def order(r):
        return tuple((v is not None, v if v is not None else "") for v in r)

    expected = sorted((start + i + 1, *r) for i, r in enumerate(sorted(rows, key=order)))
    assert got == expected
