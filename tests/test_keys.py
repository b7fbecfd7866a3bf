"""Dense keys and skew-safe running totals against brute force."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from stockroom.operators.prefix import dense_keys, running_total


def _rows(n: int, seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        day = None if rnd.random() < 0.05 else rnd.randint(1, 5)
        code = None if rnd.random() < 0.05 else rnd.choice(["A", "B", "C"])
        out.append((day, code, rnd.randint(0, 3)))
    # a hot group of exact copies: a third of all rows
    out += [(3, "B", 1)] * (n // 2)
    return out


def _expected_keys(rows: list[tuple], start: int) -> list[tuple]:
    def k(r):
        return tuple((v is not None, v if v is not None else 0) for v in r)

    ordered = sorted(rows, key=k)
    return sorted((start + i + 1, *r) for i, r in enumerate(ordered))


def test_dense_keys_equal_a_global_sort(spark):
    rows = _rows(400, 1)
    df = spark.createDataFrame(rows, "day int, code string, q int")
    got = sorted(tuple(r) for r in dense_keys(df, ["day", "code", "q"], key="k", start=10).collect())
    assert got == _expected_keys(rows, 10)


def test_dense_keys_do_not_depend_on_partitioning(spark):
    rows = _rows(300, 2)
    df = spark.createDataFrame(rows, "day int, code string, q int")
    a = sorted(tuple(r) for r in dense_keys(df.repartition(7), ["day", "code", "q"], key="k").collect())
    b = sorted(tuple(r) for r in dense_keys(df.coalesce(1), ["day", "code", "q"], key="k").collect())
    assert a == b
    assert [r[0] for r in a] == list(range(1, len(rows) + 1))


def test_dense_keys_number_heavily_repeated_rows_in_chunks(spark, monkeypatch):
    from stockroom.operators import prefix

    monkeypatch.setattr(prefix, "COPY_CHUNK", 7)
    rows = [(1, "A", 1)] * 50 + [(0, "B", 2)] * 3
    df = spark.createDataFrame(rows, "day int, code string, q int")
    got = sorted(tuple(r) for r in prefix.dense_keys(df, ["day"], key="k", start=100).collect())
    assert got == _expected_keys(rows, 100)


def test_running_total_per_key_with_a_hot_key(spark):
    rnd = random.Random(3)
    data = [(("hot" if i % 3 == 0 else rnd.choice(["a", "b", None])), i, rnd.choice([1, 2, None])) for i in range(600)]
    df = spark.createDataFrame(data, "key string, pos int, v int")
    got = running_total(df, "v", [F.col("pos").asc()], partition_by=["key"], out="rt").toPandas()
    pdf = pd.DataFrame(data, columns=["key", "pos", "v"])
    pdf["rt"] = pdf.sort_values("pos").groupby(pdf["key"].fillna("<null>"))["v"].transform(lambda s: s.fillna(0).cumsum())
    m = got.merge(pdf, on="pos", suffixes=("", "_e"))
    assert len(m) == len(data)
    assert (m["rt"] == m["rt_e"]).all()


def test_running_max_excluding_current_row(spark):
    data = [(i, v) for i, v in enumerate([5, 3, None, 7, 6, 7, 1])]
    df = spark.createDataFrame(data, "pos int, v int")
    got = dict(
        (r["pos"], r["m"])
        for r in running_total(df, "v", [F.col("pos").asc()], out="m", how="max", include_current=False).collect()
    )
    assert got == {0: None, 1: 5, 2: 5, 3: 5, 4: 7, 5: 7, 6: 7}


def test_dense_keys_do_not_depend_on_the_number_of_ranges(spark):
    rows = _rows(200, 9)
    df = spark.createDataFrame(rows, "day int, code string, q int")
    few = sorted(tuple(r) for r in dense_keys(df, ["day", "code", "q"], key="k", partitions=2).collect())
    many = sorted(tuple(r) for r in dense_keys(df, ["day", "code", "q"], key="k", partitions=37).collect())
    assert few == many == _expected_keys(rows, 0)
