"""Stored price periods, distinct buyers and code suggestions against plain evaluations."""

import datetime as dt
import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.plans import code_suggestions, price_history
from stockroom.plans.loads import new_warehouse

T0 = dt.datetime(2026, 3, 28, 9)


def test_price_periods_in_any_order_of_deliveries(spark):
    rng = random.Random(3)
    products = [(c, "n", "d", "c", Decimal(p), "red", 5) for c, p in [("a", 2), ("a", 3), ("b", 3), ("c", 1)]]
    lines = []
    for i in range(7):
        at = T0 + dt.timedelta(hours=rng.randrange(4))
        lines += [(i, at, code, "n", "d", "c", Decimal(rng.choice([2, 3])), "red", 1) for code in rng.sample(["a", "b", "new"], 2)]
    lines += [(9, T0, "b", "n", "d", "c", Decimal(9), "red", 1)] * 2  # stages a code twice
    want = []
    for code, first in [("a", 2), ("a", 3), ("b", 3), ("c", 1), ("new", None)]:
        price, since = first, None
        own = sorted((x[1], x[0], int(x[6])) for x in lines if x[2] == code and x[0] != 9)
        for at, group in itertools.groupby(own, key=lambda x: x[0]):
            (*_, last) = group
            if last[2] != price:
                want += [(code, price, since, at)] if price else []
                price, since = last[2], at
        want.append((code, price, since, None))
    for order in ([0, 1, 2, 3, 4, 5, 6, 9], [9, 6, 2, 4, 2, 0, 5, 3, 1]):  # one comes twice
        wh = new_warehouse(spark, "prices_test")
        price_history.start_price_history(wh, spark.createDataFrame(products, schemas.PRODUCTS))
        for part in (order[:3], order[3:4], order[4:]):
            rows = [x for x in lines if x[0] in part]
            price_history.extend_price_history(wh, spark.createDataFrame(rows, schemas.NEW_PRODUCTS))
        got = [(r.product_code, int(r.product_price), r.valid_from, r.valid_to) for r in price_history.product_price_history(wh).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_nearest_code_within_two_edits(spark):
    rng = random.Random(6)

    def text(n):
        return "".join(rng.choices("01/é", k=n))

    catalogue = list({text(rng.choice([0, 1, 2, 3, 5, 8, 9, 10])) for _ in range(120)})
    codes = list({text(rng.choice([0, 1, 2, 4, 6, 9, 12])) for _ in range(150)} | {" " + catalogue[5], "x" * 500})
    frames = (spark.createDataFrame([(c,) for c in x], "code string") for x in (codes, catalogue))
    got = {r.code: (r.distance, r.suggested_code) for r in code_suggestions.nearest_codes(*frames).collect()}
    best = {c: min((edits(c, k), k) for k in catalogue) for c in codes}
    assert got == {c: b for c, b in best.items() if b[0] <= 2}


def test_catalogue_codes_are_not_sent_whole_to_every_machine(spark):
    codes = spark.range(9).select(F.col("id").cast("string").alias("code"))  # Spark knows that they are few
    plan = code_suggestions.nearest_codes(codes, codes)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
