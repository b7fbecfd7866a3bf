"""Hard negatives against a plain search over all rows, on small made-up vectors."""

import math

import numpy as np
import pytest

from stockroom.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<float>, score double"


def brute_force(rows, every, positives=5, negatives=3):
    usable = {
        (i, label, tuple(int(math.floor(np.float32(x) * 256.0)) for x in v))
        for i, label, v, _ in rows
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for i, label, v in usable:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable if j != i)
        for minus, p, _ in [s for s in scored if s[2] == label][:positives]:
            found = [(j, -s) for s, j, other in scored if other != label and -50 * minus <= -100 * s <= -95 * minus]
            out += [(i, p, k + 1, j, -minus, s) for k, (j, s) in enumerate(found[:negatives])]
    return sorted(out)


def mined(spark, rows, every):
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), every=every)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(tuple(r) for r in got.collect())


def test_close_groups_odd_rows_and_ties(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, i % 4, (centres[i % 6] + rng.normal(size=8) * 0.2).tolist(), 0.5) for i in range(300)]
    rows += [(1000 + i, i % 2, centres[0].tolist(), 0.5) for i in range(60)]  # equal vectors tie
    rows += rows[:5] + [(50, 3, centres[1].tolist(), 0.1)]  # copies, and an id with two vectors
    rows += [(None, 1, [0.1] * 8, 0.1), (2000, None, [0.1] * 8, 0.1), (2050, 1, None, 0.1), (2100, 1, [None] + [0.1] * 7, 0.1)]
    rows += [(2150, 1, [math.nan] + [0.1] * 7, 0.1), (2200, 1, [math.inf] * 8, 0.1), (2250, 1, [0.0] * 8, 0.1)]
    want = brute_force(rows, 10)
    assert len(want) > 300 and mined(spark, rows, 10) == want
    # Vectors of another length take no part.
    assert mined(spark, rows + [(3000, 1, [0.1] * 3, 0.1), (3010, 1, [], 0.1)], 10) == want


def test_bounds_leave_out_blocks_that_cannot_count(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 16)
    rows = [(i, 0, [float(i % 4 == k) + 0.001 * i for k in range(4)]) for i in range(400)]
    placed = hn._placed(spark.createDataFrame(rows, "vec_id long, label long, vector array<double>"), 4, 256)
    blocks = hn.stored(hn.blocks_in_curve_order(placed, 4), "test-blocks")
    anchors = hn._numbered_anchors(hn.anchors_with_floors(blocks, 4, 400, 5))
    needed = hn.needed_blocks(anchors, blocks.select("block", "low", "high"), 4).count()
    assert 0 < needed < blocks.count() / 2


def test_nothing_to_mine(spark):
    assert mined(spark, [], 10) == []
    assert mined(spark, [(None, None, None, None)], 10) == []
    assert mined(spark, [(10, 1, [0.5, 0.5], 0.1)], 10) == []
    assert mined(spark, [(10, 1, [0.5, 0.5], 0.1), (11, 1, [0.5, 0.4], 0.1)], 10) == []


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 2)])
def test_neighbours_on_the_curve_touch(dims, bits):
    side = 1 << bits
    cells = np.stack(np.meshgrid(*[np.arange(side)] * dims), -1).reshape(-1, dims)
    # Directions don't matter here, so the cells are given as steps, not as vectors.
    order = np.argsort([p.tobytes() for p in hn.curve_places_of_steps(cells.astype(np.uint8), bits)])
    assert (np.abs(np.diff(cells[order].astype(int), axis=0)).sum(axis=1) == 1).all()
