"""Hard negatives against plain Python loops, odd rows included. All vectors are made up."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from ratelens.llm import hard_negatives
from ratelens.llm.hard_negatives import exact_products, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, place string, rank double"


def expected(rows, divisor):
    """Every anchor against every row, one component at a time."""
    usable = [
        (key, [math.floor(256 * x) for x in vector], label, n) for n, (key, vector, label) in enumerate(rows)
        if key is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector)
    ]

    def ranked(anchor, same):
        scored = [(-sum(a * b for a, b in zip(anchor[1], r[1], strict=True)), r[0]) for r in usable
                  if (r[2] == anchor[2]) == same and r[3] != anchor[3] and len(r[1]) == len(anchor[1])]
        return [(-score, key) for score, key in sorted(scored)]

    for anchor in usable:
        if anchor[0] % divisor == 0:
            negatives = ranked(anchor, False)
            for score, positive in ranked(anchor, True)[:5]:
                fitting = [(s, k) for s, k in negatives if 80 * score <= 100 * s <= 100 * score]
                for rank, (s, key) in enumerate(fitting[:5], 1):
                    yield anchor[0], positive, rank, key, score, s


def rows_with_odd_ones(count):
    draw = random.Random(5)
    centre = [draw.gauss(0, 1) for _ in range(6)]
    rows = [(i, [float(np.float32(c + draw.gauss(0, 0.4))) for c in centre], i % 3) for i in range(count)]
    rows += [(count + i, rows[7][1], i % 2) for i in range(30)]
    rows += [(20, rows[20][1], 1), (40, None, 1), (50, [1.0, None] * 3, 1), (60, [float("nan")] * 6, 0), (70, [float("inf")] * 6, 0)]
    return rows + [(80, rows[0][1], None), (None, rows[0][1], 1), (90, [], 1), (100, [0.5, 1.0], 1), (101, [0.5, 0.9], 0), (103, [0.6, 1.0], 1), (110, [0.0] * 6, 1)]


def test_negatives_equal_plain_loops(spark, monkeypatch):
    rows = rows_with_odd_ones(150)
    vectors = spark.createDataFrame([(*r, "x", 0.1) for r in rows], SCHEMA)
    want = sorted(expected(rows, 10))
    assert len(want) > 100
    assert sorted(map(tuple, mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect())) == want
    monkeypatch.setattr(hard_negatives, "ANCHORS", 6)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 11)
    assert sorted(map(tuple, mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect())) == want
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_packed_products_are_exact_at_every_magnitude():
    draw = np.random.default_rng(1)
    for most in (1, 40, 260, 10**5, 10**7):
        a, b = draw.integers(-most, most + 1, (7, 33)), draw.integers(-most, most + 1, (25, 33))
        a[0], b[0], b[1] = most, most, -most
        assert (exact_products(a, b) == a @ b.T).all()
    assert exact_products(np.zeros((2, 3), np.int64), np.zeros((1, 3), np.int64)).tolist() == [[0], [0]]
