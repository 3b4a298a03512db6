"""Near-duplicate vectors against brute force, odd rows included. All vectors are made up."""

from __future__ import annotations

import numpy as np

from ratelens.llm import near_vectors
from ratelens.llm.near_vectors import near_vector_groups

SCHEMA = "vec_id long, embedding array<float>, n_links string, node int"


def expected(rows):
    """All pairs of rows by their cosine, and the smallest id that each row reaches."""
    usable = [n for n, (key, v) in enumerate(rows) if key is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links = {n: set() for n in range(len(rows))}
    for a in usable:
        for b in usable:
            if a < b and len(rows[a][1]) == len(rows[b][1]):
                x, y = (np.array(rows[n][1], np.float32).astype(float) for n in (a, b))
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.9:
                    links[a].add(b)
                    links[b].add(a)
    result = []
    for n, (key, _) in enumerate(rows):
        reached, wave = {n}, {n}
        while wave:
            wave = set().union(*(links[m] for m in wave)) - reached
            reached |= wave
        least = key if key is None else min(rows[m][0] for m in reached)
        result.append((key, len(links[n]), least, key is None or key == least))
    return result


def clustered(seed, centres, each, noise, length=32):
    draw = np.random.default_rng(seed)
    for centre in draw.normal(size=(centres, length)):
        for vector in centre + noise * draw.normal(size=(each, length)):
            yield [float(x) for x in vector.astype(np.float32)]


def frame(spark, rows):
    return spark.createDataFrame([(k, v, "x", 1) for k, v in rows], SCHEMA)


def test_groups_equal_brute_force(spark, monkeypatch):
    vectors = [*clustered(1, 60, 1, 0), *clustered(2, 12, 6, 0.15), *clustered(3, 1, 70, 0.1), *clustered(4, 4, 3, 0.1, length=5)]
    np.random.default_rng(5).shuffle(vectors)
    rows = list(enumerate(vectors)) + [(900 + i, vectors[3]) for i in range(40)]
    rows += [(1000, None), (1001, []), (1002, [0.0] * 32), (1003, [float("nan")] * 32), (1004, [float("inf")] + [1.0] * 31), (1005, [None] * 32)]
    rows += [(None, vectors[3]), (3, vectors[3]), (3, vectors[4]), (1006, [2 * x for x in vectors[5]]), (1007, [1e-30 * x for x in vectors[5]])]
    want = sorted(map(repr, expected(rows)))
    assert sorted(repr(tuple(r)) for r in near_vector_groups(frame(spark, rows)).collect()) == want
    monkeypatch.setattr(near_vectors, "BLOCK", 8)
    assert sorted(repr(tuple(r)) for r in near_vector_groups(frame(spark, rows)).collect()) == want


def test_no_rows_and_no_links(spark):
    assert near_vector_groups(frame(spark, [])).count() == 0
    rows = list(enumerate(clustered(6, 5, 1, 0)))
    assert sorted(map(tuple, near_vector_groups(frame(spark, rows)).collect())) == [(i, 0, i, True) for i in range(5)]


def test_nearly_all_pairs_at_the_limit_meet():
    """Of pairs with a cosine just above the limit, at least 98 % share a bucket and have similar sketches."""
    draw = np.random.default_rng(7)
    a, b = draw.normal(size=(2, 4000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(1)[:, None] * a
    b = 0.901 * a + np.sqrt(1 - 0.901**2) * b / np.linalg.norm(b, axis=1)[:, None]
    shared = (near_vectors.bucket_numbers(a)[:, :, None] == near_vectors.bucket_numbers(b)[:, None]).any((1, 2))
    different = np.bitwise_count((near_vectors.sketches(a) ^ near_vectors.sketches(b)).view(np.uint64)).sum(1)
    assert (shared & (different <= near_vectors.MOST_DIFFERENT)).mean() > 0.98
