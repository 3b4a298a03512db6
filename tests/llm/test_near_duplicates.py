"""Groups of near copies in dense regions, against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.llm import near_duplicates


def family(seed: int, copies: int, words: int = 100, edits: int = 4) -> list[str]:
    """Copies of one text with up to ``edits`` words changed in each."""
    draw = random.Random(seed)
    base = [f"w{draw.randrange(5000)}" for _ in range(words)]
    texts = []
    for n in range(copies):
        copy = list(base)
        for _ in range(draw.randrange(edits + 1)):
            copy[draw.randrange(words)] = f"edit{draw.randrange(10**6)}"
        texts.append(" ".join(copy))
    return texts


def groups_by_brute_force(texts: list[str]) -> list[int]:
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    near = np.array([[100 * len(a & b) >= 75 * len(a | b) for b in sets] for a in sets])
    group = np.arange(len(texts))
    while True:
        least = np.where(near, group[None], len(texts)).min(1)
        if (least == group).all():
            return group.tolist()
        group = least


@pytest.mark.parametrize("bits", [2, 4, 8])
def test_groups_are_whole_however_small_the_blocks(spark, monkeypatch, bits):
    monkeypatch.setattr(near_duplicates, "BLOCK_BITS", bits)
    shared = " ".join(f"common{i}" for i in range(60))
    # One dense family, texts just below and above the limit, and texts that share a passage only.
    texts = family(1, 60) + family(2, 30, edits=9) + family(3, 3) + [shared + " " + t for t in family(4, 2) + family(5, 1) + family(6, 1)]
    random.Random(7).shuffle(texts)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(frame).collect()}
    assert [found[i] for i in range(len(texts))] == groups_by_brute_force(texts)


def test_regions_that_span_partitions_are_connected(spark):
    """Twelve documents with one order each: two regions, and one document by itself."""
    orders = [(n, [(5 if n < 6 else 9) << 8 | n]) for n in range(11)] + [(11, [77 << 8])]
    frame = spark.createDataFrame(orders, "id long, orders array<long>")
    pairs = {(r.a, r.b) for r in near_duplicates.neighbours(frame).where("a <> b").collect()}
    reached = {n: n for n in range(12)}
    for _ in orders:
        for a, b in pairs:
            reached[a] = reached[b] = min(reached[a], reached[b])
    assert list(reached.values()) == [0] * 6 + [6] * 5 + [11]


def test_pairs_of_blocks_grow_in_line_with_a_joined_group(spark):
    """A joined group of any size, with two documents beside it: only the block that holds those is compared."""
    pairs = []
    for size in (400, 800):
        rows = [(0, n // 4, 0 if n < size else n) for n in range(size + 2)]
        placed = spark.createDataFrame(rows, "component long, block long, label long")
        pairs.append(near_duplicates.open_block_pairs(placed).count())
    assert pairs == [101, 201]


def test_blocks_are_full_on_any_number_of_partitions(spark):
    rows = spark.range(3000).select((F.col("id") * 7 % 3000).alias("key")).repartition(40)
    blocks = near_duplicates.in_blocks(rows, "key").groupBy("block").agg(F.count("*").alias("rows"), F.min("key"), F.max("key"))
    assert sorted(tuple(r) for r in blocks.collect()) == [(n, min(256, 3000 - 256 * n), 256 * n, min(256 * n + 255, 2999)) for n in range(12)]
