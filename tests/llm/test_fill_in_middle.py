"""Fill-in-the-middle texts: cuts against plain slicing, exact restoration, odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.llm.fill_in_middle import UnitList, check_marks, rearrange_documents, restored_text, unit_ends

TEXTS = [None, "", "a", "two words", "é😀" * 40, "<P", "P><S", "has <M> inside", "x\ny\x00 " * 700, "long " * 30000] + [f"text {i} " * 9 for i in range(150)]


def expected(key, text):
    """The same rules over plain string slices."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    a, b, share, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or share % 100 >= 90:
        return len(text), "plain", None, None, text
    low, high = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    p, m, s = "<P>" + text[:low], "<M>" + text[low:high], "<S>" + text[high:]
    form = "spm" if order % 100 < 20 else "psm"
    return len(text), form, low, high - low, (s + p if form == "spm" else p + s) + m


def test_texts_equal_plain_slicing_and_restore_exactly(spark):
    rows = [(i if i % 50 else None, t, "k", "f") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "k", "f")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept string, form string")
    found = rearrange_documents(documents).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, ((r.doc_id, *expected(r.doc_id, t)) for r, t in zip(found, [t for _, t, _, _ in rows], strict=True)))) == \
        sorted(repr(tuple(r)[:-1]) for r in found)
    assert [r.restored for r in found] == [t or "" for _, t, _, _ in rows]
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert rearrange_documents(documents.limit(0)).count() == 0


def test_every_rank_is_found_over_the_lanes():
    draw = random.Random(4)
    for size in (0, 1, 15, 16, 17, 300, 5000):
        ends = np.cumsum([draw.randint(1, 9) for _ in range(size)]).astype(np.int32)
        units = UnitList(ends)
        assert [units.offset(rank) for rank in range(size + 1)] == [0, *ends]
        assert all(len(lane[0]) <= size for lane in units.lanes)


def test_units_of_a_pattern_cover_the_text(spark):
    assert list(unit_ends(" one two  ", r"\w+")) == [4, 8, 10]
    assert list(unit_ends("éa", r"\X")) == [2, 3]
    documents = spark.createDataFrame([(i, "uno dos tres quattro") for i in range(40)], "doc_id long, text string")
    for row in rearrange_documents(documents, unit=r"\S+\s*").where("form <> 'plain'").collect():
        assert {row.prefix_chars, row.prefix_chars + row.middle_chars} <= {0, 4, 8, 13, 20}


def test_marks_that_can_overlap_are_refused():
    for marks in [("<P>", "<P>x", "<M>"), ("aba", "<S>", "<M>"), ("", "<S>", "<M>"), ("x<", "<S>", "<M>")]:
        with pytest.raises(ValueError):
            check_marks(marks)
    check_marks(("<P>", "<S>", "<M>"))
