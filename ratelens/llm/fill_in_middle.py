"""Fill-in-the-middle training texts: move the middle of a document behind its end.

A text is cut at two random places between units (code points, or whatever a
pattern matches, such as words or whole emoji) and put together again as

    <P>prefix<S>suffix<M>middle      form "psm"
    <S>suffix<P>prefix<M>middle      form "spm"

so that a model that reads left to right learns to fill gaps. Some texts stay
"plain". Every draw comes from a hash of the document's key, so a repeated run or
a lost executor gives the same texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratelens.llm.texts import slices

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Percentages: texts to rearrange, and those of them that take the form "spm".
REARRANGED, SUFFIX_FIRST = 90, 20
#: Nodes of a lane for each node of the lane above.
FANOUT = 16


class UnitList:
    """The units of a text as an indexable skip list.

    Each lane holds, for every step to its next node, the number of units and of
    code points that the step passes. The lanes above the first keep every
    FANOUT-th node, so a place is found in O(log n) steps.
    """

    def __init__(self, ends: np.ndarray) -> None:
        """``ends`` holds the offset behind each unit, in code points."""
        self.size = len(ends)
        offsets = np.concatenate([np.zeros(1, ends.dtype), ends])
        nodes = np.arange(len(offsets), dtype=ends.dtype)
        self.lanes = []
        while len(nodes) > 1:
            self.lanes.append((np.diff(nodes), np.diff(offsets)))
            nodes, offsets = nodes[::FANOUT], offsets[::FANOUT]

    def offset(self, rank: int) -> int:
        """Code points in the first ``rank`` units."""
        units = points = place = 0
        for unit_widths, point_widths in reversed(self.lanes):
            place *= FANOUT
            while place < len(unit_widths) and units + unit_widths[place] <= rank:
                units += int(unit_widths[place])
                points += int(point_widths[place])
                place += 1
        return points


def unit_ends(text: str, unit: str | None = None) -> np.ndarray:
    """Offsets behind the units of a text.

    A unit ends where a match of the pattern ends; what stands between two matches
    belongs to the second, and what follows the last is a unit of its own.
    """
    if unit is None:
        return np.arange(1, len(text) + 1, dtype=np.int32)
    ends = [m.end() for m in regex.finditer(unit, text) if m.end() > m.start()]
    if text and (not ends or ends[-1] < len(text)):
        ends.append(len(text))
    return np.array(ends, np.int32)


def rearrange_documents(
    documents: DataFrame, text_column: str = "text", key_column: str = "doc_id", seed: int = 1,
    unit: str | None = None, marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """(key, n_units, form, prefix_chars, middle_chars, output) of every document.

    A null text counts as empty. Empty texts and texts that contain a mark stay
    plain and have null lengths. Rows with equal keys are cut by the same draws;
    a null key draws like an empty one. Other columns are not read.
    """
    check_marks(marks)
    key = F.coalesce(F.col(key_column).cast("string"), F.lit(""))
    source = documents.select(
        F.col(key_column).alias("kept"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
        F.sha2(F.concat(F.lit(f"{seed}:"), key), 256).alias("draws"),
    )
    names = ["n_units", "form", "prefix_chars", "middle_chars", "output"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts, draws = part.column(1).to_pylist(), part.column(2).to_pylist()
                columns = zip(*(rearranged(t, d, unit, marks) for t, d in zip(texts, draws, strict=True)), strict=True)
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=["kept", *names])

    schema = StructType([source.schema["kept"], *StructType.fromDDL(
        "n_units long, form string, prefix_chars long, middle_chars long, output string"
    )])
    return source.mapInArrow(run, schema).withColumnRenamed("kept", key_column)


def rearranged(text: str, draws: str, unit: str | None, marks: tuple[str, str, str]) -> tuple:
    """Number of units, form, lengths of prefix and middle, and the new text.

    ``draws`` is a hex string whose first four groups of 8 digits decide the two
    cuts, whether the text is rearranged, and the form.
    """
    ends = unit_ends(text, unit)
    first, second, share, order = (int(draws[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or share % 100 >= REARRANGED or any(mark in text for mark in marks):
        return len(ends), "plain", None, None, text
    units = UnitList(ends)
    low, high = sorted(units.offset(draw % (units.size + 1)) for draw in (first, second))
    prefix, middle, suffix = (mark + part for mark, part in zip(
        (marks[0], marks[2], marks[1]), (text[:low], text[low:high], text[high:]), strict=True
    ))
    if order % 100 < SUFFIX_FIRST:
        return len(ends), "spm", low, high - low, suffix + prefix + middle
    return len(ends), "psm", low, high - low, prefix + suffix + middle


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text, from a rearranged one and its form."""

    def between(mark: str, next_mark: str | None) -> Column:
        rest = F.split_part(output, F.lit(mark), F.lit(2))
        return F.split_part(rest, F.lit(next_mark), F.lit(1)) if next_mark else rest

    prefix, suffix, middle = marks
    return (
        F.when(form == "psm", F.concat(between(prefix, suffix), between(middle, None), between(suffix, middle)))
        .when(form == "spm", F.concat(between(prefix, middle), between(middle, None), between(suffix, prefix)))
        .otherwise(output)
    )


def check_marks(marks: tuple[str, str, str]) -> None:
    """Marks must stay apart from each other, also where a mark and a text meet."""
    for i, first in enumerate(marks):
        for j, second in enumerate(marks):
            starts = range(1 if i == j else 0, len(first))
            if not first or any(second.startswith(first[n : n + len(second)]) for n in starts):
                raise ValueError(f"marks {first!r} and {second!r} can overlap")
