"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

For each anchor, its best-scoring rows of the same label are the positives. A
negative belongs to one positive: it has another label and scores at most as high
as the positive and at least LEAST_SHARE percent of it.

Scores are exact integer inner products over fixed-point components. Several
candidates share one wide number: each has a field of its own, wide enough for any
score, so one multiplication per component serves all of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.llm.texts import staged

#: Steps of a component's fixed-point form per unit.
SCALE = 256
#: A negative scores at least this percentage of its positive.
LEAST_SHARE = 80
#: Most anchors and candidates that meet in one group, on average.
ANCHORS, CANDIDATES = 1 << 15, 1 << 16
#: Scores held at a time while a group is worked through.
SCORES = 1 << 22
#: Whole numbers that a double holds exactly.
WIDE = 2**53
#: Squared length of a fixed-point vector, at most, so that a hundredfold score fits 64 bits.
MOST_SQUARED = 2.0**55


def exact_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all anchors (rows) with all candidates (columns), as 64-bit integers.

    A field spans every possible score. Each candidate has one component more, the
    bias, which keeps its field from going below zero and borrowing from the next.
    All sums stay within WIDE, so floating-point products are exact in any order.
    """
    squares = [int(np.einsum("ij,ij->i", m, m).max(initial=0)) for m in (anchors, candidates)]
    bias = math.isqrt(squares[0] * squares[1]) + 1
    base = 2 * bias + 1
    if base > WIDE:
        return anchors @ candidates.T
    fields = int(math.log(WIDE) / math.log(base))
    width = -(-len(candidates) // fields)
    padded = np.zeros((fields * width, candidates.shape[1] + 1))
    padded[: len(candidates), :-1] = candidates
    padded[:, -1] = bias
    packed = sum(padded[i * width : (i + 1) * width] * float(base**i) for i in range(fields))
    sums = (np.column_stack([anchors, np.ones(len(anchors))]) @ packed.T).astype(np.int64)
    scores = np.empty((len(anchors), fields * width), np.int64)
    for i in range(fields):
        higher = sums // base
        scores[:, i * width : (i + 1) * width] = sums - higher * base - bias
        sums = higher
    return scores[:, : len(candidates)]


class Rows:
    """Rows of a group as arrays, sorted by id so that the order settles ties."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by([("id", "ascending"), ("place", "ascending")]).combine_chunks()
        self.table = table
        self.place = table["place"].to_numpy()
        self.vectors = table["vector"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(len(table), -1)


def best(scores: np.ndarray, fits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of each row's ``most`` highest scores where ``fits``; of equal ones the first columns."""
    low = np.iinfo(np.int64).min
    scores = np.where(fits, scores, low)
    if scores.shape[1] > most:
        limit = np.partition(scores, -most, axis=1)[:, -most]
        fits = fits & (scores >= limit[:, None])
    rows, columns = np.nonzero(fits)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[rank < most], columns[rank < most]


def label_codes(anchors: Rows, candidates: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Equal numbers for equal labels."""
    both = pa.chunked_array([*anchors.table["label"].chunks, *candidates.table["label"].chunks]).combine_chunks()
    codes = both.dictionary_encode().indices.to_numpy()
    return codes[: len(anchors.place)], codes[len(anchors.place) :]


def positives_of(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best rows of the same label within a group, for each anchor."""

    def run(anchor_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        parts = []
        if len(anchor_table) and len(candidate_table):
            anchors, candidates = Rows(anchor_table), Rows(candidate_table)
            own, others = label_codes(anchors, candidates)
            for label in np.intersect1d(own, others):
                mine, same = np.flatnonzero(own == label), np.flatnonzero(others == label)
                for rows in slices_of(mine, len(same)):
                    scores = exact_products(anchors.vectors[rows], candidates.vectors[same])
                    found, columns = best(scores, anchors.place[rows][:, None] != candidates.place[same], most)
                    parts.append(matches(anchors.place[rows][found], candidates.table, same[columns], scores[found, columns]))
        nothing = np.empty(0, np.int64)
        return pa.concat_tables(parts) if parts else matches(nothing, candidate_table, nothing, nothing)

    return run


def slices_of(rows: np.ndarray, width: int) -> Iterator[np.ndarray]:
    step = max(1, SCORES // max(1, width))
    for start in range(0, len(rows), step):
        yield rows[start : start + step]


def matches(anchor: np.ndarray, candidates: pa.Table, rows: np.ndarray, score: np.ndarray) -> pa.Table:
    found = candidates.select(["id", "place"]).take(rows)
    return pa.table({"anchor": anchor, "id": found["id"], "place": found["place"], "score": score})


def negatives_of(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best rows of other labels within a group, for each anchor and each of its positives."""

    def run(anchor_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        found = []
        if len(anchor_table) and len(candidate_table):
            anchors, candidates = Rows(anchor_table), Rows(candidate_table)
            own, others = label_codes(anchors, candidates)
            limits = anchors.table["limits"].to_pylist()
            for rows in slices_of(np.arange(len(own)), len(others)):
                scores = exact_products(anchors.vectors[rows], candidates.vectors)
                highest = np.array([limits[row][0] for row in rows])[:, None]
                least = np.array([max(0, limits[row][-1]) for row in rows])[:, None]
                fits = (scores <= highest) & (100 * scores >= LEAST_SHARE * least) & (own[rows][:, None] != others)
                for row, near in zip(rows, fits, strict=True):
                    found += below(limits[row], scores[row - rows[0]], np.flatnonzero(near), most, anchors.place[row])
        anchor, positive, column, score = np.array(found, np.int64).reshape(-1, 4).T
        return matches(anchor, candidate_table if not found else candidates.table, column, score).append_column("positive", pa.array(positive))

    return run


def below(limits: list[int], scores: np.ndarray, near: np.ndarray, most: int, anchor: int) -> Iterator[tuple[int, int, int, int]]:
    """(anchor, positive's number, column, score) of the best columns at or below each limit."""
    near = near[np.argsort(-scores[near], kind="stable")]
    falling = -scores[near]
    for number, limit in enumerate(limits, 1):
        first = np.searchsorted(falling, -limit)
        for column in near[first : first + most]:
            if 100 * scores[column] >= LEAST_SHARE * limit:
                yield anchor, number, column, scores[column]


def fixed_point_rows(vectors: DataFrame, anchor: Column, vector_column: str, label_column: str, key_column: str) -> DataFrame:
    """The rows that take part: number of the row, id, label, whole-number components, whether it is an anchor."""
    numbers = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * SCALE))
    real = F.forall(F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = vectors.where(real & F.col(label_column).isNotNull() & F.col(key_column).isNotNull() & (F.size(vector_column) > 0))
    return rows.select(
        F.monotonically_increasing_id().alias("place"), F.col(key_column).cast("long").alias("id"),
        F.col(label_column).cast("string").alias("label"), numbers.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
    ).where(squared < MOST_SQUARED).withColumn("vector", F.col("vector").cast("array<int>"))


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, vector_column: str = "embedding", label_column: str = "label",
    key_column: str = "vec_id", positives: int = 5, negatives: int = 5,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), best negative first.

    ``anchor`` says which rows are anchors; each is compared with every row. Ties go
    to the smaller id. Rows without a key, label or vector take no part, nor do rows
    with a missing, infinite or huge component (beyond about 700,000). Vectors of
    different lengths are not compared. Each of several rows with one id counts as a
    row of its own. A pair without a negative in its range has no row.
    """
    rows = staged(fixed_point_rows(vectors, anchor, vector_column, label_column, key_column), "fixed_point_rows")
    counts = rows.agg(F.count("*"), F.count_if("anchor")).first()
    least = rows.sparkSession.sparkContext.defaultParallelism
    parts, groups = max(-(-counts[0] // CANDIDATES), least), max(1, -(-counts[1] // ANCHORS))

    def meet(anchors: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Every anchor meets every row in one of parts x groups cells of bounded size."""
        place, length = F.xxhash64("place"), F.size("vector").alias("length")
        left = anchors.select("*", length, F.pmod(place, F.lit(groups)).cast("int").alias("group"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
        right = rows.select("*", length, F.pmod(place, F.lit(parts)).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
        keys = ["part", "group", "length"]
        return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(run, schema)

    def first(found: DataFrame, keys: list[str], most: int) -> DataFrame:
        order = Window.partitionBy(keys).orderBy(F.desc("score"), "id", "place")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    fields = "anchor long, id long, place long, score long"
    chosen = staged(first(meet(rows.where("anchor"), positives_of(positives), fields), ["anchor"], positives), "positives")
    limits = chosen.groupBy(F.col("anchor").alias("place")).agg(F.sort_array(F.collect_list("score"), asc=False).alias("limits"))
    limited = rows.where("anchor").join(limits, "place")
    found = meet(limited.toDF(*limited.columns), negatives_of(negatives), f"{fields}, positive long")
    best_negatives = first(found, ["anchor", "positive"], negatives)
    pairs = chosen.select("anchor", F.col("rank").cast("long").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    ids = rows.where("anchor").select(F.col("place").alias("anchor"), F.col("id").alias("anchor_id"))
    return pairs.join(ids, "anchor").join(best_negatives, ["anchor", "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
