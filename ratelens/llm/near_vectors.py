"""Near-duplicate vectors: all pairs with a cosine of at least a limit, and the groups that they form.

Vectors are rotated by fast Hadamard transforms with random signs. The largest
coordinate and its sign name the corner of a cross-polytope that the vector is
closest to; HASHES such corners make a bucket. A vector stands in its PROBES
likeliest buckets of each of TABLES tables, so near vectors meet in one of them. In
the buckets, short sketches of the vectors sort out the pairs worth a look. These
connect vectors to neighbourhoods, in which the true cosines decide.

Equal vectors are compared as one. Neighbourhoods and buckets of any size are cut
into blocks, and every two blocks are compared, so none is too large for a task.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.components import connected_components
from ratelens.llm.texts import staged

#: Vectors link from this cosine on.
COSINE = 0.9
#: Two vectors at the limit meet in some table with a probability of 0.995 (64 dimensions, 20,000 random pairs).
HASHES, TABLES, PROBES = 2, 5, 3
#: Coordinates of a rotation that are considered for a bucket, by size.
CORNERS = 3
#: Bits of a sketch, and how many of them may differ: 5 standard errors above a pair at the limit.
SKETCH_BITS, MOST_DIFFERENT = 128, 38
#: Vectors in a block.
BLOCK = 1024
#: Random signs of a rotation: three transforms, each after a change of signs.
TRANSFORMS = 3


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the number of columns is a power of two."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(count, size)
        half *= 2
    return rows / np.sqrt(size)


def bucket_numbers(vectors: np.ndarray) -> np.ndarray:
    """Each unit vector's PROBES likeliest buckets in every table, one column each."""
    count, length = vectors.shape
    size = 1 << max(1, length - 1).bit_length()
    draw = np.random.default_rng(length)
    padded = np.zeros((count, size))
    padded[:, :length] = vectors
    kept = min(CORNERS, size)
    choices = np.array(list(itertools.product(range(kept), repeat=HASHES)))
    columns = []
    for table in range(TABLES):
        loss, bucket = np.zeros((count, len(choices))), np.full((count, len(choices)), table * 1000003 + length, np.uint64)
        for choice in choices.T:
            turned = padded
            for _ in range(TRANSFORMS):
                turned = hadamard(turned * draw.choice([-1.0, 1.0], size))
            corners = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :kept]
            heights = np.take_along_axis(turned, corners, 1)
            loss += ((np.abs(heights[:, :1]) - np.abs(heights)) ** 2)[:, choice]
            bucket = bucket * np.uint64(2 * size + 1) + (2 * corners + (heights > 0)).astype(np.uint64)[:, choice]
        likeliest = np.argsort(loss, axis=1, kind="stable")[:, :PROBES]
        columns.append(np.take_along_axis(bucket, likeliest, 1))
    return np.concatenate(columns, 1).view(np.int64)


def sketches(vectors: np.ndarray) -> np.ndarray:
    """On which sides of SKETCH_BITS random planes each vector lies, as two integers."""
    planes = np.random.default_rng(vectors.shape[1] + 1).normal(size=(vectors.shape[1], SKETCH_BITS))
    return np.packbits(vectors @ planes > 0, axis=1).view(np.int64)


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def with_buckets(distinct: DataFrame) -> DataFrame:
    """(node, buckets, low, high): each vector's buckets and sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                vectors = unit_vectors(part.column(1))
                sides = sketches(vectors)
                buckets = bucket_numbers(vectors)
                offsets = np.arange(len(buckets) + 1, dtype=np.int32) * buckets.shape[1]
                lists = pa.ListArray.from_arrays(offsets, pa.array(buckets.reshape(-1)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(sides[:, 0]), pa.array(sides[:, 1])], names=names)

    names = ["node", "buckets", "low", "high"]
    return distinct.select("node", "vector").mapInArrow(run, "node long, buckets array<long>, low long, high long")


def in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """The rows of each group dealt into pairs of blocks: every two rows of a group share one (group, pair)."""
    sizes = rows.groupBy(group).count().where(F.col("count") > BLOCK)
    sizes = staged(sizes.select(group, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "block_counts")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = rows.join(sizes, group, "left").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    first, second = F.least("block", "other"), F.greatest("block", "other")
    return other.withColumn("pair", first.cast("long") * F.col("blocks") + second).withColumn(
        "side", F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)
    ).drop("blocks", "block", "other")


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches as tables of whole groups, with the end of each row's group.

    A group is a run of rows with equal first two columns.
    """
    left = None
    for batch in itertools.chain(batches, [None]):
        table = left if batch is None else pa.Table.from_batches([batch]) if left is None else pa.concat_tables([left, pa.Table.from_batches([batch])])
        if table is None:
            return
        table = table.combine_chunks()
        keys = [table.column(i).to_numpy() for i in (0, 1)]
        starts = np.flatnonzero(np.concatenate([[True], (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])]))
        whole = len(table) if batch is None else starts[-1]
        left = table.slice(whole)
        starts = starts[starts < whole]
        if whole:
            ends = np.append(starts[1:], whole)
            yield table.slice(0, whole), np.repeat(ends, ends - starts)


class Groups:
    """Which rows are connected so far: every row points to the first row of its group."""

    def __init__(self, size: int) -> None:
        self.first = np.arange(size)

    def connect(self, a: np.ndarray, b: np.ndarray) -> None:
        first = self.first
        while True:
            x, y = first[a], first[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(first, np.maximum(x, y), np.minimum(x, y))
            while (first[first] != first).any():
                first[:] = first[first]


def likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect all vectors with similar sketches in a bucket; at most one per row."""
    for table, ends in runs(batches):
        side = table["side"].to_numpy()
        low, high = (table[name].to_numpy().view(np.uint64) for name in ("low", "high"))
        groups, rows = Groups(len(table)), np.arange(len(table))
        step = 1
        while len(rows := rows[rows + step < ends[rows]]):
            others = rows + step
            different = np.bitwise_count(low[rows] ^ low[others]).astype(int) + np.bitwise_count(high[rows] ^ high[others])
            near = (different <= MOST_DIFFERENT) & ((side[rows] == 0) | (side[rows] != side[others]))
            groups.connect(rows[near], others[near])
            step += 1
        node = table["node"].to_numpy()
        linked = np.flatnonzero(groups.first != np.arange(len(node)))
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[groups.first[linked]])], names=["a", "b"])


def true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per vector of a neighbourhood: how many others it links with, and the first vector of its group."""
    for table, ends in runs(batches):
        node, side, copies = (table[name].to_numpy() for name in ("node", "side", "copies"))
        vectors = table["vector"].combine_chunks()
        groups, links = Groups(len(table)), np.zeros(len(table), np.int64)
        start = 0
        while start < len(table):
            end = ends[start]
            unit = unit_vectors(vectors.slice(start, end - start))
            near = unit @ unit.T >= COSINE
            own = side[start:end]
            near &= (own[:, None] == 0) | (own[:, None] != own)
            np.fill_diagonal(near, False)
            links[start:end] = near @ copies[start:end]
            a, b = np.nonzero(near)
            groups.connect(a + start, b + start)
            start = end
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(links), pa.array(node[groups.first])], names=["node", "links", "first"])


def near_vector_groups(vectors: DataFrame, vector_column: str = "embedding", key_column: str = "vec_id") -> DataFrame:
    """(key, n_links, component_id, kept) of every row.

    ``n_links`` counts the other rows linked directly, copies included, and
    ``component_id`` is the smallest key reachable over links, the row's own
    included; ``kept`` marks the row that carries it. Keys are integers. Rows without
    a key, and vectors that are null, empty or zero or hold a missing or infinite
    component, link with nothing; nor do vectors of different lengths. Each of
    several rows with one key counts as a row of its own.
    """
    numbers = F.transform(F.col(vector_column), lambda x: x.cast("double") + F.lit(0.0))
    real = F.forall(F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(key_column).isNotNull() & real & F.exists(F.col(vector_column), lambda x: x != 0)
    digests = [F.when(usable, F.xxhash64(F.lit(i), numbers)).alias(name) for i, name in enumerate(["digest", "check"])]
    keyed = vectors.select(F.col(key_column).alias("id"), *digests, F.col(vector_column).alias("vector"))
    distinct = keyed.where("digest is not null").groupBy("digest", "check").agg(
        F.min("id").alias("least"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    distinct = staged(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct_vectors")

    found = staged(with_buckets(distinct), "buckets")
    placed = in_blocks(found.select("node", "low", "high", F.explode("buckets").alias("bucket")), "bucket")
    ordered = placed.select("bucket", F.col("pair"), "side", "node", "low", "high").repartition("bucket", "pair").sortWithinPartitions("bucket", "pair")
    near = connected_components(ordered.mapInArrow(likely_links, "a long, b long"))

    members = near.unionByName(near.select(F.col("component").alias("node"), "component").distinct())
    dealt = in_blocks(members, "component").join(distinct.select("node", "copies", "vector"), "node")
    ordered = dealt.select("component", "pair", "side", "node", "copies", "vector").repartition("component", "pair").sortWithinPartitions("component", "pair")
    links = staged(ordered.mapInArrow(true_links, "node long, links long, first long"), "links")
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("first").alias("b")))

    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.drop("vector").join(counts, "node", "left").join(groups, "node", "left")
    known = known.withColumn("component", F.coalesce("component", "node"))
    smallest = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(smallest, "component").select(
        "digest", "check", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    result = keyed.select("id", "digest", "check").join(known, ["digest", "check"], "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(key_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
