"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each tree of the forest sorts all documents by its own part of the signature.
Documents that stand next to each other and share DEPTH values are candidates;
TREES orders make it all but certain that documents as similar as asked meet in
one. Candidates are compared in blocks of neighbours. Few of them need more than one
block. Where a region is dense, sorting by the whole signature puts those with the longest
common prefix into one block, in several orders, which joins groups of copies of any size
with work that grows with the group. Only documents of a dense region that are still in
different groups are then compared across blocks, so none of their links is lost. Links
count only after the full shingle sets confirm them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.llm.components import connected_components
from ratelens.llm.shingles import shingle_set
from ratelens.llm.texts import map_texts, staged

#: Documents link if they share this percentage of their shingles.
SIMILARITY = 75
#: Documents at the limit share a prefix in some tree with a probability of 1 - (1 - 0.75**DEPTH)**TREES = 0.99998.
DEPTH, TREES = 5, 40
#: Documents in a block are 2**BLOCK_BITS at most; two blocks are compared at a time.
BLOCK_BITS = 8
#: Signatures are small, so 2**WIDE_BITS blocks of them are compared at a time.
WIDE_BITS = 4
#: Orders, besides the first, in which the neighbours of dense regions are compared.
DENSE_ORDERS = 3
#: Pairs whose signatures agree in fewer places than this share are not similar enough (5 standard errors).
LEAST_AGREEMENT = 0.58

_numbers = np.random.default_rng(20).integers(0, 2**32, (2, DEPTH * TREES), dtype=np.uint32)
SLOPES, OFFSETS = _numbers[0] | np.uint32(1), _numbers[1]
#: The least values of large sets are all small; times this number, their high bits differ.
MIXER = np.uint32(0x9E3779B1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(DEPTH * TREES, 2**32 - 1, np.uint32)
    for start in range(0, len(high), 512):
        np.minimum(least, (high[start : start + 512, None] * SLOPES + OFFSETS).min(0), out=least)
    return least


def tree_orders(least: np.ndarray) -> np.ndarray:
    """A sort key per tree: its number (6 bits), DEPTH values (10 bits each) and the start of the next one."""
    values = ((least * MIXER) >> np.uint32(22)).astype(np.uint64)
    order = np.arange(TREES, dtype=np.uint64)
    for place in range(DEPTH):
        order = (order << np.uint64(10)) | values[place::DEPTH]
    return ((order << np.uint64(8)) | (np.roll(values, -DEPTH)[::DEPTH] >> np.uint64(2))).view(np.int64)


def signatures(documents: DataFrame, text_column: str, key_column: str) -> DataFrame:
    """Per document: number of shingles, a digest of the set, tree orders and one byte per hash function."""

    def run(chunks: Iterator[list[str | None]]) -> Iterable[dict[str, object]]:
        for texts in chunks:
            sizes, digests, orders, marks = [], [], [], []
            for text in texts:
                shingles = shingle_set(text)
                least = signature(shingles)
                sizes.append(len(shingles))
                digests.append(np.array([shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(shingles * np.uint64(3))], np.uint64).tobytes() if len(shingles) else None)
                orders.append(tree_orders(least))
                marks.append(((least * MIXER) >> np.uint32(24)).astype(np.uint8).tobytes())
            yield {
                "n_shingles": pa.array(sizes, pa.int64()), "digest": pa.array(digests, pa.binary()),
                "orders": pa.array(orders, pa.list_(pa.int64())), "marks": pa.array(marks, pa.binary()),
            }

    fields = "n_shingles long, digest binary, orders array<long>, marks binary"
    return map_texts(documents, text_column, fields, run, key_column).withColumnRenamed(key_column, "id")


def neighbours(documents: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all documents which share DEPTH values at the start of a tree's order.

    Rows are sorted across partitions. A region may go on in the next partition, so
    both ends of a partition are handed on and connected by region.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, head = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, regions = batch.column(0).to_numpy(), batch.column(1).to_numpy() >> 8
            new = np.concatenate([[regions[0] != region], regions[1:] != regions[:-1]])
            at = np.maximum.accumulate(np.where(new, np.arange(len(ids)), -1))
            heads = np.where(at < 0, ids[0] if head is None else head, ids[at])
            same = heads != ids
            yield pa.RecordBatch.from_arrays([pa.array(ids[same]), pa.array(heads[same]), pa.nulls(same.sum(), pa.int64())], names=["a", "b", "region"])
            if region is None:
                yield pa.RecordBatch.from_pydict({"a": ids[:1], "b": ids[:1], "region": regions[:1]})
            region, head = regions[-1], heads[-1]
        if region is not None:
            yield pa.RecordBatch.from_pydict({"a": [head], "b": [head], "region": [region]}, pa.schema({"a": pa.int64(), "b": pa.int64(), "region": pa.int64()}))

    places = documents.select("id", F.explode("orders").alias("order"))
    ordered = places.repartitionByRange("order", "id").sortWithinPartitions("order", "id")
    pairs = staged(ordered.mapInArrow(run, "a long, b long, region long"), "neighbours")
    ends = pairs.where("region is not null").select("region", "a")
    across = ends.join(ends.groupBy("region").agg(F.min("a").alias("b")), "region").select("a", "b")
    return pairs.where("region is null").select("a", "b").unionByName(across)


def in_blocks(rows: DataFrame, *order: str) -> DataFrame:
    """The rows and the number of their block, which holds neighbours in the given order.

    Rows are counted across partitions, so blocks are full however many partitions there are.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the partition's number above the row's number within it.
    placed = staged(ordered.withColumn("place", F.monotonically_increasing_id()), "blocks")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.count("*").alias("rows"))  # one row per partition
    parts = parts.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    position = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.join(parts, "part").select(*rows.columns, F.shiftright(position, BLOCK_BITS).alias("block"))


def likely_pairs(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row, later rows of other groups whose signatures agree in enough places, and the shares that agree."""
    marks = np.stack([np.frombuffer(m, np.uint8) for m in rows["marks"]])
    labels = rows["label"].to_numpy()
    for i in range(len(rows) - 1):
        others = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        agreement = (marks[others] == marks[i]).mean(1)
        near = agreement >= LEAST_AGREEMENT
        yield i, others[near], agreement[near]


def with_likely_partner(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows that may have a link to another group, once for each pair of blocks (low, high) that holds one."""
    blocks = rows["block"].to_numpy()
    found: dict[tuple[int, int], np.ndarray] = {}
    for i, others, _ in likely_pairs(rows):
        for block in np.unique(blocks[others]):
            pair = min(blocks[i], block), max(blocks[i], block)
            marked = found.setdefault(pair, np.zeros(len(rows), bool))
            marked[others[blocks[others] == block]] = marked[i] = True
    parts = [rows.loc[marked, ["id", "label"]].assign(low=low, high=high) for (low, high), marked in found.items()]
    return pd.concat([pd.DataFrame({c: pd.Series(dtype=np.int64) for c in ("id", "label", "low", "high")}), *parts])


def confirmed_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links among documents that join what is not joined yet; documents with equal labels are.

    Likely pairs come first. Pairs of documents that are already in one
    group need no look, so the result is a forest and not all pairs.
    """
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    likely = [(share, i, j) for i, others, shares in likely_pairs(rows) for share, j in zip(shares, others, strict=True)]
    parent = {label: label for label in labels}

    def root(label: int) -> int:
        while parent[label] != label:
            parent[label] = parent[parent[label]]
            label = parent[label]
        return label

    links = []
    for _, i, j in sorted(likely, key=lambda pair: -pair[0]):
        a, b = root(labels[i]), root(labels[j])
        if a != b:
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= SIMILARITY * (len(sets[i]) + len(sets[j]) - common):
                parent[a] = b
                links.append((ids[i], ids[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def open_block_pairs(placed: DataFrame) -> DataFrame:
    """Pairs of blocks (component, low, high), a block with itself included, that hold more than one label."""
    blocks = placed.groupBy("component", "block").agg(F.min("label").alias("least"), F.max("label").alias("most"))
    other = blocks.select("component", F.col("block").alias("high"), F.col("least").alias("other_least"), F.col("most").alias("other_most"))
    pairs = blocks.withColumnRenamed("block", "low").join(other, "component")
    return pairs.where("low <= high and least(least, other_least) <> greatest(most, other_most)").select("component", "low", "high")


def links_across_blocks(dense: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between documents (id, component, label, marks) of one component that have different labels.

    Sorted by label, a joined group fills whole blocks, and two blocks of one group are
    not compared. Signatures are compared first; only likely partners bring their sets.
    """
    placed = in_blocks(dense, "component", "label", "id").withColumn("wide", F.shiftright("block", WIDE_BITS))
    pairs = open_block_pairs(placed.select("component", "label", F.col("wide").alias("block")))
    pairs = pairs.withColumn("wide", F.explode(F.array_distinct(F.array("low", "high"))))
    paired = placed.join(pairs, ["component", "wide"]).select("component", "low", "high", "block", "id", "label", "marks")
    likely = paired.groupBy("component", "low", "high").applyInPandas(with_likely_partner, "id long, label long, low long, high long")
    return likely.distinct().join(sets, "id").groupBy("low", "high").applyInPandas(confirmed_links, "a long, b long")


def full_sets(documents: DataFrame, text_column: str) -> DataFrame:
    """The rows with their text replaced by its shingle set."""
    columns = [c for c in documents.columns if c != text_column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = pa.array([shingle_set(t).tobytes() for t in part.column(len(columns)).to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], sets], names=[*columns, "shingles"])

    ordered = documents.select(*columns, text_column)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ordered.schema[:-1]) + ", shingles binary"
    return ordered.mapInArrow(run, schema)


def near_duplicate_groups(documents: DataFrame, text_column: str = "text", key_column: str = "doc_id") -> DataFrame:
    """(key, n_shingles, component_id, kept) of every document.

    ``component_id`` is the smallest key reachable over links, the document's own
    included; ``kept`` marks the document that carries it. Keys are integers.
    Documents without words are linked with nothing, rows without a key neither;
    rows that share a key are each judged by their own text.
    """
    signed = staged(signatures(documents, text_column, key_column), "signatures")
    # Equal sets need no comparison: one document stands for all of them.
    equal = signed.where("id is not null and digest is not null").groupBy("digest", "n_shingles").agg(F.min("id").alias("first"))
    first = staged(signed.select("id", "digest", "n_shingles", "orders", "marks").join(
        equal.withColumnRenamed("first", "id"), ["id", "digest", "n_shingles"], "left_semi"
    ).dropDuplicates(["id", "digest"]), "distinct_sets")

    candidates = connected_components(neighbours(first))
    everyone = candidates.unionByName(candidates.select(F.col("component").alias("node"), "component").distinct())
    members = everyone.withColumnRenamed("node", "id").join(first.select("id", "marks"), "id")
    texts = documents.select(F.col(key_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sets = staged(full_sets(members.select("id", "marks").join(texts, "id"), "text"), "sets")

    def links_of_neighbours(placed: DataFrame) -> DataFrame:
        rows = placed.select("id", "block", F.col("id").alias("label")).join(sets, "id")
        return rows.groupBy("block").applyInPandas(confirmed_links, "a long, b long")

    def order(tree: int) -> F.Column:
        """The whole signature, from the tree's first value on and round to it."""
        return F.concat(F.lit(bytes([tree])), F.substring("marks", DEPTH * tree + 1, DEPTH * TREES), F.substring("marks", 1, DEPTH * tree))

    placed = in_blocks(members.withColumn("order", order(0)), "component", "order", "id")
    cut = placed.groupBy("component").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low <> high")
    dense = staged(members.join(cut.select("component"), "component", "left_semi"), "dense")
    trees = F.array(*(order(TREES * n // (DENSE_ORDERS + 1)) for n in range(1, DENSE_ORDERS + 1)))
    again = in_blocks(dense.select("id", "component", F.explode(trees).alias("order")), "component", "order", "id")
    joined = connected_components(links_of_neighbours(placed).unionByName(links_of_neighbours(again)))

    labels = joined.select(F.col("node").alias("id"), F.col("component").alias("label"))
    rest = dense.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    known = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = connected_components(known.unionByName(links_across_blocks(rest, sets)))

    labelled = signed.select("id", "n_shingles", "digest").join(equal, ["digest", "n_shingles"], "left")
    joined = labelled.join(groups, labelled["first"] == groups["node"], "left")
    component = F.coalesce("component", "first", "id")
    return joined.select(
        F.col("id").alias(key_column), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
