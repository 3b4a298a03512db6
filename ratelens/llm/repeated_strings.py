"""Removal of long byte strings that already occurred earlier in the corpus.

Every string of LENGTH bytes owns one anchor, the seed (a shorter string within
it) with the least hash, which depends on its bytes alone. Strings whose seed
occurs once in the corpus are unique. Those that share a seed are compared
together, in blocks of bounded size whose results are merged: the texts after and
before their seeds are put in suffix order, where equal strings are neighbours.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.suffix_groups import suffix_order
from ratelens.llm.texts import discard, slices, staged

#: Bytes of a string that counts as repeated, and of a seed within it.
LENGTH, SEED = 100, 32
#: Seeds that a shard counts at a time, and distinct surroundings of a seed ordered at a time.
SHARD_SEEDS, BLOCK = 1_000_000, 2_000
#: Bytes that are one symbol of the suffix order; divides LENGTH.
PHRASE = 50
#: Bytes searched for anchors in one pass; longer texts go piece by piece.
PIECE = 1 << 20
PLACE_BITS = 21

BYTE_HASHES = np.random.default_rng(9).integers(0, 2**63, 256, dtype=np.uint64)


def names_of_strings(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit name for the ``size`` bytes from each place on, built by doubling.

    Names of the powers of two in ``size`` are joined from the largest down.
    """
    factor = 0x9E3779B97F4A7C15
    names, length = BYTE_HASHES[data], 1
    whole, done = None, 0
    while length <= size:
        if size & length:
            part = names[: len(data) - length + 1]
            whole = part if whole is None else part[: len(part) - done] * np.uint64(pow(factor, done, 2**64)) + whole[length:]
            done += length
        names = names[:-length] * np.uint64(pow(factor, length, 2**64)) + names[length:] if len(names) > length else names[:0]
        length *= 2
    return (whole ^ (whole >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Seeds, the ranges of string starts (first, last) that own each of them, and their places."""
    found = []
    for begin in range(0, max(0, len(data) - LENGTH + 1), PIECE):
        hashes = names_of_strings(data[begin : begin + PIECE + LENGTH - 1], SEED)
        places = np.arange(len(hashes), dtype=np.uint64)
        least = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | places
        width, target = 1, LENGTH - SEED + 1
        while 2 * width <= target:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < target:
            least = np.minimum(least[: width - target], least[target - width :])
        owner = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        ends = np.append(starts[1:], len(owner)) - 1
        found.append((hashes[owner[starts]], starts + begin, ends + begin, owner[starts] + begin))
    if not found:
        return np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def repeated_seeds(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All seeds, and (key, flags) of documents with one that occurs more than once; a flag per anchor.

    The distinct seeds of a group of documents go to the shards that count them; one
    bit for each comes back. So a seed that fills whole documents is sent once.
    """
    kind = documents.schema["key"].dataType.simpleString()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                seeds = [anchors(np.frombuffer((t or "").encode(), np.uint8))[0] for t in part.column(1).to_pylist()]
                bounds = pa.array([0, part.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().int >> 65], pa.int64()), pa.ListArray.from_arrays(bounds, part.column(0)),
                     pa.array([[len(s) for s in seeds]], pa.list_(pa.int32())), pa.array([np.concatenate(seeds).tobytes()], pa.binary())],
                    names=["part", "keys", "sizes", "seeds"],
                )

    parts = staged(documents.mapInArrow(collect, f"part long, keys array<{kind}>, sizes array<int>, seeds binary"), "seeds")
    total = parts.agg(F.sum(F.length("seeds") / 8)).first()[0] or 0
    bits = int(total // SHARD_SEEDS).bit_length()
    send, places = distinct_seeds(bits)
    counted = parts.select("part", "seeds").mapInArrow(send, "shard long, part long, seeds binary, twice binary").groupBy("shard")
    answers = counted.applyInPandas(count_seeds, "part long, shard long, size long, flags binary")

    def join(own: pa.Table, answer: pa.Table) -> pa.Table:
        answer = answer.sort_by("shard")
        packed = zip(answer.column("flags").to_pylist(), answer.column("size").to_pylist(), strict=True)
        flags = [np.unpackbits(np.frombuffer(f, np.uint8), count=n) for f, n in packed]
        flags = np.concatenate([np.empty(0, np.uint8), *flags])[from_planes(own.column("places")[0].as_py(), np.uint32)].astype(bool)
        each = np.split(flags, np.cumsum(own.column("sizes")[0].as_py())[:-1])
        some = [i for i, f in enumerate(each) if f.any()]
        keys = own.column("keys").combine_chunks().flatten().take(pa.array(some, pa.int64()))
        return pa.table([keys, pa.array([np.packbits(each[i]).tobytes() for i in some], pa.binary())], names=["key", "flags"])

    own = parts.mapInArrow(places, f"part long, keys array<{kind}>, sizes array<int>, places binary")
    return parts, own.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(join, f"key {kind}, flags binary")


def to_planes(numbers: np.ndarray) -> bytes:
    """Numbers with their bytes of equal weight side by side: sorted or small ones then compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def from_planes(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, len(packed) // size).T).view(kind)[:, 0]


def distinct_seeds(bits: int) -> tuple[Callable, Callable]:
    """Two functions over the parts: their distinct seeds by shard, and the place of every seed among these.

    Seeds are the least hashes around, so their own high bits are mostly zero. They
    are mixed by a multiplication that can be undone; the high ``bits`` of the
    product name the shard, so seeds in order are in order of their shards.
    """
    mixed = lambda packed: np.frombuffer(packed, np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seeds, counts = np.unique(mixed(packed), return_counts=True)
                shards = (seeds >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.int64)
                starts = np.flatnonzero(np.diff(shards, prepend=-1))
                ends = np.append(starts[1:], len(seeds))[: len(starts)]
                own = [(to_planes(seeds[a:b]), np.packbits(counts[a:b] > 1).tobytes()) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shards[starts]), pa.array([part] * len(own), pa.int64()), *(pa.array([x[i] for x in own], pa.binary()) for i in (0, 1))],
                    names=["shard", "part", "seeds", "twice"],
                )

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [to_planes(np.unique(mixed(s), return_inverse=True)[1].astype(np.uint32)) for s in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.binary())], names=["part", "keys", "sizes", "places"])

    return send, places


def count_seeds(shard: pd.DataFrame) -> pd.DataFrame:
    """For each part's seeds of a shard: whether they occur more than once, there or in several parts."""
    _, places, counts = np.unique(np.concatenate([from_planes(s, np.uint64) for s in shard["seeds"]]), return_inverse=True, return_counts=True)
    sizes = np.array([len(s) // 8 for s in shard["seeds"]])
    answers = np.split(counts[places] > 1, np.cumsum(sizes)[:-1])
    twice = [np.unpackbits(np.frombuffer(t, np.uint8), count=n).astype(bool) for t, n in zip(shard["twice"], sizes, strict=True)]
    return shard[["part", "shard"]].assign(size=sizes, flags=[np.packbits(a | t).tobytes() for a, t in zip(answers, twice, strict=True)])


def string_classes(spans: list[bytes], seeds: np.ndarray, rows: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """A number for the string at place ``inside`` of each of the ``rows``; equal strings share it.

    Two strings are equal if they agree from their seeds on and, read backwards,
    before them. Both kinds of context are put in one suffix order. There, those
    that agree in their first bytes are neighbours, whatever the number of bytes.
    """
    after = [span[seed:].ljust(LENGTH, b"\0") for span, seed in zip(spans, seeds.tolist(), strict=True)]
    before = [span[:seed][::-1].ljust(LENGTH, b"\0") for span, seed in zip(spans, seeds.tolist(), strict=True)]
    contexts = np.frombuffer(b"".join(after + before), np.uint8)
    phrases = np.unique(contexts.view(f"S{PHRASE}"), return_inverse=True)[1] + 1
    order = suffix_order(np.append(phrases, 0))[1:]
    order = order[order % (LENGTH // PHRASE) == 0] // (LENGTH // PHRASE)
    ordered = contexts.reshape(-1, LENGTH)[order]
    differs = ordered[1:] != ordered[:-1]
    common = np.append(0, np.where(differs.any(1), differs.argmax(1), LENGTH))
    classes = np.empty((LENGTH + 1, len(order)), np.int64)
    for length in range(LENGTH + 1):
        classes[length, order] = np.maximum.accumulate(np.where(common < length, np.arange(len(order)), 0))
    length = LENGTH - seeds[rows] + inside
    return (classes[length, rows] * len(order) + classes[LENGTH - length, rows + len(spans)]) * (LENGTH + 1) + length


def order_strings(block: pd.DataFrame) -> pd.DataFrame:
    """Mark where each distinct string of a block occurs first.

    Rows are distinct surroundings of seeds with their first place. The result
    has a row for each of them, with a bit per string. Where the surroundings of a
    seed are spread over several blocks, it has a named row per distinct string.
    """
    block = block.sort_values(["key", "start"])
    spans = block["span"].tolist()
    lengths = np.array([len(s) for s in spans])
    sizes = lengths - LENGTH + 1
    rows = np.repeat(np.arange(len(spans)), sizes)
    inside = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
    first = np.unique(string_classes(spans, block["place"].to_numpy(), rows, inside), return_index=True)[1]
    if not block["spread"].iloc[0]:
        marks = np.zeros(len(rows), bool)
        marks[first] = True
        bits = [np.packbits(m).tobytes() for m in np.split(marks, np.cumsum(sizes)[:-1])]
        return pd.DataFrame({"name": None, "key": block["key"], "start": block["start"], "size": sizes, "firsts": bits})
    rows, inside = rows[first], inside[first]
    names = names_of_strings(np.frombuffer(b"".join(spans), np.uint8), LENGTH)[(np.cumsum(lengths) - lengths)[rows] + inside]
    return pd.DataFrame({
        "name": names.view(np.int64), "key": block["key"].to_numpy()[rows], "start": block["start"].to_numpy()[rows] + inside, "size": 1, "firsts": None,
    })


def first_occurrences(spans: DataFrame) -> DataFrame:
    """Where the strings in the given surroundings of seeds occur first.

    Returns key, start, size (strings from there on) and firsts (a bit for each
    of them, null for all).
    """
    distinct = spans.groupBy("seed", "place", "span").agg(F.min(F.struct("key", "start")).alias("first"))
    distinct = staged(distinct.select("seed", "place", "span", "first.*"), "spans")
    sizes = distinct.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1")
    shards = int((sizes.agg(F.sum("n")).first()[0] or 0) // (10 * BLOCK)) + 1
    counted = distinct.join(sizes, "seed", "left")
    shared = counted.where("n is not null").withColumn("spread", F.col("n") > BLOCK)
    shared = shared.withColumn("block", F.pmod(F.when(F.col("spread"), F.xxhash64("span")).otherwise(F.xxhash64("seed")), F.lit(shards)))
    ordered = shared.groupBy("spread", "block").applyInPandas(order_strings, "name long, key long, start long, size int, firsts binary")
    ordered = staged(ordered, "ordered")
    merged = ordered.where("name is not null").groupBy("name").agg(F.min(F.struct("key", "start", "size", "firsts")).alias("first"))
    alone = counted.where("n is null").select("key", "start", (F.length("span") - LENGTH + 1).alias("size"), F.lit(None).cast("binary").alias("firsts"))
    return ordered.where("name is null").drop("name").unionByName(merged.select("first.*")).unionByName(alone)


def without_repeats(documents: DataFrame, text_column: str = "text", key_column: str = "doc_id") -> DataFrame:
    """(key, n_bytes, removed, kept_sha256) of every document.

    ``removed`` lists the runs of bytes (start, end) that are part of a
    LENGTH-byte string that also starts earlier: in a document with a smaller key,
    or before in the same one. ``kept_sha256`` is the digest of the other bytes.
    Keys are integers. Rows without a key keep their text, and rows that share a
    key do not count as earlier than each other. Null texts are empty.
    """
    texts = documents.select(F.col(key_column).cast("long").alias("key"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    seeds, flags = repeated_seeds(texts.where("key is not null"))
    marked = staged(texts.join(flags.groupBy("key").agg(F.first("flags").alias("flags")), "key", "left").select(
        "key", F.octet_length("text").cast("long").alias("n_bytes"), F.when(F.col("flags").isNull(), F.sha2("text", 256)).alias("kept_sha256"),
        F.when(F.col("flags").isNotNull(), F.col("text")).alias("text"), "flags",
    ), "marked")
    discard(seeds)

    def spans_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows: list[tuple[int, int, bytes, int, int]] = []
                for key, text, packed in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    data = text.encode()
                    found, starts, ends, places = flagged(data, packed)
                    anchored = zip(found.view(np.int64).tolist(), starts.tolist(), ends.tolist(), (places - starts).tolist(), strict=True)
                    rows += [(seed, place, data[a : b + LENGTH], key, a) for seed, a, b, place in anchored]
                columns = zip(*rows, strict=True) if rows else ((), (), (), (), ())
                types = (pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["seed", "place", "span", "key", "start"])

    repeated = marked.where("flags is not null")
    firsts = first_occurrences(repeated.select("key", "text", "flags").mapInArrow(spans_of, "seed long, place int, span binary, key long, start long"))
    by_document = firsts.groupBy("key").agg(F.collect_list(F.struct("start", "size", "firsts")).alias("firsts"))

    runs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts, packed, firsts = (part.column(i).to_pylist() for i in (2, 3, 4))
                rows = [cut_text(t.encode(), p, f) for t, p, f in zip(texts, packed, firsts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], pa.array([r for r, _ in rows], runs), pa.array([d for _, d in rows], pa.string())],
                    names=["key", "n_bytes", "removed", "kept_sha256"],
                )

    schema = "key long, n_bytes long, removed array<struct<start:long,end:long>>, kept_sha256 string"
    touched = repeated.join(by_document, "key", "left").select("key", "n_bytes", "text", "flags", "firsts").mapInArrow(cut, schema)
    untouched = marked.where("flags is null").select("key", "n_bytes", F.array().cast("array<struct<start:long,end:long>>").alias("removed"), "kept_sha256")
    return untouched.unionByName(touched).withColumnRenamed("key", key_column)


def flagged(data: bytes, packed: bytes) -> tuple[np.ndarray, ...]:
    """Anchors of a text whose seeds occur more than once."""
    found = anchors(np.frombuffer(data, np.uint8))
    flags = np.unpackbits(np.frombuffer(packed, np.uint8))[: len(found[0])].astype(bool)
    return tuple(part[: len(flags)][flags] for part in found)


def cut_text(data: bytes, packed: bytes, firsts: list[dict] | None) -> tuple[list[dict[str, int]], str]:
    """The runs of a text that repeat earlier ones, and the digest of the rest."""
    edges = np.zeros(len(data) + 1, np.int64)
    _, starts, ends, _ = flagged(data, packed)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends + 1, -1)
    repeated = np.cumsum(edges)[:-1] > 0
    for first in firsts or []:
        own = repeated[first["start"] : first["start"] + first["size"]]
        own &= False if first["firsts"] is None else np.unpackbits(np.frombuffer(first["firsts"], np.uint8), count=len(own)) == 0
    places = np.flatnonzero(repeated)
    edges[:] = 0
    np.add.at(edges, places, 1)
    np.add.at(edges, places + LENGTH, -1)
    gone = np.cumsum(edges)[:-1] > 0
    turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return [{"start": int(a), "end": int(b)} for a, b in turns.reshape(-1, 2)], hashlib.sha256(kept).hexdigest()
