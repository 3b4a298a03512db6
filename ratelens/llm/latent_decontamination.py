"""Benchmark passages that leaked into documents, found by latent semantic retrieval.

Benchmark items are cut into passages and weighted by TF-IDF, with document
frequencies counted over all documents. A randomised singular value
decomposition, computed on Spark, gives a latent space. Windows of every document
are projected into it; those close to a passage by cosine are candidates. A
candidate counts as a leak if the words of the item, or of one passage of a long
item, occur there in the same order (longest common subsequence), or, for looser
paraphrases, if the words of the item's answer do too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.llm.texts import slices, staged

#: Words per passage, and from one window of a document to the next.
PASSAGE, STEP = 24, 8
DIMENSIONS = 64
#: Least cosine between a window and a passage, in the latent space and as a bound in the full one.
LEAST_COSINE = 0.5
#: Share of an item's words that must occur in order: alone (also a passage's), and with its answer found too.
CERTAIN, LIKELY = 0.8, 0.6
LEAST_ANSWER = 0.8
#: Benchmark words searched for at a time; a larger benchmark takes several passes.
BLOCK_WORDS = 50_000

#: Bytes that separate words become spaces, A-Z become a-z; others stay.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TO_WORDS).split()


def passage_starts(n_words: int) -> list[int]:
    """Starts of the passages of an item; the last one ends with the item."""
    return [*range(0, max(1, n_words - PASSAGE), PASSAGE), *([n_words - PASSAGE] if n_words > PASSAGE else [])]


@dataclass
class Index:
    """What a task needs to search for one block of the benchmark."""

    terms: dict[bytes, int]
    weights: np.ndarray
    projection: np.ndarray
    passages: np.ndarray
    places: list[tuple[int, int]]
    items: dict[int, list[bytes]]
    distinct: dict[int, set[bytes]] = field(default_factory=dict)
    answers: dict[int, set[bytes]] = field(default_factory=dict)
    #: The benchmark's own key of every item; a key may come with several texts, each an item here.
    keys: dict[int, int] = field(default_factory=dict)

    @cached_property
    def members(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Which terms each item has, and the item, start and item length of every passage.

        Built where it is used, so tasks do not carry it.
        """
        rows = {item: row for row, item in enumerate(self.items)}
        table = np.zeros((len(rows), len(self.terms) + 1), bool)
        for item, words in self.items.items():
            table[rows[item], [self.terms[w] for w in words]] = True
        own = np.array([(rows[item], start, len(self.items[item])) for item, start in self.places])
        return table, *own.T

    @cached_property
    def passage_members(self) -> np.ndarray:
        """Which terms each passage of a long item has; rows of short items, which are one passage, stay empty."""
        table = np.zeros((len(self.places), len(self.terms) + 1), bool)
        for row, (item, start) in enumerate(self.places):
            if len(self.items[item]) > PASSAGE:
                table[row, [self.terms[w] for w in self.items[item][start : start + PASSAGE]]] = True
        return table


def passage_terms(items: DataFrame) -> DataFrame:
    """(item, start, term, n): how often each term stands in each passage."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for item, text in zip(frame["item"], frame["text"], strict=True):
                words = words_of(text)
                for start in passage_starts(len(words)):
                    rows += [(item, start, t.decode(errors="replace"), n) for t, n in Counter(words[start : start + PASSAGE]).items()]
            yield pd.DataFrame(rows, columns=["item", "start", "term", "n"])

    return items.mapInPandas(run, "item long, start int, term string, n double")


def document_frequencies(documents: DataFrame, text_column: str, terms: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each of the given terms occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for part in slices(batch):
                for text in part.column(0).to_pylist():
                    counts.update(terms.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([t.decode(errors="replace") for t in counts], pa.string()), pa.array(list(counts.values()), pa.int64())], names=["term", "n"]
        )

    texts = documents.select(F.col(text_column).cast("string").alias("text"))
    counted = texts.mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {row["term"].encode(): row["n"] for row in counted.collect()}


def signs(*key: str) -> Column:
    """A random but repeatable vector of +1 and -1 for a key."""
    return F.transform(F.sequence(F.lit(1), F.lit(DIMENSIONS)), lambda i: F.when(F.xxhash64(i, *key) % 2 == 0, 1.0).otherwise(-1.0))


def term_space(entries: DataFrame) -> DataFrame:
    """(term, vector): a basis of the passages' leading directions, one row per term.

    ``entries`` holds the passage-by-term matrix A (item, start, term, weight).
    Random directions are multiplied by A' A A': the randomised SVD's range
    finder with one power step. Products are joins and sums per key.
    """
    product = lambda vectors, by, to: (
        entries.join(vectors, by).groupBy(*to).agg(Summarizer.sum(F.col("vector"), F.col("weight")).alias("vector"))
    )
    passage, term = ["item", "start"], ["term"]
    random = entries.select(*passage).distinct().withColumn("vector", array_to_vector(signs(*passage)))
    return product(product(product(random, passage, term), term, passage), passage, term)


def build_index(items: DataFrame, documents: DataFrame, text_column: str) -> Index | None:
    """Weigh, decompose and collect one block of the benchmark (bounded by BLOCK_WORDS)."""
    counts = staged(passage_terms(items), "passage_terms")
    terms = sorted({row["term"] for row in counts.select("term").distinct().collect()})
    if not terms:
        return None
    frequencies = document_frequencies(documents, text_column, frozenset(t.encode() for t in terms))
    total = documents.count()
    weights = [float(np.log((total + 1) / (frequencies.get(t.encode(), 0) + 1)) + 0.01) for t in terms]
    weighted = counts.join(items.sparkSession.createDataFrame(list(zip(terms, weights, strict=True)), "term string, idf double"), "term")
    entries = staged(weighted.select("item", "start", "term", (F.col("n") * F.col("idf")).alias("weight")), "entries")
    basis = {row["term"]: row["vector"] for row in term_space(entries).select("term", vector_to_array("vector").alias("vector")).collect()}
    directions = np.array([basis[t] for t in terms])
    left, sizes, _ = np.linalg.svd(directions, full_matrices=False)
    projection = left[:, sizes > 1e-9 * sizes[0]]
    weights_of = np.array([*weights, float(np.median(weights))])  # the last one: terms outside the benchmark
    projection = np.vstack([projection * np.array(weights)[:, None], np.zeros((1, projection.shape[1]))]).astype(np.float32)
    index = Index({t.encode(): i for i, t in enumerate(terms)}, weights_of, projection, np.empty(0), [], {})
    vectors = []
    for item, key, text in items.select("item", "key", "text").collect():
        index.keys[item] = key
        words = index.items[item] = words_of(text)
        index.distinct[item] = set(words)
        index.answers[item] = set(words_of((text or "").rstrip(" .\n").replace("\n", ". ").rpartition(". ")[2]))
        for start in passage_starts(len(words)) if words else []:
            index.places.append((item, start))
            vectors.append(projection[[index.terms[w] for w in words[start : start + PASSAGE]]].sum(0))
    stacked = np.array(vectors)
    index.passages = stacked / np.maximum(np.linalg.norm(stacked, axis=1, keepdims=True), 1e-9)
    return index


def close_passages(index: Index, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """(item, where it would begin, where its passage starts) for windows close to one of its passages."""
    ids = np.fromiter(map(index.terms.get, words, repeat(len(index.terms))), np.int64, len(words))
    squares = index.weights[ids] ** 2
    known = np.concatenate([[0], np.cumsum(np.where(ids < len(index.terms), squares, 0))])
    every = np.concatenate([[0], np.cumsum(squares)])
    starts = np.arange(0, max(1, len(words) - PASSAGE + STEP), STEP)
    ends = np.minimum(starts + PASSAGE, len(words))
    # Terms outside the benchmark are orthogonal to it, so the cosine cannot exceed the root of this share.
    near = known[ends] - known[starts] >= LEAST_COSINE**2 * (every[ends] - every[starts])
    near = np.flatnonzero(near)
    steps = PASSAGE // STEP
    # Windows overlap, so each step's words are added up once, for the windows that need them.
    rows = np.unique(near[:, None] + np.arange(steps))
    padded = np.full((len(starts) + steps) * STEP, len(index.terms))
    padded[: len(ids)] = ids[: len(padded)]
    parts = padded.reshape(-1, STEP)[rows]
    sums = np.concatenate([index.projection[part].sum(1) for part in np.array_split(parts, len(parts) // 1000 + 1)])
    for some in np.array_split(near, len(near) // 1000 + 1):
        first = np.searchsorted(rows, some)
        windows = sum(sums[first + i] for i in range(steps))
        cosines = windows @ index.passages.T / np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-9)
        close, passages = np.nonzero(cosines >= LEAST_COSINE)
        begins = starts[some[close]] - index.members[2][passages]
        shared = enough_words(index, ids, passages, begins) | enough_passage_words(index, ids, passages, starts[some[close]])
        for passage, begin in zip(passages[shared].tolist(), begins[shared].tolist(), strict=True):
            item, start = index.places[passage]
            yield item, begin, start


def enough_words(index: Index, ids: np.ndarray, passages: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Whether so many words of each region are the item's that a long enough subsequence is possible."""
    table, items, _, lengths = index.members
    rows, sizes = items[passages], lengths[passages]
    spare = STEP + sizes // 8
    return common_words(table, rows, ids, begins - spare, begins + sizes + spare) / sizes >= LIKELY


def enough_passage_words(index: Index, ids: np.ndarray, passages: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The same for a single passage of a long item, around the window that is close to it."""
    result = index.members[3][passages] > PASSAGE
    own, near = passages[result], windows[result]
    result[result] = common_words(index.passage_members, own, ids, near - STEP, near + PASSAGE + STEP) >= CERTAIN * PASSAGE
    return result


def common_words(table: np.ndarray, rows: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How many words of each region ids[low:high] the given row of the table has."""
    low, high = np.maximum(0, low), np.minimum(len(ids), high)
    width = high - low
    result = np.zeros(len(rows), np.int64)
    for part in np.array_split(np.arange(len(rows)), width.sum() // 1_000_000 + 1):
        if len(part):
            own = width[part]
            first = np.cumsum(own) - own
            at = np.arange(own.sum()) + np.repeat(low[part] - first, own)
            result[part] = np.add.reduceat(table[np.repeat(rows[part], own), ids[at]], first, dtype=np.int64)
    return result


def common_subsequence(item: list[bytes], words: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit per word of the item."""
    masks: dict[bytes, int] = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in words:
        if mask := masks.get(word):
            met = row & mask
            row = (row + met | row - met) & full
    return len(item) - row.bit_count()


def leaks(index: Index, text: str | None) -> dict[int, tuple[float, int]]:
    """Items found in a text: the share of their words in order, and the word where they begin.

    Of a long item one passage is enough; then the share is that of the whole
    item all the same, and the word is the one where the passage begins.
    """
    words = words_of(text)
    found: dict[int, tuple[float, int]] = {}
    candidates = sorted(set(close_passages(index, words))) if words else []
    for item, start in sorted({candidate[:2] for candidate in candidates}):
        own, distinct = index.items[item], index.distinct[item]
        spare = STEP + len(own) // 8
        region = words[max(0, start - spare) : max(0, start + len(own) + spare)]
        # Every distinct word that the region lacks is missing from a common subsequence.
        missing = len(distinct) - len(distinct.intersection(region))
        if (len(own) - missing) / len(own) < LIKELY:
            continue
        share = common_subsequence(own, region) / len(own)
        answer = index.answers[item]
        if share >= CERTAIN or (share >= LIKELY and len(answer.intersection(region)) >= LEAST_ANSWER * len(answer)):
            found[item] = max(found.get(item, (0.0, 0)), (share, max(0, start)))
    for item, start, offset in candidates:
        own = index.items[item]
        if item in found or len(own) <= PASSAGE:
            continue
        window = start + offset
        region = words[max(0, window - STEP) : window + PASSAGE + STEP]
        if common_subsequence(own[offset : offset + PASSAGE], region) >= CERTAIN * PASSAGE:
            spare = STEP + len(own) // 8
            found[item] = common_subsequence(own, words[max(0, start - spare) : start + len(own) + spare]) / len(own), window
    return found


def indexes(documents: DataFrame, benchmark: DataFrame, text_column: str, item_text_column: str, item_key_column: str) -> Iterator[Index]:
    """What to search for, in blocks of about BLOCK_WORDS benchmark words."""
    texts = benchmark.select(F.col(item_key_column).cast("long").alias("key"), F.col(item_text_column).alias("text")).dropna().distinct()
    items = staged(texts.select(F.monotonically_increasing_id().alias("item"), "*", F.size(F.split("text", r"\s+")).alias("size")), "items")
    volume = items.agg(F.sum("size")).first()[0] or 0
    # The texts of a key are searched for together, as far as they fit.
    part = F.floor(F.sum("size").over(Window.partitionBy("key").orderBy("item")) / BLOCK_WORDS)
    items = items.withColumn("part", part)
    blocks = -(-volume // BLOCK_WORDS)
    for block in range(blocks):
        index = build_index(items.where(F.pmod(F.xxhash64("key", "part"), F.lit(blocks)) == block), documents, text_column)
        if index is not None:
            yield index


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", key_column: str = "doc_id",
    item_text_column: str = "text", item_key_column: str = "item_id",
) -> DataFrame:
    """(key, item, share, word) for every benchmark item found in a document.

    Documents without a leak have no row. Null and empty texts, on either side,
    match nothing. An item's key is an integer; items without one are left out.
    If a key has several texts, the row is that of the text found best; only a key
    with more than BLOCK_WORDS words can have several rows for a document.
    """
    source = documents.select(F.col(key_column).alias("key"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    schema = f"`{key_column}` {kind}, item long, share double, word long"
    found = documents.sparkSession.createDataFrame([], schema)
    for index in indexes(documents, benchmark, text_column, item_text_column, item_key_column):
        found = found.unionByName(source.mapInArrow(search(index, key_column), schema))
    return found


def without_leaks(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
    item_text_column: str = "text", item_key_column: str = "item_id",
) -> DataFrame:
    """The documents, with all their columns, in which ``find_leaks`` finds nothing.

    Each row is judged by its own text in the pass that reads it, so nothing is shuffled.
    """
    at, kept = documents.columns.index(text_column), documents

    def clean(index: Index) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    yield part.filter(pa.array([not leaks(index, text) for text in part.column(at).to_pylist()], pa.bool_()))

        return run

    for index in indexes(documents, benchmark, text_column, item_text_column, item_key_column):
        kept = kept.mapInArrow(clean(index), documents.schema)
    return kept


def search(index: Index, key_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for i, text in enumerate(part.column(1).to_pylist()):
                    best: dict[int, tuple[float, int]] = {}
                    for item, place in leaks(index, text).items():
                        best[index.keys[item]] = max(best.get(index.keys[item], place), place)
                    rows += [(i, key, *place) for key, place in best.items()]
                at, items, shares, places = zip(*rows, strict=True) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(at, pa.int64())), pa.array(items, pa.int64()), pa.array(shares, pa.float64()), pa.array(places, pa.int64())],
                    names=[key_column, "item", "share", "word"],
                )

    return run
