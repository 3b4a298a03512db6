"""Language identification by prediction by partial matching (PPM).

Each language gets a byte context tree of up to three context bytes. The tree is
counted once and frozen; a text's score under a language is the exact number of
bits that a PPM coder (escape method C) with that tree would need. The language
with the shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.texts import map_texts, slices

#: Documents per language that a model is counted on, in expectation.
SAMPLE_PER_LANGUAGE = 2000
#: Longest byte string in a tree: the symbol and its context.
LONGEST = 4
#: Bytes of text scored in one numpy pass.
PIECE = 1 << 18
UNDETERMINED = "und"
LETTER = re.compile("[A-Za-z]")


@dataclass
class ContextTrees:
    """Frozen trees of all languages, one level per string length.

    ``children[m]`` maps node * 256 + byte to the node one byte longer (0: not
    seen). ``bits[m]`` holds the code length of a node's last byte after the
    others, and ``escape[m]`` the cost of leaving the node as a context, both
    per language.
    """

    languages: list[str]
    strings: list[np.ndarray]
    bits: list[np.ndarray]
    escape: list[np.ndarray]

    def children(self) -> list[np.ndarray]:
        tables = []
        for m, strings in enumerate(self.strings):
            parents = np.zeros(len(strings), np.int64)
            if m:
                parents = np.searchsorted(self.strings[m - 1], strings >> 8) + 1
            table = np.zeros((len(self.strings[m - 1]) + 1 if m else 1) * 256, np.int32)
            table[parents * 256 + (strings & 255)] = np.arange(1, len(strings) + 1)
            tables.append(table)
        return tables


def has_letter(text: str | None) -> bool:
    return bool(text) and (LETTER.search(text) is not None or any(map(str.isalpha, text)))


def count_strings(data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct byte strings of each length with their counts; a text is preceded by newlines."""
    padded = np.concatenate([np.full(LONGEST - 1, 10, np.int64), data.astype(np.int64)])
    codes = padded
    for length in range(1, LONGEST + 1):
        if length > 1:
            codes = (codes[:-1] << 8) | padded[length - 1 :]
        found, counts = np.unique(codes, return_counts=True)
        yield length, found, counts


def count_training_strings(documents: DataFrame, text_column: str, lang_column: str) -> DataFrame:
    """(lang, length, string, n) over the given documents, summed across tasks."""
    source = documents.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                by_language.setdefault(language, []).append(text)
            for language, texts in by_language.items():
                joined = ("\n" * (LONGEST - 1)).join(texts).encode()
                for length, found, counts in count_strings(np.frombuffer(joined, np.uint8)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(found)), pa.array(np.full(len(found), length, np.int32)),
                         pa.array(found), pa.array(counts.astype(np.int64))],
                        names=["lang", "length", "string", "n"],
                    )

    counted = source.mapInArrow(run, "lang string, length int, string long, n long")
    return counted.groupBy("lang", "length", "string").agg(F.sum("n").alias("n"))


def fit(
    documents: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    key_column: str = "doc_id",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> ContextTrees:
    """Count and freeze the trees on a bounded sample of labelled documents.

    Rows without a language or a letter are not used. The sample takes about
    ``sample_per_language`` documents of each language, chosen by a hash of the
    key, so it does not depend on the order or partitioning of the rows. What
    reaches the driver is the counted strings of that sample.
    """
    labelled = documents.where(
        F.col(lang_column).isNotNull() & F.col(text_column).rlike(r"\p{L}")
    )
    sizes = {row[0]: row[1] for row in labelled.groupBy(lang_column).count().collect()}
    if not sizes:
        return ContextTrees([], [], [], [])
    shares = F.create_map(
        *[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_per_language / n))]
    )
    draw = F.pmod(F.xxhash64(F.col(key_column).cast("string")), F.lit(1_000_003)) / 1_000_003
    sample = labelled.where(draw < F.element_at(shares, F.col(lang_column)))
    counts = count_training_strings(sample, text_column, lang_column).toArrow()
    return freeze(
        *(counts.column(name).to_numpy() for name in ("length", "string", "n")),
        np.asarray(counts.column("lang").to_pylist(), dtype=object),
    )


def freeze(lengths: np.ndarray, strings: np.ndarray, counts: np.ndarray, langs: np.ndarray) -> ContextTrees:
    """Turn counts into code lengths: P(symbol) = c / (n + d), P(escape) = d / (n + d).

    n is a context's count and d its number of distinct next bytes. A byte never
    seen in any context costs 8 bits after the escapes.
    """
    languages = sorted(set(langs.tolist()))
    tree = ContextTrees(languages, [], [], [])
    if not languages:
        return tree
    column = np.searchsorted(languages, langs.tolist())
    tables = []
    for length in range(1, LONGEST + 1):
        own = lengths == length
        known = np.unique(strings[own])
        table = np.zeros((len(known), len(languages)))
        table[np.searchsorted(known, strings[own]), column[own]] = counts[own]
        tree.strings.append(known)
        tables.append(table)
    shorter_bits = None
    for m, (known, table) in enumerate(zip(tree.strings, tables, strict=True)):
        if m:
            context = np.searchsorted(tree.strings[m - 1], known >> 8)
            size = len(tree.strings[m - 1])
            # Without its first byte, a string seen is a string seen one level up.
            shorter = shorter_bits[np.searchsorted(tree.strings[m - 1], known & ((1 << (8 * m)) - 1))]
        else:
            context, size = np.zeros(len(known), np.int64), 1
            shorter = np.full(table.shape, 8.0)
        total, distinct = np.zeros((size, len(languages))), np.zeros((size, len(languages)))
        np.add.at(total, context, table)
        np.add.at(distinct, context, table > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, np.log2(total + distinct) - np.log2(distinct), 0.0)
            seen = np.log2(total + distinct)[context] - np.log2(table)
        shorter_bits = np.where(table > 0, seen, escape[context] + shorter)
        tree.bits.append(np.vstack([np.zeros(len(languages)), shorter_bits]).astype(np.float32))
        tree.escape.append(np.vstack([np.zeros(len(languages)), escape]).astype(np.float32) if m else escape)
    return tree


def code_lengths(tree: ContextTrees, children: list[np.ndarray], texts: list[bytes]) -> np.ndarray:
    """Bits of each text under each language, shape (texts, languages)."""
    before = LONGEST - 1
    result = np.zeros((len(texts), len(tree.languages)))
    group: list[tuple[int, bytes]] = []
    size = 0

    def flush() -> None:
        data = np.frombuffer(b"".join(piece for _, piece in group), np.uint8).astype(np.int64)
        costs = byte_costs(tree, children, data)
        ends = np.cumsum([len(piece) for _, piece in group])
        starts = ends - [len(piece) - before for _, piece in group]
        bounds = np.stack([starts, ends], 1).ravel()
        padded = np.vstack([costs, np.zeros((1, costs.shape[1]), np.float32)])
        sums = np.add.reduceat(padded, bounds, axis=0, dtype=np.float64)[::2]
        np.add.at(result, [i for i, _ in group], sums)

    for i, text in enumerate(texts):
        whole = b"\n" * before + text
        for start in range(before, len(whole), PIECE):
            group.append((i, whole[start - before : start + PIECE]))
            size += len(group[-1][1])
            if size >= PIECE:
                flush()
                group, size = [], 0
    if group:
        flush()
    return result


def byte_costs(tree: ContextTrees, children: list[np.ndarray], data: np.ndarray) -> np.ndarray:
    """Bits of every byte after the bytes before it, per language."""
    nodes = [children[0][data]]
    for m in range(1, LONGEST):
        node = np.zeros(len(data), np.int32)
        node[1:] = children[m][nodes[-1][:-1].astype(np.int64) * 256 + data[1:]]
        nodes.append(node)
    costs = tree.bits[-1][nodes[-1]]
    open_ = np.flatnonzero(nodes[-1] == 0)
    for m in range(LONGEST - 1, -1, -1):  # strings not seen: escape to shorter contexts
        if not len(open_):
            break
        if m:
            context = np.where(open_ > 0, nodes[m - 1][open_ - 1], 0)
            costs[open_] += tree.escape[m][context]
            found = nodes[m - 1][open_]
            costs[open_] += tree.bits[m - 1][found]
            open_ = open_[found == 0]
        else:
            costs[open_] += tree.escape[0][0] + 8.0
    return costs


def predict(
    documents: DataFrame, tree: ContextTrees, text_column: str = "text", key_column: str = "doc_id"
) -> DataFrame:
    """(key, lang_pred, score) of every document, from its text alone.

    The score is the probability of the winning language given the code lengths
    and equal priors. Null texts, texts without a letter, and every text when
    no labelled document was there to learn from, get ``und`` and 0.
    """

    def run(chunks: Iterator[list[str | None]]) -> Iterable[dict[str, object]]:
        children = tree.children()
        for texts in chunks:
            names, scores = languages_of(tree, children, texts)
            yield {"lang_pred": names, "score": scores}

    return map_texts(documents, text_column, "lang_pred string, score double", run, key_column)


def languages_of(tree: ContextTrees, children: list[np.ndarray], texts: list[str | None]) -> tuple[list[str], list[float]]:
    """The likeliest language of each text and its probability."""
    names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    rows = [i for i, text in enumerate(texts) if tree.languages and has_letter(text)]
    bits = code_lengths(tree, children, [texts[i].encode() for i in rows])
    for i, row in zip(rows, bits, strict=True):
        best = int(row.argmin())
        names[i] = tree.languages[best]
        scores[i] = float(1.0 / np.exp2(np.maximum(row.min() - row, -1000.0)).sum())
    return names, scores


def with_likely_language(documents: DataFrame, tree: ContextTrees, least_score: float, text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, for which some language is at least so likely.

    Each row is judged by its own text in the pass that reads it, so nothing is shuffled.
    """
    at = documents.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        children = tree.children()
        for batch in batches:
            for part in slices(batch):
                names, scores = languages_of(tree, children, part.column(at).to_pylist())
                likely = [n != UNDETERMINED and s >= least_score for n, s in zip(names, scores, strict=True)]
                yield part.filter(pa.array(likely, pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
