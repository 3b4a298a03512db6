"""Secrets in texts: fixed key patterns and a linear-chain random field.

The fixed patterns find assignments (``password=...``), cloud access keys and
long hexadecimal strings. The random field finds credentials they miss: it tags
tokens as begin (B), inside (I) or outside (O) of a secret from their shape, the
neighbouring words and how much of the file looks like settings or keys.

Only tokens within REACH of a value that could be a secret (eight characters or
more with a digit) can be tagged B or I. All others are outside by definition,
so the chain splits there and every window is decoded exactly on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.texts import map_texts

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile("[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "field")

TOKEN = re.compile(r"""[A-Za-z0-9+/_.@-]+|[^\sA-Za-z0-9+/_.@-]""")
VALUE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{8,}")
REACH = 4
KEY_WORDS = frozenset("password passwd pwd pass secret token key apikey api_key auth bearer credential private access".split())
TAGS = "OBI"
OUTSIDE, BEGIN, INSIDE = range(3)

#: Documents that the field is trained on, in expectation, and training windows at most.
SAMPLE_DOCUMENTS = 20_000
TRAINING_WINDOWS = 4_000


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns, in order; kinds may overlap each other."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    return sorted(spans)


def listed(spans: Iterable[tuple[int, int, int]]) -> str:
    """Spans as text: kind:start:end, comma-joined, by start and then by kind."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


@dataclass
class Window:
    """Tokens around one or more possible values: features, positions and what may be tagged."""

    starts: list[int]
    ends: list[int]
    features: list[tuple[str, ...]]


def shape(token: str) -> str:
    """Classes of characters in a token, whether it is hexadecimal, and its length in steps."""
    kinds = "".join(
        mark
        for mark, pattern in (("a", "[a-z]"), ("A", "[A-Z]"), ("9", "[0-9]"), ("+", "[+/_-]"), (".", r"\."), ("@", "@"))
        if re.search(pattern, token)
    )
    mixed = len(re.findall("[0-9][A-Za-z]|[A-Za-z][0-9]", token))
    steps = sum(len(token) >= n for n in (4, 8, 12, 16, 20, 32))
    return f"{kinds}{'x' * bool(re.fullmatch('[0-9a-fA-F]+', token))}{min(mixed, 3)}:{steps}"


def word_class(token: str) -> str:
    """A neighbouring token as the field sees it: key words and marks as they are, others by shape."""
    lower = token.lower()
    if lower in KEY_WORDS:
        return "key"
    return lower if len(token) == 1 else shape(token).split(":")[0]


def windows(text: str) -> Iterator[Window]:
    """Windows of tokens around possible values; overlapping ones are joined."""
    bounds: list[list[int]] = []
    for match in VALUE.finditer(text):
        line = text.rfind("\n", 0, match.start()) + 1
        start, end = max(line, match.start() - 60), match.end() + 40
        if bounds and start <= bounds[-1][1]:
            bounds[-1][1] = end
        else:
            bounds.append([start, end])
    if not bounds:
        return
    settings = text.count("=") + text.count(": ") > text.count("\n") / 2 + 1
    file_features = (f"settings {settings}", f"values {sum(len(bounds) >= n for n in (2, 4, 16))}")
    for start, end in bounds:
        tokens = [(m.start() + start, m.end() + start, m[0]) for m in TOKEN.finditer(text[start:end])]
        near = set()
        for i, (_, _, token) in enumerate(tokens):
            if VALUE.search(token):
                near.update(range(max(0, i - REACH), i + 1))
        run: list[int] = []
        for i in [*sorted(near), -1]:
            if run and i != run[-1] + 1:
                yield describe(tokens, run, file_features)
                run = []
            run.append(i)


def describe(tokens: list[tuple[int, int, str]], run: list[int], file_features: tuple[str, ...]) -> Window:
    classes = {i: word_class(tokens[i][2]) for i in range(max(0, run[0] - 2), min(len(tokens), run[-1] + 2))}
    features = []
    for i in run:
        own = shape(tokens[i][2])
        features.append((
            "bias", f"shape {own}", f"class {classes[i]}", f"before {classes.get(i - 1, '^')}",
            f"two before {classes.get(i - 2, '^')}", f"after {classes.get(i + 1, '$')}",
            f"{own.split(':')[0]} after {classes.get(i - 1, '^')}", *file_features,
        ))
    return Window([tokens[i][0] for i in run], [tokens[i][1] for i in run], features)


def tags_of(window: Window, spans: list[tuple[int, int, int]]) -> list[int]:
    """B, I and O of a window's tokens, given known secrets."""
    tags, before = [], None
    for start, end in zip(window.starts, window.ends, strict=True):
        inside = next((s for s in spans if s[0] < end and start < s[2]), None)
        tags.append(OUTSIDE if inside is None else INSIDE if inside == before else BEGIN)
        before = inside
    return tags


@dataclass
class TokenField:
    """Weights of a trained field: per feature and tag, and between neighbouring tags."""

    index: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, window: Window) -> np.ndarray:
        return np.stack([
            self.weights[[self.index[f] for f in features if f in self.index]].sum(0) for features in window.features
        ])

    def decode(self, window: Window) -> list[int]:
        """The best tags of a window (Viterbi); it starts after an outside token."""
        scores = self.scores(window)
        best, back = self.moves[OUTSIDE] + scores[0], []
        for row in scores[1:]:
            through = best[:, None] + self.moves
            back.append(through.argmax(0))
            best = through.max(0) + row
        tags = [int(best.argmax())]
        for pointers in reversed(back):
            tags.append(int(pointers[tags[-1]]))
        return tags[::-1]

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """Secrets that the field sees in a text, as (start, kind, end)."""
        found: list[list[int]] = []
        for window in windows(text):
            before = OUTSIDE
            for tag, start, end in zip(self.decode(window), window.starts, window.ends, strict=True):
                if tag == BEGIN or (tag == INSIDE and before == OUTSIDE):
                    found.append([start, 3, end])
                elif tag == INSIDE:
                    found[-1][2] = end
                before = tag
        return [tuple(span) for span in found if VALUE.search(text[span[0] : span[2]])]


#: No step from outside to inside.
FORBIDDEN = np.zeros((3, 3))
FORBIDDEN[OUTSIDE, INSIDE] = -1e4


def train(samples: list[tuple[list[tuple[str, ...]], list[int]]], steps: int = 150, decay: float = 0.01) -> TokenField:
    """Maximise the likelihood of tagged windows with full-batch gradient steps (Adam).

    All windows are padded to one length and go through forward-backward
    together. Without a sample every token is outside.
    """
    features = sorted({f for window, _ in samples for token in window for f in token})
    index = {f: i for i, f in enumerate(features)}
    weights, moves = np.zeros((len(index) + 1, 3)), np.zeros((3, 3))
    if not samples:
        return TokenField({"bias": 0}, np.array([[10.0, 0.0, 0.0]]), FORBIDDEN)
    longest = max(len(tags) for _, tags in samples)
    width = max(len(token) for window, _ in samples for token in window)
    ids = np.full((len(samples), longest, width), len(index))
    gold = np.full((len(samples), longest), -1)
    for n, (window, tags) in enumerate(samples):
        gold[n, : len(tags)] = tags
        for t, token in enumerate(window):
            ids[n, t, : len(token)] = [index[f] for f in token]
    there = gold >= 0
    before = np.concatenate([np.zeros((len(samples), 1), int), gold[:, :-1]], 1)
    one = np.eye(3)
    state = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(moves), np.zeros_like(moves)]
    for step in range(1, steps + 1):
        marginals, pairs = forward_backward(weights[ids].sum(2), moves + FORBIDDEN, there)
        error = (one[gold] - marginals) * there[..., None]
        slope = np.zeros_like(weights)
        for k in range(3):
            slope[:, k] = np.bincount(ids.ravel(), np.repeat(error[..., k].ravel(), width), len(weights))
        slope = slope / len(samples) - decay * weights / 10
        slope[-1] = 0
        observed = np.zeros((3, 3))
        np.add.at(observed, (before[there], gold[there]), 1)
        move_slope = (observed - pairs) / len(samples)
        for value, gradient, m, v in ((weights, slope, *state[:2]), (moves, move_slope, *state[2:])):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            value += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return TokenField(index, weights[:-1], moves + FORBIDDEN)


def forward_backward(scores: np.ndarray, moves: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tag probabilities of each token, and the expected number of each pair of neighbouring tags."""
    n, length, _ = scores.shape
    total = lambda x, axis: (top := x.max(axis, keepdims=True)).squeeze(axis) + np.log(np.exp(x - top).sum(axis))
    ahead = np.zeros_like(scores)
    ahead[:, 0] = moves[OUTSIDE] + scores[:, 0]
    for t in range(1, length):
        step = total(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        ahead[:, t] = np.where(there[:, t, None], step, ahead[:, t - 1])
    behind = np.zeros_like(scores)
    for t in range(length - 2, -1, -1):
        step = total(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
        behind[:, t] = np.where(there[:, t + 1, None], step, 0)
    norm = total(ahead[:, -1], 1)[:, None]
    marginals = np.exp(ahead + behind - norm[..., None])
    pairs = np.zeros((3, 3))
    pairs[OUTSIDE] += marginals[:, 0].sum(0)
    for t in range(1, length):
        joint = ahead[:, t - 1, :, None] + moves + (scores[:, t] + behind[:, t])[:, None] - norm[..., None]
        pairs += np.exp(joint[there[:, t]]).sum(0)
    return marginals, pairs


def fit(
    documents: DataFrame,
    text_column: str = "text",
    sample_documents: int = SAMPLE_DOCUMENTS,
    training_windows: int = TRAINING_WINDOWS,
) -> TokenField:
    """Train the field on windows tagged by the fixed patterns.

    The windows come from about ``sample_documents`` documents, chosen by a hash
    of the text; each distinct window of features counts once, and those with
    the smallest hashes are taken, so the model does not depend on row order.
    """
    rows = documents.select(F.col(text_column).alias("text")).where(F.col("text").rlike("[0-9]"))
    share = min(1.0, sample_documents / max(1, documents.count()))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                ("\n".join("\t".join(f) for f in window.features), "".join(map(str, tags_of(window, fixed_spans(text)))))
                for text in batch.column(0).to_pylist()
                for window in windows(text)
                if len(window.features) <= 24
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.string())], names=["window", "tags"]
            )

    tagged = sample.mapInArrow(run, "window string, tags string").distinct()
    kept = tagged.orderBy(F.xxhash64("window", "tags"), "window", "tags").limit(training_windows).collect()
    return train([([tuple(t.split("\t")) for t in row[0].split("\n")], [int(x) for x in row[1]]) for row in kept])


def find_secrets(
    documents: DataFrame, field: TokenField, text_column: str = "text", key_column: str = "doc_id"
) -> DataFrame:
    """(key, starts, ends, kinds) of the secrets in every document, in order of their start.

    Positions count characters, the end is exclusive. A secret that the field
    finds is listed only where no fixed pattern overlaps it. Null and empty
    texts have empty lists.
    """

    def run(chunks: Iterator[list[str | None]]) -> Iterable[dict[str, object]]:
        for texts in chunks:
            found = [all_spans(text or "", field) for text in texts]
            yield {
                "starts": pa.array([[s[0] for s in spans] for spans in found], pa.list_(pa.int64())),
                "ends": pa.array([[s[2] for s in spans] for spans in found], pa.list_(pa.int64())),
                "kinds": pa.array([[KINDS[s[1]] for s in spans] for spans in found], pa.list_(pa.string())),
            }

    return map_texts(documents, text_column, "starts array<long>, ends array<long>, kinds array<string>", run, key_column)


def all_spans(text: str, field: TokenField) -> list[tuple[int, int, int]]:
    fixed = fixed_spans(text)
    own = [s for s in field.spans(text) if not any(f[0] < s[2] and s[0] < f[2] for f in fixed)]
    return sorted(fixed + own)


def redact(documents: DataFrame, field: TokenField, text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by a mark; all columns and rows stay."""
    position = documents.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text in batch.column(position).to_pylist():
                end, parts = 0, []
                for start, _, stop in all_spans(text or "", field):
                    if stop > end:
                        parts += [text[end:start], mark] if start >= end else []
                        end = stop
                texts.append("".join(parts) + text[end:] if parts else text)
            arrays = [*batch.columns]
            arrays[position] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(arrays, names=batch.schema.names)

    return documents.mapInArrow(run, documents.schema)
