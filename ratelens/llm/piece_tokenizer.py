"""Encoding to and decoding from SentencePiece vocabularies.

An Aho-Corasick automaton over all pieces reads a text once. At each position it
reports every piece that ends there (following the output links from the
longest), and each report relaxes the best score of that position: a Viterbi
search in the same single pass. Characters that no piece covers are written as
byte pieces, so decoding gives back the exact text.

Where the scores of a vocabulary are ranks of merges (byte-pair encoding), adding
them up means nothing. There a piece may follow another only if merging their
joined text gives just these two, which leaves one way to reach each position:
the one that merging the whole text would find.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratelens.llm.texts import map_texts

SPACE = "▁"
#: Words whose pieces a worker remembers, and pairs of pieces; a memory is emptied when it is full.
REMEMBERED_WORDS = 200_000
REMEMBERED_PAIRS = 200_000
#: What a character without a piece costs below the lowest piece score.
UNKNOWN_PENALTY = 10.0
#: Score of a position that no piece reaches.
NEVER = -math.inf
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


class PieceVocabulary:
    """Pieces, scores and ids of one vocabulary, with its encoder and decoder."""

    def __init__(self, pieces: list[str], scores: list[float], usable: list[bool]):
        self.pieces, self.scores, self.usable = pieces, scores, usable
        self.byte_ids = [0] * 256
        for i, piece in enumerate(pieces):
            if match := BYTE_PIECE.fullmatch(piece):
                self.byte_ids[int(match[1], 16)] = i
        if len(set(self.byte_ids)) < 256:
            raise ValueError("the vocabulary has no piece for some byte, so texts could not be restored")

    @classmethod
    def from_file(cls, path: str) -> PieceVocabulary:
        """Read a SentencePiece model file (on the driver)."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        return cls(
            [model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], [not special(i) for i in ids]
        )

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("pieces", "scores", "usable", "byte_ids")}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if self.usable[i]:
                automaton.add_word(piece, (len(piece), self.scores[i], i))
        automaton.make_automaton()
        return automaton

    @cached_property
    def merges(self) -> dict[str, float] | None:
        """Scores by piece if they are ranks of merges, which are whole numbers; log probabilities are not."""
        own = {p: s for p, s, ok in zip(self.pieces, self.scores, self.usable, strict=True) if ok}
        return own if all(float(score).is_integer() for score in own.values()) else None

    @cached_property
    def followers(self) -> dict[int, bool]:
        """Which pieces may follow which; a pair is one number."""
        return {}

    def merged(self, text: str) -> list[str]:
        """Join neighbours, the best-ranked pair first, until no two make a piece."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.merges.get(a + b, NEVER) for a, b in pairwise(parts)]
            best = max(ranks)
            if best == NEVER:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, piece: int, before: int) -> bool:
        """Whether merging leaves a piece as it is behind another one (-1: behind none)."""
        if len(self.followers) >= REMEMBERED_PAIRS:
            self.followers.clear()
        pair = [self.pieces[i] for i in (before, piece) if i >= 0]
        fits = self.followers[before * len(self.pieces) + piece] = self.merged("".join(pair)) == pair
        return fits

    @cached_property
    def single(self) -> frozenset[str]:
        return frozenset(p for p, ok in zip(self.pieces, self.usable, strict=True) if ok and len(p) == 1)

    @cached_property
    def lowest(self) -> float:
        return min(s for s, ok in zip(self.scores, self.usable, strict=True) if ok) - UNKNOWN_PENALTY

    @cached_property
    def segments(self) -> re.Pattern:
        """Parts of a text that no piece can cross, so each can be encoded alone."""
        own = [p for p, ok in zip(self.pieces, self.usable, strict=True) if ok]
        if any(SPACE in p.lstrip(SPACE) for p in own):
            return re.compile("(?s).+")
        if any("\n" in p for p in own):
            return re.compile(" *[^ ]+| +")
        return re.compile("\n| *[^ \n]+| +")

    def encode_segment(self, segment: str) -> list[int]:
        """The best-scoring pieces of a text whose spaces are already marked."""
        n = len(segment)
        best, back = [0.0] + [NEVER] * n, [(1, 0.0, -1)] * (n + 1)
        merges, followers, size = self.merges is not None, self.followers, len(self.pieces)
        # Where each character is a piece, every position is reached by pieces alone.
        done = n if self.single.issuperset(segment) else 0
        for last, match in self.automaton.iter(segment):
            end = last + 1
            while done < end:
                self.relax_unknown(segment, done, best, back)
                done += 1
            start = end - match[0]
            if merges:  # only one piece can end here
                if best[end] > NEVER or best[start] == NEVER:
                    continue
                before = back[start][2]
                fits = followers.get(before * size + match[2])
                if not (self.may_follow(match[2], before) if fits is None else fits):
                    continue
            total = best[start] + match[1]
            if total > best[end]:
                best[end], back[end] = total, match
        for position in range(done, n):
            self.relax_unknown(segment, position, best, back)
        found, end = [], n
        while end:
            length, _, piece = back[end]
            if piece >= 0:
                found.append(piece)
            else:
                found.extend([self.byte_ids[b] for b in reversed(segment[end - 1].encode())])
            end -= length
        return found[::-1]

    def relax_unknown(self, segment: str, position: int, best: list[float], back: list[tuple[int, float, int]]) -> None:
        if segment[position] not in self.single:
            best[position + 1], back[position + 1] = best[position] + self.lowest, (1, self.lowest, -1)

    def encode_word(self, word: str) -> list[int]:
        if SPACE not in word:
            return self.encode_segment(word.replace(" ", SPACE))
        # The mark itself, found in a text, is written as bytes: a piece would read back as a space.
        found: list[int] = []
        for i, part in enumerate(word.split(SPACE)):
            found += [self.byte_ids[b] for b in SPACE.encode()] * (i > 0)
            found += self.encode_segment(part.replace(" ", SPACE)) if part else []
        return found

    def encode(self, text: str, memory: dict[str, bytes] | None = None) -> np.ndarray:
        """Piece ids of a text; a space is put before it, as the vocabularies expect."""
        memory = {} if memory is None else memory
        words = self.segments.findall(" " + text) if text else []
        new = set(words).difference(memory)
        if len(memory) + len(new) > REMEMBERED_WORDS:
            memory.clear()
            new = set(words)
        for word in new:
            memory[word] = array("i", self.encode_word(word)).tobytes()
        return np.frombuffer(b"".join(map(memory.__getitem__, words)), np.int32)

    @cached_property
    def surface(self) -> list[bytes]:
        """What each piece stands for, as UTF-8."""
        out = [p.replace(SPACE, " ").encode() if ok else b"" for p, ok in zip(self.pieces, self.usable, strict=True)]
        for byte, i in enumerate(self.byte_ids):
            out[i] = bytes([byte])
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a list of piece ids; ids of control pieces stand for nothing."""
        surface = self.surface
        joined = b"".join([surface[i] for i in ids])
        return joined.decode(errors="replace")[1 if joined[:1] == b" " else 0 :]


def encode_documents(
    documents: DataFrame, vocabulary: PieceVocabulary, text_column: str = "text", key_column: str = "doc_id"
) -> DataFrame:
    """(key, pieces, n_pieces, restored) of every document.

    ``restored`` tells whether decoding the pieces gave back exactly the text.
    Null and empty texts have an empty list.
    """

    def run(chunks: Iterator[list[str | None]]) -> Iterable[dict[str, object]]:
        memory: dict[str, bytes] = {}
        for texts in chunks:
            encoded = [vocabulary.encode(text or "", memory) for text in texts]
            sizes = np.array([len(ids) for ids in encoded])
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(encoded)))
            restored = [vocabulary.decode(ids.tolist()) == (text or "") for ids, text in zip(encoded, texts, strict=True)]
            yield {"pieces": lists, "n_pieces": sizes, "restored": restored}

    return map_texts(documents, text_column, "pieces array<int>, n_pieces long, restored boolean", run, key_column)


def decode_documents(
    encoded: DataFrame, vocabulary: PieceVocabulary, pieces_column: str = "pieces", key_column: str = "doc_id"
) -> DataFrame:
    """(key, text) from lists of piece ids; a null list gives a null text."""
    source = encoded.select(key_column, pieces_column)
    schema = f"{key_column} {source.schema[key_column].dataType.simpleString()}, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else vocabulary.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[key_column, "text"])

    return source.mapInArrow(run, schema)
