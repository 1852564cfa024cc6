"""SentencePiece encoding and decoding: a lattice of pieces for each word, folded into its segmentation.

A text's blanks become piece marks and the text is cut before each run of marks, which no piece of the supported
vocabularies crosses. Every cut (a "word") has a lattice: its substrings up to the longest piece's length, matched with
the piece table. Unigram vocabularies take the lattice's path with the best total score; byte-pair vocabularies join
the neighbouring edges whose piece has the best score until none is left, as they were made.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Words whose pieces each Python worker remembers.
REMEMBERED_WORDS = 1 << 19
#: Documents that a worker hands back at a time; piece ids take more room than the texts they come from.
DOCUMENTS_AT_ONCE = 256
#: What a unigram path pays for a character without a piece, below the lowest score of the table.
UNKNOWN_PENALTY = 10.0


@dataclass
class PieceTable:
    """A vocabulary: ``edges`` has id and score by piece, ``byte_ids`` the ids of the 256 bytes, ``texts`` the piece by id."""

    edges: dict[str, tuple[int, float]]
    byte_ids: list[int]
    texts: list[str]
    by_merging: bool
    leading_mark: bool

    @classmethod
    def load(cls, path: str) -> PieceTable:
        """Read a SentencePiece model file (byte-pair or unigram, with byte pieces and without text normalisation)."""
        from sentencepiece import sentencepiece_model_pb2 as proto

        with open(path, "rb") as file:
            model = proto.ModelProto.FromString(file.read())
        kinds = proto.ModelProto.SentencePiece
        edges = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        byte_ids = [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]
        rules = model.normalizer_spec
        if (len(byte_ids) != 256 or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or model.trainer_spec.model_type not in (1, 2) or any(MARK in p.lstrip(MARK) for p in edges)
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)):
            raise ValueError(f"{path}: only plain byte-pair or unigram vocabularies with byte pieces are supported")
        texts = [p.piece if p.type == kinds.NORMAL else "" for p in model.pieces]
        return cls(edges, byte_ids, texts, model.trainer_spec.model_type == 2, rules.add_dummy_prefix)

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.edges), default=1)

    @cached_property
    def lowest(self) -> float:
        return min((score for _, score in self.edges.values()), default=0.0)

    @cached_property
    def word_ids(self):
        """The ids of ``segment`` as bytes of int32, with a bounded memory of recent words."""
        return lru_cache(REMEMBERED_WORDS)(lambda word: array("i", self.segment(word)).tobytes())

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "word_ids"}

    def segment(self, word: str) -> list[int]:
        """Piece ids of one word; characters without a piece become their UTF-8 bytes."""
        ends = self._merged(word) if self.by_merging else self._best_path(word)
        ids, start = [], 0
        for end in ends:
            edge = self.edges.get(word[start:end])
            ids += [edge[0]] if edge else [self.byte_ids[b] for b in word[start:end].encode()]
            start = end
        return ids

    def _best_path(self, word: str) -> list[int]:
        """Ends of the edges on the best path (Viterbi); of equal paths the one with the longer last piece."""
        best, before = [0.0] + [-np.inf] * len(word), [0] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                edge = self.edges.get(word[start:end])
                if edge is None and end - start > 1:
                    continue
                score = best[start] + (edge[1] if edge else self.lowest - UNKNOWN_PENALTY)
                if score > best[end]:
                    best[end], before[end] = score, start
        ends, end = [], len(word)
        while end:
            ends.append(end)
            end = before[end]
        return ends[::-1]

    def _merged(self, word: str) -> list[int]:
        """Ends of the edges left when the best-scored piece of two neighbours is joined first, the leftmost of equals."""
        size = len(word)
        end_of, start_of = list(range(1, size + 1)), list(range(-1, size))
        joins = []
        for i in range(size - 1):
            if edge := self.edges.get(word[i:i + 2]):
                joins.append((-edge[1], i, i + 1, i + 2))
        heapify(joins)
        while joins:
            _, left, middle, right = heappop(joins)
            if end_of[left] != middle or end_of[middle] != right:
                continue
            end_of[left], end_of[middle], start_of[right] = right, 0, left
            if right < size and (edge := self.edges.get(word[left:end_of[right]])):
                heappush(joins, (-edge[1], left, right, end_of[right]))
            if left and (edge := self.edges.get(word[start_of[left]:right])):
                heappush(joins, (-edge[1], start_of[left], left, right))
        return [end for end in end_of if end]

    def encode(self, text: str) -> np.ndarray:
        marked = text.replace(" ", MARK)
        if self.leading_mark and text:
            marked = MARK + marked
        return np.frombuffer(b"".join(map(self.word_ids, _WORDS.findall(marked))), np.int32)

    @cached_property
    def _bytes(self) -> list[bytes]:
        out = [t.replace(MARK, " ").encode() for t in self.texts]
        for value, i in enumerate(self.byte_ids):
            out[i] = bytes([value])
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids. Undecodable bytes become replacement characters."""
        text = b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.leading_mark and text.startswith(" ") else text


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (batch.slice(i, DOCUMENTS_AT_ONCE) for batch in batches for i in range(0, len(batch), DOCUMENTS_AT_ONCE))


def encode_column(spark: SparkSession, table: PieceTable, text: Column | str) -> Column:
    """Piece ids of a text column as array<int>; NULL and empty texts have none.

    Documents stay where they are read: no text is shuffled. Each worker keeps the pieces of recent words, so a
    frequent word's lattice is folded once.
    """
    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _slices(batches):
            ids = [shared.value.encode(t.as_py() or "") for t in texts]
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

    return encode(F.col(text) if isinstance(text, str) else text)


def decode_column(spark: SparkSession, table: PieceTable, ids: Column | str) -> Column:
    """Texts of a column of piece ids; NULL and empty lists give an empty text.

    Decoding restores an encoded text exactly, but for piece marks in the text itself, which come back as blanks.
    """
    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in _slices(batches):
            yield pa.array([shared.value.decode(i.values.to_numpy()) if i.is_valid else "" for i in lists], pa.string())

    return decode(F.col(ids) if isinstance(ids, str) else ids)
