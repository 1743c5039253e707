"""Encoding texts as vocabulary pieces, and decoding them.

The best encoding is the split into pieces with the greatest sum of scores. An
Aho-Corasick automaton over all pieces reads a text once; wherever pieces end, it
names them all, longest first, and each is tried as the last piece of the best
split up to there. Characters outside the vocabulary become one piece per byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SPACE = "▁"
WORDS = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*").findall
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 500_000


class PieceCoder(dict):
    """Pieces of a SentencePiece model with byte fallback, as (text, score, kind) by id; kind is "", "byte" or "control".

    Pieces have spaces only in front and no line breaks, so a text falls into
    words that are split on their own. The coder remembers them: it maps each word
    to the bytes of its ids. A word begins with a line break, or is one after a space.
    """

    def __init__(self, pieces: Iterable[tuple[str, float, str]]):
        import ahocorasick

        super().__init__()
        self.automaton = ahocorasick.Automaton()
        self.bytes, self.lengths = {}, []
        for i, (text, score, kind) in enumerate(pieces):
            self.lengths.append(len(text))
            if kind == "byte":
                self.bytes[int(text[1:-1], 16)] = i
            elif not kind:
                self.automaton.add_word(text, (len(text), score, i))
        self.automaton.make_automaton()
        normal = [p for p in pieces if not p[2]]
        if any(SPACE in text.lstrip(SPACE) or "\n" in text for text, _, _ in normal) or len(self.bytes) != 256:
            raise ValueError("the model needs byte pieces, spaces only at the beginning of pieces, and no line breaks")
        self.single = {text for text, _, _ in normal if len(text) == 1}
        self.unknown = min(score for _, score, _ in normal) - UNKNOWN_PENALTY
        self.texts = [bytes([int(t[1:-1], 16)]) if k == "byte" else b"" if k else t.replace(SPACE, " ").encode() for t, _, k in pieces]

    def split(self, word: str) -> list[int]:
        """The split with the greatest sum of scores; of equal ones the one with the longest last piece."""
        best, last = [0.0, *[-inf] * len(word)], [-1] * (len(word) + 1)
        strange = [i for i, c in enumerate(word, 1) if c not in self.single][::-1]

        def settle(before: int) -> None:
            """Try the unknown characters that end before a position as pieces of their own."""
            while strange and strange[-1] < before:
                end = strange.pop()
                if best[end - 1] + self.unknown > best[end]:
                    best[end], last[end] = best[end - 1] + self.unknown, -1

        for end, (length, score, piece) in self.automaton.iter(word):
            end += 1
            if strange and strange[-1] < end:
                settle(end)
            score += best[end - length]
            if score > best[end]:
                best[end], last[end] = score, piece
        settle(len(word) + 1)
        ids, end = [], len(word)
        while end:
            if last[end] < 0:
                ids += [self.bytes[b] for b in reversed(word[end - 1].encode())]
                end -= 1
            else:
                ids.append(last[end])
                end -= self.lengths[last[end]]
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = np.array(self.split(word if word[:1] == "\n" else SPACE + word), np.int32).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        words = text.replace("\n", " \n").split(" ") if text else []
        if "" in words:  # spaces in a row may be one piece
            words = [w.removeprefix(SPACE) for w in WORDS(SPACE + text.replace(" ", SPACE))]
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _coder(pieces: tuple[tuple[str, float, str], ...]) -> PieceCoder:
    """One coder per process, so that tasks build on the words of those before them."""
    return PieceCoder(pieces)


def read_pieces(model_file: str) -> tuple[tuple[str, float, str], ...]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    kind = lambda i: "byte" if model.is_byte(i) else "control" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else ""
    return tuple((model.id_to_piece(i), model.get_score(i), kind(i)) for i in range(model.get_piece_size()))


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """The piece ids of every text: ``doc_id, ids, n_tokens`` per row of ``docs`` (``doc_id, text``; other columns are ignored).

    Null and empty texts have no ids. ``model_file`` is read where the job is started.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                ids = [coder.encode(t or "") for t in batch.column(1).slice(first, 1000).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, 1000), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32))),
                    pa.array(np.diff(ends), pa.int64())], ["doc_id", "ids", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>, n_tokens long")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the text of its ``ids`` as ``text``; equal to the encoded one, but for U+2581, which stands for a space."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_pieces(model_file))
    columns = [c for c in encoded.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                some = batch.slice(first, 1000)
                lists = some.column("ids")
                ids, ends = lists.flatten().to_numpy().tolist(), np.cumsum([0, *pc.list_value_length(lists).fill_null(0).to_pylist()]).tolist()
                texts = [coder.decode(ids[a:b]) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], [*columns, "text"])

    rows = encoded.select(*columns)
    return rows.mapInArrow(run, StructType([*rows.schema, StructField("text", StringType())]))
