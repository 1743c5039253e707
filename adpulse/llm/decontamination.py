"""Finding benchmark items in training texts, small edits included.

An item is cut into passages, and a passage with room for k edited words into
k + 1 pieces: however the edits fall, one piece is left whole. Texts are searched
for exact pieces, and around each hit the whole passage is compared by Myers'
bit-parallel edit distance, with words as symbols. Items too short for a piece
stand in many innocent sentences, so they are only found as whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.words import IS_MARK, all_hashes, sequences

#: Words of a piece that are looked up. A passage of m words may have m // PIECE - 1 edits.
PIECE = 5
#: Longer items are searched as passages of at least this many words, so that half an item is found too. Fewer than twice as many fit 64 bits.
PASSAGE = 24
#: Benchmarks are sent to the tasks in blocks of about this many characters, each searched in all texts.
BLOCK_CHARS = 32_000_000
COMPARED_AT_ONCE = 4096


class Passages:
    """The passages of some benchmark items and an index of their pieces."""

    def __init__(self, items: pa.Table):
        self.item_ids = items.column(0).to_numpy()
        hashes, starts = all_hashes(items.column(1), lower=True, between=IS_MARK)
        words, item, length, piece, passage, offset = [], [], [], [np.zeros(0, np.uint64)], [], []
        self.short: dict[bytes, list[int]] = {}
        for i in range(len(items)):
            every = hashes[starts[i] : starts[i + 1]]
            if len(every) < PIECE:
                if len(every):
                    self.short.setdefault(every.tobytes(), []).append(i)
                continue
            for part in np.array_split(every, max(1, len(every) // PASSAGE)):
                pieces = len(part) // PIECE
                at = np.arange(pieces) * len(part) // pieces
                piece.append(sequences(part, PIECE)[at])
                offset += at.tolist()
                passage += [len(words)] * pieces
                words.append(np.pad(part, (0, 64 - len(part))))
                length.append(len(part))
                item.append(i)
        self.words, self.item, self.length = np.array(words, np.uint64).reshape(-1, 64), np.array(item, np.int64), np.array(length, np.int64)
        piece = np.concatenate(piece)
        order = np.argsort(piece, kind="stable")
        self.piece, self.passage, self.offset = piece[order], np.array(passage, np.int64)[order], np.array(offset, np.int64)[order]
        self.heads = np.zeros(1 << 16, bool)
        self.heads[self.piece >> np.uint64(48)] = True

    def distances(self, passage: np.ndarray, text: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Least number of word edits between each passage and any run of words of ``text[first:last]``."""
        length = self.length[passage]
        pattern, top, one = self.words[passage], (length - 1).astype(np.uint64), np.uint64(1)
        used = np.arange(64) < length[:, None]
        up, down, score = np.full(len(passage), ~np.uint64(0)), np.zeros(len(passage), np.uint64), length.copy()
        best = score.copy()
        for t in range(int((last - first).max(initial=0))):
            at = first + t
            inside = at < last
            word = text[np.minimum(at, len(text) - 1)]
            equal = np.packbits((pattern == word[:, None]) & used & inside[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
            vertical = equal | down
            across = (((equal & up) + up) ^ up) | equal
            more, less = down | ~(across | up), up & across
            score += (more >> top & one).astype(np.int64) - (less >> top & one).astype(np.int64)
            more, less = more << one, less << one
            up, down = less | ~(vertical | more), more & vertical
            best = np.where(inside, np.minimum(best, score), best)
        return best

    def search(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """(text, item, distance, first word) of every passage found, by text and item."""
        hashes, starts = all_hashes(texts, lower=True, between=IS_MARK)
        runs = sequences(hashes, PIECE)
        near = np.flatnonzero(self.heads[runs >> np.uint64(48)])
        low, high = (np.searchsorted(self.piece, runs[near], side) for side in ("left", "right"))
        times = high - low
        at, entry = np.repeat(near, times), np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        passage, begin = self.passage[entry], at - self.offset[entry]
        text = np.searchsorted(starts, at, "right") - 1
        passage, begin, text = np.unique(np.stack([passage, begin, text]), axis=1)
        edits = self.length[passage] // PIECE - 1
        first = np.maximum(begin - edits, starts[text])
        last = np.minimum(begin + self.length[passage] + edits, starts[text + 1])
        distance = np.concatenate([np.zeros(0, np.int64), *(
            self.distances(passage[i : i + COMPARED_AT_ONCE], hashes, first[i : i + COMPARED_AT_ONCE], last[i : i + COMPARED_AT_ONCE])
            for i in range(0, len(passage), COMPARED_AT_ONCE))])
        found = distance <= edits
        text, item, distance = text[found], self.item[passage[found]], distance[found]
        begin = np.maximum(begin[found] - starts[text], 0)
        if self.short:
            whole = np.array([(t, i) for t in np.flatnonzero(np.diff(starts) < PIECE).tolist()
                              for i in self.short.get(hashes[starts[t] : starts[t + 1]].tobytes(), [])], np.int64).reshape(-1, 2)
            text, item = np.append(text, whole[:, 0]), np.append(item, whole[:, 1])
            distance, begin = (np.append(x, np.zeros(len(whole), np.int64)) for x in (distance, begin))
        order = np.lexsort((begin, distance, item, text))
        return text[order], item[order], distance[order], begin[order]


def _blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null")
    chars = items.agg(F.coalesce(F.sum(F.char_length("text")), F.lit(0))).first()[0]
    count = chars // BLOCK_CHARS + 1
    for i in range(count):
        yield Passages(items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == i).toArrow())


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which texts contain which benchmark items.

    Returns ``doc_id, item_id, distance, first_word``, one row for each row of
    ``docs`` (``doc_id, text``) and item of ``benchmark`` (``item_id, text``) that
    it contains a passage of: the least number of edited words, and where that
    passage begins. Case and ASCII punctuation are ignored. Null texts contain
    nothing. An item of fewer than five words is found in texts that consist of
    just these words; one without words is found nowhere.
    """
    found = None
    for passages in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(passages)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text, item, distance, begin = shared.value.search(batch.column(1))
                first = np.concatenate(([True], (text[1:] != text[:-1]) | (item[1:] != item[:-1])))[: len(text)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(text[first])), pa.array(shared.value.item_ids[item[first]], pa.int64()),
                    pa.array(distance[first]), pa.array(begin[first])], ["doc_id", "item_id", "distance", "first_word"])

        part = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            run, "doc_id long, item_id long, distance long, first_word long")
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the texts that contain a benchmark item; every column is kept, and no row moves."""
    for passages in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(passages)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[shared.value.search(batch.column("text"))[0]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
