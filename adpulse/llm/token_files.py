"""Files of token ids for training, in document order.

Documents are spread over the tasks by ranges of their id, so every task writes
one run of the order. A file is Parquet with a row per block: its place in the
order, its documents with their lengths, and the ids as compressed by
:mod:`adpulse.llm.id_coder`. A block is coded and checked on its own, so readers
can start anywhere.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm import id_coder
from adpulse.llm.words import hash_words, slices

BLOCK_IDS = 1 << 20
END_ID = 1
FILE_COLUMNS = "part int, block int, n_ids long, doc_ids array<long>, lengths array<long>, ids binary"

MARK = "\x01"
WORDS_AT_ONCE = 64
#: A process remembers the ids of this many words, about 50 bytes each.
REMEMBERED_WORDS = 2_000_000


class WordTokenizer:
    """A tokenizer that drops white space, asked for each distinct word once.

    The ids of a text are then those of its words one after the other.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.mark = self._encode([MARK])[0]
        if self._encode([f"a {MARK}\n b"])[0] != [*self._encode(["a"])[0], *self.mark, *self._encode(["b"])[0]] or len(self.mark) != 1:
            raise ValueError("the tokenizer does not drop white space between words")
        self._forget()

    def _forget(self) -> None:
        """Start with no words; ``hashes`` stays sorted, and word i has ``length[i]`` ids from ``start[i]`` on."""
        self.hashes, self.start, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(4096, np.uint32), 0

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of some words after the other and how many each has; many words are encoded as one text with marks between them."""
        for i in range(0, len(words), WORDS_AT_ONCE):
            some = words[i : i + WORDS_AT_ONCE]
            ids = np.array(self._encode([f" {MARK} ".join(some)])[0], np.uint32)
            is_mark = ids == self.mark[0]
            cuts = np.flatnonzero(is_mark)
            if len(cuts) == len(some) - 1:
                yield ids[~is_mark], np.diff(cuts, prepend=-1, append=len(ids)) - 1
            else:  # a word holds the mark
                each = self._encode(some)
                yield np.array([x for ids in each for x in ids], np.uint32), np.array([len(ids) for ids in each])

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, lengths = map(np.concatenate, zip(*self._words(words)))
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(ids), len(self.ids) // 2), np.uint32)])
        self.ids[self.used : self.used + len(ids)] = ids
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.start = np.insert(self.start, at, self.used + np.cumsum(lengths) - lengths)
        self.length = np.insert(self.length, at, lengths)
        self.used += len(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``END_ID``, and the number of ids of each text."""
        words = hash_words(texts, lower=False)
        hashes, first, of = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > REMEMBERED_WORDS:
            self._forget()
        new = np.flatnonzero(np.searchsorted(self.hashes, hashes, "right") == np.searchsorted(self.hashes, hashes))
        if len(new):
            data, at = words.data.tobytes(), first[new]
            self._learn(hashes[new], [data[a:b].decode() for a, b in zip(words.begin[at].tolist(), words.end[at].tolist())])
        slot = np.searchsorted(self.hashes, hashes)[of]
        lengths = self.length[slot].astype(np.int64)
        ends = np.cumsum(lengths)
        at = np.repeat(self.start[slot] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        text_ends = np.concatenate(([0], ends))[words.starts]
        return np.insert(self.ids[at], text_ends[1:], END_ID), np.diff(text_ends) + 1


@lru_cache(maxsize=1)
def _word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per process, so that tasks build on the words of those before them."""
    return WordTokenizer(definition)


def _write_blocks(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        tokenizer = _word_tokenizer(definition)
        docs, lengths, ids, held = [], [], [], 0

        def full() -> pa.RecordBatch:
            every = np.concatenate(ids)
            row = {"part": part, "block": block, "n_ids": len(every), "doc_ids": pa.concat_arrays(docs).to_pylist(),
                   "lengths": np.concatenate(lengths), "ids": id_coder.encode(every, tokenizer.vocabulary)}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())]))

        for batch in batches:
            for first, last in slices(batch.column(1)):
                more, each = tokenizer.encode(batch.column(1).slice(first, last - first))
                docs.append(batch.column(0).slice(first, last - first))
                lengths.append(each)
                ids.append(more)
                held += len(more)
                if held >= BLOCK_IDS:
                    yield full()
                    docs, lengths, ids, held, block = [], [], [], 0, block + 1
        if docs:
            yield full()

    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Write the ids of every text of ``docs`` (``doc_id, text``) below ``path``, in ascending ``doc_id`` order.

    Every text ends with ``END_ID``; null and empty texts have nothing else. Null
    ids come first, and rows that share an id stand together. ``tokenizer_file`` is
    read where the job is started; its tokenizer has to drop white space.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    order = [F.col("doc_id"), F.xxhash64("text")]
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_write_blocks(definition), FILE_COLUMNS).write.option("compression", "uncompressed").parquet(path)
    )


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            start, docs, lengths, block = (batch.column(i)[row] for i in range(4))
            ids, ends = id_coder.decode(block.as_py()).astype("<u4"), np.cumsum(lengths.values.to_numpy())
            begin = ends - lengths.values.to_numpy()
            yield pa.RecordBatch.from_arrays([
                docs.values, pa.array(start.as_py() + begin), pa.array(ends - begin),
                pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(0, 4 * ends)), pa.py_buffer(ids)]).cast(pa.binary()),
            ], ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` holds little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(FILE_COLUMNS).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))  # a row per file
    places = blocks.select("part", "block", (F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")).alias("within"))
    places = places.join(parts, "part").select("part", "block", (F.col("before") + F.col("within")).alias("start"))
    return blocks.join(places, ["part", "block"]).select("start", "doc_ids", "lengths", "ids").mapInArrow(
        _read_blocks, "doc_id long, start long, n_tokens long, ids binary")
