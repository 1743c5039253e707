"""Removing passages that stand in more than one place, found by fixed-block anchors.

Every text is cut into reference blocks of 18 words that do not overlap. Any
passage of 35 words contains a whole block, wherever it begins. The blocks are
indexed and probed with every window of 18 words of all texts; a block that meets
no second window has no repeated passage around it. Around the others, hits are
extended: every window of 35 words that contains such a block is compared, and
runs of repeated windows form the maximal exact repeats that are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.words import all_hashes, columns, from_columns, sequences
from adpulse.session import materialise

WINDOW = 35
#: The longest blocks of which every window contains a whole one.
BLOCK = (WINDOW + 1) // 2

#: A bucket of hashes is compared in one task; it gets those of at most this many bytes of text, on average.
BUCKET_BYTES = 128_000_000

#: What a batch of texts asks a bucket of hashes: hashes seen once, hashes seen more often, and the
#: references among the first with their text and place. ``found`` are references that the batch settled itself.
ASK = "bucket long, once binary, many binary, hashes binary, texts binary, places binary, found_texts binary, found_places binary"


def _squeeze(ordered: np.ndarray) -> bytes:
    return columns(np.diff(ordered, prepend=ordered.dtype.type(0)))


def _unsqueeze(data: bytes, kind: type) -> np.ndarray:
    return np.cumsum(from_columns(data, kind), dtype=kind)


def _ask(hashes: np.ndarray, is_reference: np.ndarray, text: np.ndarray, place: np.ndarray, keys: np.ndarray, log_buckets: int, kind: type) -> pa.RecordBatch:
    """One row per bucket that a hash of the batch falls into. ``kind`` is the width in which hashes travel.

    A hash that the batch holds several times is sent once, so a passage copied
    into a third of all texts reaches its bucket once per batch.
    """
    order = np.argsort(hashes)
    hashes = hashes[order]
    new = np.concatenate(([True], hashes[1:] != hashes[:-1], [True]))
    single = new[1:] & new[:-1]
    reference = is_reference[order]
    several = hashes[new[:-1] & ~single]
    plain, named = hashes[single & ~reference], hashes[single & reference]
    who, settled = order[single & reference], order[~single & reference]

    shift = np.uint64(64 - log_buckets)
    edges = np.arange(1, 1 << log_buckets, dtype=np.uint64) << shift
    cuts = [np.concatenate(([0], np.searchsorted(x, edges), [len(x)])) for x in (plain, several, named)]
    below = np.uint64(64 - log_buckets - 8 * np.dtype(kind).itemsize) if kind != np.uint64 else np.uint64(0)
    plain, several, named = (((x << np.uint64(log_buckets) >> np.uint64(log_buckets)) >> below).astype(kind) for x in (plain, several, named))
    rows = []
    for b in range(1 << log_buckets):
        p, s, n = (slice(c[b], c[b + 1]) for c in cuts)
        if p.stop > p.start or s.stop > s.start or n.stop > n.start:
            mine = who[n]
            rows.append((b, _squeeze(plain[p]), _squeeze(several[s]), _squeeze(named[n]), columns(keys[text[mine]]), columns(place[mine]), b"", b""))
    if len(settled):
        settled = np.sort(settled)
        rows.append((int(hashes[0]) % (1 << log_buckets), b"", b"", b"", b"", b"", columns(keys[text[settled]]), columns(place[settled])))
    names = [c.split()[0] for c in ASK.split(", ")]
    return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema([(n, pa.binary() if i else pa.int64()) for i, n in enumerate(names)]))


#: Repeated places, packed by ranges of texts. There are fewer ranges than buckets, as each bucket answers to each range.
ANSWER = "texts_range long, texts binary, places binary"


def _answer(kind: type, log_ranges: int):
    """References of a bucket whose hash stands in at least two places, a row for each range of texts."""

    def settle(group: pa.Table) -> pa.Table:
        read = lambda name, f, k: np.concatenate([np.zeros(0, k), *(f(x, k) for x in group[name].to_pylist() if x)])
        named, several = read("hashes", _unsqueeze, kind), read("many", _unsqueeze, kind)
        values, counts = np.unique(np.concatenate([read("once", _unsqueeze, kind), named, several, several]), return_counts=True)
        met = np.isin(named, values[counts > 1])
        texts = np.concatenate([read("texts", from_columns, np.int64)[met], read("found_texts", from_columns, np.int64)])
        places = np.concatenate([read("places", from_columns, np.int32)[met], read("found_places", from_columns, np.int32)])
        order = np.argsort(texts, kind="stable")
        texts, places = texts[order], places[order]
        ranges, first = np.unique(texts >> (64 - log_ranges), return_index=True)
        ends = [*first[1:].tolist(), len(texts)]
        return pa.table([
            pa.array(ranges, pa.int64()), pa.array([columns(texts[a:b]) for a, b in zip(first, ends)], pa.binary()),
            pa.array([columns(places[a:b]) for a, b in zip(first, ends)], pa.binary())], ["texts_range", "texts", "places"])

    return settle


def _by_text(group: pa.Table) -> pa.Table:
    """All repeated places of each text of a range."""
    texts, places = (np.concatenate([from_columns(x, kind) for x in group[name].to_pylist()]) for name, kind in (("texts", np.int64), ("places", np.int32)))
    order = np.argsort(texts, kind="stable")
    keys, first = np.unique(texts[order], return_index=True)
    return pa.table([pa.array(keys), pa.ListArray.from_arrays(pa.array(np.append(first, len(texts)), pa.int32()), pa.array(places[order]))], ["text_key", "places"])


def _buckets(docs: DataFrame) -> int:
    """Logarithm of the number of buckets: several for each shuffle partition, and more if the texts would overfill them."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (max(4 * partitions, size // BUCKET_BYTES + 1) - 1).bit_length()


def _meet(asks: DataFrame, kind: type, log_buckets: int) -> DataFrame:
    """The repeated places of each text: ``text_key, places``."""
    settled = asks.groupBy("bucket").applyInArrow(_answer(kind, max(1, log_buckets - 3)), ANSWER)
    return settled.groupBy("texts_range").applyInArrow(_by_text, "text_key long, places array<int>")


def _spread(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words begin a run of ``length`` words of one text, with their text and place in it."""
    text = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
    place = (np.arange(starts[-1]) - starts[text]).astype(np.int32)
    return np.flatnonzero(np.arange(starts[-1]) + length <= starts[text + 1]), text, place


def _probe(log_buckets: int):
    """Every window of 18 words; those that begin at a multiple of 18 are the reference blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, starts = all_hashes(batch.column(1), lower=False)
            whole, text, place = _spread(starts, BLOCK)
            if len(whole):
                runs = sequences(hashes, BLOCK)[whole]
                text, place = text[whole], place[whole]
                yield _ask(runs, place % BLOCK == 0, text, place, batch.column(0).to_numpy(), log_buckets, np.uint32)

    return run


def _extend(log_buckets: int):
    """Every window of 35 words that contains a block found elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, starts = all_hashes(batch.column(1), lower=False)
            whole, text, place = _spread(starts, WINDOW)
            blocks = batch.column(2)
            at = np.repeat(starts[:-1], np.diff(blocks.offsets.to_numpy())) + blocks.flatten().to_numpy()
            edge = np.zeros(starts[-1] + 1, np.int32)
            np.add.at(edge, np.maximum(at - (WINDOW - BLOCK), 0), 1)
            np.add.at(edge, at + 1, -1)
            whole = whole[np.cumsum(edge)[whole] > 0]
            if len(whole):
                yield _ask(sequences(hashes, WINDOW)[whole], np.ones(len(whole), bool), text[whole], place[whole], batch.column(0).to_numpy(), log_buckets, np.uint64)

    return run


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _whole(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    """Counts and digests of the uncut texts. Texts that may lose words are carried on, and the words of the others if wanted."""
    for batch in batches:
        words = [(t or "").encode().split() for t in batch.column("text").to_pylist()]
        no_blocks = batch.column("places").is_null()
        done = pa.array([b" ".join(w).decode() if with_text and alone else None for w, alone in zip(words, no_blocks.to_pylist())], batch.column("text").type)
        yield pa.RecordBatch.from_arrays([
            batch.column("text_key"), batch.column("doc_id"), pa.array([len(w) for w in words], pa.int64()),
            pa.array([_digest(w) if alone else None for w, alone in zip(words, no_blocks.to_pylist())], pa.string()),
            pa.compute.if_else(no_blocks, done, batch.column("text")), batch.column("places"),
        ], ["text_key", "doc_id", "n_words", "kept_sha256", "text", "places"])


def _cut(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, digests, texts = [], [], []
        for text, windows in zip(batch.column("text").to_pylist(), batch.column("places")):
            words = text.encode().split()
            edge = np.zeros(len(words) + 1, np.int32)
            if windows.is_valid:
                at = windows.values.to_numpy()
                np.add.at(edge, at, 1)
                np.add.at(edge, at + WINDOW, -1)
            keep = np.cumsum(edge[:-1]) == 0
            left = list(compress(words, keep.tolist()))
            removed.append(len(words) - len(left))
            digests.append(_digest(left))
            texts.append(b" ".join(left).decode() if with_text else None)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("n_words"), pa.array(removed, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string()),
        ], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def remove_repeated_passages(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Remove every word in a run of 35 words that also begins anywhere else, in the same text or another.

    Returns ``doc_id, n_words, n_removed, kept_sha256, kept_text`` per row of
    ``docs`` (``doc_id, text``; other columns are ignored). Words are runs of
    characters other than ASCII white space, unchanged; the digest is that of the
    kept words joined by one space, and ``kept_text`` is that text; without
    ``with_text`` the column is left out and not computed. All copies of a passage
    go. Null and empty texts have no words. Repeated rows are texts of their own.
    """
    log_buckets = _buckets(docs)
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("text_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = materialise(_meet(keyed.select("text_key", "text").mapInArrow(_probe(log_buckets), ASK), np.uint32, log_buckets), "repeated-blocks")
    counted = materialise(
        keyed.join(blocks, "text_key", "left").select("text_key", "doc_id", "text", "places")
        .mapInArrow(partial(_whole, with_text=with_text), "text_key long, doc_id long, n_words long, kept_sha256 string, text string, places array<int>"), "texts-with-blocks")
    several = counted.where("places is not null")
    windows = _meet(several.select("text_key", "text", "places").mapInArrow(_extend(log_buckets), ASK), np.uint64, log_buckets)
    cut = several.drop("places").join(windows, "text_key", "left").select("doc_id", "n_words", "text", "places").mapInArrow(
        partial(_cut, with_text=with_text), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
    untouched = counted.where("places is null").select(
        "doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept_sha256", F.col("text").alias("kept_text"))
    every = untouched.unionByName(cut)
    return every if with_text else every.drop("kept_text")
