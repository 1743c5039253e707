"""Near-duplicate texts by an LSH forest of MinHash signatures.

A text's set holds its distinct runs of five words. Its signature is cut into
sixteen labels, and the texts are sorted by each label in turn. In such an order
similar texts stand close together: the longer the prefix two labels share, the
more alike the texts. Neighbours with a common prefix are candidates, and the
farther apart they stand the longer the prefix has to be, so crowded regions are
searched deeper than thin ones. Candidates only form families; every link is then
confirmed on the full sets within a family.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.words import hash_words, mix, sequences, slices
from adpulse.operators.graph import connected_components
from adpulse.session import materialise

SHINGLE = 5
ORDERS = 16
DEPTH = 8
HASHES = ORDERS * DEPTH
#: Neighbours up to this far apart need at least this many equal hashes at the start of their labels.
REACH = [(256, 3), (1024, 5), (4096, 8)]
#: Candidates are left out when their signatures agree by this many standard deviations less than those of the least similar texts to link.
DEVIATIONS = 4.75
#: Texts and shingles compared in one task; larger families are compared block by block.
BLOCK_TEXTS = 1000
BLOCK_SHINGLES = 1_500_000
#: Families are sent to the tasks that read the texts while they number at most this many rows (24 bytes each).
MAX_BROADCAST_ROWS = 1_000_000

FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text: hashes of five words, or of the whole text if it has fewer."""
    sets = []
    for first, last in slices(texts):
        words = hash_words(texts.slice(first, last - first), lower=True)
        runs = sequences(words.hashes, SHINGLE)
        for i in range(len(words)):
            a, b = words.starts[i], words.starts[i + 1]
            s = runs[a : b - SHINGLE + 1] if b - a >= SHINGLE else sequences(words.hashes[a:b], b - a) if b > a else runs[:0]
            s = np.sort(s)
            sets.append(s[np.concatenate(([True], s[1:] != s[:-1]))] if len(s) else s)
    return sets


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1)
        for first, last in slices(texts):
            sets = shingle_sets(texts.slice(first, last - first))
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            signature = np.zeros((len(sets), HASHES), ">u2")
            digest = np.zeros((len(sets), 2), np.uint64)
            if len(full):
                every = np.concatenate([sets[i] for i in full])
                starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
                digest[full, 0] = np.add.reduceat(every, starts)
                digest[full, 1] = np.add.reduceat(mix(every), starts)
                top = (every >> np.uint64(32)).astype(np.uint32)
                for k, factor in enumerate(FACTORS):
                    signature[full, k] = np.minimum.reduceat(top * factor, starts) & np.uint32(0xFFFF)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, last - first), pa.array(sizes, pa.int64()),
                pa.array([d.tobytes() for d in digest], pa.binary()), pa.array([s.tobytes() for s in signature], pa.binary()),
            ], ["doc_id", "n_shingles", "set_digest", "signature"])


def _stars(ids: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])


def _join(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the groups of each left and right row; ``root`` holds each row's group and is returned flat."""
    for x, y in zip(left.tolist(), right.tolist()):
        while root[x] != x:
            x = root[x]
        while root[y] != y:
            y = root[y]
        root[max(x, y)] = min(x, y)
    while not np.array_equal(flat := root[root], root):
        root = flat
    return root


def _least_agreement(percent: int) -> float:
    """The share of equal hashes that candidates need when texts are linked from ``percent`` / 100."""
    similarity = percent / 100
    return similarity - DEVIATIONS * (similarity * (1 - similarity) / HASHES) ** 0.5


def _neighbours(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Stars of candidates among rows sorted by label; the last rows of a batch are looked at again with the next."""
    far = REACH[-1][0]
    tail: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if tail is None else pa.concat_tables([tail, table])
        tail = table.slice(max(0, len(table) - far))
        ids = table["doc_id"].to_numpy()
        both = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, HASHES)
        order = table["tree"].to_numpy()
        label = both.reshape(-1, ORDERS, DEPTH)[np.arange(len(ids)), order]
        root, active = np.arange(len(ids)), np.arange(1, len(ids))
        for apart in range(1, far + 1):
            depth = next(d for reach, d in REACH if apart <= reach)
            active = active[active >= apart]
            other = active - apart
            near = (order[active] == order[other]) & (label[active, :depth] == label[other, :depth]).all(1)
            active, other = active[near], other[near]
            if not len(active):
                break
            new = root[active] != root[other]
            x, y = active[new], other[new]
            alike = (both[x] == both[y]).mean(1) >= least
            if alike.any():
                root = _join(root, x[alike], y[alike])
        yield _stars(ids, root)


def _candidates(texts: DataFrame, percent: int) -> DataFrame:
    """Candidate links among texts with different sets. Labels that start like no other are dropped before signatures move."""
    heads = texts.select("doc_id", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree"), "signature").select(
        "doc_id", "tree", F.expr(f"substring(signature, tree * {2 * DEPTH} + 1, {2 * REACH[0][1]})").alias("head"))
    shared = heads.groupBy("tree", "head").count().where("count > 1").select("tree", "head")
    rows = materialise(heads.join(shared, ["tree", "head"], "left_semi").select("doc_id", "tree").join(texts, "doc_id"), "forest")
    label = F.expr(f"substring(signature, tree * {2 * DEPTH} + 1, {2 * DEPTH})")
    keyed = rows.select("doc_id", "tree", "signature", label.alias("label"))
    in_order = keyed.repartitionByRange("tree", "label", "doc_id").sortWithinPartitions("tree", "label", "doc_id")
    neighbours = partial(_neighbours, least=_least_agreement(percent))
    return in_order.select("doc_id", "tree", "signature").mapInArrow(neighbours, "a long, b long")


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each left and each right set have in common, counted on bit rows of shared shingles."""
    sizes = [len(s) for s in [*left, *right]]
    values, column, count = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    row, wanted = np.repeat(np.arange(len(sizes)), sizes), count > 1
    place = np.cumsum(wanted) - 1
    row, column = row[wanted[column]], place[column[wanted[column]]]
    common = np.zeros((len(left), len(right)), np.int32)
    step = 1 << 13
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    for first in range(0, int(wanted.sum()), step):
        a, b = np.searchsorted(column, [first, first + step])
        bits = np.zeros((len(sizes), step), bool)
        bits[row[a:b], column[a:b] - first] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        for i in range(len(left)):
            common[i] += np.bitwise_count(packed[i] & packed[len(left) :]).sum(1, dtype=np.int32)
    return common


def _confirm(percent: int):
    def links(group: pa.Table) -> pa.Table:
        ids, block = group["doc_id"].to_numpy(), group["block"].to_numpy()
        sets = shingle_sets(group["text"])
        sizes = np.array([len(s) for s in sets])
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        root = np.arange(len(ids))
        if len(left) and len(right):
            common = _shared([sets[i] for i in left], [sets[i] for i in right])
            union = sizes[left][:, None] + sizes[right][None, :] - common
            for i, row in zip(left, (100 * common >= percent * union) & (common > 0)):
                met = right[row]
                met = met[root[met] != root[i]]
                if len(met):
                    root = _join(root, met, np.full(len(met), i))
        return pa.Table.from_batches([_stars(ids, root)])

    return links


def _links(docs: DataFrame, texts: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Confirmed links within each family, as stars; a family of several blocks is one group for each pair of blocks."""
    members = families.join(texts.select("doc_id", "n_shingles"), families["node"] == texts["doc_id"]).select(
        "doc_id", "component", "n_shingles")
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = materialise(
        members.join(blocks, "component").select(
            "doc_id", "component", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block")), "families")
    if members.count() <= MAX_BROADCAST_ROWS:
        members = F.broadcast(members)
    return (
        docs.join(members, "doc_id")
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("doc_id", "text", "block", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .groupBy("component", "low", "high").applyInArrow(_confirm(percent), "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group texts linked by a Jaccard index of at least ``percent`` / 100.

    Returns ``doc_id, n_shingles, component_id, kept`` per row of ``docs``
    (``doc_id, text``; other columns are ignored): the size of the text's set, the
    smallest id that links reach, and whether that is the row's own. Texts
    without words are linked with nothing. Equal sets are one text from the
    start, so copies cost no comparison. Rows with the same id count as one
    text; a row with a null id is linked with nothing and kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialise(
        docs.mapInArrow(_signatures, "doc_id long, n_shingles long, set_digest binary, signature binary"), "signatures")
    texts = materialise(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"),
             F.count(F.lit(1)).alias("copies")), "distinct-sets")
    families = connected_components(_candidates(texts, percent), "a", "b")
    same_id = signed.where("n_shingles > 0").join(texts.select("set_digest", F.col("doc_id").alias("first")), "set_digest").where(
        "doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    linked = connected_components(_links(docs, texts, families, percent).unionByName(same_id), "a", "b")
    return signed.select("doc_id", "n_shingles").join(linked, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one document of each group of :func:`near_duplicate_groups`; rows with a null id stay."""
    gone = near_duplicate_groups(docs, percent).where(~F.col("kept")).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
