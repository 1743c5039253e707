"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Anchors are clustered by direction. For a cluster, no member scores higher with a row
than the lengths and the angles to the cluster's centre allow. Each task sorts its rows
by that bound once per cluster, and every member walks down the list until the bound
proves that nothing further on can be among its best. The result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Anchors that are searched for at once: they are sent to every task, and all rows are read once for each such set.
ANCHORS_AT_ONCE = 1 << 16
CLUSTER_MEMBERS = 128
MOST_CLUSTERS = 64
#: Rows that a task sorts at once.
BLOCK_ROWS = 1 << 15
#: One row in so many is searched first, so that the search of all rows starts with scores to beat.
FIRST_LOOK = 16

RESULT = "anchor long, band int, score long, id long"


@dataclass(frozen=True)
class Anchors:
    """What to search for: per anchor and band, the ``count`` best rows with scores from ``low`` to ``high``.

    ``same`` says whether rows need the anchor's label or another one. ``beat`` is a score
    that the last of the best reaches at least.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    beat: np.ndarray
    same: bool
    count: int
    clusters: tuple[np.ndarray, ...]
    centres: np.ndarray


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def cluster(vectors: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Members of each cluster of directions, and the centres, by a few steps of k-means."""
    directions = _unit(vectors)
    number = min(MOST_CLUSTERS, -(-len(vectors) // CLUSTER_MEMBERS))
    centres = directions[np.linspace(0, len(vectors) - 1, number).astype(int)]
    for _ in range(8):
        own = (directions @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, directions)
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, _unit(sums), centres)
    own = (directions @ centres.T).argmax(1)
    kept = np.unique(own)
    return tuple(np.flatnonzero(own == c) for c in kept), centres[kept]


class _Best:
    """The best rows so far, per anchor and band."""

    def __init__(self, anchors: Anchors):
        self.anchors, self.bands = anchors, anchors.low.shape[1]
        self.floor = np.maximum(anchors.low, anchors.beat)
        self.key = self.score = self.id = np.zeros(0, np.int64)

    def add(self, anchor: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        found = [(self.key, self.score, self.id)]
        for band in range(self.bands):
            fits = (score >= self.floor[anchor, band]) & (score <= self.anchors.high[anchor, band])
            found.append((anchor[fits] * self.bands + band, score[fits], row_id[fits]))
        key, score, row_id = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((row_id, -score, key))
        key, score, row_id = key[order], score[order], row_id[order]
        rank = np.arange(len(key)) - np.searchsorted(key, key)
        kept = rank < self.anchors.count
        last = rank == self.anchors.count - 1
        self.key, self.score, self.id = key[kept], score[kept], row_id[kept]
        at = np.unravel_index(key[last], self.floor.shape)
        self.floor[at] = np.maximum(self.floor[at], score[last])


def _walk(anchors: Anchors, best: _Best, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> int:
    """Every cluster's members go down the rows, sorted by the cluster's bound. Returns how many scores that took."""
    taken = 0
    lengths, own = np.linalg.norm(vectors, axis=1), np.linalg.norm(anchors.vectors, axis=1)
    # Products and their sums are whole numbers, which the smaller type holds exactly up to 2**24.
    kind = np.float32 if lengths.max(initial=0) * own.max(initial=0) < 1 << 24 else np.float64
    directions = _unit(vectors)
    for members, centre in zip(anchors.clusters, anchors.centres):
        spread = np.arccos(np.clip(_unit(anchors.vectors[members]) @ centre, -1, 1)).max()
        bound = lengths * np.cos(np.maximum(0, np.arccos(np.clip(directions @ centre, -1, 1)) - spread))
        order = np.argsort(-bound)
        bound, rows = bound[order], vectors[order].astype(kind)
        first, step = 0, 256
        while first < len(order) and len(members):
            some = slice(first, first + step)
            scores = anchors.vectors[members].astype(kind) @ rows[some].T
            taken += scores.size
            hit, row = np.nonzero(scores >= best.floor[members].min(1)[:, None])
            anchor, at = members[hit], order[some][row]
            fits = ((anchors.labels[anchor] == labels[at]) == anchors.same) & (anchors.ids[anchor] != ids[at])
            best.add(anchor[fits], scores[hit, row][fits].astype(np.int64), ids[at[fits]])
            first, step = first + step, min(2 * step, 4096)
            if first < len(order):  # a little more than the bound, for its rounding
                members = members[own[members] * max(bound[first], 0) * (1 + 1e-9) + 1 >= best.floor[members].min(1)]
    return taken


def _search(shared, scale: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        best, held, rows = _Best(anchors), [], 0
        for batch in batches:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy(), whole_vectors(batch.column(2), scale, width)))
            rows += len(batch)
            if rows >= BLOCK_ROWS:
                _walk(anchors, best, *(np.concatenate(x) for x in zip(*held)))
                held, rows = [], 0
        if held:
            _walk(anchors, best, *(np.concatenate(x) for x in zip(*held)))
        anchor, band = np.divmod(best.key, best.bands)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.ids[anchor]), pa.array(band.astype(np.int32)), pa.array(best.score), pa.array(best.id)], ["anchor", "band", "score", "id"])

    return run


def whole_vectors(lists: pa.Array, scale: int, width: int) -> np.ndarray:
    """Vectors with ``floor(scale * x)`` for each component ``x``; missing ones at the end are 0."""
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(lists.flatten().to_numpy() * float(scale))
    return out


def _find(rows: DataFrame, anchors: Anchors, scale: int) -> DataFrame:
    """The best rows of each anchor and band: ``anchor, band, score, id, rank``."""
    order = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "id")

    def search(some: DataFrame, anchors: Anchors) -> DataFrame:
        shared = some.sparkSession.sparkContext.broadcast(anchors)
        found = some.select("id", "label", "vector").mapInArrow(_search(shared, scale, anchors.vectors.shape[1]), RESULT)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= anchors.count)

    beaten = search(rows.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_LOOK)) == 0), anchors).where(F.col("rank") == anchors.count).toArrow()
    place = {i: n for n, i in enumerate(anchors.ids.tolist())}
    beat = anchors.beat.copy()
    beat[[place[i] for i in beaten["anchor"].to_pylist()], beaten["band"].to_numpy()] = beaten["score"].to_numpy()
    return search(rows, replace(anchors, beat=beat))


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, scale: int = 256, least_percent: int = 50, most_percent: int = 95,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score well, but clearly less.

    ``rows`` has ``vec_id, label, embedding``; other columns are ignored. Scores are
    inner products of ``floor(scale * x)``, exact below 2**53. An anchor's positives are
    the ``positives`` best other rows with its label; for each, the ``negatives`` best
    rows of other labels from ``least_percent`` to ``most_percent`` of its score are
    returned: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Equal scores are ordered by id. Rows take no part if the id, the label, the vector or a
    component is null, or one isn't finite. Shorter vectors count as 0 in the rest. Rows
    that share an id count one by one, but an anchor's id counts as an anchor once.
    """
    spark = rows.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.withColumn("is_anchor", is_anchor).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"), "is_anchor",
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(finite)
    chosen = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    number, width = chosen.count(), rows.agg(F.max(F.size("vector"))).first()[0] or 0
    parts, out = -(-number // ANCHORS_AT_ONCE), None
    for part in range(parts):
        block = chosen.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow().combine_chunks()
        if not len(block):
            continue
        vectors = whole_vectors(block["vector"].combine_chunks(), scale, width)
        groups, centres = cluster(vectors)
        any_score = np.full((len(block), 1), 1 << 62)
        anchors = Anchors(block["id"].to_numpy(), block["label"].to_numpy(), vectors, -any_score, any_score, -any_score, True, positives, groups, centres)
        near = _find(rows, anchors, scale).toArrow().sort_by([("anchor", "ascending"), ("rank", "ascending")])
        # Each positive opens a band of scores for its negatives.
        place = {i: n for n, i in enumerate(anchors.ids.tolist())}
        at = [place[i] for i in near["anchor"].to_pylist()], near["rank"].to_numpy() - 1
        low, high = np.full((len(block), positives), 1 << 62), np.full((len(block), positives), -(1 << 62))
        low[at], high[at] = -(-least_percent * near["score"].to_numpy() // 100), most_percent * near["score"].to_numpy() // 100
        found = _find(rows, replace(anchors, same=False, count=negatives, low=low, high=high, beat=np.full_like(low, -(1 << 62))), scale)
        known = spark.createDataFrame(near.select(["anchor", "rank", "id", "score"]).rename_columns(["anchor_id", "position", "positive_id", "positive_score"]))
        some = found.join(known, (F.col("anchor") == F.col("anchor_id")) & (F.col("band") == F.col("position") - 1)).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        out = some if out is None else out.unionByName(some)
    return out if out is not None else spark.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
