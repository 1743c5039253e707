"""A Merkle tree over a table, with a proof for every row, built by a butterfly exchange.

Rows are the leaves, in order within their group; each group has a tree of its own,
and the groups' roots form the tree above. Leaves are packed in aligned blocks that
hold whole subtrees. Then the blocks swap subtree roots, round by round: in each,
eight neighbouring subtrees show each other their roots, and every block hashes the
parent itself. So each block knows its whole path upward when the last round ends,
and nothing has to be sent down again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import materialise

FANOUT = 8
#: Levels of the tree inside a block, which then has 4096 leaves.
BLOCK_LEVELS = 4

PATH = "array<struct<left:string,right:string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 (lowercase hex) of the fields, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _number(rows: DataFrame, group: str, order: list[str], job: str) -> DataFrame:
    """Add ``place``, counted from 0 within the group in the given order, and ``total``, the group's rows.

    Rows are sorted by ranges, written, and then numbered by what stands in the ranges before.
    """
    here = F.monotonically_increasing_id()
    ranges = materialise(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .select("*", F.shiftright(here, 33).alias("range"), here.alias("row_id")), job)
    parts = ranges.groupBy(group, "range").agg(F.count(F.lit(1)).alias("rows"), F.min("row_id").alias("first"))
    before = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "range", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
                         F.sum("rows").over(Window.partitionBy(group)).alias("total"))
    return ranges.join(parts, [group, "range"]).select(*rows.columns, (F.col("row_id") - F.col("first") + F.col("before")).alias("place"), "total")


def _parents(nodes: list[bytes]) -> list[bytes]:
    return [sha256(b"".join(nodes[i : i + FANOUT])).hexdigest().encode() for i in range(0, len(nodes), FANOUT)]


def _levels(leaves: list[bytes], height: int | None) -> list[list[bytes]]:
    """The levels of a block up to ``height``, leaves first; without one, up to where one node is left."""
    levels = [leaves]
    while len(levels[-1]) > 1 if height is None else len(levels) <= height:
        levels.append(_parents(levels[-1]))
    return levels


def _hex(digests: list[bytes | None]) -> list[bytes | None]:
    return [None if d is None else d.hex().encode() for d in digests]


def _pack(height: int) -> Callable[[pa.Table], pa.Table]:
    """One row for the leaves of a block, with the root of their subtree."""
    full = FANOUT**height

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        blocks = -(-block["total"][0].as_py() // full)
        root = _levels(_hex(block["leaf"].to_pylist()), height if blocks > 1 else None)[-1][0].decode()
        return pa.table({
            "tree": block["tree"][:1], "block": block["block"][:1], "blocks": pa.array([blocks], pa.int64()), "node": [root],
            "ids": pa.array([block["id"].to_pylist()], pa.list_(pa.int64())),
            "leaves": pa.array([block["leaf"].to_pylist()], pa.list_(pa.binary())), "found": pa.array([block["found"].to_pylist()], pa.list_(pa.binary())),
        })

    return run


def _swap_roots(nodes: DataFrame, level: int) -> DataFrame:
    """One round: each subtree of ``FANOUT ** level`` blocks shows its root to its siblings, and all go up to the parent.

    A block sends to the block at its own place in each sibling. The last subtree may
    have fewer blocks; they then serve the places that it lacks too.
    """
    size = FANOUT**level
    sent = (
        nodes.withColumn("at", F.expr(f"block div {size}")).withColumn("width", F.expr(f"(blocks + {size - 1}) div {size}"))
        .withColumn("to", F.expr(f"explode(sequence(at - at % {FANOUT}, least(at - at % {FANOUT} + {FANOUT}, width) - 1))"))
        .withColumn("first", F.expr(f"to * {size} + block % {size}")).withColumn("end", F.expr(f"least((to + 1) * {size}, blocks)"))
        .where("first < end")
        .withColumn("to", F.expr(f"explode(sequence(first, end - 1, least({size}, blocks - at * {size})))"))
    )
    own = F.when(F.col("to") == F.col("block"), F.struct("at", "width", "blocks", "path", "node"))
    met = sent.groupBy("tree", F.col("to").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "node"))).alias("run"), F.first(own, ignorenulls=True).alias("own"))
    step = F.expr(
        "array(named_struct('left', array_join(transform(filter(run, x -> x.at < own.at), x -> x.node), ''),"
        " 'right', array_join(transform(filter(run, x -> x.at > own.at), x -> x.node), '')))")
    top = F.col("own.width") == 1
    return met.select(
        "tree", "block", "own.blocks",
        F.when(top, F.col("own.node")).otherwise(F.sha2(F.expr("array_join(run.node, '')"), 256)).alias("node"),
        F.when(top, F.col("own.path")).otherwise(F.concat("own.path", step)).alias("path"))


def _climb(nodes: DataFrame) -> DataFrame:
    """``tree, block, blocks, node``: the root of each block's tree as ``node``, and the ``path`` to it."""
    most = nodes.agg(F.max("blocks")).first()[0] or 0
    nodes, level = nodes.select("tree", "block", "blocks", "node", F.expr(f"cast(array() as {PATH})").alias("path")), 0
    while FANOUT**level < most:
        nodes, level = _swap_roots(nodes, level), level + 1
    return nodes


def _prove(height: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each leaf's proof, and the root that follows from the row as found."""

    def rows(block: dict) -> Iterator[tuple]:
        leaves, root = _hex(block["leaves"]), block["root"]
        levels = _levels(leaves, height if block["blocks"] > 1 else None)
        above = [(s["left"].encode(), s["right"].encode()) for s in block["path"]]
        for i, (row_id, leaf, found) in enumerate(zip(block["ids"], leaves, _hex(block["found"]))):
            steps, at = [], i
            for level in levels[:-1]:
                first = at - at % FANOUT
                steps.append((b"".join(level[first:at]), b"".join(level[at + 1 : first + FANOUT])))
                at //= FANOUT
            steps += above
            node = found or leaf
            for left, right in steps:
                node = sha256(left + node + right).hexdigest().encode()
            proof = sha256(b"".join(part for step in steps for part in step)).hexdigest()
            yield row_id, leaf.decode(), block["subroot"], root, proof, node.decode(), node.decode() == root

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, *texts, verified = zip(*rows(batch.slice(i, 1).to_pylist()[0]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), *(pa.array(t, pa.string()) for t in texts), pa.array(verified)],
                    ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return run


def prove_rows(docs: DataFrame, found_text: Column | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of ``docs`` (``doc_id, source, lang, n_chars, text``; other columns are ignored), and a check of every row.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``. A
    leaf is the :func:`row_digest` of the five fields; leaves ascend by ``doc_id``
    within a ``lang``, whose root is ``subroot``, and the languages ascend bytewise,
    null first. ``proof_sha256`` is the digest of the siblings on the way to ``root``.
    ``found_text`` is the text as found now, null where it is as before:
    ``folded_root`` follows from it and the proof, and a row is ``verified`` if that
    is ``root``. Blocks hold ``block_levels`` levels of the tree. Nulls in any field count as such. Rows that share an id, or have none,
    stand together by their digest. An empty table has no root and gives no rows.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    found = F.lit(None).cast("string") if found_text is None else found_text
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("id"),
        F.unhex(row_digest(*fields, F.col("text"))).alias("leaf"),
        F.when(found.isNotNull(), F.unhex(row_digest(*fields, found))).alias("found"))
    leaves = _number(rows, "tree", ["id", "leaf"], "manifest-leaves").withColumn("block", F.expr(f"place div {FANOUT**block_levels}"))
    blocks = materialise(leaves.groupBy("tree", "block").applyInArrow(
        _pack(block_levels), "tree string, block long, blocks long, node string, ids array<long>, leaves array<binary>, found array<binary>"), "manifest-blocks")
    inner = materialise(_climb(blocks.select("tree", "block", "blocks", "node")), "manifest-paths")
    # The groups' own tree: each group is a block of it.
    groups = _number(inner.where("block = 0").select(F.lit("").alias("all"), "tree", "node"), "all", ["tree"], "manifest-groups")
    outer = _climb(groups.select(F.col("all").alias("tree"), F.col("place").alias("block"), F.col("total").alias("blocks"), "node"))
    outer = groups.join(outer.select(F.col("block").alias("place"), F.col("node").alias("root"), F.col("path").alias("outer")), "place")
    paths = inner.join(outer.select("tree", "root", "outer"), "tree").select(
        "tree", "block", F.col("node").alias("subroot"), "root", F.concat("path", "outer").alias("path"))
    return blocks.drop("node").join(paths, ["tree", "block"]).select("ids", "leaves", "found", "blocks", "subroot", "root", "path").mapInArrow(
        _prove(block_levels), "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")

