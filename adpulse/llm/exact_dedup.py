"""Exact deduplication of texts behind a two-pass Bloom filter.

Two texts are equal when they are identical after white space is deleted. The
first pass hashes every text into a bit array and keeps the bits that two or
more rows set; the second tests every row against them. A row with an unset bit
has no copy anywhere and passes straight through; only the rest is shuffled and
compared by SHA-256.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.session import materialise

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Bits of a filter per key, and the bits each key sets.
BITS_PER_KEY = 16
HASHES = 2

#: A filter is a table of bitmaps; all bits of a key lie in one of them, so a lookup is one join.
BITMAP_BITS = 32_768
#: Filters are broadcast and hold at most this many bitmaps (128 MB). Beyond 67 million keys they
#: get fuller instead of larger: more rows without a copy are then compared, with the same result.
MAX_BITMAPS = 32_768


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text without its white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def _bitmaps(n_keys: int) -> int:
    return min(MAX_BITMAPS, n_keys * BITS_PER_KEY // BITMAP_BITS + 1)


def _place(key: str, bitmaps: int) -> tuple[Column, list[Column]]:
    """The bitmap of a key and its bits there."""
    return F.pmod(F.xxhash64(key), F.lit(bitmaps)), [F.pmod(F.xxhash64(F.col(key), F.lit(i)), F.lit(BITMAP_BITS)) for i in range(HASHES)]


def build_filter(keys: DataFrame, key: str, bitmaps: int, setters: int) -> DataFrame:
    """The bits that at least ``setters`` rows set, as ``bitmap, bits``.

    Counting the setters of a bit is combined before the shuffle, so a key held
    by a third of all rows costs no task more than another.
    """
    bitmap, bits = _place(key, bitmaps)
    return (
        keys.select(bitmap.alias("bitmap"), F.explode(F.array(*bits)).alias("bit"))
        .groupBy("bitmap", "bit").count().where(F.col("count") >= setters)
        .repartition("bitmap").groupBy("bitmap").agg(F.bitmap_construct_agg("bit").alias("bits"))
    )


def look_up(rows: DataFrame, key: str, bitmaps: int, bits_set: DataFrame) -> DataFrame:
    """Return ``row`` (all columns of ``rows``) and ``possible_copy``: whether the filter holds all bits of its ``key``. No row moves."""
    bitmap, bits = _place(key, bitmaps)
    byte = lambda bit: F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = [F.getbit(byte(bit), (bit % 8).cast("int")) == 1 for bit in bits]
    placed = rows.select(F.struct("*").alias("row"), bitmap.alias("bitmap"), F.col(key))
    marked = placed.join(F.broadcast(bits_set), "bitmap", "left")
    return marked.select("row", F.coalesce(reduce(and_, found), F.lit(False)).alias("possible_copy"))


def mark_possible_copies(rows: DataFrame, key: str) -> DataFrame:
    """Add ``possible_copy``: false only where no other row has this ``key``.

    First pass: every row sets its bits, and those set more than once are kept.
    Second pass: rows look up their bits.
    """
    bitmaps = _bitmaps(rows.count())
    repeated = materialise(build_filter(rows, key, bitmaps, setters=2), "repeated-bits")
    return look_up(rows, key, bitmaps, repeated).select("row.*", "possible_copy")


def _rank(n_chars: Column, doc_id: Column) -> Column:
    """Least for the row that stays: most code points, then smallest id, nulls last."""
    return F.struct((-n_chars).alias("a"), doc_id.isNull().alias("b"), doc_id.alias("c"))


def report_exact_copies(docs: DataFrame) -> DataFrame:
    """Per document, which row of its group of equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per row
    of ``docs`` (``doc_id, text``; other columns are ignored). Of equal texts
    the one with the most code points stays, then the one with the smallest id.
    Null and white texts are equal to the empty text. Rows that repeat an id and
    its text are told apart by nothing, so all of them are reported as kept.
    """
    digests = materialise(
        docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"),
                    F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars")),
        "text-digests",
    )
    marked = mark_possible_copies(digests, "text_sha256")
    alone = marked.where(~F.col("possible_copy")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    groups = (
        marked.where("possible_copy").groupBy("text_sha256")
        .agg(F.min(_rank(F.col("n_chars"), F.col("doc_id"))).alias("first"), F.count(F.lit(1)).alias("group_size"))
        .select("text_sha256", F.col("first.c").alias("keep_id"), "group_size")
    )
    several = marked.where("possible_copy").select("doc_id", "text_sha256").join(groups, "text_sha256")
    return alone.unionByName(several).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in :func:`report_exact_copies`.

    Repeated rows are dropped too, and columns of any name are carried along.
    The digests alone tell which texts are repeated, and a filter of those goes
    to the rows: a row without a copy stays where it is read, and only the rest
    is shuffled. Groups are combined before that: a group sends one row per
    task, whatever its size.
    """
    digests = materialise(docs.select(text_digest(F.col("text")).alias("text_sha256")), "text-digests")
    repeated = materialise(
        mark_possible_copies(digests, "text_sha256").where("possible_copy").groupBy("text_sha256").count().where("count > 1"), "repeated-texts")
    bitmaps = _bitmaps(repeated.count())
    bits_set = materialise(build_filter(repeated, "text_sha256", bitmaps, setters=1), "repeated-bits")
    marked = look_up(docs.select(F.struct("*").alias("doc"), text_digest(F.col("text")).alias("text_sha256")), "text_sha256", bitmaps, bits_set)
    alone = marked.where(~F.col("possible_copy")).select("row.doc.*")
    rank = _rank(F.coalesce(F.char_length("row.doc.text"), F.lit(0)), F.col("row.doc.doc_id"))
    first = (
        marked.where("possible_copy").groupBy("row.text_sha256")
        .agg(F.min_by("row.doc", rank).alias("doc")).select("doc.*")
    )
    return alone.unionByName(first)
