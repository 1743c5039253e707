"""Exact deduplication against a plain grouping in Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.llm import exact_dedup

SCHEMA = "doc_id long, text string, possible_copy string, row string"


def made_up(spark):
    """Invented rows: copies that differ in white space, nulls, ties, a repeated row, clashing column names."""
    texts = ["a b", "ab", " a\tb ", None, "", "\n", "x" * 50_000, "é  è", "éè", "é è", "only", "a b", "ab\x0b\x0c"]
    rows = [(i, t, "p", "r") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[10], *[(100 + i, f"t {i % 7}", None, None) for i in range(60)]], SCHEMA)


def plain(rows):
    groups = defaultdict(list)
    for r in rows:
        groups["".join(c for c in r["text"] or "" if c not in " \t\n\x0b\x0c\r")].append(r)
    for text, members in groups.items():
        keep = min(members, key=lambda r: (-len(r["text"] or ""), r["doc_id"]))
        for r in members:
            yield (r["doc_id"], keep["doc_id"], len(members), r["doc_id"] == keep["doc_id"], hashlib.sha256(text.encode()).hexdigest())


def test_report_equals_plain_grouping(spark):
    docs = made_up(spark)
    assert sorted(map(tuple, exact_dedup.report_exact_copies(docs).collect())) == sorted(plain(docs.collect()))


@pytest.mark.parametrize("bits_per_key", [1, 16, 20_000])
def test_full_and_large_filters_give_the_same_rows(spark, monkeypatch, bits_per_key):
    monkeypatch.setattr(exact_dedup, "BITS_PER_KEY", bits_per_key)
    monkeypatch.setattr(exact_dedup, "HASHES", 1 if bits_per_key == 1 else 2)
    monkeypatch.setattr(exact_dedup, "BITMAP_BITS", 8 if bits_per_key == 1 else 32_768)
    monkeypatch.setattr(exact_dedup, "MAX_BITMAPS", 1 if bits_per_key == 1 else 32_768)
    docs = made_up(spark)
    want = sorted(plain(docs.collect()))
    assert sorted(map(tuple, exact_dedup.report_exact_copies(docs).collect())) == want
    assert sorted(r.doc_id for r in exact_dedup.drop_exact_copies(docs).collect()) == sorted({k for _, k, *_ in want})


def test_only_keys_with_copies_are_marked(spark):
    rows = spark.range(20_000).selectExpr("cast(id as string) as key").union(spark.range(500).selectExpr("cast(id * 7 as string) as key"))
    marked = exact_dedup.mark_possible_copies(rows, "key").groupBy("possible_copy").agg(F.count("*"), F.sum(F.expr("cast(key % 7 = 0 and key < 3500 as int)")))
    counts = {possible: (n, copies) for possible, n, copies in marked.collect()}
    assert counts[True][1] == 1000 and counts[False][1] == 0
    assert counts[True][0] < 2000  # few others share their bits


def test_rows_without_a_copy_do_not_move(spark):
    docs = made_up(spark)
    digests = docs.select("text", exact_dedup.text_digest(F.col("text")).alias("key"))
    bits = exact_dedup.build_filter(digests, "key", 1, setters=2)
    plan = exact_dedup.look_up(digests, "key", 1, bits)._jdf.queryExecution().optimizedPlan().toString()
    rows_side = plan.split("Aggregate")[0]
    assert "Join LeftOuter" in rows_side and "strategy=broadcast" in rows_side and "Repartition" not in rows_side.split("strategy=broadcast")[0]


def test_one_row_of_each_group_stays(spark):
    docs = made_up(spark)
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    want = {k for _, k, *_ in plain(docs.collect())}
    assert sorted(r.doc_id for r in left.collect()) == sorted(want)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.report_exact_copies(docs).count() == 0
    assert exact_dedup.drop_exact_copies(docs).count() == 0
