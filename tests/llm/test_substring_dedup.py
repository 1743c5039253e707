"""Removed passages against a window count in Python, on texts made up for the tests."""

import hashlib
import random
from collections import Counter

from adpulse.llm import substring_dedup
from adpulse.llm.substring_dedup import WINDOW, remove_repeated_passages

SCHEMA = "doc_id long, text string, places string"


def plain(rows):
    words = [(t or "").encode().split() for _, t, *_ in rows]
    seen = Counter(tuple(w[i : i + WINDOW]) for w in words for i in range(len(w) - WINDOW + 1))
    for (doc_id, *_), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - WINDOW + 1):
            if seen[tuple(w[i : i + WINDOW])] > 1:
                gone |= set(range(i, i + WINDOW))
        left = [x for i, x in enumerate(w) if i not in gone]
        yield doc_id, len(w), len(gone), hashlib.sha256(b" ".join(left)).hexdigest()


def made_up():
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(4000)]
    passages = [rng.choices(words, k=k) for k in (34, 35, 36, 52, 53, 120)]
    rows = [(None, None, "x"), (1, "", "x"), (2, " \n", None), (3, "one\x0btwo", "x"), (3, "one\x0btwo", "x")]
    for i in range(80):
        text = rng.choices(words, k=rng.randrange(90))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text) + 1)
            text[at:at] = rng.choice(passages)
        rows.append((10 + i, rng.choice([" ", "\n", " \t"]).join(text), "x"))
    rows += [rows[20], (200, "same " * 40, "x"), (201, "  ".join(rng.choices(words, k=30_000)), "x")]
    return rows


def test_removed_words_equal_plain_count(spark):
    rows = made_up()
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5)).drop("kept_text")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain(rows), key=str)


def test_buckets_grow_in_number_with_the_texts(spark, monkeypatch):
    rows = made_up()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    few = substring_dedup._buckets(docs)
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 500)
    many = substring_dedup._buckets(docs)
    size = sum(len((r[1] or "").encode()) for r in rows)
    assert size / 2**many <= 500 and many > few == substring_dedup._buckets(docs.limit(0))
    got = remove_repeated_passages(docs).drop("kept_text")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain(rows), key=str)


def test_kept_text_has_the_kept_words(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"a b {passage} c", ""), (2, f"{passage} d", "")], SCHEMA)
    assert {r.doc_id: r.kept_text for r in remove_repeated_passages(docs).collect()} == {1: "a b c", 2: "d"}


def test_every_document_has_its_kept_text(spark):
    docs = spark.createDataFrame(made_up(), SCHEMA)
    got = remove_repeated_passages(docs).collect()
    assert any(r.n_words and not r.n_removed for r in got)
    assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in got)
    assert "kept_text" not in remove_repeated_passages(docs, with_text=False).columns


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
