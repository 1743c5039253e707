"""Benchmark passages against a plain edit distance, on texts made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from adpulse.llm import decontamination
from adpulse.llm.decontamination import Passages, drop_contaminated, find_benchmark_items

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id string"


def least_edits(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (p != t)))
        row = new
    return min(row)


def test_distances_equal_plain_ones():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(12)]
    items = [rng.choices(words, k=k) for k in (5, 9, 23, 46, 47)]
    passages = Passages(pa.table({"item_id": range(5), "text": [" ".join(i) for i in items]}))
    for i, item in enumerate(items):
        for _ in range(20):
            text = rng.choices(words, k=60)
            text[7:7] = [w for w in item if rng.random() < 0.9]
            hashes = decontamination.all_hashes(pa.array([" ".join(text)]), lower=True)[0]
            got = passages.distances(np.array([i]), hashes, np.array([0]), np.array([len(text)]))
            assert got[0] == least_edits(item, text)


def made_up(spark):
    rng = random.Random(2)
    words = [f"Wörd{i}" for i in range(2000)]
    items = [rng.choices(words, k=k) for k in (5, 12, 20, 30, 47, 48, 90)]
    rows, want = [(None, None, "x"), (0, "", "x"), (1, "short", "x")], set()
    for i in range(150):
        text = rng.choices(words, k=rng.randrange(200))
        if i % 3 == 0:
            which = rng.randrange(len(items))
            passage = list(items[which])
            for _ in range(rng.randrange(max(1, min(len(passage), 40) // 5))):
                at = rng.randrange(len(passage))
                passage[at : at + 1] = rng.choice([[], ["new"], [passage[at], "more"]])
            text[5:5] = passage
            want.add((10 + i, which))
        rows.append((10 + i, rng.choice([" ", ", ", "\n"]).join(text).upper().replace("Ö", "ö"), "x"))
    benchmark = [*((i, " ".join(t), "y") for i, t in enumerate(items)), (50, None, "y"), (51, "", "y"), (52, "of the", "y"), (None, "a b c d e f", "y")]
    return spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(benchmark, ITEMS), want, rows


def test_edited_items_are_found(spark, monkeypatch):
    docs, benchmark, want, rows = made_up(spark)
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, benchmark).collect()} == want
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 400)
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, benchmark).collect()} == want
    left = drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(map(str, left.collect())) == sorted(str(r) for r in docs.collect() if r.doc_id not in {d for d, _ in want})


def test_short_items_are_found_as_whole_texts(spark):
    texts = ["Of the", "of the king", "OF, the!", "the of", "", None, "of the", "a long text of the kind that holds these words"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(6, "of the", "x")], DOCS)
    benchmark = spark.createDataFrame([(1, "of the", "y"), (2, "of  The?", "y"), (3, "", "y"), (4, "...", "y")], ITEMS)
    found = sorted((r.doc_id, r.item_id, r.distance, r.first_word) for r in find_benchmark_items(docs, benchmark).collect())
    assert found == sorted((d, i, 0, 0) for d in (0, 2, 6, 6) for i in (1, 2))
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [1, 3, 4, 5, 7]


def test_empty_tables(spark):
    docs, benchmark, _, rows = made_up(spark)
    assert find_benchmark_items(spark.createDataFrame([], DOCS), benchmark).count() == 0
    assert drop_contaminated(docs, spark.createDataFrame([], ITEMS)).count() == len(rows)
