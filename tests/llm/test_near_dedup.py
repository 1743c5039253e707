"""Near-duplicate groups against all pairs compared in Python, on texts made up for the tests."""

import random
import re

from adpulse.llm import near_dedup

SCHEMA = "doc_id long, text string, component string"


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def brute_force(rows):
    sets = [(r[0], shingles(r[1])) for r in rows]
    parent = {d: d for d, _ in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, s) in enumerate(sets):
        for b, t in sets[:i]:
            if s and 100 * len(s & t) >= 85 * len(s | t):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return sorted((d, len(s), find(d), d == find(d)) for d, s in sets)


def made_up(seed=1):
    rng = random.Random(seed)
    words = [f"w{i}é" if i % 9 == 0 else f"W{i}" for i in range(3000)]
    texts = [None, "", " \n", "one two", "One\ttwo", "x", "y" * 9000]
    for _ in range(60):
        text = rng.choices(words, k=rng.choice([6, 30, 200, 400]))
        texts.append(" ".join(text))
        for _ in range(rng.choice([0, 1, 2, 25])):
            copy = list(text)
            for _ in range(rng.randrange(0, max(2, len(text) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n"]).join(copy).lower())
    rng.shuffle(texts)
    return [(i * 3, t, "extra") for i, t in enumerate(texts)]


def test_groups_equal_all_pairs(spark):
    rows = made_up()
    got = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_families_in_many_blocks_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 4)
    monkeypatch.setattr(near_dedup, "MAX_BROADCAST_ROWS", 0)
    rows = made_up(2)
    got = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_pairs_at_a_lower_limit_are_all_found(spark):
    rows = []
    for i in range(3000):
        common = " ".join(f"w{i}x{k}" for k in range(44))  # 40 runs of five words, and five more in each text
        rows += [(2 * i + j, " ".join([common, *(f"t{i}x{j}x{k}" for k in range(5))]), "") for j in range(2)]
    got = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), percent=80).collect()
    assert [r.doc_id for r in got if r.component_id != r.doc_id // 2 * 2] == []


def test_one_document_of_each_group_stays(spark):
    rows = [*made_up(3)[:60], (None, "no id", ""), (0, "repeated id", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    kept = {r.doc_id for r in left.collect()}
    assert None in kept and {d for d, _, _, k in brute_force(rows[:60]) if k} <= kept | {0}
    empty = spark.createDataFrame([], SCHEMA)
    assert near_dedup.drop_near_duplicates(empty).count() == 0
