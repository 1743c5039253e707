"""Text scores: exact base scores, a proper distribution, and held-out texts scored better than by counts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from adpulse.llm import lm_scoring
from adpulse.llm.ngram_trie import Level, RisingSequence

SCHEMA = "doc_id long, text string, score string"


def test_rising_sequence_finds_its_values():
    rng = np.random.default_rng(1)
    for limit, n in ((1, 1), (10, 10), (1000, 50), (10**12, 5000), (10**6, 90_000), (5, 0)):
        values = np.sort(rng.choice(limit, n, replace=False)) if limit < 10**7 else np.unique(rng.integers(0, limit, n))
        sequence = RisingSequence(values, limit)
        assert np.array_equal(sequence.find(values), np.arange(len(values)))
        asked = rng.integers(0, limit, 1000)
        assert np.array_equal(sequence.find(asked) >= 0, np.isin(asked, values))


def test_chances_after_a_context_sum_to_one():
    rng = np.random.default_rng(2)
    context, word = rng.integers(0, 5, 300), rng.integers(0, 40, 300)
    shorter = np.log10(np.full(40, 1 / 40))
    level = Level(context, word, shorter[word], 6, 40, 0.85)
    for c in range(6):
        assert abs((10 ** level.score(np.full(40, c), np.arange(40), shorter)).sum() - 1) < 1e-3


def made_up():
    rng = random.Random(3)
    words = [f"W{i}é" for i in range(400)]
    follow = {w: rng.choices(words, k=3) for w in words}
    rows = [(None, None, "x"), (1, "", "x"), (2, " \n", "x"), (3, "unknown words only", "x")]
    for i in range(300):
        text = [rng.choice(words)]
        while rng.random() > 0.02:
            text.append(rng.choice(follow[text[-1]]) if rng.random() < 0.9 else rng.choice(words))
        rows.append((10 + i, " ".join(text), "x"))
    return [*rows, rows[9], rows[9]]


def check_base(rows, got):
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")), None]
    known = Counter(w for d, t, _ in rows if not (d is not None and d % 5 == 1) for w in split(t))
    n = sum(known.values())
    want = [(str(d), len(w := split(t)), sum(x in known for x in w), n, round(sum(math.log10((known[x] + 0.5) / (n + 0.5 * (len(known) + 1))) for x in w), 6)) for d, t, _ in rows]
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == sorted(want)


def test_scores(spark, monkeypatch):
    rows = made_up()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = lm_scoring.score_texts(docs, F.col("doc_id") % 5 == 1).collect()
    check_base(rows, got)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)
    assert len({r.score for r in got if r.doc_id == rows[9][0]}) == 1
    monkeypatch.setattr(lm_scoring, "FREQUENT", 100)
    monkeypatch.setattr(lm_scoring, "RARE", 101)
    few = lm_scoring.score_texts(docs, F.col("doc_id") % 5 == 1)
    few = few.collect()
    check_base(rows, few)


def scores(docs):
    return {r.doc_id: r.score for r in lm_scoring.score_texts(docs, F.col("doc_id") % 5 == 1).collect()}


def test_dividing_the_contexts_of_frequent_words_changes_no_score(spark, monkeypatch):
    docs = spark.createDataFrame(made_up()[1:], SCHEMA).repartition(4)
    divided = scores(docs)
    monkeypatch.setattr(lm_scoring, "SPLIT", 1)
    whole = scores(docs)
    assert all(abs(divided[i] - whole[i]) <= 1e-3 * max(1, abs(whole[i])) for i in whole)


def test_rare_words_keep_their_own_counts(spark, monkeypatch):
    docs = spark.createDataFrame(made_up()[1:], SCHEMA).repartition(4)
    known = scores(docs)
    monkeypatch.setattr(lm_scoring, "FREQUENT", 100)
    few = scores(docs)
    assert all(abs(few[i] - known[i]) <= 1e-3 * max(1, abs(known[i])) for i in known)


def plain_scores(rows):
    """Counts by plain dictionaries, with no trie, groups or rounding."""
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")), None]
    texts = [(d, ["begin", "begin", *split(t)]) for d, t, _ in rows]
    alone, after = Counter(), {1: {}, 2: {}}
    for d, words in texts:
        if d % 5 != 1:
            for i in range(2, len(words)):
                alone[words[i]] += 1
                for size in (1, 2):
                    after[size].setdefault(tuple(words[i - size : i]), Counter())[words[i]] += 1
    total = sum(alone.values())
    for d, words in texts:
        score = 0.0
        for i in range(2, len(words)):
            chance = (alone[words[i]] + 0.5) / (total + 0.5 * (len(alone) + 1))
            for size, discount in zip((1, 2), lm_scoring.DISCOUNTS):
                seen = after[size].get(tuple(words[i - size : i]))
                if seen:
                    n = sum(seen.values())
                    chance = max(0.0, seen[words[i]] - discount) / n + discount * len(seen) / n * chance
            score += math.log10(chance)
        yield d, score


def test_scores_equal_a_plain_model(spark):
    rows = [r for r in made_up()[1:-2]]
    got = scores(spark.createDataFrame(rows, SCHEMA).repartition(3))
    for d, want in plain_scores(rows):
        assert abs(got[d] - want) <= 1e-3 * max(1, abs(want))


def test_groups_stay_bounded_as_the_corpus_grows():
    counts = np.array([10, 8, 5, 2, 1] * 40)
    for times in (1, 10**6, 10**8):
        n = counts * times
        table = pa.table({"word": np.arange(len(n)), "n": n})
        words = lm_scoring._Words(table, int(n.sum()), len(n))
        context = words.counts / words.split[1:-1]
        assert context.max() <= max(lm_scoring.GROUP_TOKENS, n.sum() / lm_scoring.SPLIT)
        assert n.sum() / lm_scoring.group_count(int(n.sum()), lm_scoring.GROUP_TOKENS, 8) <= max(lm_scoring.GROUP_TOKENS, n.sum() / 8)
    assert lm_scoring.group_count(10**11, lm_scoring.GROUP_TOKENS, 8) == 100_000


def test_more_groups_change_no_score(spark, monkeypatch):
    docs = spark.createDataFrame(made_up()[1:], SCHEMA).repartition(4)
    few = scores(docs)
    monkeypatch.setattr(lm_scoring, "GROUP_TOKENS", 300)
    monkeypatch.setattr(lm_scoring, "GROUP_TEXTS", 10)
    many = scores(docs)
    assert all(abs(few[i] - many[i]) <= 1e-3 * max(1, abs(few[i])) for i in few)


def test_empty_table(spark):
    assert lm_scoring.score_texts(spark.createDataFrame([], SCHEMA), F.lit(False)).count() == 0


def test_words_sent_to_their_contexts_take_few_bytes():
    rng = random.Random(5)
    ranks = rng.choices(range(20_000), [1 / (k + 1) for k in range(20_000)], k=200_000)  # made up: frequent and rare words as in real texts
    texts = pa.array([" ".join(f"w{k}" for k in ranks[i : i + 200]) for i in range(0, len(ranks), 200)])
    found = pa.array(lm_scoring.tokens(texts)[0].view(np.int64)).value_counts()
    words = lm_scoring._Words(pa.table({"word": found.field(0), "n": found.field(1)}), len(ranks) + len(texts), len(found))
    batch = pa.record_batch({"text_key": np.arange(len(texts)), "held_out": pa.array([False] * len(texts)), "text": texts})
    [sent] = lm_scoring._by_context(words, 20)(iter([batch]))
    stored = sum(len(pa.compress(x, codec="lz4", asbytes=True)) for name in ("second", "first", "word") for x in sent[name].to_pylist())
    assert stored < 4.6 * len(ranks)
