"""The quality model: Kneser-Ney sums, and held-out accuracy on texts made up for the tests."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from adpulse.llm import quality
from adpulse.llm.quality import drop_low_quality, fit_kneser_ney, judge_quality

SCHEMA = "doc_id long, text string, lang string, score string"


def prose(rng, words):
    text = rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=rng.randrange(5, 200))
    return " ".join(text)


def made_up():
    rng = random.Random(1)
    rows, good = [(0, None, "aa", "x"), (1, "", None, "x"), (2, " \n", "aa", "x")], set()
    for i in range(10, 1210):
        lang = rng.choice(["aa", "bb", None])
        words = [f"{lang}{k}" for k in range(800)]
        if i % 5:
            rows.append((i, prose(rng, words), lang, "x"))
            good.add(i)
        else:
            rows.append((i, " ".join(f"{w}{rng.choice('#%&')}{rng.randrange(99)}" for w in rng.choices(words, k=60)), lang, "x"))
    return rows, good


def test_chances_after_a_word_sum_to_one(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(30)]
    model = fit_kneser_ney(spark.createDataFrame([(prose(rng, words),) for _ in range(40)], "text string"))
    for before in ("w0", "w5", "never"):
        chances = [model.score(pa.array([f"{before} {w}"]))[0][0] * 2 - model.score(pa.array([before]))[0][0] for w in [*words, "never"]]
        assert abs(sum(10 ** np.array(chances)) - 1) < 1e-4


def plain_kneser_ney(texts):
    """Interpolated modified Kneser-Ney for word pairs with plain dictionaries; returns log10 P(word | before)."""
    pairs = Counter(p for t in texts for w in [["<s>", *t.split()]] for p in zip(w, w[1:]))
    follows = Counter(w for _, w in pairs)

    def less(counts):
        n = [0, *(sum(c == i for c in counts.values()) for i in range(1, 5))]
        y = n[1] / (n[1] + 2 * n[2])
        return lambda c: min(c, 3) - (min(c, 3) + 1) * y * n[min(c, 3) + 1] / n[min(c, 3)]

    by_pair, by_word, total = less(pairs), less(follows), len(pairs)
    spare = sum(map(by_word, follows.values())) / total / (len(follows) + 1)
    alone = lambda w: (follows[w] - by_word(follows[w])) / total + spare if w in follows else spare

    def score(before, word):
        seen = [c for (b, _), c in pairs.items() if b == before]
        if not seen:
            return np.log10(alone(word))
        c = pairs[before, word]
        return np.log10(((c - by_pair(c)) if c else 0) / sum(seen) + sum(map(by_pair, seen)) / sum(seen) * alone(word))

    return score


def test_scores_equal_a_plain_model(spark):
    rng = random.Random(5)
    texts = [prose(rng, [f"w{i}" for i in range(300)]) for _ in range(30)]
    model, plain = fit_kneser_ney(spark.createDataFrame([(t,) for t in texts], "text string")), plain_kneser_ney(texts)
    for text in [*texts[:5], "w0 never w1 w299 w0", "never"]:
        words = ["<s>", *text.split()]
        assert abs(model.score(pa.array([text]))[0][0] - np.mean([plain(*p) for p in zip(words, words[1:])])) < 1e-4


def test_languages_share_the_texts_that_are_fitted_on(spark, monkeypatch):
    monkeypatch.setattr(quality, "ALL_TRUSTED_TEXTS", 80)
    chosen = quality._choose(spark.range(3000).selectExpr("id as doc_id", "id % 20 as lang_key"))
    assert chosen.count() == 20 * 3  # four each, of which one in HELD_OUT is left out


def test_held_out_texts(spark):
    rows, good = made_up()
    docs = spark.createDataFrame([*rows, rows[20]], SCHEMA)
    labels = spark.createDataFrame([(i, int(i in good), None) for i in range(10, 610)] + [(None, 1, None)], "doc_id long, quality int, lang string")
    got = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    assert not any(got[i].kept for i in (0, 1, 2)) and got[0].perplexity is None
    held = [r for i, r in got.items() if i >= 610]
    assert np.mean([r.kept for r in held if r.doc_id in good]) > 0.98
    assert np.mean([r.kept for r in held if r.doc_id not in good]) < 0.05
    left = drop_low_quality(docs, labels)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, r in got.items() if r.kept}


def test_no_trusted_texts(spark):
    rows, _ = made_up()
    docs, labels = spark.createDataFrame(rows[:30], SCHEMA), spark.createDataFrame([], "doc_id long, quality int")
    assert all(r.kept for r in judge_quality(docs, labels).collect() if r.n_words)
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_documents_of_languages_without_trusted_texts_stay(spark):
    rows, good = made_up()
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i in good)) for i, _, lang, _ in rows if i >= 10 and lang == "aa"], "doc_id long, quality int")
    got = judge_quality(docs, labels).where("n_words > 0").collect()
    assert all(r.kept for r in got if r.lang != "aa")
    assert np.mean([r.kept for r in got if r.lang == "aa" and r.doc_id not in good]) < 0.05


def test_trusted_texts_too_long_for_the_model_count_for_the_threshold(spark):
    rng = random.Random(4)
    common, rare = [f"aa{k}" for k in range(800)], [f"rare{k}" for k in range(5000)]
    rows = [(i, prose(rng, common), "aa", "x") for i in range(400)]
    rows += [(i, " ".join(rng.choices(rare, k=3000)), "aa", "x") for i in range(400, 420)]
    labels = spark.createDataFrame([(r[0], 1) for r in rows], "doc_id long, quality int")
    got = judge_quality(spark.createDataFrame(rows, SCHEMA), labels).collect()
    assert np.mean([r.kept for r in got if r.doc_id >= 400]) > 0.9


def test_texts_to_fit_on_are_ranked_in_parts_and_without_their_text(spark, monkeypatch, capsys):
    monkeypatch.setattr(quality, "TRUSTED_TEXTS", 20)
    texts = spark.range(3000).selectExpr("id as doc_id", "repeat('x ', 9) as text", "id % 2 as lang_key")
    chosen = quality._choose(texts)
    place = "row_number() over (partition by lang_key order by xxhash64(doc_id, 'trusted'), doc_id) as place"
    want = texts.selectExpr("doc_id", "lang_key", place).where("place <= 20 and place % 4 != 0").drop("place")
    assert sorted(chosen.collect()) == sorted(want.collect()) and chosen.count() == 30
    chosen.explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    ranked = [s for s in steps if ") Window\n" in s or ") Exchange\n" in s]
    assert any(") Window\n" in s for s in ranked) and not any("text#" in s for s in ranked)
