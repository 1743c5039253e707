"""Telling prose from junk by how well a model of trusted texts predicts it.

An interpolated modified Kneser-Ney model of word pairs is counted on texts
labelled as good. Texts that it predicts worse than nearly all trusted texts of
their language are rejected. The model knows no word of a language without trusted
texts, so nothing is rejected there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.words import all_hashes, mix, slices
from adpulse.session import materialise

#: The model is fitted on at most this many trusted texts of each language, each of at most ``TRUSTED_CHARS``
#: characters; that bounds the model, which is sent to every task. One in ``HELD_OUT`` of them is left out, and sets the
#: threshold together with all other trusted texts.
TRUSTED_TEXTS = 3000
#: Where there are more than five languages, they share this many, so that the model doesn't grow with their number.
ALL_TRUSTED_TEXTS = 15_000
TRUSTED_CHARS = 20_000
HELD_OUT = 4
#: Texts are rejected when they are predicted worse than this share of the trusted texts of their language,
#: and by ``MARGIN`` (log10 per word) more.
QUANTILE = 0.005
MARGIN = 0.15
#: A text's mean counts as if it had this many more words of ordinary probability: a few rare words condemn no short text.
ORDINARY_WORDS = 20
#: Languages with fewer trusted texts to set a threshold by than this use that of all languages together,
#: or the lowest of their own texts if that is lower.
FEWEST_TEXTS = 30

#: Ids are sent to every task up to this number, 8 bytes each; more are joined by a shuffle.
MAX_BROADCAST_IDS = 4_000_000

BEGIN = 0x5EED


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's predecessor (``BEGIN`` for a text's first), each word, and where each text's words begin."""
    words, starts = all_hashes(texts, lower=False)
    before = np.roll(words, 1)
    before[starts[:-1][np.diff(starts) > 0]] = BEGIN
    return before, words, starts


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        before, word, _ = _pairs(batch.column(0))
        counts = pd.DataFrame({"before": before.view(np.int64), "word": word.view(np.int64)}).value_counts().reset_index(name="n")
        yield pa.RecordBatch.from_pandas(counts, preserve_index=False)


def _discounts(kinds: dict[int, int]) -> list[float]:
    """Kneser-Ney discounts for sequences seen once, twice and more often, from how many there are of each."""
    n = [kinds.get(i, 0) for i in range(1, 5)]
    share = n[0] / max(1, n[0] + 2 * n[1])
    return [min(i, max(0.0, i - (i + 1) * share * n[i] / n[i - 1])) if n[i - 1] else i / 2 for i in (1, 2, 3)]


@dataclass
class KneserNey:
    """Log-probabilities (base 10) of word pairs by hash, of words by themselves, and each word's weight before unseen words."""

    pairs: np.ndarray
    pair_scores: np.ndarray
    words: np.ndarray
    word_scores: np.ndarray
    weights: np.ndarray
    unknown: float

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean log-probability of each text's words (nan without words), and their number."""
        parts = [self._score(texts.slice(a, b - a)) for a, b in slices(texts)]
        score, n = zip((np.zeros(0), np.zeros(0, np.int64)), *parts)
        return np.concatenate(score), np.concatenate(n)

    def _score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        before, word, starts = _pairs(texts)
        if not len(word):
            return np.full(len(texts), np.nan), np.diff(starts)

        def find(among: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            of, distinct = pd.factorize(wanted)
            at = np.minimum(np.searchsorted(among, distinct), len(among) - 1)
            return at[of], (among[at] == distinct)[of]

        at, known = find(self.words, word)
        score = np.where(known, self.word_scores[at], self.unknown)
        at, known = find(self.words, before)
        score += np.where(known, self.weights[at], 0)
        at, known = find(self.pairs, mix(before) ^ word)
        score[known] = self.pair_scores[at[known]]
        total = np.concatenate(([0.0], np.cumsum(score)))[starts]
        n = np.diff(starts)
        return np.where(n > 0, np.diff(total) / np.maximum(n, 1), np.nan), n


def fit_kneser_ney(texts: DataFrame) -> KneserNey:
    """The model of the texts in column ``text``; pairs are counted and joined with their words' counts before they are gathered."""
    pairs = materialise(
        texts.select("text").mapInArrow(_count_pairs, "before long, word long, n long").groupBy("before", "word").agg(F.sum("n").alias("n")), "trusted-pairs")
    after = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n"))  # how many different words it follows

    def kinds(counts: DataFrame) -> list[float]:
        return _discounts({r.k: r["count"] for r in counts.groupBy(F.least("n", F.lit(5)).alias("k")).count().collect()})

    def less(discounts: list[float]) -> F.Column:
        return F.element_at(F.array(*map(F.lit, discounts)), F.least("n", F.lit(3)).cast("int"))

    by_word, by_pair = kinds(after), kinds(pairs)
    total, types, taken = after.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.sum(less(by_word)), F.lit(0.0))).first()
    spare = (taken if total else 1.0) / max(1, total) / (types + 1)  # for each word, an unknown one included
    alone = after.select("word", ((F.col("n") - less(by_word)) / F.lit(float(max(1, total))) + F.lit(spare)).alias("chance"))
    contexts = pairs.groupBy("before").agg(F.sum("n").alias("all"), (F.sum(less(by_pair)) / F.sum("n")).alias("weight"))
    joined = pairs.join(contexts, "before").join(alone, "word").select(
        "before", "word", F.log10((F.col("n") - less(by_pair)) / F.col("all") + F.col("weight") * F.col("chance")).cast("float").alias("score"))
    singles = alone.join(contexts.withColumnRenamed("before", "word"), "word", "full").select(
        "word", F.log10(F.coalesce("chance", F.lit(spare))).cast("float").alias("score"), F.log10(F.greatest(F.coalesce("weight", F.lit(1.0)), F.lit(1e-9))).cast("float").alias("weight"))
    two, one = joined.toArrow(), singles.toArrow()
    column = lambda table, name: table[name].to_numpy().view(np.uint64)
    pair, word = mix(column(two, "before")) ^ column(two, "word"), column(one, "word")
    if not len(pair):
        pair, word = np.zeros(1, np.uint64), np.zeros(1, np.uint64)
        return KneserNey(pair, np.zeros(1, np.float32), word, np.zeros(1, np.float32), np.zeros(1, np.float32), float(np.log10(spare)))
    by, of = np.argsort(pair), np.argsort(word)
    return KneserNey(pair[by], two["score"].to_numpy()[by], word[of], one["score"].to_numpy()[of], one["weight"].to_numpy()[of], float(np.log10(spare)))


@dataclass
class QualityModel:
    """A fitted model, the mean log-probability of an ordinary word, and the least that texts of each language it can judge need."""

    language_model: KneserNey
    ordinary: float
    least: dict[str | None, float]

    def judge(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(steadied mean log-probability, number of words, threshold, kept) of each row; texts without words are rejected."""
        score, n = self.language_model.score(batch.column("text"))
        score = (score * n + self.ordinary * ORDINARY_WORDS) / (n + ORDINARY_WORDS)
        least = np.array([self.least.get(lang, float("-inf")) for lang in batch.column("lang").to_pylist()], float)
        return score, n, least, score >= least


def _choose(texts: DataFrame) -> DataFrame:
    """``doc_id, lang_key`` of the texts to fit on. Each part of a language is ranked by itself first, so no task ranks a whole one."""
    ids = materialise(texts.select("doc_id", "lang_key", F.xxhash64("doc_id", F.lit("trusted")).alias("chance")).distinct(), "trusted-ids")
    each = min(TRUSTED_TEXTS, ALL_TRUSTED_TEXTS // max(1, ids.select("lang_key").distinct().count()))
    for group in ("lang_key, pmod(chance, 256)", "lang_key"):
        ids = ids.withColumn("place", F.expr(f"row_number() over (partition by {group} order by chance, doc_id)")).where(F.col("place") <= each)
    return ids.where(F.col("place") % HELD_OUT != 0).select("doc_id", "lang_key")


def _only(texts: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The texts whose ``doc_id`` is (or, with ``left_anti``, isn't) among ``ids``, left where they are while the ids are few enough to send around."""
    ids = materialise(ids.select("doc_id"), "chosen-ids")
    return texts.join(F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", how)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the rows of ``docs`` (``doc_id, text, lang``) that ``labels`` (``doc_id, quality``) calls good.

    Everything that has words is kept in languages without such texts to set a threshold by.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    trusted = _only(docs.select("doc_id", "text", "lang", F.xxhash64("lang").alias("lang_key")), good)
    short = trusted.where(F.char_length("text").between(1, TRUSTED_CHARS))
    fitted = materialise(_only(short, _choose(short)).distinct(), "fitted-texts")
    model = fit_kneser_ney(fitted)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, n = shared.value.score(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array(n)], ["lang", "score", "n"])

    scored = materialise(
        _only(trusted, fitted, "left_anti").select("lang", "text")
        .mapInArrow(run, "lang string, score double, n long").where("n > 0"), "trusted-scores")
    ordinary = scored.agg(F.sum(F.col("score") * F.col("n")) / F.sum("n")).first()[0] or 0.0
    # Rounded, as exact percentiles hold every distinct value in memory.
    steadied = (F.col("score") * F.col("n") + F.lit(ordinary * ORDINARY_WORDS)) / (F.col("n") + ORDINARY_WORDS)
    rows = scored.withColumn("score", F.round(steadied, 4)).cube("lang").agg(
        F.percentile("score", F.lit(QUANTILE)).alias("least"), F.min("score").alias("lowest"), F.count(F.lit(1)).alias("n"), F.grouping("lang").alias("every")).collect()
    common = min((r.least for r in rows if r.every and r.n), default=float("-inf"))
    known = {r.lang for r in fitted.select("lang").distinct().collect()}
    least = {r.lang: (r.least if r.n >= FEWEST_TEXTS else min(r.lowest, common)) - MARGIN for r in rows if not r.every and r.lang in known}
    return QualityModel(model, ordinary, least)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How well each text is predicted, and whether it is kept.

    Returns ``doc_id, lang, n_words, perplexity, most, kept`` per row of ``docs``
    (``doc_id, text, lang``; other columns are ignored); ``most`` is the greatest
    perplexity that its language allows, infinite for languages without trusted texts,
    whose documents are all kept. Null texts, and others without words, have no
    perplexity and are rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_quality_model(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, n, least, kept = shared.value.judge(batch)
            perplexity = pa.array(10.0 ** -score, mask=np.isnan(score))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array(n), perplexity, pa.array(10.0 ** -least), pa.array(kept)],
                ["doc_id", "lang", "n_words", "perplexity", "most", "kept"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang").mapInArrow(
        run, "doc_id long, lang string, n_words long, perplexity double, most double, kept boolean")


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that :func:`judge_quality` rejects; every column is kept, and no row moves."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_quality_model(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.judge(batch)[3]))

    return docs.mapInArrow(run, docs.schema)
