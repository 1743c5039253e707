"""Log-probability of every text under a word model learnt from the corpus itself.

The model looks at two words before each word. A context's occurrences, in
training texts and in texts to score alike, meet in one task, which counts them,
builds that part of the trie and answers from it; only sums per text leave it. No
task ever holds the whole model. A frequent word is split into as many contexts,
by the word before it, as its share of the corpus asks for; what follows the word
itself is counted over all of them first, and so are the words that are too rare to
be known everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.ngram_trie import Counted, Level
from adpulse.llm.words import all_hashes, mix, packed, unpacked
from adpulse.session import materialise

#: The end of a text is a token of its own, of this hash.
END = 0x5EED
#: So many of the most frequent words are known to every task with their exact counts, 16 bytes each;
#: the counts of rarer words are sent to the tasks that hold them.
FREQUENT = 1 << 20
#: Numbers of words: the beginning of a text, then the frequent words by count, then the rare ones by hash.
BEGIN, FIRST, RARE = 0, 1, FREQUENT + 1
#: Codes from here on stand for rare words, by hash; lower ones for a word with several contexts and the next word, by number.
ALONE = 1 << 63
#: Tokens that meet in one group, on average. The number of groups follows from the corpus; shuffle partitions are the least.
GROUP_TOKENS = 1_000_000
#: A word has another context for every share of the corpus of one in this many, or for every ``GROUP_TOKENS // 4`` of its occurrences.
SPLIT = 1024
#: Texts whose sums are added up in one group.
GROUP_TEXTS = 20_000
DISCOUNTS = (0.85, 0.85)
TEXTS_AT_ONCE = 2500


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words and the end of each text, and where each text's begin."""
    hashes, starts = all_hashes(texts, lower=True)
    return np.insert(hashes, starts[1:], np.uint64(END)), starts + np.arange(len(starts))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of fewer texts, which bounds the arrays of their tokens."""
    for batch in batches:
        for first in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(first, TEXTS_AT_ONCE)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array(tokens(batch.column(0))[0].view(np.int64)).value_counts()
        yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], ["word", "n"])


class _Words:
    """Exact counts of the frequent words and what the model needs to know of the rest."""

    def __init__(self, frequent: pa.Table, total: int, types: int):
        hashes, counts = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
        order = np.lexsort((hashes, -counts))
        number = np.empty(len(order), np.uint32)
        number[order] = np.arange(len(order), dtype=np.uint32) + FIRST
        by_hash = np.argsort(hashes)
        self.hashes, self.number, self.counts = hashes[by_hash], number[by_hash], counts[order]
        self.total, self.scale = total, np.log10(total + 0.5 * (types + 1))
        self.all_known = types == len(counts)
        self.alone = np.concatenate(([0.5], self.counts + 0.5, [0.5]))  # by number; the last for words that no training text has
        self.alone = np.log10(self.alone) - self.scale
        self.shares = max(SPLIT, 4 * total // GROUP_TOKENS)
        self.split = np.concatenate(([1], 1 + self.shares * self.counts // max(1, total), [1])).astype(np.int64)
        self.divided = np.where(self.split > 1, np.concatenate(([0], self.counts, [0])), 0)  # counts of the words with several contexts

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        of, distinct = pd.factorize(hashes)
        if not len(self.hashes):
            return (RARE + (hashes >> np.uint64(33))).astype(np.uint32)
        at = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
        rare = (RARE + (distinct >> np.uint64(33))).astype(np.uint32)
        return np.where(self.hashes[at] == distinct, self.number[at], rare)[of]

    def of(self, table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return table[np.minimum(numbers, len(table) - 1)]

    def by_count(self, numbers: np.ndarray, rare: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log-probability of each word by its count alone; ``rare`` has the rising numbers of the rare words with ``counts``."""
        score = self.of(self.alone, numbers)
        if len(rare):
            asked = np.flatnonzero(numbers >= RARE)
            at = np.minimum(np.searchsorted(rare, numbers[asked]), len(rare) - 1)
            score[asked] = np.log10(np.where(rare[at] == numbers[asked], counts[at], 0) + 0.5) - self.scale
        return score


def _by_count(words: _Words):
    """Per text: its tokens, the known ones and their summed log-probability by count; rare words are left to a join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            hashes, starts = tokens(batch.column("text"))
            numbers = words.numbers(hashes)
            frequent = numbers < RARE
            summed = lambda x: np.add.reduceat(x, starts[:-1]) if len(x) else np.zeros(0, x.dtype)
            rare = np.concatenate(([0], np.cumsum(~frequent)))[starts].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("text_key"), batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(starts)),
                pa.array(summed(frequent.astype(np.int64))), pa.array(summed(np.where(frequent, words.of(words.alone, numbers), 0.0))),
                pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~frequent].view(np.int64))),
            ], ["text_key", "doc_id", "held_out", "n_tokens", "n_frequent", "frequent_score", "rare"])

    return run


SEQUENCES = "bucket long, text_keys binary, held_out binary, lengths binary, second binary, first binary, word binary"


def _sequences(words: _Words, texts: pa.Array, buckets: int) -> tuple[np.ndarray, ...]:
    """Where each text's words begin; each word's hash, the numbers of the two before it and its own, and the task of its context."""
    hashes, starts = tokens(texts)
    word = words.numbers(hashes)
    first, second = np.roll(word, 1), np.roll(word, 2)
    if len(word):
        first[starts[:-1]] = second[starts[:-1]] = BEGIN
        second[np.minimum(starts[:-1] + 1, len(word) - 1)] = BEGIN
    bucket = (mix(_context(words, second, first).astype(np.uint64)) % np.uint64(buckets)).astype(np.uint16 if buckets < 65_536 else np.uint64)
    return starts, hashes, second, first, word, bucket


def _by_context(words: _Words, buckets: int):
    """Every word with the two before it, sent to the task of its context."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            starts, _, second, first, word, bucket = _sequences(words, batch.column("text"), buckets)
            if not len(word):
                continue
            text = np.repeat(np.arange(len(batch)), np.diff(starts))
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            keys, held = batch.column("text_key").to_numpy(), batch.column("held_out").to_numpy(zero_copy_only=False)
            rows = []
            for b in np.flatnonzero(np.diff(cuts)).tolist():
                mine = order[cuts[b] : cuts[b + 1]]
                texts, lengths = np.unique(text[mine], return_counts=True)
                rows.append((b, packed(keys[texts]), held[texts].tobytes(), packed(lengths.astype(np.int32)), *(packed(x[mine]) for x in (second, first, word))))
            names = [c.split()[0] for c in SEQUENCES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i else pa.int64()) for i, c in enumerate(zip(*rows))], names)

    return run


def _ask(words: _Words, buckets: int):
    """What each context's task has to know of the whole corpus: its rare words, and its pairs of a word with several contexts and the next word.

    Both are sent by code, with the task that asks and how often its training texts have them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            starts, hashes, second, first, word, bucket = _sequences(words, batch.column("text"), buckets)
            training = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False), np.diff(starts))
            asked = words.of(words.split, first) > 1
            rare = np.flatnonzero(word >= RARE) if not words.all_known else np.zeros(0, np.int64)
            code = np.concatenate([first[asked].astype(np.uint64) << np.uint64(32) | word[asked], hashes[rare] >> np.uint64(1) | np.uint64(ALONE)])
            both = np.concatenate([np.flatnonzero(asked), rare])
            found = pd.DataFrame({"task": bucket[both].astype(np.int64), "code": code, "n": training[both].astype(np.int64)})
            found = found.groupby(["task", "code"], sort=False)["n"].sum().reset_index()
            task, code, n = found["task"].to_numpy(np.int32), found["code"].to_numpy(), found["n"].to_numpy(np.int32)
            part = (mix(code) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            parts, at = np.unique(part[order], return_index=True)
            cut = lambda x: pa.array([packed(y) for y in np.split(x[order], at[1:])][: len(parts)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(parts), cut(task), cut(code), cut(n)], ["part", "tasks", "codes", "counts"])

    return run


def _numbers(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(unpacked(x, kind) for x in table[name].to_pylist())])


def _answer(group: pa.Table) -> pa.Table:
    """The summed counts for each task that asked, and how many different words follow each word (in ``kinds``, by its number below zero)."""
    of, codes = pd.factorize(_numbers(group, "codes", np.uint64))
    total = np.bincount(of, _numbers(group, "counts", np.int32), len(codes)).astype(np.int64)
    task, of = np.divmod(np.unique((_numbers(group, "tasks", np.int32).astype(np.int64) * len(codes) + of)[total[of] > 0]), max(1, len(codes)))
    tasks, at = np.unique(task, return_index=True)
    cut = lambda x: [packed(y) for y in np.split(x[of], at[1:])][: len(tasks)]
    before, kinds = np.unique((codes[(total > 0) & (codes < ALONE)] >> np.uint64(32)).astype(np.int64), return_counts=True)
    none = [None] * len(before)
    return pa.table([
        pa.array(np.concatenate([tasks, -before]), pa.int64()), pa.array(cut(codes) + none, pa.binary()), pa.array(cut(total) + none, pa.binary()),
        pa.array([None] * len(tasks) + kinds.tolist(), pa.int64())], ["bucket", "codes", "counts", "kinds"])


def _context(words: _Words, second: np.ndarray, first: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) * (words.shares + 2) + second % words.of(words.split, first)


def _learn_and_score(words: _Words, followers: np.ndarray, log_ranges: int):
    """The summed log-probabilities of each text's words in these contexts, packed by ranges of texts."""

    def run(group: pa.Table, answers: pa.Table) -> pa.Table:
        read = lambda name, kind: np.concatenate([unpacked(x, kind) for x in group[name].to_pylist()])
        keys, lengths = read("text_keys", np.int64), read("lengths", np.int32)
        training = np.repeat(~np.frombuffer(b"".join(group["held_out"].to_pylist()), bool), lengths)
        second, first, word = (read(name, np.uint32) for name in ("second", "first", "word"))
        codes, counts = _numbers(answers, "codes", np.uint64), _numbers(answers, "counts", np.int64)
        alone = codes >= ALONE
        rare = (RARE + ((codes[alone] - np.uint64(ALONE)) >> np.uint64(32))).astype(np.uint32)
        order = np.argsort(rare)
        rare, rare_counts = rare[order], counts[alone][order]
        codes, counts = codes[~alone], counts[~alone]
        before, after = (codes >> np.uint64(32)).astype(np.uint32), codes.astype(np.uint32)
        score, n = words.by_count(word, rare, rare_counts), len(word)
        near, near_kinds = pd.factorize(np.concatenate([first, before]))
        both, kinds = pd.factorize(np.concatenate([word, second, after]))
        near, both = near.astype(np.int64), both.astype(np.int64)
        number = both[:n]
        far, far_kinds = pd.factorize(near[:n] * len(kinds) + both[n : 2 * n])
        counted = Counted(near[n:], both[2 * n :], words.by_count(after, rare, rare_counts), counts, words.of(words.divided, near_kinds), words.of(followers, near_kinds))
        here = training & (words.of(words.split, first) == 1)
        for context, size, discount, learnt, more in ((near[:n], len(near_kinds), DISCOUNTS[0], here, counted), (far.astype(np.int64), len(far_kinds), DISCOUNTS[1], training, None)):
            level = Level(context[learnt], number[learnt], score[learnt], size, len(kinds), discount, more)
            score = level.score(context, number, score)
        of, texts = pd.factorize(np.repeat(keys, lengths))
        score, order = np.bincount(of, score, len(texts)), np.argsort(texts)
        score, texts = score[order], texts[order]
        ranges, first = np.unique(texts >> (64 - log_ranges), return_index=True)
        ends = [*first[1:].tolist(), len(texts)]
        return pa.table([
            pa.array(ranges, pa.int64()), pa.array([texts[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
            pa.array([score[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())], ["texts_range", "texts", "scores"])

    return run


def _by_text(group: pa.Table) -> pa.Table:
    """Each text's sum over all contexts."""
    of, texts = pd.factorize(np.frombuffer(b"".join(group["texts"].to_pylist()), np.int64))
    score = np.bincount(of, np.frombuffer(b"".join(group["scores"].to_pylist())), len(texts))
    return pa.table([pa.array(texts), pa.array(score)], ["text_key", "score"])


def _frequent_words(counts: DataFrame) -> pa.Table:
    """At most ``FREQUENT`` words: those above the least count, in steps of an eighth of a doubling, that leaves no more."""
    level = F.floor(F.log2("n") * 8)
    sizes = {r.level: r["count"] for r in counts.groupBy(level.alias("level")).count().collect()}
    least, held = float("inf"), 0
    for at in sorted(sizes, reverse=True):
        held += sizes[at]
        if held > FREQUENT:
            break
        least = at
    return counts.where(level >= F.lit(float(least))).toArrow()


def group_count(rows: int, at_once: int, least: int) -> int:
    """Groups that keep to about ``at_once`` rows each however many there are, and at least ``least``."""
    return max(least, -(-rows // at_once))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all texts by a model of those for which ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score`` per row of ``docs`` (``doc_id, text``; other columns are ignored).
    ``score`` is the model's log10 probability of the text and its end,
    ``base_score`` that by the words' counts alone, with half an occurrence added
    to each; ``n_known`` counts the tokens that training texts contain. Null and
    empty texts are just an end. Where ``held_out`` is null the text is learnt from.
    """
    spark = docs.sparkSession
    keyed = docs.select(
        F.xxhash64("doc_id", "text").alias("text_key"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    counts = materialise(
        keyed.where(~F.col("held_out")).select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    words = _Words(_frequent_words(counts), total, types)
    shared = spark.sparkContext.broadcast(words)

    by_count = materialise(keyed.mapInArrow(
        lambda batches: _by_count(shared.value)(batches),
        "text_key long, doc_id long, held_out boolean, n_tokens long, n_frequent long, frequent_score double, rare array<long>"), "scores-by-count")
    rare = by_count.select("text_key", F.explode("rare").alias("word")).groupBy("text_key", "word").agg(F.count(F.lit(1)).alias("times"))
    chance = F.log10(F.coalesce("n", F.lit(0)) + 0.5) - F.lit(float(words.scale))
    rare = rare.join(counts, "word", "left").groupBy("text_key").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("n_rare"), F.sum(F.col("times") * chance).alias("rare_score"))

    n_texts, n_tokens = by_count.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = group_count(n_tokens, GROUP_TOKENS, partitions)
    parts = keyed.select("text_key", "held_out", "text").mapInArrow(lambda batches: _by_context(shared.value, buckets)(batches), SEQUENCES)
    asked = keyed.select("held_out", "text").mapInArrow(
        lambda batches: _ask(shared.value, buckets)(batches), "part long, tasks binary, codes binary, counts binary")
    answers = materialise(asked.groupBy("part").applyInArrow(_answer, "bucket long, codes binary, counts binary, kinds long"), "counts-over-contexts")
    followers = np.zeros(len(words.split), np.int64)
    for r in answers.where("bucket < 0").groupBy("bucket").agg(F.sum("kinds").alias("kinds")).collect():  # one row for each word with several contexts
        followers[-r.bucket] = r.kinds
    followers = followers[: np.flatnonzero(followers).max(initial=0) + 2]
    log_ranges = max(1, group_count(n_texts, GROUP_TEXTS, partitions).bit_length() - 1)
    sums = parts.groupBy("bucket").cogroup(answers.where("bucket >= 0").groupBy("bucket")).applyInArrow(
        lambda group, known: _learn_and_score(shared.value, followers, log_ranges)(group, known), "texts_range long, texts binary, scores binary")
    scores = sums.groupBy("texts_range").applyInArrow(_by_text, "text_key long, score double")
    # Rows that repeat an id and its text share a key, and with it one sum for all of them.
    copies = by_count.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"))
    extra = scores.join(copies, "text_key").join(rare, "text_key", "left")
    own = lambda name: F.coalesce(F.col(name) / F.col("copies"), F.lit(0))
    return by_count.join(extra, "text_key").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + own("n_rare")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("frequent_score") + own("rare_score")).alias("base_score"), own("score").alias("score"))
