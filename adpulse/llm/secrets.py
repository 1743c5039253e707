"""Finding credentials in texts, and telling live ones from copied examples by who holds them.

A string that many owners have in many repositories is an example from some
documentation; one that a single owner holds looks live. Candidate strings are
hashed and counted over the whole corpus by distinct repository and owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import materialise

#: kind, pattern, group that holds the secret itself, least length of that group.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: Strings of no known form: reported only when they mix letters and digits and look live.
LOOSE = ("opaque", r"[A-Za-z0-9+/_-]{20,}", 0, 20)

#: A string held by more owners than this is a copied example, and so is one of several owners in more repositories.
MAX_OWNERS = 2
MAX_REPOSITORIES = 20


def _matches(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def _candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """One row per document with every match and the text lengths between matches; texts are read once."""
    kinds = [*PATTERNS, LOOSE]
    text = docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").alias("doc_id"),
        F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"),
        F.coalesce("text", F.lit("")).alias("text"))
    found = text.select("*", *[_matches(F.col("text"), p, 0).alias(kind) for kind, p, _, _ in kinds])

    def hits(kind: str, pattern: str, group: int) -> Column:
        gaps = F.transform(F.split("text", pattern, -1), F.char_length)
        secret = _matches(F.col("text"), pattern, group) if group else F.col(kind)
        zipped = F.arrays_zip(gaps.alias("gap"), F.col(kind).alias("match"), secret.alias("secret"))
        return F.when(F.size(kind) > 0, F.slice(zipped, F.lit(1), F.size(kind)))

    return materialise(
        found.select("row_id", "doc_id", "owner", "repository", *[hits(k, p, g).alias(k) for k, p, g, _ in kinds]),
        "secret-candidates")


def _spans(found: DataFrame) -> DataFrame:
    """One row per match that is long enough, with its place in the text (code points, end exclusive)."""
    parts = []
    for order, (kind, _, _, least) in enumerate([*PATTERNS, LOOSE]):
        hit = found.where(F.col(kind).isNotNull()).select(
            "row_id", "owner", "repository", F.posexplode(kind).alias("i", "hit"))
        parts.append(hit.select(
            "row_id", "owner", "repository", F.lit(order).alias("rank"), F.lit(kind).alias("kind"), "i",
            F.col("hit.gap").alias("gap"), F.char_length("hit.match").alias("length"), F.col("hit.secret").alias("secret"),
            F.lit(least).alias("least")))
    every = parts[0]
    for p in parts[1:]:
        every = every.unionByName(p)
    ends = every.withColumn("end", F.expr("sum(gap + length) over (partition by row_id, rank order by i)"))
    loose = F.col("kind") == LOOSE[0]
    mixed = F.col("secret").rlike("[A-Za-z]") & F.col("secret").rlike("[0-9].*[0-9].*[0-9]")
    spans = ends.where((F.char_length("secret") >= F.col("least")) & (~loose | mixed)).select(
        "row_id", "owner", "repository", "rank", "kind", (F.col("end") - F.col("length")).alias("start"), "end",
        F.xxhash64("secret").alias("secret_hash"))
    # A span is clear of known forms if the ones that begin up to its start have ended there, and the next begins at its end or later.
    known, of_text = F.col("kind") != LOOSE[0], Window.partitionBy("row_id")
    reached = F.max(F.when(known, F.col("end"))).over(of_text.orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(known, F.col("start"))).over(of_text.orderBy(F.desc("start"), F.desc("rank")).rowsBetween(Window.unboundedPreceding, 0))
    return spans.withColumn("clear", F.coalesce(reached <= F.col("start"), F.lit(True)) & F.coalesce(following >= F.col("end"), F.lit(True)))


def _ownership(spans: DataFrame) -> DataFrame:
    """Per secret, whether it looks live: a single owner holds it, in however many copies, or few owners in few repositories."""
    return (
        spans.select("secret_hash", "owner", "repository").distinct()
        .groupBy("secret_hash", "owner").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("secret_hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"))
        .select("secret_hash", ((F.col("owners") == 1) | (F.col("owners") <= MAX_OWNERS) & (F.col("repositories") <= MAX_REPOSITORIES)).alias("live"))
    )


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Credentials in every text, one row per row of ``docs``.

    Returns ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the matches of
    each known form; ``base_sha256``, the digest of their list; ``spans``, that
    list with the opaque strings that look live added, as ``kind:start:end`` by
    start, comma-joined; ``n_live`` and ``n_copied``, how many spans hold strings
    of few and of many owners. Null and empty texts have no spans. A null owner
    or repository counts as one of its own.
    """
    found = _candidates(docs, owner, repository)
    spans = materialise(_spans(found), "secret-spans")
    judged = spans.join(_ownership(spans), "secret_hash")
    per_doc = judged.groupBy("row_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind", "live", "clear"))).alias("every"))
    known = per_doc.withColumn("base", F.expr(f"filter(every, s -> s.kind != '{LOOSE[0]}')"))
    kept = known.withColumn("every", F.expr(
        f"filter(every, s -> s.kind != '{LOOSE[0]}' or (s.live and s.clear))"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k, *_ in PATTERNS]
    listed = kept.select(
        "row_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.col("every")).alias("spans"),
        F.expr("cast(size(filter(every, s -> s.live)) as long)").alias("n_live"),
        F.expr("cast(size(filter(every, s -> not s.live)) as long)").alias("n_copied"))
    numbers = [*[f"n_{k}" for k, *_ in PATTERNS], "n_live", "n_copied"]
    return found.select("row_id", "doc_id").join(listed, "row_id", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers[:3]],
        F.coalesce("base_sha256", F.sha2(F.lit(""), 256)).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers[3:]])
