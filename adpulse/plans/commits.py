"""Jobs over the offset log of the notification job: soundness, backlog and resume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.campaign_json import parse_campaigns
from adpulse.operators import topic_log
from adpulse.operators.quality import any_null
from adpulse.plans import notify
from adpulse.plans.campaign_sql import PARSED_CAMPAIGNS_CTE
from adpulse.schemas import CAMPAIGN_FIELDS, NOTIFICATION_COLUMNS
from adpulse.sources.tables import read_table, read_topic_table

# Ratio of neighbouring block sizes when placing records into batches (see batch_records).
BLOCK_STEP = 8


def commit_log_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of the offset log, one row each; empty when the log is sound.

    Per topic partition, in batch order: negative_range, gap or overlap with the
    previous batch's end, repeated_batch, and uncommitted_before_committed.
    The log holds one row per batch and partition, so per-partition windows
    stay small.
    """
    log = read_table(spark, tables_dir, "batch_commits")
    keys = ["batch_id", "topic", "partition"]
    repeated = (
        log.groupBy(*keys).count().where(F.col("count") > 1).select(*keys, F.lit("repeated_batch").alias("problem"))
    )
    rows = log.dropDuplicates(keys + ["start_offset", "end_offset", "committed_at"])
    w = Window.partitionBy("topic", "partition").orderBy("batch_id", "start_offset", "end_offset")
    later = Window.partitionBy("topic", "partition").orderBy("batch_id").rangeBetween(1, Window.unboundedFollowing)
    prev_end = F.lag("end_offset").over(w)
    later_committed = F.max(F.col("committed_at").isNotNull().cast("int")).over(later)
    flagged = rows.select(
        *keys,
        F.array(
            F.when(F.col("end_offset") < F.col("start_offset"), F.lit("negative_range")),
            F.when(F.col("start_offset") > prev_end, F.lit("gap")),
            F.when(F.col("start_offset") < prev_end, F.lit("overlap")),
            F.when(F.col("committed_at").isNull() & (later_committed == 1), F.lit("uncommitted_before_committed")),
        ).alias("_p"),
    )
    problems = flagged.select(*keys, F.explode(F.filter("_p", lambda x: x.isNotNull())).alias("problem"))
    return problems.unionByName(repeated).distinct()


def unprocessed_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records not yet committed by the stopped job, and their
    oldest and newest arrival time (null when none)."""
    records = read_table(spark, tables_dir, "campaign_topic").select("topic", "partition", "offset", "timestamp")
    commits = read_table(spark, tables_dir, "batch_commits")
    resume = F.broadcast(topic_log.resume_offsets(records, commits))
    pending = F.col("offset") >= F.col("resume_offset")
    return (
        records.join(resume, ["topic", "partition"])
        .groupBy("topic", "partition")
        .agg(
            F.count(F.when(pending, F.lit(1))).alias("records"),
            F.min(F.when(pending, F.col("timestamp"))).alias("oldest"),
            F.max(F.when(pending, F.col("timestamp"))).alias("newest"),
        )
    )


def batch_blocks(batches: DataFrame) -> DataFrame:
    """Each batch with every offset block (``_size``, ``_blk``) that it touches.

    Blocks grow with the batches: a batch uses blocks of the smallest power of
    ``BLOCK_STEP`` that is at least its length. So it touches two at most, and a block
    meets only batches of about its own size, however many the log holds.
    """
    length = F.col("end_offset") - F.col("start_offset")
    sized = batches.where(length > 0).withColumn("_size", _block_size(length))
    blocks = F.sequence(_block("start_offset"), _block("(end_offset - 1)"))
    return sized.select("batch_id", "topic", "partition", "start_offset", "end_offset", "_size", F.explode(blocks).alias("_blk"))


def batch_records(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Attach to each record the batch whose [start_offset, end_offset) holds its offset.

    The range condition is turned into an equi-join on offset blocks; a record is looked
    up once for each block size in use.
    """
    spans = batch_blocks(batches)
    sizes = [F.lit(r[0]).cast("long") for r in spans.select("_size").distinct().collect()]
    recs = records.withColumn("_size", F.explode(F.array(*sizes).cast("array<bigint>"))).withColumn("_blk", _block("offset"))
    return (
        recs.join(spans, ["topic", "partition", "_size", "_blk"])
        .where((F.col("start_offset") <= F.col("offset")) & (F.col("offset") < F.col("end_offset")))
        .drop("_size", "_blk", "start_offset", "end_offset")
    )


def _block_size(length: Column) -> Column:
    sizes = [BLOCK_STEP**n for n in range(1, 63) if BLOCK_STEP**n < 1 << 63]
    return F.coalesce(*[F.when(length <= s, F.lit(s).cast("long")) for s in sizes], F.lit((1 << 63) - 1))


def _block(offset: str) -> Column:
    return F.expr(f"{offset} div _size")


def notifications_per_batch(spark: SparkSession, tables_dir: str, as_of: int = notify.DEFAULT_AS_OF) -> DataFrame:
    """Per committed batch: records read, notifications produced at ``as_of``, commit time.

    A record yields one notification per subscription row of its restaurant when
    it is live at ``as_of`` and complete, so notifications are counted as
    records times subscription rows without materialising the fan-out.
    """
    commits = read_table(spark, tables_dir, "batch_commits").dropDuplicates(["batch_id", "topic", "partition"])
    committed = commits.where(F.col("committed_at").isNotNull())
    parsed = notify.campaign_records(spark, tables_dir)
    clock = F.lit(as_of).cast("long")
    delivering = (
        F.col("adv_campaign_datetime_start").isNotNull()
        & F.col("adv_campaign_datetime_end").isNotNull()
        & (F.col("adv_campaign_datetime_start") <= clock)
        & (clock <= F.col("adv_campaign_datetime_end"))
        & ~any_null(CAMPAIGN_FIELDS)
    )
    in_batch = batch_records(
        parsed.select("topic", "partition", "offset", "restaurant_id", delivering.alias("_live")), committed
    )
    subs = read_table(spark, tables_dir, "subscriptions").where(F.col("client_id").isNotNull())
    reach = subs.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("_subs"))
    # Records are counted per (batch, restaurant) in one pass, live ones apart,
    # before meeting the per-restaurant subscription counts: only aggregates
    # are joined.
    per_restaurant = in_batch.groupBy("batch_id", "restaurant_id").agg(
        F.count(F.lit(1)).alias("_records"), F.count(F.when(F.col("_live"), F.lit(1))).alias("_live")
    )
    per_batch = (
        per_restaurant.join(reach, "restaurant_id", "left")
        .groupBy("batch_id")
        .agg(
            F.sum("_records").alias("records"),
            F.sum(F.col("_live") * F.coalesce(F.col("_subs"), F.lit(0))).alias("notifications"),
        )
    )
    batch_ids = committed.groupBy("batch_id").agg(F.max("committed_at").alias("committed_at"))
    return batch_ids.join(per_batch, "batch_id", "left").select(
        "batch_id",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("notifications", F.lit(0)).cast("long").alias("notifications"),
        "committed_at",
    )


def resume_after_stop(spark: SparkSession, tables_dir: str, as_of: int = notify.DEFAULT_AS_OF) -> DataFrame:
    """Notifications at ``as_of`` that a restarted job must still deliver: those of
    records at or after each partition's resume offset, with their position."""
    records = read_topic_table(spark, tables_dir)
    pending = topic_log.pending_records(records, read_table(spark, tables_dir, "batch_commits"))
    parsed = parse_campaigns(pending, keep=notify.RECORD_POSITION)
    subs = read_table(spark, tables_dir, "subscriptions")
    valid, _ = notify.notify_batch(parsed, subs, as_of, keep=("partition", "offset"))
    return valid.select("partition", "offset", *NOTIFICATION_COLUMNS)


_RESUME_CTE = (
    "resume AS (SELECT t.topic, t.\"partition\", coalesce(c.end_offset, t.least) AS resume_offset FROM "
    "(SELECT topic, \"partition\", min(\"offset\") AS least FROM campaign_topic GROUP BY ALL) t LEFT JOIN "
    "(SELECT topic, \"partition\", arg_max(end_offset, batch_id) AS end_offset FROM batch_commits "
    "WHERE committed_at IS NOT NULL GROUP BY ALL) c USING (topic, \"partition\"))"
)
# Per partition, uncommitted records and their time span.
UNPROCESSED_BACKLOG_SQL = (
    f"WITH {_RESUME_CTE} SELECT r.topic, r.\"partition\", "
    "count(*) FILTER (WHERE t.\"offset\" >= r.resume_offset) AS records, "
    "min(t.\"timestamp\") FILTER (WHERE t.\"offset\" >= r.resume_offset) AS oldest, "
    "max(t.\"timestamp\") FILTER (WHERE t.\"offset\" >= r.resume_offset) AS newest "
    "FROM campaign_topic t JOIN resume r USING (topic, \"partition\") GROUP BY r.topic, r.\"partition\""
)
# Pending records fanned out at the default clock.
RESUME_AFTER_STOP_SQL = (
    f"WITH {PARSED_CAMPAIGNS_CTE}, {_RESUME_CTE} SELECT p.\"partition\", p.\"offset\", p.restaurant_id, "
    "p.adv_campaign_id, p.adv_campaign_content, p.adv_campaign_owner, p.adv_campaign_owner_contact, "
    "p.adv_campaign_datetime_start, p.adv_campaign_datetime_end, s.client_id, p.datetime_created, "
    f"CAST({notify.DEFAULT_AS_OF} AS BIGINT) AS trigger_datetime_created FROM parsed p "
    "JOIN resume r ON p.topic = r.topic AND p.\"partition\" = r.\"partition\" AND p.\"offset\" >= r.resume_offset "
    "JOIN subscriptions s ON p.restaurant_id = s.restaurant_id "
    f"WHERE p.adv_campaign_datetime_start <= {notify.DEFAULT_AS_OF} "
    f"AND {notify.DEFAULT_AS_OF} <= p.adv_campaign_datetime_end AND "
    + " AND ".join(f"p.{c} IS NOT NULL" for c in CAMPAIGN_FIELDS)
    + " AND s.client_id IS NOT NULL"
)
# Records and notifications per committed batch, by brute force.
NOTIFICATIONS_PER_BATCH_SQL = (
    f"WITH {PARSED_CAMPAIGNS_CTE}, b AS (SELECT DISTINCT batch_id, topic, \"partition\", start_offset, end_offset, "
    "committed_at FROM batch_commits WHERE committed_at IS NOT NULL), "
    "rb AS (SELECT b.batch_id, p.* FROM b JOIN parsed p ON p.topic = b.topic AND p.\"partition\" = b.\"partition\" "
    "AND b.start_offset <= p.\"offset\" AND p.\"offset\" < b.end_offset), "
    "recs AS (SELECT batch_id, count(*) AS records FROM rb GROUP BY batch_id), "
    "notes AS (SELECT rb.batch_id, count(*) AS notifications FROM rb JOIN subscriptions s "
    "ON rb.restaurant_id = s.restaurant_id "
    f"WHERE rb.adv_campaign_datetime_start <= {notify.DEFAULT_AS_OF} AND {notify.DEFAULT_AS_OF} <= rb.adv_campaign_datetime_end AND "
    + " AND ".join(f"rb.{c} IS NOT NULL" for c in CAMPAIGN_FIELDS)
    + " AND s.client_id IS NOT NULL GROUP BY rb.batch_id) "
    "SELECT b.batch_id, coalesce(recs.records, 0) AS records, coalesce(notes.notifications, 0) AS notifications, "
    "b.committed_at FROM (SELECT batch_id, max(committed_at) AS committed_at FROM b GROUP BY batch_id) b "
    "LEFT JOIN recs USING (batch_id) LEFT JOIN notes USING (batch_id)"
)

# Every problem of the offset log, by brute force over ordered batches.
COMMIT_LOG_CHECK_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM batch_commits), o AS (SELECT *, lag(end_offset) OVER "
    "(PARTITION BY topic, \"partition\" ORDER BY batch_id, start_offset, end_offset) AS prev_end, "
    "max(CASE WHEN committed_at IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY topic, \"partition\" "
    "ORDER BY batch_id RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_committed FROM d) "
    "SELECT DISTINCT * FROM ("
    "SELECT batch_id, topic, \"partition\", 'negative_range' AS problem FROM o WHERE end_offset < start_offset "
    "UNION ALL SELECT batch_id, topic, \"partition\", 'gap' FROM o WHERE start_offset > prev_end "
    "UNION ALL SELECT batch_id, topic, \"partition\", 'overlap' FROM o WHERE start_offset < prev_end "
    "UNION ALL SELECT batch_id, topic, \"partition\", 'uncommitted_before_committed' FROM o "
    "WHERE committed_at IS NULL AND later_committed = 1 "
    "UNION ALL SELECT batch_id, topic, \"partition\", 'repeated_batch' FROM batch_commits "
    "GROUP BY batch_id, topic, \"partition\" HAVING count(*) > 1)"
)
