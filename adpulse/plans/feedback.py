"""Jobs over delivered notifications and client feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.campaign_json import utc_day
from adpulse.functions.feedback_text import feedback_status as status_of, is_blank
from adpulse.operators import feedback as fb
from adpulse.plans.notify import DEFAULT_AS_OF
from adpulse.schemas import FEEDBACK_COLUMNS, FEEDBACK_STATUSES
from adpulse.session import materialise, new_run_dir
from adpulse.sources.tables import read_table

# One week in seconds, the default age after which a notification counts as unanswered.
WEEK_SECONDS = 604800


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "feedback_log")


def _replies(spark, tables_dir):
    return read_table(spark, tables_dir, "feedback_replies")


def _with_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", status_of(F.col("feedback")))


def _status_counts(statuses=FEEDBACK_STATUSES + ("comment", "none")):
    return [F.count(F.when(F.col("status") == s, F.lit(1))).alias(s) for s in statuses]


def feedback_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged notification's feedback normalised to a status word."""
    return _with_status(_log(spark, tables_dir)).select("id", "status")


def feedback_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: notifications, distinct clients, rows per status and response rate."""
    g = (
        _with_status(_log(spark, tables_dir))
        .groupBy("restaurant_id", "adv_campaign_id")
        .agg(F.count(F.lit(1)).alias("notifications"), F.countDistinct("client_id").alias("clients"), *_status_counts())
    )
    return g.withColumn(
        "response_rate", ((F.col("notifications") - F.col("none")) / F.col("notifications")).cast("double")
    )


def feedback_by_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant: notifications, campaigns, clients, clicks, unsubscribes and click rate."""
    g = (
        _with_status(_log(spark, tables_dir))
        .groupBy("restaurant_id")
        .agg(
            F.count(F.lit(1)).alias("notifications"),
            F.countDistinct("adv_campaign_id").alias("campaigns"),
            F.countDistinct("client_id").alias("clients"),
            *_status_counts(("clicked", "unsubscribed")),
        )
    )
    return g.withColumn("click_rate", (F.col("clicked") / F.col("notifications")).cast("double"))


def response_by_send_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of day of sending: notifications, rows per status and engagement rate.

    Tells at which hour notifications are answered, opened or clicked most,
    for choosing when to send. Rows without a send time are left out; the
    engagement rate is (opened + clicked) / notifications.
    """
    sent = _with_status(_log(spark, tables_dir)).where(F.col("trigger_datetime_created").isNotNull())
    hour = (F.pmod(F.col("trigger_datetime_created"), F.lit(86400)) / F.lit(3600)).cast("int")
    g = sent.groupBy(hour.alias("send_hour")).agg(F.count(F.lit(1)).alias("notifications"), *_status_counts())
    return g.withColumn(
        "engagement_rate", ((F.col("opened") + F.col("clicked")) / F.col("notifications")).cast("double")
    )


def pending_feedback(
    spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF, min_age_seconds: int = WEEK_SECONDS
) -> DataFrame:
    """Notifications without feedback at least ``min_age_seconds`` after they were sent."""
    age = F.lit(as_of).cast("long") - F.col("trigger_datetime_created")
    return (
        _log(spark, tables_dir)
        .where(is_blank(F.col("feedback")) & (age >= min_age_seconds))
        .select("id", "client_id", "restaurant_id", "adv_campaign_id", age.alias("age_seconds"))
    )


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications logged more than once: the id kept, all ids and the copy count."""
    return (
        fb.group_deliveries(_log(spark, tables_dir)).where(F.col("copies") > 1).select("keep_id", "ids", "copies")
    )


def dedupe_feedback_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the feedback table with one row per delivered notification, keeping any feedback received.

    The new table is complete in a folder of its own under the checkpoint root
    before it is read; a failed run leaves the old one as it was.
    """
    return materialise(fb.dedupe_deliveries(_log(spark, tables_dir)), "feedback-without-copies")


def merge_feedback_replies(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write the feedback table with each notification's latest reply merged in, and return it.

    Replies to ids that it lacks go, as they came, to ``quarantine_path`` (default:
    a new folder under the checkpoint root).
    """
    log, replies = _log(spark, tables_dir), _replies(spark, tables_dir)
    fb.unknown_replies(log, replies).write.parquet(quarantine_path or new_run_dir(spark, "unknown-replies"))
    return materialise(fb.merge_replies(log, replies), "feedback-with-replies")


def reply_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct replies that cannot be applied cleanly, with the problem found."""
    log = _log(spark, tables_dir).select(F.col("id").alias("feedback_id"), F.col("client_id").alias("_notified"), F.lit(1).alias("_known"))
    r = _replies(spark, tables_dir).select("feedback_id", "client_id", "received_at", "feedback").distinct()
    problem = (
        F.when(F.col("_known").isNull(), F.lit("unknown_notification"))
        .when(F.col("client_id") != F.col("_notified"), F.lit("other_client"))
        .when(is_blank(F.col("feedback")), F.lit("empty"))
    )
    return (
        r.join(log, "feedback_id", "left")
        .select("feedback_id", "client_id", "received_at", "feedback", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def reply_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant: replies, mean and max delay after sending, and replies dated before it."""
    log = _log(spark, tables_dir).select(F.col("id").alias("feedback_id"), "restaurant_id", "trigger_datetime_created")
    r = _replies(spark, tables_dir).distinct()
    latency = F.unix_seconds(F.col("received_at")) - F.col("trigger_datetime_created")
    return (
        r.join(log, "feedback_id")
        .withColumn("_lat", latency)
        .groupBy("restaurant_id")
        .agg(
            F.count(F.lit(1)).alias("replies"),
            F.avg("_lat").cast("double").alias("mean_latency"),
            F.max("_lat").alias("max_latency"),
            F.count(F.when(F.col("_lat") < 0, F.lit(1))).alias("negative"),
        )
    )


def client_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: notifications, restaurants, responses, positive reactions and unsubscribes,
    after applying the latest replies."""
    merged = _with_status(fb.merge_replies(_log(spark, tables_dir), _replies(spark, tables_dir)))
    return merged.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("notifications"),
        F.countDistinct("restaurant_id").alias("restaurants"),
        F.count(F.when(F.col("status") != "none", F.lit(1))).alias("responded"),
        F.count(F.when(F.col("status").isin("opened", "clicked"), F.lit(1))).alias("positive"),
        F.count(F.when(F.col("status") == "unsubscribed", F.lit(1))).alias("unsubscribed"),
    )


def top_campaigns_by_click_rate(
    spark: SparkSession, tables_dir: str, k: int = 20, min_notifications: int = 20
) -> DataFrame:
    """The k campaigns with the highest click rate among those with enough deliveries."""
    g = (
        _with_status(_log(spark, tables_dir))
        .groupBy("restaurant_id", "adv_campaign_id")
        .agg(F.count(F.lit(1)).alias("notifications"), *_status_counts(("clicked",)))
        .where(F.col("notifications") >= min_notifications)
        .withColumn("click_rate", (F.col("clicked") / F.col("notifications")).cast("double"))
    )
    order = [
        F.col("click_rate").desc(),
        F.col("notifications").desc(),
        F.col("restaurant_id").asc(),
        F.col("adv_campaign_id").asc(),
    ]
    top = g.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "restaurant_id",
        "adv_campaign_id",
        "notifications",
        "click_rate",
    )


def archive_feedback(feedback_log: DataFrame, root: str, max_records_per_file: int = 1_000_000) -> None:
    """Write the table under ``root`` with one folder per UTC day of delivery.

    Only the days present in ``feedback_log`` are replaced, so rerunning a day
    swaps its folder instead of adding a second copy. There is no shuffle: each
    task writes its rows into the day folders they belong to, and
    ``max_records_per_file`` bounds file size, so a busy day spreads over many
    files and tasks instead of one.
    """
    (
        feedback_log.withColumn("trigger_day", utc_day(F.col("trigger_datetime_created")))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("trigger_day")
        .parquet(root)
    )


def archive_feedback_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the feedback table by day of delivery under the checkpoint root and read it back."""
    root = new_run_dir(spark, "feedback-archive")
    archive_feedback(_log(spark, tables_dir), root)
    return spark.read.parquet(root).select(*FEEDBACK_COLUMNS, F.col("trigger_day").cast("date"))


_TRIM = "regexp_replace({x}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"
_BLANK = "({x} IS NULL OR " + _TRIM + " = '')"
_STATUS = (
    "CASE WHEN " + _BLANK + " THEN 'none' WHEN lower(" + _TRIM + ") IN ('opened', 'clicked', 'ignored', "
    "'unsubscribed') THEN lower(" + _TRIM + ") ELSE 'comment' END"
)
_ST = "st AS (SELECT *, " + _STATUS.format(x="feedback") + " AS status FROM feedback_log)"
_COUNTS = ", ".join(f"count(*) FILTER (WHERE status = '{s}') AS {s}" for s in FEEDBACK_STATUSES + ("comment", "none"))

FEEDBACK_STATUS_SQL = f"WITH {_ST} SELECT id, status FROM st"
FEEDBACK_BY_CAMPAIGN_SQL = (
    f"WITH {_ST} SELECT restaurant_id, adv_campaign_id, count(*) AS notifications, count(DISTINCT client_id) AS clients, "
    f"{_COUNTS}, (count(*) - count(*) FILTER (WHERE status = 'none')) / count(*) AS response_rate FROM st GROUP BY ALL"
)
FEEDBACK_BY_RESTAURANT_SQL = (
    f"WITH {_ST} SELECT restaurant_id, count(*) AS notifications, count(DISTINCT adv_campaign_id) AS campaigns, "
    "count(DISTINCT client_id) AS clients, count(*) FILTER (WHERE status = 'clicked') AS clicked, "
    "count(*) FILTER (WHERE status = 'unsubscribed') AS unsubscribed, "
    "count(*) FILTER (WHERE status = 'clicked') / count(*) AS click_rate FROM st GROUP BY ALL"
)
RESPONSE_BY_SEND_HOUR_SQL = (
    f"WITH {_ST} SELECT (((trigger_datetime_created % 86400) + 86400) % 86400 // 3600)::INTEGER AS send_hour, count(*) AS notifications, "
    f"{_COUNTS}, (count(*) FILTER (WHERE status IN ('opened', 'clicked')))::DOUBLE / count(*) AS engagement_rate "
    "FROM st WHERE trigger_datetime_created IS NOT NULL GROUP BY 1"
)
PENDING_FEEDBACK_SQL = (
    f"SELECT id, client_id, restaurant_id, adv_campaign_id, {DEFAULT_AS_OF} - trigger_datetime_created AS age_seconds "
    f"FROM feedback_log WHERE {_BLANK.format(x='feedback')} AND {DEFAULT_AS_OF} - trigger_datetime_created >= {WEEK_SECONDS}"
)
_GROUP = ", ".join(fb.DELIVERY_COLUMNS)
REPEATED_DELIVERIES_SQL = (
    f"SELECT min(id) AS keep_id, list_sort(list(id)) AS ids, count(*) AS copies FROM feedback_log "
    f"GROUP BY {_GROUP} HAVING count(*) > 1"
)
DEDUPE_FEEDBACK_LOG_SQL = (
    f"SELECT min(id) AS id, {_GROUP}, coalesce(arg_min(feedback, id) FILTER (WHERE NOT {_BLANK.format(x='feedback')}), "
    f"arg_min_null(feedback, id)) AS feedback FROM feedback_log GROUP BY {_GROUP}"
)
DEDUPE_FEEDBACK_LOG_SQL = (
    "SELECT " + ", ".join(FEEDBACK_COLUMNS) + " FROM (" + DEDUPE_FEEDBACK_LOG_SQL + ")"
)
_LATEST = (
    "lr AS (SELECT feedback_id, arg_max(feedback, (received_at, feedback)) AS reply FROM feedback_replies "
    "WHERE feedback IS NOT NULL GROUP BY feedback_id)"
)
_MERGED = (
    "merged AS (SELECT " + ", ".join("coalesce(lr.reply, l.feedback) AS feedback" if c == "feedback" else f"l.{c}" for c in FEEDBACK_COLUMNS)
    + " FROM feedback_log l LEFT JOIN lr ON lr.feedback_id = l.id)"
)
MERGE_FEEDBACK_REPLIES_SQL = f"WITH {_LATEST}, {_MERGED} SELECT * FROM merged"
REPLY_QUARANTINE_SQL = (
    "WITH r AS (SELECT DISTINCT feedback_id, client_id, received_at, feedback FROM feedback_replies) "
    "SELECT * FROM (SELECT r.*, CASE WHEN l.id IS NULL THEN 'unknown_notification' "
    "WHEN r.client_id <> l.client_id THEN 'other_client' WHEN " + _BLANK.format(x="r.feedback")
    + " THEN 'empty' END AS problem FROM r LEFT JOIN feedback_log l ON l.id = r.feedback_id) WHERE problem IS NOT NULL"
)
REPLY_LATENCY_SQL = (
    "WITH r AS (SELECT DISTINCT * FROM feedback_replies), j AS (SELECT l.restaurant_id, "
    "epoch_us(r.received_at) // 1000000 - l.trigger_datetime_created AS lat FROM r JOIN feedback_log l ON l.id = r.feedback_id) "
    "SELECT restaurant_id, count(*) AS replies, avg(lat) AS mean_latency, max(lat) AS max_latency, "
    "count(*) FILTER (WHERE lat < 0) AS negative FROM j GROUP BY ALL"
)
CLIENT_ENGAGEMENT_SQL = (
    f"WITH {_LATEST}, {_MERGED}, st AS (SELECT *, " + _STATUS.format(x="feedback") + " AS status FROM merged) "
    "SELECT client_id, count(*) AS notifications, count(DISTINCT restaurant_id) AS restaurants, "
    "count(*) FILTER (WHERE status <> 'none') AS responded, count(*) FILTER (WHERE status IN ('opened', 'clicked')) "
    "AS positive, count(*) FILTER (WHERE status = 'unsubscribed') AS unsubscribed FROM st GROUP BY ALL"
)
TOP_CAMPAIGNS_BY_CLICK_RATE_SQL = (
    f"WITH {_ST}, g AS (SELECT restaurant_id, adv_campaign_id, count(*) AS notifications, "
    "count(*) FILTER (WHERE status = 'clicked') / count(*) AS click_rate FROM st GROUP BY ALL HAVING count(*) >= 20) "
    "SELECT CAST(row_number() OVER (ORDER BY click_rate DESC, notifications DESC, restaurant_id, adv_campaign_id) "
    "AS INTEGER) AS rank, restaurant_id, adv_campaign_id, notifications, click_rate FROM g ORDER BY rank LIMIT 20"
)
ARCHIVE_FEEDBACK_LOG_SQL = (
    "SELECT " + ", ".join(FEEDBACK_COLUMNS)
    + ", CAST(to_timestamp(trigger_datetime_created) AT TIME ZONE 'UTC' AS DATE) AS trigger_day FROM feedback_log"
)
