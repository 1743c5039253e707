"""Reach of campaigns: who was (or was not) notified, and how much.

These jobs describe the notifications a streaming run with per-batch clocks
delivers (each record judged at its own arrival second). They never build that
fan-out: a record reaches every subscription row of its restaurant, so counts
are products of per-record and per-restaurant aggregates, and distinct clients
of a campaign are the distinct subscribers of its restaurant. Only aggregates
cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.campaign_json import utc_day
from adpulse.functions.feedback_text import trim_white_space
from adpulse.operators.activity import arrival_second, is_active
from adpulse.operators.fanout import skew_split_join
from adpulse.operators.quality import any_null
from adpulse.plans import notify
from adpulse.plans.campaign_sql import PARSED_CAMPAIGNS_CTE
from adpulse.schemas import CAMPAIGN_FIELDS
from adpulse.session import ensure_checkpoint_dir
from adpulse.sources.tables import read_table

# Relative standard deviation of the distinct-client sketches (5% bound at 5 sigma).
APPROX_RSD = 0.01


def delivering_records(parsed: DataFrame) -> DataFrame:
    """Records that produce notifications when judged at their own arrival second:
    complete (no null field) and live at that second."""
    t = arrival_second(F.col("timestamp"))
    return parsed.where(is_active(t) & ~any_null(CAMPAIGN_FIELDS)).withColumn("trigger_datetime_created", t)


def audience(subscriptions: DataFrame) -> DataFrame:
    """Per restaurant: subscription rows that can be notified and distinct clients."""
    return (
        subscriptions.where(F.col("client_id").isNotNull() & F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(F.count(F.lit(1)).alias("subscriptions"), F.countDistinct("client_id").alias("subscribers"))
    )


def _materialise(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate that feeds both a hot-key count and a join, so the
    topic is parsed once. Aggregates hold one row per campaign or restaurant-day,
    far fewer than the records behind them."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _inputs(spark: SparkSession, tables_dir: str):
    parsed = notify.campaign_records(spark, tables_dir)
    subs = read_table(spark, tables_dir, "subscriptions")
    return parsed, subs


def campaign_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: notifications, distinct clients reached and records that produced them."""
    parsed, subs = _inputs(spark, tables_dir)
    per_campaign = _materialise(
        delivering_records(parsed).groupBy("restaurant_id", "adv_campaign_id").agg(F.count(F.lit(1)).alias("records"))
    )
    joined = skew_split_join(
        per_campaign, audience(subs), "restaurant_id", ("adv_campaign_id",), ("restaurant_id",)
    )
    return joined.select(
        "restaurant_id",
        "adv_campaign_id",
        (F.col("records") * F.col("subscriptions")).alias("notifications"),
        F.col("subscribers").alias("clients"),
        "records",
    )


def restaurant_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant: records naming it, subscription rows, distinct subscribers,
    and notifications delivered; zeros where absent."""
    parsed, subs = _inputs(spark, tables_dir)
    t = arrival_second(F.col("timestamp"))
    delivering = is_active(t) & ~any_null(CAMPAIGN_FIELDS)
    recs = (
        parsed.where(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(F.count(F.lit(1)).alias("records"), F.count(F.when(delivering, F.lit(1))).alias("_live"))
    )
    held = subs.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.countDistinct("client_id").alias("subscribers"),
        F.count("client_id").alias("_notifiable"),
    )
    return recs.join(held, "restaurant_id", "full_outer").select(
        "restaurant_id",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("subscriptions", F.lit(0)).alias("subscriptions"),
        F.coalesce("subscribers", F.lit(0)).alias("subscribers"),
        F.coalesce(F.col("_live") * F.col("_notifiable"), F.lit(0)).alias("notifications"),
    )


def unreached_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records naming a restaurant no subscription row carries exactly, flagged when a
    subscription id matches after trimming white space and lower-casing."""
    parsed, subs = _inputs(spark, tables_dir)
    exact = subs.select("restaurant_id").distinct()
    loose = subs.select(F.lower(trim_white_space(F.col("restaurant_id"))).alias("_norm")).distinct().withColumn(
        "near_match", F.lit(True)
    )
    misses = parsed.where(F.col("restaurant_id").isNotNull()).join(exact, "restaurant_id", "left_anti")
    return (
        misses.withColumn("_norm", F.lower(trim_white_space(F.col("restaurant_id"))))
        .join(loose, "_norm", "left")
        .select("partition", "offset", "restaurant_id", F.coalesce("near_match", F.lit(False)).alias("near_match"))
    )


def idle_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription rows whose restaurant id appears in no record."""
    parsed, subs = _inputs(spark, tables_dir)
    published = parsed.where(F.col("restaurant_id").isNotNull()).select("restaurant_id").distinct()
    return subs.join(published, "restaurant_id", "left_anti").select("id", "client_id", "restaurant_id")


def client_daily_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client and UTC day of delivery: notifications, restaurants and campaigns."""
    parsed, subs = _inputs(spark, tables_dir)
    per_day = _materialise(
        delivering_records(parsed)
        .withColumn("day", utc_day(F.col("trigger_datetime_created")))
        .groupBy("restaurant_id", "day")
        .agg(F.count(F.lit(1)).alias("_records"), F.countDistinct("adv_campaign_id").alias("_campaigns"))
    )
    follows = (
        subs.where(F.col("client_id").isNotNull())
        .groupBy("client_id", "restaurant_id")
        .agg(F.count(F.lit(1)).alias("_mult"))
    )
    joined = skew_split_join(follows, per_day, "restaurant_id", ("client_id",), ("day",))
    return joined.groupBy("client_id", "day").agg(
        F.sum(F.col("_mult") * F.col("_records")).alias("notifications"),
        F.count(F.lit(1)).alias("restaurants"),
        F.sum("_campaigns").alias("campaigns"),
    )


def _restaurant_notifications(parsed: DataFrame, subs: DataFrame) -> DataFrame:
    live = delivering_records(parsed).groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("_live"))
    return live.join(audience(subs), "restaurant_id").select(
        "restaurant_id", (F.col("_live") * F.col("subscriptions")).alias("notifications"), "subscribers"
    )


def _top(df: DataFrame, k: int, order, out_cols) -> DataFrame:
    """The first k rows by ``order`` with rank 1..k; each task keeps only its own top k."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *out_cols)


def top_restaurants_by_reach(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k restaurants with most notifications, ties by restaurant id."""
    parsed, subs = _inputs(spark, tables_dir)
    per = _restaurant_notifications(parsed, subs)
    order = [F.col("notifications").desc(), F.col("restaurant_id").asc()]
    return _top(per, k, order, ["restaurant_id", "notifications"])


def top_clients_by_notifications(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k clients who received most notifications, ties by client id."""
    parsed, subs = _inputs(spark, tables_dir)
    live = delivering_records(parsed).groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("_live"))
    follows = (
        subs.where(F.col("client_id").isNotNull())
        .groupBy("client_id", "restaurant_id")
        .agg(F.count(F.lit(1)).alias("_mult"))
    )
    joined = skew_split_join(follows, live, "restaurant_id", ("client_id",), ("restaurant_id",))
    per = joined.groupBy("client_id").agg(F.sum(F.col("_mult") * F.col("_live")).alias("notifications"))
    order = [F.col("notifications").desc(), F.col("client_id").asc()]
    return _top(per, k, order, ["client_id", "notifications"])


def approx_clients_reached(spark: SparkSession, tables_dir: str, rsd: float = APPROX_RSD) -> DataFrame:
    """Per restaurant reached: exact notifications and a sketch estimate of distinct clients."""
    parsed, subs = _inputs(spark, tables_dir)
    live = delivering_records(parsed).groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("_live"))
    sketch = (
        subs.where(F.col("client_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(F.count(F.lit(1)).alias("_subs"), F.approx_count_distinct("client_id", rsd).alias("clients"))
    )
    return live.join(sketch, "restaurant_id").select(
        "restaurant_id", (F.col("_live") * F.col("_subs")).alias("notifications"), "clients"
    )


_N = notify.ON_ARRIVAL_CTE
_TRIM = "regexp_replace({x}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"
# Brute-force aggregates over the materialised fan-out.
CAMPAIGN_FANOUT_SQL = (
    f"WITH {_N} SELECT restaurant_id, adv_campaign_id, count(*) AS notifications, "
    "count(DISTINCT client_id) AS clients, count(DISTINCT (rec_partition, rec_offset)) AS records FROM n GROUP BY ALL"
)
RESTAURANT_FANOUT_SQL = (
    f"WITH {_N}, ids AS (SELECT restaurant_id FROM parsed WHERE restaurant_id IS NOT NULL "
    "UNION SELECT restaurant_id FROM subscriptions), "
    "r AS (SELECT restaurant_id, count(*) AS c FROM parsed GROUP BY ALL), "
    "s AS (SELECT restaurant_id, count(*) AS c, count(DISTINCT client_id) AS d FROM subscriptions GROUP BY ALL), "
    "x AS (SELECT restaurant_id, count(*) AS c FROM n GROUP BY ALL) "
    "SELECT ids.restaurant_id, coalesce(r.c, 0) AS records, coalesce(s.c, 0) AS subscriptions, "
    "coalesce(s.d, 0) AS subscribers, coalesce(x.c, 0) AS notifications FROM ids "
    "LEFT JOIN r USING (restaurant_id) LEFT JOIN s USING (restaurant_id) LEFT JOIN x USING (restaurant_id)"
)
UNREACHED_CAMPAIGNS_SQL = (
    f"WITH {PARSED_CAMPAIGNS_CTE} SELECT p.\"partition\", p.\"offset\", p.restaurant_id, "
    "EXISTS (SELECT 1 FROM subscriptions s WHERE lower(" + _TRIM.format(x="s.restaurant_id") + ") = lower("
    + _TRIM.format(x="p.restaurant_id") + ")) AS near_match FROM parsed p WHERE p.restaurant_id IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.restaurant_id = p.restaurant_id)"
)
IDLE_SUBSCRIBERS_SQL = (
    f"WITH {PARSED_CAMPAIGNS_CTE} SELECT id, client_id, restaurant_id FROM subscriptions s "
    "WHERE NOT EXISTS (SELECT 1 FROM parsed p WHERE p.restaurant_id = s.restaurant_id)"
)
CLIENT_DAILY_NOTIFICATIONS_SQL = (
    f"WITH {_N} SELECT client_id, CAST(to_timestamp(trigger_datetime_created) AT TIME ZONE 'UTC' AS DATE) AS day, "
    "count(*) AS notifications, count(DISTINCT restaurant_id) AS restaurants, "
    "count(DISTINCT (restaurant_id, adv_campaign_id)) AS campaigns FROM n GROUP BY ALL"
)
TOP_RESTAURANTS_BY_REACH_SQL = (
    f"WITH {_N}, c AS (SELECT restaurant_id, count(*) AS notifications FROM n GROUP BY ALL) "
    "SELECT CAST(row_number() OVER (ORDER BY notifications DESC, restaurant_id) AS INTEGER) AS rank, "
    "restaurant_id, notifications FROM c ORDER BY rank LIMIT 10"
)
TOP_CLIENTS_BY_NOTIFICATIONS_SQL = (
    f"WITH {_N}, c AS (SELECT client_id, count(*) AS notifications FROM n GROUP BY ALL) "
    "SELECT CAST(row_number() OVER (ORDER BY notifications DESC, client_id) AS INTEGER) AS rank, "
    "client_id, notifications FROM c ORDER BY rank LIMIT 20"
)
