"""How long new subscribers stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators.subscriptions import distinct_changes
from adpulse.sources.tables import read_table

DAY, WEEK = 86_400_000_000, 7 * 86_400_000_000  # in microseconds
#: 1970-01-05, the first Monday, in microseconds.
FIRST_MONDAY = 4 * DAY
DEFAULT_UNTIL = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def subscription_retention(spark: SparkSession, tables_dir: str, until: dt.datetime = DEFAULT_UNTIL) -> DataFrame:
    """Per week of subscribing and number of weeks since, the subscriptions begun and those still kept.

    ``until`` ends the observation: a week's subscribers are reported for as many weeks
    as all of them could have stayed. Subscriptions are counted by the whole weeks that
    they lasted, and the counts summed from the longest down, so there is never a row per
    subscription and week.
    """
    changes = distinct_changes(read_table(spark, tables_dir, "subscription_changes"))
    at = F.unix_micros("changed_at")
    following = F.lead(at).over(Window.partitionBy("id").orderBy("change_id"))
    begun = changes.select("op", at.alias("begin"), following.alias("end")).where("op = 'insert'")
    end = F.lit(int(until.timestamp() * 1_000_000)).cast("long")
    week = F.expr(f"floor((begin - {FIRST_MONDAY}) / {WEEK})")
    # Whole weeks that subscriptions lasted; those without an end outlast every report.
    lasted = F.when(F.col("end").isNull(), F.lit(1 << 40)).otherwise(F.greatest(F.expr(f"(end - begin) div {WEEK}"), F.lit(0)))
    counts = begun.select(week.alias("week"), lasted.alias("lasted")).groupBy("week", "lasted").agg(F.count(F.lit(1)).alias("n"))
    observed = end - (F.col("week") + 1) * F.lit(WEEK) - F.lit(FIRST_MONDAY)
    cohorts = counts.groupBy("week").agg(F.sum("n").alias("subscriptions")).withColumn("observed", F.floor(observed / WEEK)).where("observed >= 1")
    grid = cohorts.select("week", "subscriptions", F.explode(F.sequence(F.lit(1), F.col("observed"))).alias("weeks"))
    ended = counts.join(cohorts.select("week", "observed"), "week").groupBy("week", F.least("lasted", "observed").alias("weeks")).agg(F.sum("n").alias("n"))
    longest_first = Window.partitionBy("week").orderBy(F.desc("weeks"))
    kept = F.coalesce(F.sum("n").over(longest_first), F.lit(0))
    return grid.join(ended, ["week", "weeks"], "left").select(
        F.date_add(F.lit(dt.date(1970, 1, 5)), (F.col("week") * 7).cast("int")).alias("cohort"), F.col("weeks").cast("int").alias("weeks"),
        "subscriptions", kept.alias("kept"), (kept / F.col("subscriptions")).alias("retention"))


# The same with a row per subscription and week.
SUBSCRIPTION_RETENTION_SQL = (
    "WITH c AS (SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY change_id) AS ended FROM "
    "(SELECT DISTINCT ON (change_id) * FROM subscription_changes)), "
    "s AS (SELECT CAST(date_trunc('week', changed_at) AS DATE) AS cohort, changed_at AS begun, ended FROM c WHERE op = 'insert'), "
    "w AS (SELECT cohort, unnest(generate_series(1, (date_diff('day', cohort + 7, DATE '2026-04-01')) // 7)) AS weeks "
    "FROM (SELECT DISTINCT cohort FROM s)) "
    "SELECT cohort, CAST(weeks AS INT) AS weeks, count(*) AS subscriptions, "
    "count(*) FILTER (WHERE ended IS NULL OR ended >= begun + to_days(CAST(7 * weeks AS INT))) AS kept, "
    "count(*) FILTER (WHERE ended IS NULL OR ended >= begun + to_days(CAST(7 * weeks AS INT))) / count(*) AS retention "
    "FROM w JOIN s USING (cohort) GROUP BY cohort, weeks"
)
