"""Jobs maintaining and checking the subscription table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.campaign_json import utc_day_of_timestamp
from adpulse.functions.feedback_text import trim_white_space
from adpulse.operators import subscriptions as subops
from adpulse.operators.quality import any_null, assert_required, assert_unique, duplicate_keys
from adpulse.plans import notify
from adpulse.plans.campaign_sql import PARSED_CAMPAIGNS_CTE
from adpulse.schemas import CAMPAIGN_FIELDS, NOTIFICATION_COLUMNS, SUBSCRIPTION_COLUMNS
from adpulse.session import materialise, new_run_dir
from adpulse.sources.store import TableStore, create_table, read_store
from adpulse.sources.tables import read_table

# Default instant for point-in-time rebuilds: 2026-03-15 00:00 UTC.
DEFAULT_AT = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def _subs(spark, tables_dir):
    return read_table(spark, tables_dir, "subscriptions")


def _changes(spark, tables_dir):
    return read_table(spark, tables_dir, "subscription_changes")


def apply_subscription_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the subscription table with the whole change feed merged in, and return it.

    The table is complete in a new folder under the checkpoint root before it is
    read; the base is left as it is, so merging the same changes again gives the same rows.
    """
    return materialise(subops.apply_changes(_subs(spark, tables_dir), _changes(spark, tables_dir)), "merged-subscriptions")


def subscriptions_as_of(spark: SparkSession, tables_dir: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """The subscription table as it stood at ``at``: changes captured by then applied."""
    return subops.apply_changes(_subs(spark, tables_dir), _changes(spark, tables_dir), F.lit(at))


def subscription_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids the change feed added, removed or changed, with their values after it."""
    before = _subs(spark, tables_dir)
    return subops.diff_tables(before, apply_subscription_changes(spark, tables_dir))


def subscription_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, deletes and net change per restaurant and UTC day of capture."""
    ch = subops.distinct_changes(_changes(spark, tables_dir)).where(F.col("restaurant_id").isNotNull())
    return (
        ch.groupBy("restaurant_id", utc_day_of_timestamp(F.col("changed_at")).alias("day"))
        .agg(
            F.count(F.when(F.col("op") == "insert", F.lit(1))).alias("inserts"),
            F.count(F.when(F.col("op") == "delete", F.lit(1))).alias("deletes"),
        )
        .withColumn("net", F.col("inserts") - F.col("deletes"))
    )


def duplicate_subscription_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(client, restaurant) pairs subscribed more than once, with their ids ascending."""
    return (
        _subs(spark, tables_dir)
        .groupBy("client_id", "restaurant_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("copies") > 1)
    )


def duplicate_subscription_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-key check: ids occurring in more than one row."""
    return duplicate_keys(_subs(spark, tables_dir), ["id"])


def load_subscriptions_into(df: DataFrame, target: TableStore, column_types: str | None = None) -> DataFrame:
    """Bulk-load subscriptions with explicit ids into a new table.

    Fails, writing nothing, when a column is null, an id repeats, or the table
    exists. Repeated (client, restaurant) pairs under distinct ids load as they are.
    """
    rows = df.select(*SUBSCRIPTION_COLUMNS)
    assert_required(rows, SUBSCRIPTION_COLUMNS, "subscriptions")
    assert_unique(rows, ["id"], "subscriptions")
    create_table(rows, target, column_types)
    return read_store(rows.sparkSession, target, SUBSCRIPTION_COLUMNS)


def load_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the subscription table into a fresh table under the checkpoint root and
    return the loaded rows."""
    target = TableStore(path=new_run_dir(spark, "subscriptions-load"))
    return load_subscriptions_into(_subs(spark, tables_dir), target)


def unsubscribe_requests(feedback_log: DataFrame, replies: DataFrame) -> DataFrame:
    """(client_id, restaurant_id) pairs whose latest reply asks to unsubscribe.

    A reply applies to the logged notification it names; its client and
    restaurant are those of that notification. Repeated replies count once; the
    latest is by received_at, ties to the greatest text.
    """
    log = feedback_log.select(F.col("id").alias("feedback_id"), "client_id", "restaurant_id")
    r = replies.where(F.col("feedback").isNotNull()).select("feedback_id", "received_at", "feedback").distinct()
    latest = (
        r.join(log, "feedback_id")
        .groupBy("client_id", "restaurant_id")
        .agg(F.max(F.struct("received_at", "feedback")).alias("_r"))
    )
    return latest.where(F.lower(trim_white_space(F.col("_r.feedback"))) == "unsubscribed").select(
        "client_id", "restaurant_id"
    )


def unsubscribe_from_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the subscription table without rows of clients whose latest reply to the
    restaurant asks to unsubscribe, and the removed rows beside it; return the table."""
    run = new_run_dir(spark, "unsubscribed")
    unsubscribe_and_log(spark, tables_dir, f"{run}/subscriptions", f"{run}/removed")
    return spark.read.parquet(f"{run}/subscriptions")


def unsubscribe_and_log(spark: SparkSession, tables_dir: str, table_path: str, removed_path: str) -> None:
    """Write the remaining subscriptions to ``table_path`` and the removed rows to ``removed_path``."""
    requests = materialise(
        unsubscribe_requests(read_table(spark, tables_dir, "feedback_log"), read_table(spark, tables_dir, "feedback_replies")),
        "unsubscribe-requests",
    )
    subs = _subs(spark, tables_dir)
    subs.join(requests, ["client_id", "restaurant_id"], "left_anti").select(*SUBSCRIPTION_COLUMNS).write.mode(
        "errorifexists"
    ).parquet(table_path)
    subs.join(requests, ["client_id", "restaurant_id"], "left_semi").select(*SUBSCRIPTION_COLUMNS).write.mode(
        "errorifexists"
    ).parquet(removed_path)


def notify_with_current_subscriptions(
    spark: SparkSession, tables_dir: str, as_of: int = notify.DEFAULT_AS_OF
) -> DataFrame:
    """Campaigns live at ``as_of`` fanned out to the subscribers each restaurant had
    when each record arrived, per the change feed captured by then."""
    records = notify.campaign_records(spark, tables_dir).where(~any_null(CAMPAIGN_FIELDS))
    versions = subops.subscription_versions(_subs(spark, tables_dir), _changes(spark, tables_dir)).where(
        F.col("client_id").isNotNull()
    )
    # Written once: they are counted to split popular restaurants, then joined.
    versions = materialise(versions, "subscription-versions")
    rows = notify.fan_out(records, versions, as_of, keep=("timestamp",), carry=("valid_from", "valid_to"))
    return rows.where(subops.held_at(F.col("valid_from"), F.col("valid_to"), F.col("timestamp"))).select(
        *NOTIFICATION_COLUMNS
    )


_CH = "ch AS (SELECT DISTINCT * FROM subscription_changes)"
_LAST = (
    "last AS (SELECT id, arg_max_null(op, change_id) AS op, arg_max_null(client_id, change_id) AS client_id, "
    "arg_max_null(restaurant_id, change_id) AS restaurant_id FROM ch {where} GROUP BY id)"
)
_APPLIED = (
    "SELECT s.id, s.client_id, s.restaurant_id FROM subscriptions s WHERE s.id NOT IN (SELECT id FROM last) "
    "UNION ALL SELECT id, client_id, restaurant_id FROM last WHERE op = 'insert'"
)
# The table after the whole feed.
APPLY_SUBSCRIPTION_CHANGES_SQL = f"WITH {_CH}, {_LAST.format(where='')} {_APPLIED}"
# The table as of the default instant.
SUBSCRIPTIONS_AS_OF_SQL = (
    f"WITH {_CH}, {_LAST.format(where=chr(32) + 'WHERE changed_at <= TIMESTAMPTZ ' + repr(DEFAULT_AT.isoformat()))} "
    f"{_APPLIED}"
)
SUBSCRIPTION_DIFF_SQL = (
    f"WITH {_CH}, {_LAST.format(where='')}, after AS ({_APPLIED}) "
    "SELECT coalesce(a.id, b.id) AS id, CASE WHEN b.id IS NULL THEN 'added' WHEN a.id IS NULL THEN 'removed' "
    "ELSE 'changed' END AS change, a.client_id, a.restaurant_id FROM subscriptions b FULL JOIN after a ON a.id = b.id "
    "WHERE b.id IS NULL OR a.id IS NULL OR a.client_id IS DISTINCT FROM b.client_id "
    "OR a.restaurant_id IS DISTINCT FROM b.restaurant_id"
)
SUBSCRIPTION_GROWTH_SQL = (
    f"WITH {_CH} SELECT restaurant_id, CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day, "
    "count(*) FILTER (WHERE op = 'insert') AS inserts, count(*) FILTER (WHERE op = 'delete') AS deletes, "
    "count(*) FILTER (WHERE op = 'insert') - count(*) FILTER (WHERE op = 'delete') AS net "
    "FROM ch WHERE restaurant_id IS NOT NULL GROUP BY ALL"
)
DUPLICATE_SUBSCRIPTION_PAIRS_SQL = (
    "SELECT client_id, restaurant_id, count(*) AS copies, list_sort(list(id)) AS ids FROM subscriptions "
    "GROUP BY ALL HAVING count(*) > 1"
)
DUPLICATE_SUBSCRIPTION_IDS_SQL = "SELECT id, count(*) AS copies FROM subscriptions GROUP BY id HAVING count(*) > 1"
LOAD_SUBSCRIPTIONS_SQL = "SELECT id, client_id, restaurant_id FROM subscriptions"
UNSUBSCRIBE_FROM_FEEDBACK_SQL = (
    "WITH r AS (SELECT DISTINCT feedback_id, received_at, feedback FROM feedback_replies WHERE feedback IS NOT NULL), "
    "j AS (SELECT l.client_id, l.restaurant_id, r.received_at, r.feedback FROM r JOIN feedback_log l ON l.id = r.feedback_id), "
    "latest AS (SELECT client_id, restaurant_id, arg_max(feedback, (received_at, feedback)) AS feedback FROM j GROUP BY ALL), "
    "stop AS (SELECT client_id, restaurant_id FROM latest WHERE lower(regexp_replace(feedback, "
    "'^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) = 'unsubscribed') "
    "SELECT s.id, s.client_id, s.restaurant_id FROM subscriptions s WHERE NOT EXISTS "
    "(SELECT 1 FROM stop WHERE stop.client_id = s.client_id AND stop.restaurant_id = s.restaurant_id)"
)
# Brute force: the state of every subscription id at each live record's arrival.
NOTIFY_WITH_CURRENT_SUBSCRIPTIONS_SQL = (
    f"WITH {PARSED_CAMPAIGNS_CTE}, {_CH}, rec AS (SELECT * FROM parsed WHERE "
    f"adv_campaign_datetime_start <= {notify.DEFAULT_AS_OF} AND {notify.DEFAULT_AS_OF} <= adv_campaign_datetime_end AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in CAMPAIGN_FIELDS)
    + "), last AS (SELECT r.\"partition\", r.\"offset\", c.id, arg_max_null(c.op, c.change_id) AS op, "
    "arg_max_null(c.client_id, c.change_id) AS client_id, arg_max_null(c.restaurant_id, c.change_id) AS restaurant_id "
    "FROM rec r JOIN ch c ON c.changed_at <= r.\"timestamp\" GROUP BY ALL), "
    "members AS (SELECT r.\"partition\", r.\"offset\", s.client_id FROM rec r JOIN subscriptions s "
    "ON s.restaurant_id = r.restaurant_id WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.\"partition\" = r.\"partition\" "
    "AND l.\"offset\" = r.\"offset\" AND l.id = s.id) "
    "UNION ALL SELECT l.\"partition\", l.\"offset\", l.client_id FROM last l JOIN rec r ON l.\"partition\" = r.\"partition\" "
    "AND l.\"offset\" = r.\"offset\" AND l.restaurant_id = r.restaurant_id WHERE l.op = 'insert') "
    "SELECT r.restaurant_id, r.adv_campaign_id, r.adv_campaign_content, r.adv_campaign_owner, "
    "r.adv_campaign_owner_contact, r.adv_campaign_datetime_start, r.adv_campaign_datetime_end, m.client_id, "
    f"r.datetime_created, CAST({notify.DEFAULT_AS_OF} AS BIGINT) AS trigger_datetime_created FROM rec r JOIN members m "
    "ON m.\"partition\" = r.\"partition\" AND m.\"offset\" = r.\"offset\" WHERE m.client_id IS NOT NULL"
)
