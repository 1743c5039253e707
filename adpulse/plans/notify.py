"""The notification job and its batch equivalents.

Campaign records are parsed, optionally filtered to those live at the run clock,
joined to the subscription table on ``restaurant_id`` and stamped with the clock.
Rows with a null in any of the ten notification columns are quarantined, because
the feedback table requires them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.campaign_json import parse_campaigns
from adpulse.operators import fanout
from adpulse.operators.activity import active_campaigns, arrival_second, stamp_trigger_time
from adpulse.operators.quality import any_null, check_required
from adpulse.plans.campaign_sql import PARSED_CAMPAIGNS_CTE
from adpulse.schemas import CAMPAIGN_FIELDS, NOTIFICATION_COLUMNS
from adpulse.session import materialise, new_run_dir
from adpulse.sources.tables import read_table, read_topic_table
from adpulse.sources.topic import TopicSource, publish_notifications, read_topic

# A mid-March 2026 instant (2026-03-15 12:00 UTC), the default run clock.
DEFAULT_AS_OF = 1773576000

RECORD_POSITION = ("topic", "partition", "offset", "timestamp")


def campaign_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed campaign records with their topic position and arrival time."""
    return parse_campaigns(read_topic_table(spark, tables_dir), keep=RECORD_POSITION)


def fan_out(
    campaigns: DataFrame,
    subscriptions: DataFrame,
    clock: int | Column | None,
    active_only: bool = True,
    keep: tuple[str, ...] = (),
    bucket_rows: int = fanout.DEFAULT_BUCKET_ROWS,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Parsed campaigns to notification rows (before validation).

    ``clock`` is the run clock in epoch seconds: a literal, a per-row column, or
    None for the query's current time. With ``active_only`` only campaigns live at
    the clock are kept; the filter runs before the join so it prunes the shuffle.
    """
    if active_only:
        campaigns = active_campaigns(campaigns, clock)
    # Written once: they are counted to split popular restaurants, and parsing costs more than reading them again.
    campaigns = materialise(stamp_trigger_time(campaigns, clock), "campaigns-to-fan-out")
    joined = fanout.match_subscribers(campaigns, subscriptions, bucket_rows=bucket_rows, split_campaigns=True, carry=carry)
    return fanout.project_notifications(joined, keep + carry)


def notify_batch(
    campaigns: DataFrame,
    subscriptions: DataFrame,
    clock: int | Column | None,
    keep: tuple[str, ...] = (),
    bucket_rows: int = fanout.DEFAULT_BUCKET_ROWS,
    carry: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) notifications of the campaigns live at the clock.

    Subscription columns named in ``carry`` are passed through the fan-out.
    """
    rows = fan_out(campaigns, subscriptions, clock, True, keep, bucket_rows, carry)
    return check_required(rows, NOTIFICATION_COLUMNS)


def notify_subscribers_batch(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Valid notifications of every campaign live at ``as_of``, as one batch query."""
    subs = read_table(spark, tables_dir, "subscriptions")
    valid, _ = notify_batch(campaign_records(spark, tables_dir), subs, as_of)
    return valid.select(*NOTIFICATION_COLUMNS)


def notify_subscribers_as_written(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The job as first wired: every record fanned out whatever its dates, clock frozen
    at ``as_of``, no validation (rows with null fields are kept)."""
    subs = read_table(spark, tables_dir, "subscriptions")
    return fan_out(campaign_records(spark, tables_dir), subs, as_of, active_only=False)


def notify_on_arrival(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Notifications with each record judged at its own broker arrival second.

    This is what a streaming run with per-batch clocks delivers when every record
    is processed as it arrives; the arrival second is also the trigger time. Rows
    with a null go to ``quarantine_path`` (default: a new folder under the
    checkpoint root) with the names of their null columns.
    """
    subs, arrival = read_table(spark, tables_dir, "subscriptions"), arrival_second(F.col("timestamp"))
    live = materialise(active_campaigns(campaign_records(spark, tables_dir), arrival), "live-on-arrival")
    broken, nameless = any_null(CAMPAIGN_FIELDS), F.col("client_id").isNull()
    # Only what lacks a field is fanned out for the quarantine; the rest is never written.
    lacking = fan_out(live.where(broken), subs, arrival).unionByName(fan_out(live.where(~broken), subs.where(nameless), arrival))
    _, rejected = check_required(lacking, NOTIFICATION_COLUMNS)
    rejected.write.parquet(quarantine_path or new_run_dir(spark, "rejected-on-arrival"))
    return fan_out(live.where(~broken), subs.where(~nameless), arrival).select(*NOTIFICATION_COLUMNS)


def notification_triggers(
    spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF, target: TopicSource | None = None
) -> DataFrame:
    """Publish the JSON trigger message of every notification at ``as_of``; return the topic's messages.

    The default target is a new file topic under the checkpoint root.
    """
    target = target or TopicSource(topic="notifications", path=new_run_dir(spark, "triggers"))
    publish_notifications(notify_subscribers_batch(spark, tables_dir, as_of), target)
    return read_topic(spark, target).select(F.col("value").cast("string").alias("value"))


def feedback_rows(
    spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF, table_path: str | None = None
) -> DataFrame:
    """Add the notifications at ``as_of`` to the feedback table, with stable ids and null feedback; return the table.

    Each clock's rows have a folder of their own in the table (default: a new one
    under the checkpoint root), so repeating a run replaces them and adds no copy.
    """
    subs = read_table(spark, tables_dir, "subscriptions")
    valid, _ = notify_batch(
        campaign_records(spark, tables_dir), subs, as_of, keep=("topic", "partition", "offset", "subscription_id")
    )
    rows = fanout.feedback_rows(valid)
    table_path = table_path or new_run_dir(spark, "feedback-table")
    rows.write.mode("overwrite").option("compression", "zstd").parquet(f"{table_path}/as_of={as_of}")
    return spark.read.schema(rows.schema).parquet(table_path).select(*rows.columns)


def rejected_notifications(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Joined rows (no activity filter) that would break the feedback table's required
    columns, each with the names of its null columns."""
    rows = notify_subscribers_as_written(spark, tables_dir, as_of)
    _, rejected = check_required(rows, NOTIFICATION_COLUMNS)
    return rejected


_NOTIFY_SQL_BODY = (
    "SELECT p.restaurant_id, p.adv_campaign_id, p.adv_campaign_content, p.adv_campaign_owner, "
    "p.adv_campaign_owner_contact, p.adv_campaign_datetime_start, p.adv_campaign_datetime_end, "
    "s.client_id, p.datetime_created, CAST({clock} AS BIGINT) AS trigger_datetime_created "
    "FROM parsed p JOIN subscriptions s ON p.restaurant_id = s.restaurant_id"
)
_ARRIVAL = '(epoch_us(p."timestamp") // 1000000)'
_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in NOTIFICATION_COLUMNS)

# All notifications of records live at the default clock, nulls rejected.
NOTIFY_SUBSCRIBERS_SQL = (
    "WITH " + PARSED_CAMPAIGNS_CTE + ", n AS ("
    + _NOTIFY_SQL_BODY.format(clock=DEFAULT_AS_OF)
    + f" WHERE p.adv_campaign_datetime_start <= {DEFAULT_AS_OF} AND {DEFAULT_AS_OF} <= p.adv_campaign_datetime_end"
    + ") SELECT * FROM n WHERE " + _NOT_NULL
)

# Every record fanned out, whatever its dates, nulls kept.
NOTIFY_SUBSCRIBERS_AS_WRITTEN_SQL = "WITH " + PARSED_CAMPAIGNS_CTE + " " + _NOTIFY_SQL_BODY.format(clock=DEFAULT_AS_OF)

# Notifications of records judged at their own arrival second, with the record position.
ON_ARRIVAL_CTE = (
    PARSED_CAMPAIGNS_CTE + ", n AS ("
    + _NOTIFY_SQL_BODY.replace("SELECT ", 'SELECT p."partition" AS rec_partition, p."offset" AS rec_offset, ', 1).format(
        clock=_ARRIVAL
    )
    + f" WHERE p.adv_campaign_datetime_start <= {_ARRIVAL} AND {_ARRIVAL} <= p.adv_campaign_datetime_end"
    + " AND " + " AND ".join(f"p.{c} IS NOT NULL" for c in NOTIFICATION_COLUMNS if c not in ("client_id", "trigger_datetime_created"))
    + " AND s.client_id IS NOT NULL)"
)
NOTIFY_ON_ARRIVAL_SQL = "WITH " + ON_ARRIVAL_CTE + " SELECT " + ", ".join(NOTIFICATION_COLUMNS) + " FROM n"

# Joined rows with a null required column and the list of null columns.
REJECTED_NOTIFICATIONS_SQL = (
    "WITH " + PARSED_CAMPAIGNS_CTE + ", n AS (" + _NOTIFY_SQL_BODY.format(clock=DEFAULT_AS_OF) + ") "
    "SELECT *, concat_ws(',', "
    + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in NOTIFICATION_COLUMNS)
    + ") AS reason FROM n WHERE NOT (" + _NOT_NULL + ")"
)
