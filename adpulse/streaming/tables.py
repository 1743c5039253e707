"""Streaming maintenance of the subscription and feedback tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.schemas import FEEDBACK_COLUMNS, SUBSCRIPTION_COLUMNS
from adpulse.streaming.upserts import COMPACT_EVERY, compact, create_table, read_base, read_merged, write_changes

SUBSCRIPTION_PAYLOAD = ("op", "client_id", "restaurant_id")
NOTIFICATION_CARRIED = [c for c in FEEDBACK_COLUMNS if c != "id"]


def create_subscription_table(subscriptions: DataFrame, root: str) -> None:
    """Start the maintained table from the base subscriptions (no change applied yet)."""
    create_table(
        subscriptions.select(
            "id", F.lit(None).cast("long").alias("version"), F.lit("insert").alias("op"), "client_id", "restaurant_id"
        ),
        root,
        "id",
        SUBSCRIPTION_PAYLOAD,
    )


def apply_change_batch(spark: SparkSession, changes: DataFrame, root: str, batch_id: int, compact_every: int = COMPACT_EVERY) -> None:
    """Record a micro-batch of the change feed: per id the greatest change_id wins, and a
    change not newer than the one already applied has no effect."""
    if batch_id and batch_id % compact_every == 0:
        compact(spark, root, "id", SUBSCRIPTION_PAYLOAD, batch_id)
    updates = changes.select("id", F.col("change_id").alias("version"), *SUBSCRIPTION_PAYLOAD)
    write_changes(updates, root, "id", SUBSCRIPTION_PAYLOAD, batch_id)


def read_subscription_table(spark: SparkSession, root: str) -> DataFrame:
    """The current subscription rows of a maintained table."""
    return read_merged(spark, root, "id", SUBSCRIPTION_PAYLOAD).where(F.col("op") == "insert").select(*SUBSCRIPTION_COLUMNS)


def run_subscription_changes(
    spark: SparkSession, changes_stream: DataFrame, root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Apply the change feed to the table as changes arrive; the checkpoint keeps progress."""
    writer = (
        changes_stream.writeStream.foreachBatch(lambda df, batch_id: apply_change_batch(spark, df, root, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def create_feedback_table(feedback_log: DataFrame, root: str) -> None:
    """Start the maintained feedback table from the logged notifications."""
    create_table(
        feedback_log.select(
            "id",
            *NOTIFICATION_CARRIED,
            F.lit(None).cast("struct<received_at:timestamp,feedback:string>").alias("version"),
            F.lit(None).cast("string").alias("reply"),
        ),
        root,
        "id",
        ("reply",),
    )


def apply_reply_batch(
    spark: SparkSession, replies: DataFrame, root: str, quarantine_root: str, batch_id: int, compact_every: int = COMPACT_EVERY
) -> None:
    """Record a micro-batch of replies: each notification keeps its latest non-null reply
    (ties to the greatest text). Every reply to an unknown or null id goes to the quarantine as it came."""
    if batch_id and batch_id % compact_every == 0:
        compact(spark, root, "id", ("reply",), batch_id, insert_new=False)
    asked = replies.select(F.col("feedback_id").alias("id")).distinct()
    known = read_base(spark, root).select("id").join(asked, "id", "left_semi")
    replies.join(known, replies["feedback_id"] == known["id"], "left_anti").write.mode("overwrite").parquet(
        f"{quarantine_root.rstrip('/')}/batch_id={batch_id}")
    updates = replies.where(F.col("feedback").isNotNull()).select(
        F.col("feedback_id").alias("id"),
        F.struct("received_at", "feedback").alias("version"),
        F.col("feedback").alias("reply"),
    )
    write_changes(updates, root, "id", ("reply",), batch_id)


def read_feedback_table(spark: SparkSession, root: str) -> DataFrame:
    """The maintained feedback rows, each with its latest reply applied."""
    return (
        read_merged(spark, root, "id", ("reply",), insert_new=False)
        .withColumn("feedback", F.coalesce(F.col("reply"), F.col("feedback")))
        .select(*FEEDBACK_COLUMNS)
    )


def run_feedback_replies(
    spark: SparkSession, replies_stream: DataFrame, root: str, quarantine_root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Fold replies into the feedback table as they arrive."""
    writer = (
        replies_stream.writeStream.foreachBatch(
            lambda df, batch_id: apply_reply_batch(spark, df, root, quarantine_root, batch_id)
        )
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
