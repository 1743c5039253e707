"""Operators over the feedback table and the replies clients send."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.feedback_text import is_blank
from adpulse.schemas import FEEDBACK_COLUMNS

# Columns that identify a delivered notification: everything but the key and the reaction.
DELIVERY_COLUMNS = [c for c in FEEDBACK_COLUMNS if c not in ("id", "feedback")]


def latest_replies(replies: DataFrame) -> DataFrame:
    """Per feedback_id, the text of its latest non-null reply (ties to the greatest text).

    Exact repeats of a reply change nothing, so no deduplication pass is needed.
    """
    return (
        replies.where(F.col("feedback").isNotNull())
        .groupBy("feedback_id")
        .agg(F.max(F.struct("received_at", "feedback")).alias("_r"))
        .select(F.col("feedback_id").alias("id"), F.col("_r.feedback").alias("_reply"))
    )


def merge_replies(feedback_log: DataFrame, replies: DataFrame) -> DataFrame:
    """The feedback table with each notification's feedback replaced by its latest reply.

    Replies naming unknown ids find no row and so change nothing; see
    :func:`unknown_replies` for their quarantine.
    """
    return (
        feedback_log.join(latest_replies(replies), "id", "left")
        .withColumn("feedback", F.coalesce(F.col("_reply"), F.col("feedback")))
        .select(*FEEDBACK_COLUMNS)
    )


def unknown_replies(feedback_log: DataFrame, replies: DataFrame) -> DataFrame:
    """Replies naming no logged notification."""
    return replies.join(feedback_log.select(F.col("id").alias("feedback_id")), "feedback_id", "left_anti")


def group_deliveries(feedback_log: DataFrame) -> DataFrame:
    """One row per distinct delivered notification (rows equal but for id and feedback).

    Carries the least id, all ids ascending, the row count, the feedback of the
    least id, and that of the least id with non-blank feedback.
    """
    first_answered = F.min(F.when(~is_blank(F.col("feedback")), F.struct("id", "feedback")))
    return feedback_log.groupBy(*DELIVERY_COLUMNS).agg(
        F.min("id").alias("keep_id"),
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.count(F.lit(1)).alias("copies"),
        F.min_by("feedback", "id").alias("_first_feedback"),
        first_answered.alias("_answered"),
    )


def dedupe_deliveries(feedback_log: DataFrame) -> DataFrame:
    """The feedback table with one row per delivered notification, keeping feedback received."""
    first_answered = F.min(F.when(~is_blank(F.col("feedback")), F.struct("id", "feedback")))
    g = feedback_log.groupBy(*DELIVERY_COLUMNS).agg(
        F.min("id").alias("id"),
        F.min_by("feedback", "id").alias("_first_feedback"),
        first_answered.alias("_answered"),
    )
    return g.withColumn("feedback", F.coalesce(F.col("_answered.feedback"), F.col("_first_feedback"))).select(
        *FEEDBACK_COLUMNS
    )
