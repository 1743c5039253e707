"""Which words of campaign texts go with clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.feedback_text import feedback_status
from adpulse.session import materialise
from adpulse.sources.tables import read_table

#: Letters, combining marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def word_index(texts: DataFrame, text: str) -> DataFrame:
    """``digest, words``: the distinct lower-case words of each distinct text."""
    return texts.select(text).where(F.col(text).isNotNull()).distinct().select(
        F.sha2(text, 256).alias("digest"), F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))).alias("words"))


def wording_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, the campaigns and notifications whose text holds it, and how many of those were clicked.

    Texts are read once each, however many notifications carry them. Notifications are
    first counted per campaign and text, and words last, which combines each task's rows
    for a common word before they meet.
    """
    log = read_table(spark, tables_dir, "feedback_log")
    clicked = F.when(feedback_status(F.col("feedback")) == "clicked", 1)
    sent = materialise(
        log.groupBy("restaurant_id", "adv_campaign_id", "adv_campaign_content").agg(F.count(F.lit(1)).alias("sent"), F.count(clicked).alias("clicked")),
        "notifications-by-text")
    counts = sent.select("restaurant_id", "adv_campaign_id", F.sha2("adv_campaign_content", 256).alias("digest"), "sent", "clicked")
    found = counts.join(word_index(sent, "adv_campaign_content"), "digest").select("restaurant_id", "adv_campaign_id", F.explode("words").alias("word"), "sent", "clicked")
    campaigns = found.groupBy("word", "restaurant_id", "adv_campaign_id").agg(F.sum("sent").alias("sent"), F.sum("clicked").alias("clicked"))
    return campaigns.groupBy("word").agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("sent").alias("notifications"), F.sum("clicked").alias("clicked"),
    ).withColumn("click_rate", F.col("clicked") / F.col("notifications"))


# The same with every notification's words listed.
WORDING_RESPONSE_SQL = (
    "WITH w AS (SELECT restaurant_id, adv_campaign_id, feedback, "
    r"unnest(list_distinct(regexp_extract_all(lower(adv_campaign_content), '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM feedback_log) "
    "SELECT word, count(DISTINCT (restaurant_id, adv_campaign_id)) AS campaigns, count(*) AS notifications, "
    r"count(*) FILTER (WHERE lower(regexp_replace(feedback, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'clicked') AS clicked, "
    r"count(*) FILTER (WHERE lower(regexp_replace(feedback, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'clicked') / count(*) AS click_rate "
    "FROM w GROUP BY word"
)
