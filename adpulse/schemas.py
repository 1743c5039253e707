"""Column layouts shared by every job.

Instants inside campaign JSON and in the feedback table are Unix epoch seconds
(64-bit). Topic records carry the standard Kafka record layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five text fields and the three instants of a campaign message, in message order.
CAMPAIGN_STRING_FIELDS = (
    "restaurant_id",
    "adv_campaign_id",
    "adv_campaign_content",
    "adv_campaign_owner",
    "adv_campaign_owner_contact",
)
CAMPAIGN_TIME_FIELDS = (
    "adv_campaign_datetime_start",
    "adv_campaign_datetime_end",
    "datetime_created",
)
CAMPAIGN_FIELDS = CAMPAIGN_STRING_FIELDS + CAMPAIGN_TIME_FIELDS

CAMPAIGN_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in CAMPAIGN_STRING_FIELDS]
    + [T.StructField(name, T.LongType()) for name in CAMPAIGN_TIME_FIELDS]
)

# A notification: the campaign fields with the client slotted in before
# datetime_created, then the instant the delivering run stamped on it.
NOTIFICATION_COLUMNS = (
    "restaurant_id",
    "adv_campaign_id",
    "adv_campaign_content",
    "adv_campaign_owner",
    "adv_campaign_owner_contact",
    "adv_campaign_datetime_start",
    "adv_campaign_datetime_end",
    "client_id",
    "datetime_created",
    "trigger_datetime_created",
)

NOTIFICATION_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.LongType()
            if name in CAMPAIGN_TIME_FIELDS or name == "trigger_datetime_created"
            else T.StringType(),
        )
        for name in NOTIFICATION_COLUMNS
    ]
)

# The feedback table: a surrogate key, the notification, and the client's reaction.
FEEDBACK_COLUMNS = ("id",) + NOTIFICATION_COLUMNS + ("feedback",)

SUBSCRIPTION_COLUMNS = ("id", "client_id", "restaurant_id")

SUBSCRIPTION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("restaurant_id", T.StringType()),
    ]
)

# Kafka's source record layout; file-backed topics use the same columns.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The reactions a client can send, as normalised status words.
FEEDBACK_STATUSES = ("opened", "clicked", "ignored", "unsubscribed")
