"""Fan-out of campaign records to subscribers, and shaping of the result.

The join on ``restaurant_id`` multiplies every record by the restaurant's
subscription rows, so a popular restaurant makes one join key carry a large
share of the output. :func:`match_subscribers` therefore splits hot keys:
subscription rows of a restaurant holding more than ``bucket_rows`` rows are
spread over several buckets by a hash of their id, and each campaign record of
that restaurant is sent to every bucket. Likewise, when the campaign side is a
batch frame, records of a restaurant publishing more than ``bucket_rows``
records are spread over buckets and the matching subscription rows repeated.
A restaurant with fewer rows on either side can still make very many
notifications; its records are then spread so that no bucket makes more than
``bucket_pairs``. Each (restaurant, campaign bucket, subscription bucket) then
forms one join task of bounded size. The table of hot keys is small: it grows with
the rows and notifications divided by these bounds; cold keys join with a single bucket and no repetition, and with no
hot key at all the join is a plain shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.schemas import NOTIFICATION_COLUMNS

# Rows per key and side above which a key is split over several join tasks.
DEFAULT_BUCKET_ROWS = 200_000
# Joined rows per key above which its left side is split over several join tasks.
DEFAULT_BUCKET_PAIRS = 5_000_000
# Campaign bytes up to which a (persisted, measured) campaign frame is broadcast.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# Most hot keys brought to the driver and broadcast (a few MB); more are joined by a shuffle.
MAX_BROADCAST_HOT_KEYS = 100_000


def _key_rows(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def _buckets(rows: str, bucket_rows: int) -> Column:
    """The buckets that a key with so many rows needs, null for one."""
    return F.when(F.col(rows) > bucket_rows, F.ceil(F.col(rows) / F.lit(bucket_rows)).cast("int"))


def skew_split_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_identity: Sequence[str],
    right_identity: Sequence[str],
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    split_left: bool | None = None,
    bucket_pairs: int = DEFAULT_BUCKET_PAIRS,
) -> DataFrame:
    """Inner equi-join on ``key`` that spreads hot keys over several tasks.

    Hot keys are found first, in a small job of their own: a key is hot on a
    side when it has more than ``bucket_rows`` rows there, and on the left also when
    it makes more than ``bucket_pairs`` joined rows. Up to ``MAX_BROADCAST_HOT_KEYS`` of them are
    brought to the driver and broadcast; a larger table is joined by a shuffle.
    Without hot keys this is a plain join. Rows are
    assigned to buckets by a hash of their identity columns, so a recomputed
    partition lands in the same buckets after an executor loss.
    ``split_left`` defaults to splitting the left side only for batch frames
    (a streaming side cannot be counted ahead of its micro-batch).
    """
    if split_left is None:
        split_left = not left.isStreaming
    hot = _key_rows(right, key, "_r")
    if split_left:
        hot = _key_rows(left, key, "_l").join(hot, key, "full_outer")
        by_pairs = F.least("_l", F.ceil(F.col("_l") * F.col("_r").cast("double") / F.lit(bucket_pairs)))
        by_pairs = F.when(by_pairs > 1, by_pairs.cast("int"))
        hot = hot.select(key, F.greatest(_buckets("_l", bucket_rows), by_pairs).alias("_lb"), _buckets("_r", bucket_rows).alias("_rb"))
    else:
        hot = hot.select(key, F.lit(None).cast("int").alias("_lb"), _buckets("_r", bucket_rows).alias("_rb"))
    hot = hot.where("_lb is not null or _rb is not null")
    hot_rows = hot.limit(MAX_BROADCAST_HOT_KEYS + 1).collect()
    lhs = left.where(F.col(key).isNotNull())
    rhs = right.where(F.col(key).isNotNull())
    if not hot_rows:
        return lhs.join(rhs, key, "inner")
    if len(hot_rows) <= MAX_BROADCAST_HOT_KEYS:
        hot = F.broadcast(left.sparkSession.createDataFrame(hot_rows, hot.schema))
    # Beyond the bound the hot-key table stays distributed and is joined by a shuffle.

    def buckets(df: DataFrame) -> DataFrame:
        return df.join(hot, key, "left").withColumns(
            {"_lb": F.coalesce(F.col("_lb"), F.lit(1)), "_rb": F.coalesce(F.col("_rb"), F.lit(1))}
        )

    lhs = buckets(lhs).withColumns(
        {
            "_lk": F.pmod(F.xxhash64(*left_identity), F.col("_lb").cast("long")),
            "_rk": F.explode(F.sequence(F.lit(0).cast("long"), F.col("_rb").cast("long") - 1)),
        }
    ).drop("_lb", "_rb")
    rhs = buckets(rhs).withColumns(
        {
            "_rk": F.pmod(F.xxhash64(*right_identity), F.col("_rb").cast("long")),
            "_lk": F.explode(F.sequence(F.lit(0).cast("long"), F.col("_lb").cast("long") - 1)),
        }
    ).drop("_lb", "_rb")
    return lhs.join(rhs, [key, "_lk", "_rk"], "inner").drop("_lk", "_rk")


def match_subscribers(
    campaigns: DataFrame,
    subscriptions: DataFrame,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    campaign_identity: Sequence[str] = ("topic", "partition", "offset"),
    split_campaigns: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per (campaign record, subscription row) with equal restaurant_id.

    Ids compare exactly, case and white space included; null ids match nothing.
    Repeated records and repeated subscriptions multiply, as an inner join does.
    The subscription ``id`` is kept as ``subscription_id``, and the subscription
    columns named in ``carry`` ride along (features attached to subscriptions
    before the fan-out reach its rows without another shuffle).

    Subscription rows of popular restaurants are always split into buckets.
    Counting campaign records per restaurant would mean parsing the topic a
    second time, so by default the campaign side of a hot restaurant is split
    by adaptive execution's skew-join handling instead, which cuts an oversized
    shuffle partition of that side into pieces at run time
    (``spark.sql.adaptive.skewJoin.enabled``); pass ``split_campaigns=True`` to
    split it explicitly.
    """
    subs = subscriptions.select(
        F.col("id").alias("subscription_id"), "client_id", "restaurant_id", *carry
    )
    return skew_split_join(
        campaigns,
        subs,
        "restaurant_id",
        campaign_identity,
        ("subscription_id",),
        bucket_rows,
        split_campaigns,
    )


def campaign_bytes(campaigns: DataFrame) -> int:
    """Approximate in-memory size of a campaign frame: the bytes of its text columns
    plus a fixed allowance per row. One aggregation; persist the frame first."""
    text = [c for c, t in campaigns.dtypes if t == "string"]
    size = F.lit(64)
    for c in text:
        size = size + F.coalesce(F.octet_length(F.col(c)), F.lit(0))
    total = campaigns.agg(F.sum(size)).first()[0]
    return int(total or 0)


def match_subscribers_measured(
    campaigns: DataFrame,
    subscriptions: DataFrame,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    campaign_identity: Sequence[str] = ("topic", "partition", "offset"),
) -> DataFrame:
    """:func:`match_subscribers` for a bounded campaign frame, such as one micro-batch.

    The campaigns are measured first (persist them beforehand). When they fit in
    ``broadcast_bytes`` they are broadcast and the subscription table is
    scanned in parallel with no shuffle at all, so a popular restaurant's
    subscribers stay spread over the scan's tasks. Larger frames use the
    bucketed shuffle join.
    """
    if campaign_bytes(campaigns) <= broadcast_bytes:
        subs = subscriptions.select(
            F.col("id").alias("subscription_id"), "client_id", "restaurant_id"
        ).where(F.col("restaurant_id").isNotNull())
        # The fan-out inherits the scan's partitions. A table small enough to be
        # read by fewer tasks than the cluster has cores is spread out first;
        # large tables already scan in parallel and are left alone.
        parallelism = subs.sparkSession.sparkContext.defaultParallelism
        if subs.rdd.getNumPartitions() < parallelism:
            subs = subs.repartition(parallelism)
        return subs.join(F.broadcast(campaigns.where(F.col("restaurant_id").isNotNull())), "restaurant_id")
    return match_subscribers(campaigns, subscriptions, bucket_rows, campaign_identity, split_campaigns=True)


def project_notifications(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The ten notification columns in their canonical order, plus any kept columns."""
    return df.select(*NOTIFICATION_COLUMNS, *keep)


def notification_id(topic: str = "topic", partition: str = "partition", offset: str = "offset",
                    subscription_id: str = "subscription_id"):
    """A stable, unique string id of a notification.

    A topic record is identified by (topic, partition, offset) and meets each
    subscription row at most once, so the four values identify the row, and a
    replayed batch reproduces them.
    """
    return F.concat_ws(
        ":",
        F.col(topic),
        F.col(partition).cast("string"),
        F.col(offset).cast("string"),
        F.col(subscription_id).cast("string"),
    )


def feedback_rows(df: DataFrame) -> DataFrame:
    """Notifications shaped as feedback table rows: an id, the ten columns, null feedback.

    ``df`` must carry topic, partition, offset and subscription_id.
    """
    return df.select(
        notification_id().alias("id"),
        *NOTIFICATION_COLUMNS,
        F.lit(None).cast("string").alias("feedback"),
    )
