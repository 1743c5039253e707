"""Hourly counts of campaign records as streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.campaign_json import parse_campaigns
from adpulse.operators.quality import any_null
from adpulse.schemas import CAMPAIGN_FIELDS

HOUR_MICROS = 3_600_000_000
#: Seconds by which a producer's clock may be ahead of the broker's.
CLOCK_ERROR = 3600


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, independent of the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def arrival_partials(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-batch partial aggregates: (hour counts, distinct (hour, restaurant) pairs)."""
    p = parse_campaigns(records, keep=("timestamp",)).withColumn("hour_start", hour_start(F.col("timestamp")))
    counts = p.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~any_null(CAMPAIGN_FIELDS), F.lit(1))).alias("usable"),
    )
    pairs = p.where(F.col("restaurant_id").isNotNull()).select("hour_start", "restaurant_id").distinct()
    return counts, pairs


def write_arrival_partials(records: DataFrame, root: str, batch_id: int) -> None:
    """Store a micro-batch's partials under its batch id; a replay overwrites them."""
    counts, pairs = arrival_partials(records)
    counts.write.mode("overwrite").parquet(f"{root}/counts/batch_id={batch_id}")
    pairs.write.mode("overwrite").parquet(f"{root}/pairs/batch_id={batch_id}")


def read_hourly_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Combine all batch partials: records, usable records and distinct restaurants per hour.

    Late records simply add to their hour's partials, so none is dropped.
    """
    counts = (
        spark.read.schema("hour_start timestamp, records long, usable long, batch_id long")
        .parquet(f"{root}/counts")
        .groupBy("hour_start")
        .agg(F.sum("records").alias("records"), F.sum("usable").alias("usable"))
    )
    restaurants = (
        spark.read.schema("hour_start timestamp, restaurant_id string, batch_id long")
        .parquet(f"{root}/pairs")
        .select("hour_start", "restaurant_id")
        .distinct()
        .groupBy("hour_start")
        .agg(F.count(F.lit(1)).alias("restaurants"))
    )
    return counts.join(restaurants, "hour_start", "left").select(
        "hour_start", "records", "usable", F.coalesce("restaurants", F.lit(0)).cast("long").alias("restaurants")
    )


def run_hourly_arrivals(
    records_stream: DataFrame, root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Count records per arrival hour as they arrive; results accumulate under ``root``."""
    writer = (
        records_stream.writeStream.foreachBatch(lambda df, batch_id: write_arrival_partials(df, root, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def creation_problem() -> Column:
    """Why a record's ``datetime_created`` cannot be true, judged by its arrival ``timestamp``; null if it can."""
    created, arrived = F.col("datetime_created"), F.unix_seconds("timestamp")
    return (
        F.when(arrived.isNull(), F.lit("no arrival time"))
        .when(created < 0, F.lit("created before 1970"))
        .when(created > arrived + CLOCK_ERROR, F.lit("created after arrival"))
    )


def created_hour_counts(records_stream: DataFrame, watermark: str = "1 hour") -> DataFrame:
    """Campaigns per hour of creation, each hour closed once the watermark passes it.

    Records whose creation time lies further behind the latest seen than the
    watermark allows are dropped as late, as event-time aggregation does. Those
    with a :func:`creation_problem` are left out: one time in milliseconds would
    otherwise move the watermark beyond every later record.
    """
    p = parse_campaigns(records_stream, keep=("timestamp",)).where(F.col("datetime_created").isNotNull() & creation_problem().isNull())
    created = p.select(F.timestamp_seconds(F.col("datetime_created")).alias("created_at"))
    return (
        created.withWatermark("created_at", watermark)
        .groupBy(F.window("created_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("campaigns"))
        .select(F.col("w.start").alias("hour_start"), "campaigns")
    )


def run_creation_quarantine(records_stream: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append the records that :func:`created_hour_counts` leaves out to a Parquet folder, each with the ``reason``."""
    p = parse_campaigns(records_stream, keep=("topic", "partition", "offset", "timestamp")).withColumn("reason", creation_problem())
    writer = (
        p.where(F.col("datetime_created").isNotNull() & F.col("reason").isNotNull())
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_created_hour_counts(
    records_stream: DataFrame, path: str, checkpoint: str, available_now: bool = False, watermark: str = "1 hour"
) -> StreamingQuery:
    """Append each closed hour's count to a Parquet folder."""
    writer = (
        created_hour_counts(records_stream, watermark)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
