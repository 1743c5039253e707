"""Operators over the raw record log of a topic: offsets, retries and resume points."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.fanout import skew_split_join

# Offsets per block when scanning a partition's offsets for gaps.
OFFSET_BLOCK = 1 << 20


def offset_gaps(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Maximal runs of absent offsets between each partition's least and greatest offset.

    A topic partition can hold billions of records, so offsets are not sorted per
    partition in one task: each block of ``block`` consecutive offsets is scanned
    on its own, and a second pass over one summary row per block finds gaps
    that cross block edges.
    """
    offs = records.select("topic", "partition", "offset").withColumn(
        "_blk", F.floor(F.col("offset") / F.lit(block))
    )
    w_in = Window.partitionBy("topic", "partition", "_blk").orderBy("offset")
    inner = (
        offs.withColumn("_next", F.lead("offset").over(w_in))
        .where(F.col("_next") > F.col("offset") + 1)
        .select("topic", "partition", (F.col("offset") + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"))
    )
    blocks = offs.groupBy("topic", "partition", "_blk").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    w_blk = Window.partitionBy("topic", "partition").orderBy("_blk")
    across = (
        blocks.withColumn("_next", F.lead("_lo").over(w_blk))
        .where(F.col("_next") > F.col("_hi") + 1)
        .select("topic", "partition", (F.col("_hi") + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"))
    )
    return inner.unionByName(across).withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def first_copies(records: DataFrame) -> DataFrame:
    """One row per distinct non-null value: the earliest record carrying it and the copy count.

    Records are ordered by (timestamp, partition, offset). The aggregation
    combines map-side, so a payload repeated millions of times (a heartbeat)
    still shuffles one partial row per map task.
    """
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(
            F.col("_first.partition").alias("partition"),
            F.col("_first.offset").alias("offset"),
            F.col("_first.timestamp").alias("timestamp"),
            "copies",
            "value",
        )
    )


def repeated_records(records: DataFrame, bucket_rows: int = 200_000) -> DataFrame:
    """Records whose value repeats an earlier record's value byte for byte.

    Each record is matched with the first copy of its value; a hot value is
    spread over several join tasks by :func:`skew_split_join`.
    """
    firsts = first_copies(records).where(F.col("copies") > 1).select(
        "value", F.col("partition").alias("original_partition"), F.col("offset").alias("original_offset")
    )
    recs = records.where(F.col("value").isNotNull()).select("value", "topic", "partition", "offset")
    joined = skew_split_join(
        recs, firsts, "value", ("topic", "partition", "offset"), ("original_partition", "original_offset"), bucket_rows
    )
    return joined.where(
        (F.col("partition") != F.col("original_partition")) | (F.col("offset") != F.col("original_offset"))
    ).select("partition", "offset", "original_partition", "original_offset")


def resume_offsets(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per (topic, partition) of the records, the offset a restarted job resumes at.

    That is the end offset of the committed batch with the greatest batch id, or
    the least offset present when nothing was committed.
    """
    committed = (
        commits.where(F.col("committed_at").isNotNull())
        .groupBy("topic", "partition")
        .agg(F.max_by("end_offset", "batch_id").alias("_resume"))
    )
    least = records.groupBy("topic", "partition").agg(F.min("offset").alias("_least"))
    return least.join(committed, ["topic", "partition"], "left").select(
        "topic", "partition", F.coalesce("_resume", "_least").alias("resume_offset")
    )


def pending_records(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Records at or after their partition's resume offset: what a restart must still read.

    The resume table has one row per topic partition, a count fixed by the
    topic's configuration, so it is broadcast.
    """
    resume = F.broadcast(resume_offsets(records, commits))
    return records.join(resume, ["topic", "partition"]).where(F.col("offset") >= F.col("resume_offset")).drop(
        "resume_offset"
    )


def kafka_starting_offsets(resume: DataFrame) -> str:
    """Kafka's ``startingOffsets`` JSON for the resume offsets of :func:`resume_offsets`.

    Restarts the notification job from the offset log when its checkpoint is
    lost: every partition resumes at the end of its last committed batch, so no
    committed record is delivered again. The frame has one row per topic
    partition, a number fixed by the topic's configuration, so it is collected.
    """
    offsets: dict[str, dict[str, int]] = {}
    for row in resume.select("topic", "partition", "resume_offset").collect():
        offsets.setdefault(row.topic, {})[str(row.partition)] = int(row.resume_offset)
    return json.dumps(offsets, sort_keys=True)
