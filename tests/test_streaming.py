"""Streaming jobs: any batching gives the batch result, replays add nothing, restarts resume."""

import os

import pytest
from pyspark.sql import functions as F
from adpulse.plans import subscriptions as subplans
from adpulse.session import new_run_dir
from adpulse.streaming import tables


def split_topic(spark, tables_dir, folder, pieces):
    """Copy the topic into several files so a file stream sees several micro-batches."""
    records = spark.read.parquet(f"{tables_dir}/campaign_topic.parquet")
    for i in range(pieces):
        records.where(F.pmod(F.col("offset"), F.lit(pieces)) == i).coalesce(1).write.mode("append").parquet(folder)


def test_change_feed_in_batches_and_replayed(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(tables_dir):
        tables_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    run = new_run_dir(spark, "changes-test")
    changes = spark.read.parquet(f"{tables_dir}/subscription_changes.parquet")
    for i in range(3):
        changes.where(F.pmod(F.col("change_id"), F.lit(3)) == i).coalesce(1).write.mode("append").parquet(f"{run}/feed")
    tables.create_subscription_table(spark.read.parquet(f"{tables_dir}/subscriptions.parquet"), f"{run}/table")
    stream = spark.readStream.schema(changes.schema).option("maxFilesPerTrigger", 1).parquet(f"{run}/feed")
    tables.run_subscription_changes(spark, stream, f"{run}/table", f"{run}/ck", available_now=True).awaitTermination()
    expected = subplans.apply_subscription_changes(spark, tables_dir)
    got = tables.read_subscription_table(spark, f"{run}/table")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # Applying the whole feed again changes nothing.
    tables.apply_change_batch(spark, changes, f"{run}/table", batch_id=3)
    again = tables.read_subscription_table(spark, f"{run}/table")
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def _subscriptions(spark, run, compact_every):
    """A made-up table with a base of two rows and three batches of changes."""
    tables.create_subscription_table(spark.createDataFrame([(1, "a", "r"), (2, "b", "r")], "id long, client_id string, restaurant_id string"), f"{run}/table")
    schema = "change_id long, op string, id long, client_id string, restaurant_id string"
    batches = [[(4, "insert", 3, "c", "r"), (2, "delete", 1, None, None)], [(3, "insert", 4, "d", "r")], [(1, "insert", 3, "old", "r"), (5, "delete", 4, None, None)]]
    frames = [spark.createDataFrame(rows, schema) for rows in batches]
    for i, frame in enumerate(frames):
        tables.apply_change_batch(spark, frame, f"{run}/table", i, compact_every)
    return frames


@pytest.mark.parametrize("compact_every", [1, 2, 100])
def test_interrupted_batches_and_compactions_lose_nothing(spark, compact_every):
    run = new_run_dir(spark, "upsert-test")
    frames = _subscriptions(spark, run, compact_every)
    rows = lambda: sorted(map(tuple, tables.read_subscription_table(spark, f"{run}/table").collect()))
    assert rows() == [(2, "b", "r"), (3, "c", "r")]
    # A compaction that broke off has files but no mark of completion; a replayed batch replaces its own folder.
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{run}/table/base/before_batch=7")
    assert rows() == [(2, "b", "r"), (3, "c", "r")]
    tables.apply_change_batch(spark, frames[2], f"{run}/table", 2, compact_every)
    assert rows() == [(2, "b", "r"), (3, "c", "r")]


def test_every_reply_to_an_unknown_id_is_quarantined(spark):
    run = new_run_dir(spark, "quarantine-test")
    log = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "feedback_log.parquet"))
    tables.create_feedback_table(log, f"{run}/table")
    known = log.first().id
    # Replies made up for the test.
    rows = [(-5, "x", "good"), (-5, "y", "bad"), (-5, "x", None), (None, "z", "lost"), (known, "x", "seen")]
    replies = spark.createDataFrame(rows, "feedback_id long, client_id string, feedback string").withColumn("received_at", F.current_timestamp())
    for _ in range(2):
        tables.apply_reply_batch(spark, replies, f"{run}/table", f"{run}/quarantine", 0)
    left = spark.read.parquet(f"{run}/quarantine").select("feedback_id", "client_id", "feedback").collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, rows[:4]))
    table = tables.read_feedback_table(spark, f"{run}/table")
    assert table.count() == log.count() and table.where(F.col("id") == known).first().feedback == "seen"
