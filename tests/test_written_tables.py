"""Jobs that write tables, topics and quarantines: what they leave there, and that a rerun adds nothing."""

import json
import os

import pytest

from adpulse.plans import feedback, notify
from adpulse.schemas import TOPIC_RECORD_SCHEMA
from adpulse.session import new_run_dir
from adpulse.streaming import hourly


@pytest.fixture
def tables_dir(data_root):
    return os.path.join(data_root, "odd")


def test_feedback_rows_of_a_repeated_run_are_not_added_twice(spark, tables_dir):
    table = new_run_dir(spark, "feedback-rows-test")
    once = notify.feedback_rows(spark, tables_dir, table_path=table).count()
    assert notify.feedback_rows(spark, tables_dir, table_path=table).count() == once > 0
    notify.feedback_rows(spark, tables_dir, as_of=notify.DEFAULT_AS_OF + 1, table_path=table)
    assert spark.read.parquet(table).where(f"as_of = {notify.DEFAULT_AS_OF}").count() == once


def test_rejects_and_unknown_replies_are_quarantined(spark, tables_dir):
    rejected, unknown = new_run_dir(spark, "rejected-test"), new_run_dir(spark, "unknown-test")
    notify.notify_on_arrival(spark, tables_dir, rejected)
    assert spark.read.parquet(rejected).where("reason is null or reason = ''").count() == 0
    feedback.merge_feedback_replies(spark, tables_dir, unknown)
    ids = {r.id for r in spark.read.parquet(f"{tables_dir}/feedback_log.parquet").select("id").collect()}
    replies = spark.read.parquet(f"{tables_dir}/feedback_replies.parquet").select("feedback_id").collect()
    assert spark.read.parquet(unknown).count() == sum(r.feedback_id not in ids for r in replies)


def test_one_impossible_creation_time_closes_no_later_hour(spark):
    """Batches of campaigns an hour apart; the first holds times in milliseconds and of the far past, made up for the test."""
    import datetime as dt

    start = 1773576000

    def run(with_bad):
        folder = new_run_dir(spark, "hours-test")
        for batch in range(5):
            arrived = start + batch * 3600 + 60
            created = [arrived - 30] * (batch + 1) + ([start * 1000, -(2**63)] if with_bad and not batch else [])
            rows = [(None, json.dumps({"datetime_created": c}).encode(), "t", 0, i + 100 * batch, dt.datetime.fromtimestamp(arrived, dt.timezone.utc), 0)
                    for i, c in enumerate(created)]
            spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
            stream = spark.readStream.schema(TOPIC_RECORD_SCHEMA).parquet(f"{folder}/topic")
            hourly.run_created_hour_counts(stream, f"{folder}/counts", f"{folder}/counts-checkpoint", True).awaitTermination()
            hourly.run_creation_quarantine(stream, f"{folder}/bad", f"{folder}/bad-checkpoint", True).awaitTermination()
        counts = spark.read.schema("hour_start timestamp, campaigns long").parquet(f"{folder}/counts")
        return sorted(tuple(r) for r in counts.collect()), sorted(r.reason for r in spark.read.parquet(f"{folder}/bad").collect())

    clean, none = run(False)
    assert [n for _, n in clean][:2] == [1, 2] and not none
    assert run(True) == (clean, ["created after arrival", "created before 1970"])
