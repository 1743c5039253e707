"""Publishing triggers from the feedback table itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.campaign_json import encode_notifications
from adpulse.sources.topic import TopicSource
from adpulse.streaming.delivery import publish_batch


def run_logged_triggers(feedback: DataFrame, target: TopicSource, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Publish one trigger per notification that the feedback table, read as a stream, holds.

    Rows equal in all but id and feedback are one notification. The query's state keeps
    a digest of each one published, and its checkpoint what has been read: after a stop it
    goes on with what was stored but not published. A topic that can't overwrite may get
    the messages of the batch that was cut off again.
    """
    messages = encode_notifications(feedback).withColumn("digest", F.unhex(F.sha2("value", 256)))
    writer = messages.dropDuplicates(["digest"]).select("value").writeStream.foreachBatch(
        lambda df, batch_id: publish_batch(df, batch_id, target)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
