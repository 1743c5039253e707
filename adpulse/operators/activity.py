"""Which campaigns are live, and the instant a run stamps on its notifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clock_column(as_of: int | Column | None) -> Column:
    """The run clock as epoch seconds: a literal, a column, or the query's current time."""
    if as_of is None:
        return F.unix_seconds(F.current_timestamp())
    if isinstance(as_of, Column):
        return as_of.cast("long")
    return F.lit(int(as_of)).cast("long")


def is_active(at: Column) -> Column:
    """start <= at <= end, both ends inclusive; a null bound is never active."""
    start = F.col("adv_campaign_datetime_start")
    end = F.col("adv_campaign_datetime_end")
    return start.isNotNull() & end.isNotNull() & (start <= at) & (at <= end)


def active_campaigns(df: DataFrame, as_of: int | Column | None = None) -> DataFrame:
    """Keep campaign rows whose advertised interval contains the clock.

    Inverted ranges, strings sent as starts and ends given in milliseconds are
    judged as parsed. With ``as_of=None`` the clock is the query's current time,
    which Structured Streaming fixes per micro-batch (and keeps on replay).
    """
    return df.where(is_active(clock_column(as_of)))


def stamp_trigger_time(df: DataFrame, as_of: int | Column | None = None) -> DataFrame:
    """Add ``trigger_datetime_created``: the run clock in epoch seconds."""
    return df.withColumn("trigger_datetime_created", clock_column(as_of))


def arrival_second(ts: Column) -> Column:
    """A record's broker arrival time truncated to whole epoch seconds."""
    return F.unix_seconds(ts)
