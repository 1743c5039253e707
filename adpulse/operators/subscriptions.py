"""Maintaining the subscription table from its change feed.

A change is (change_id, op, id, client_id, restaurant_id, changed_at). Changes
apply in change_id order: an insert sets the row with that id, a delete removes
it. Copies of a change (same change_id) apply once. The final state of an id is
therefore decided by its change with the greatest change_id alone, which one
aggregation per id finds without sorting the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.schemas import SUBSCRIPTION_COLUMNS


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (copies of a change are identical)."""
    return changes.dropDuplicates(["change_id"])


def last_change_per_id(changes: DataFrame, until: Column | None = None) -> DataFrame:
    """Per id, the op and values of its greatest change_id (optionally among changes
    with changed_at <= ``until``)."""
    if until is not None:
        changes = changes.where(F.col("changed_at") <= until)
    last = F.max(F.struct("change_id", "op", "client_id", "restaurant_id")).alias("_c")
    return changes.groupBy("id").agg(last).select(
        "id",
        F.col("_c.op").alias("_op"),
        F.col("_c.client_id").alias("_client_id"),
        F.col("_c.restaurant_id").alias("_restaurant_id"),
    )


def apply_changes(subscriptions: DataFrame, changes: DataFrame, until: Column | None = None) -> DataFrame:
    """The subscription table after applying the change feed; values kept verbatim."""
    last = last_change_per_id(changes, until)
    merged = subscriptions.select(*SUBSCRIPTION_COLUMNS).join(last, "id", "full_outer")
    return merged.where(F.col("_op").isNull() | (F.col("_op") == "insert")).select(
        "id",
        F.when(F.col("_op").isNull(), F.col("client_id")).otherwise(F.col("_client_id")).alias("client_id"),
        F.when(F.col("_op").isNull(), F.col("restaurant_id")).otherwise(F.col("_restaurant_id")).alias("restaurant_id"),
    )


def diff_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids added, removed or changed between two versions of the table, with after values."""
    b = before.select("id", F.col("client_id").alias("_bc"), F.col("restaurant_id").alias("_br"), F.lit(1).alias("_b"))
    a = after.select("id", "client_id", "restaurant_id", F.lit(1).alias("_a"))
    j = b.join(a, "id", "full_outer")
    change = (
        F.when(F.col("_b").isNull(), F.lit("added"))
        .when(F.col("_a").isNull(), F.lit("removed"))
        .when(
            ~F.col("_bc").eqNullSafe(F.col("client_id")) | ~F.col("_br").eqNullSafe(F.col("restaurant_id")),
            F.lit("changed"),
        )
    )
    return j.select("id", change.alias("change"), "client_id", "restaurant_id").where(F.col("change").isNotNull())


def subscription_versions(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state each subscription id had, with the span of capture time it held.

    The state at instant t is decided by the greatest change_id among changes
    captured at or before t. Rows: id, client_id, restaurant_id, valid_from
    (null: since the beginning), valid_to (exclusive; null: still current).
    Deleted states give no row. Per-id windows are small: an id sees few changes.
    """
    ch = distinct_changes(changes)
    instants = ch.groupBy("id", "changed_at").agg(
        F.max(F.struct("change_id", "op", "client_id", "restaurant_id")).alias("_c")
    )
    w = Window.partitionBy("id").orderBy("changed_at")
    states = instants.select(
        "id",
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(w).alias("valid_to"),
        F.max("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_s"),
    )
    changed = states.where(F.col("_s.op") == "insert").select(
        "id",
        F.col("_s.client_id").alias("client_id"),
        F.col("_s.restaurant_id").alias("restaurant_id"),
        "valid_from",
        "valid_to",
    )
    first = ch.groupBy("id").agg(F.min("changed_at").alias("valid_to"))
    base = subscriptions.select(*SUBSCRIPTION_COLUMNS).join(first, "id", "left").select(
        *SUBSCRIPTION_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to"
    )
    return base.unionByName(changed)


def held_at(valid_from: Column, valid_to: Column, t: Column) -> Column:
    """True when instant ``t`` falls inside [valid_from, valid_to), nulls open."""
    return (valid_from.isNull() | (valid_from <= t)) & (valid_to.isNull() | (t < valid_to))
