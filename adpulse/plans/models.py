"""Learning jobs: who will engage with a notification, and who is about to unsubscribe.

Both are logistic regressions over features aggregated from the feedback
table. Every feature is a grouped aggregate joined back by key, so the
feature tables grow with the number of clients and restaurants and are
shuffled, not gathered. Only two scalars reach the driver: the overall
engagement rate (the prior of the smoothed rates) and the cut-off instant of
the unsubscribe model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.feedback_text import feedback_status
from adpulse.operators.learning import (
    area_under_roc,
    engagement_label,
    fit_classifier,
    held_out,
    positive_probability,
    smoothed_rate,
)
from adpulse.plans.notify import DEFAULT_AS_OF, campaign_records, notify_batch
from adpulse.session import materialise
from adpulse.sources.tables import read_table

DAY_SECONDS = 86400

ENGAGEMENT_FEATURES = (
    "hour_sin", "hour_cos", "weekend", "campaign_hours", "campaign_age_hours", "content_length",
    "client_rate", "restaurant_rate", "client_deliveries", "client_subscriptions",
)

RISK_FEATURES = (
    "pair_deliveries", "client_deliveries", "client_daily_load", "pair_engaged_rate", "pair_ignored_share",
    "pair_comments", "hours_since_last", "client_subscriptions",
)


def _log1p(c: Column) -> Column:
    return F.log1p(F.greatest(c.cast("double"), F.lit(0.0)))


def notification_features(rows: DataFrame) -> DataFrame:
    """Features read off a notification itself: send time, campaign length and age, text length."""
    day_share = F.pmod(F.col("trigger_datetime_created"), F.lit(DAY_SECONDS)) / F.lit(float(DAY_SECONDS))
    # 1970-01-01 was a Thursday: day 0 has weekday index 3 (Monday = 0).
    weekday = F.pmod(F.floor(F.col("trigger_datetime_created") / F.lit(DAY_SECONDS)) + F.lit(3), F.lit(7))
    return rows.withColumns(
        {
            "hour_sin": F.sin(F.lit(2 * math.pi) * day_share),
            "hour_cos": F.cos(F.lit(2 * math.pi) * day_share),
            "weekend": (weekday >= F.lit(5)).cast("double"),
            "campaign_hours": _log1p(
                (F.col("adv_campaign_datetime_end") - F.col("adv_campaign_datetime_start")) / F.lit(3600.0)
            ),
            "campaign_age_hours": _log1p(
                (F.col("trigger_datetime_created") - F.col("adv_campaign_datetime_start")) / F.lit(3600.0)
            ),
            "content_length": _log1p(F.length("adv_campaign_content")),
        }
    )


def subscription_counts(subscriptions: DataFrame) -> DataFrame:
    """Distinct restaurants per client."""
    return (
        subscriptions.where(F.col("client_id").isNotNull() & F.col("restaurant_id").isNotNull())
        .groupBy("client_id")
        .agg(F.countDistinct("restaurant_id").alias("_subscriptions"))
    )


@dataclass
class EngagementModel:
    model: PipelineModel
    prior: float
    held_out_auc: float | None


HISTORY_FEATURES = ("client_rate", "restaurant_rate", "client_deliveries", "client_subscriptions")


def _labelled(feedback_log: DataFrame) -> DataFrame:
    return feedback_log.withColumn("label", engagement_label(F.col("feedback"))).where(F.col("label").isNotNull())


def _history(feedback_log: DataFrame, subscriptions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per client (hits, trials, deliveries, subscriptions) and per restaurant (hits, trials)."""
    labelled = _labelled(feedback_log)
    clients = (
        labelled.groupBy("client_id")
        .agg(F.sum("label").alias("_c_hits"), F.count(F.lit(1)).alias("_c_trials"))
        .join(feedback_log.groupBy("client_id").agg(F.count(F.lit(1)).alias("_deliveries")), "client_id", "full")
        .join(subscription_counts(subscriptions), "client_id", "full")
    )
    restaurants = labelled.groupBy("restaurant_id").agg(
        F.sum("label").alias("_r_hits"), F.count(F.lit(1)).alias("_r_trials")
    )
    return clients, restaurants


def with_history_features(
    rows: DataFrame, feedback_log: DataFrame, subscriptions: DataFrame, prior: float, leave_one_out: bool
) -> DataFrame:
    """Rows (with client_id and restaurant_id) plus smoothed engagement rates and load of the pair's sides.

    With ``leave_one_out`` each labelled row's own label is taken out of the
    rates it is described by, so training rows do not see their answer.
    """
    clients, restaurants = _history(feedback_log, subscriptions)
    own = F.coalesce(F.col("label"), F.lit(0.0)) if leave_one_out else F.lit(0.0)
    own_trial = F.col("label").isNotNull().cast("double") if leave_one_out else F.lit(0.0)
    p = F.lit(prior)
    counts = ["_c_hits", "_c_trials", "_r_hits", "_r_trials", "_deliveries", "_subscriptions"]
    out = (
        rows.join(clients, "client_id", "left")
        .join(restaurants, "restaurant_id", "left")
        .na.fill(0, counts)
    )
    return out.withColumns(
        {
            "client_rate": smoothed_rate(F.col("_c_hits") - own, F.col("_c_trials") - own_trial, p),
            "restaurant_rate": smoothed_rate(F.col("_r_hits") - own, F.col("_r_trials") - own_trial, p),
            "client_deliveries": _log1p(F.col("_deliveries")),
            "client_subscriptions": _log1p(F.col("_subscriptions")),
        }
    ).drop(*counts)


def fit_engagement_model(
    feedback_log: DataFrame, subscriptions: DataFrame, evaluate: bool = True
) -> EngagementModel:
    """Fit on the labelled feedback rows; with ``evaluate`` a fifth of them is held out for the AUC."""
    labelled = _labelled(feedback_log)
    prior = labelled.agg(F.avg("label")).first()[0]
    prior = 0.5 if prior is None else float(prior)
    rows = notification_features(
        with_history_features(labelled, feedback_log, subscriptions, prior, leave_one_out=True)
    )
    if evaluate:
        test_rows = held_out(F.col("id"))
        train, test = rows.where(~test_rows), rows.where(test_rows)
    else:
        train, test = rows, None
    model = fit_classifier(train, ENGAGEMENT_FEATURES)
    auc = area_under_roc(model, test) if test is not None and not test.isEmpty() else None
    return EngagementModel(model, prior, auc)


def engagement_model(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Chance that each new notification is opened or clicked.

    The model learns from the delivered notifications whose feedback says
    opened, clicked, ignored or unsubscribed; the notifications the campaign
    topic produces at ``as_of`` are then scored. The client and restaurant
    features are attached to the subscription rows before the fan-out, so the
    fan-out output, the largest frame here, is scored where it is produced
    and never shuffled again.
    """
    log = read_table(spark, tables_dir, "feedback_log")
    subs = read_table(spark, tables_dir, "subscriptions")
    fitted = fit_engagement_model(log, subs, evaluate=False)
    described = with_history_features(subs, log, subs, fitted.prior, leave_one_out=False)
    new_rows, _ = notify_batch(campaign_records(spark, tables_dir), described, as_of, carry=HISTORY_FEATURES)
    scored = positive_probability(fitted.model, notification_features(new_rows), "engage_probability")
    return scored.select(
        "restaurant_id", "adv_campaign_id", "client_id", "trigger_datetime_created", "engage_probability"
    )


def reply_events(feedback_log: DataFrame, replies: DataFrame) -> DataFrame:
    """(client_id, restaurant_id, at, status) for every reaction: feedback slots and later replies.

    A feedback slot is dated by its notification's send time, a reply by its
    arrival; replies naming no delivered notification are left out.
    """
    slots = feedback_log.where(F.col("feedback").isNotNull()).select(
        "client_id", "restaurant_id", F.col("trigger_datetime_created").alias("at"),
        feedback_status(F.col("feedback")).alias("status"),
    )
    delivered = feedback_log.select(F.col("id").alias("feedback_id"), "client_id", "restaurant_id")
    answered = (
        replies.where(F.col("feedback").isNotNull())
        .select("feedback_id", F.unix_seconds("received_at").alias("at"), feedback_status(F.col("feedback")).alias("status"))
        .join(delivered, "feedback_id")
        .select("client_id", "restaurant_id", "at", "status")
    )
    return slots.unionByName(answered).where(F.col("client_id").isNotNull() & F.col("restaurant_id").isNotNull())


def risk_features(
    pairs: DataFrame, feedback_log: DataFrame, events: DataFrame, subscriptions: DataFrame, before: int
) -> DataFrame:
    """Per (client, restaurant) pair, its notification load and reactions before the instant ``before``.

    Also returns ``_unsubscribed``: whether the pair already had an
    unsubscribe reaction by then.
    """
    cut = F.lit(before)
    sent = feedback_log.where(
        (F.col("trigger_datetime_created") < cut) & F.col("client_id").isNotNull() & F.col("restaurant_id").isNotNull()
    )
    pair_load = sent.groupBy("client_id", "restaurant_id").agg(
        F.count(F.lit(1)).alias("_pair_n"), F.max("trigger_datetime_created").alias("_last")
    )
    client_load = sent.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("_client_n"),
        F.countDistinct(F.floor(F.col("trigger_datetime_created") / F.lit(DAY_SECONDS))).alias("_days"),
    )
    seen = events.where(F.col("at") < cut)
    reactions = seen.groupBy("client_id", "restaurant_id").agg(
        F.count(F.when(F.col("status").isin("opened", "clicked"), 1)).alias("_engaged"),
        F.count(F.when(F.col("status") == "ignored", 1)).alias("_ignored"),
        F.count(F.when(F.col("status") == "comment", 1)).alias("_comments"),
        F.count(F.when(F.col("status") == "unsubscribed", 1)).alias("_unsub"),
    )
    filled = ["_pair_n", "_client_n", "_days", "_engaged", "_ignored", "_comments", "_unsub", "_subscriptions"]
    out = (
        pairs.join(pair_load, ["client_id", "restaurant_id"], "left")
        .join(client_load, "client_id", "left")
        .join(reactions, ["client_id", "restaurant_id"], "left")
        .join(subscription_counts(subscriptions), "client_id", "left")
        .na.fill(0, filled)
    )
    reacted = F.col("_engaged") + F.col("_ignored")
    return out.withColumns(
        {
            "pair_deliveries": _log1p(F.col("_pair_n")),
            "client_deliveries": _log1p(F.col("_client_n")),
            "client_daily_load": F.col("_client_n") / F.greatest(F.col("_days"), F.lit(1)),
            "pair_engaged_rate": smoothed_rate(F.col("_engaged"), reacted, F.lit(0.5)),
            "pair_ignored_share": smoothed_rate(F.col("_ignored"), reacted, F.lit(0.5)),
            "pair_comments": _log1p(F.col("_comments")),
            "hours_since_last": F.when(F.col("_last").isNull(), F.lit(-1.0)).otherwise(
                _log1p((cut - F.col("_last")) / F.lit(3600.0))
            ),
            "client_subscriptions": _log1p(F.col("_subscriptions")),
            "_unsubscribed": F.col("_unsub") > F.lit(0),
        }
    ).drop(*filled, "_last")


@dataclass
class RiskModel:
    model: PipelineModel
    cutoff: int
    held_out_auc: float | None


def fit_unsubscribe_model(
    feedback_log: DataFrame, replies: DataFrame, subscriptions: DataFrame, cutoff_share: float = 0.7,
    evaluate: bool = True, events: DataFrame | None = None,
) -> RiskModel:
    """Learn from the past: features before a cut-off instant, label = an unsubscribe at or after it.

    The cut-off is the ``cutoff_share`` quantile of send times. Training pairs
    are those with a notification before it and no unsubscribe yet; with
    ``evaluate`` a fifth of the clients is held out for the AUC. ``events`` are the
    reactions of :func:`reply_events`, if the caller has written them already.
    """
    if events is None:
        events = materialise(reply_events(feedback_log, replies), "reply-events")
    quantile = feedback_log.approxQuantile("trigger_datetime_created", [cutoff_share], 0.001)
    cutoff = int(quantile[0]) if quantile else 0
    pairs = (
        feedback_log.where(F.col("trigger_datetime_created") < F.lit(cutoff))
        .where(F.col("client_id").isNotNull() & F.col("restaurant_id").isNotNull())
        .select("client_id", "restaurant_id")
        .distinct()
    )
    later = (
        events.where((F.col("at") >= F.lit(cutoff)) & (F.col("status") == "unsubscribed"))
        .select("client_id", "restaurant_id", F.lit(1.0).alias("label"))
        .distinct()
    )
    rows = (
        risk_features(pairs, feedback_log, events, subscriptions, cutoff)
        .where(~F.col("_unsubscribed"))
        .join(later, ["client_id", "restaurant_id"], "left")
        .na.fill(0.0, ["label"])
    )
    # Scaling, fitting and evaluating each read the rows.
    rows = materialise(rows.select("client_id", "label", *RISK_FEATURES), "risk-rows")
    if evaluate:
        test_rows = held_out(F.col("client_id"))
        train, test = rows.where(~test_rows), rows.where(test_rows)
    else:
        train, test = rows, None
    model = fit_classifier(train, RISK_FEATURES)
    auc = None
    if test is not None and test.select("label").distinct().count() == 2:
        auc = area_under_roc(model, test)
    return RiskModel(model, cutoff, auc)


def unsubscribe_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each current subscription is about to be cancelled.

    Learns how notification load and replies before an instant predict an
    unsubscribe after it, then scores every subscribed (client, restaurant)
    pair without an unsubscribe so far, on its whole history.
    """
    log = read_table(spark, tables_dir, "feedback_log")
    replies = read_table(spark, tables_dir, "feedback_replies")
    subs = read_table(spark, tables_dir, "subscriptions")
    events = materialise(reply_events(log, replies), "reply-events")
    fitted = fit_unsubscribe_model(log, replies, subs, evaluate=False, events=events)
    sent_last = log.agg(F.max("trigger_datetime_created")).first()[0]
    heard_last = events.agg(F.max("at")).first()[0]
    now = max(int(t) for t in (sent_last, heard_last, 0) if t is not None) + 1
    pairs = (
        subs.where(F.col("client_id").isNotNull() & F.col("restaurant_id").isNotNull())
        .select("client_id", "restaurant_id")
        .distinct()
    )
    current = risk_features(pairs, log, events, subs, now).where(~F.col("_unsubscribed"))
    scored = positive_probability(fitted.model, current, "unsubscribe_probability")
    return scored.select("client_id", "restaurant_id", "unsubscribe_probability")
