"""The learning jobs: they recover a planted signal on held-out rows, and score every row they should."""

import os

from pyspark.sql import functions as F

from adpulse.plans import models, notify
from adpulse.sources.tables import read_table

LOG_DDL = (
    "id long, restaurant_id string, adv_campaign_id string, adv_campaign_content string, "
    "adv_campaign_owner string, adv_campaign_owner_contact string, adv_campaign_datetime_start long, "
    "adv_campaign_datetime_end long, datetime_created long, client_id string, trigger_datetime_created long, "
    "feedback string"
)
T0 = 1_767_225_600
DAY = 86400


def _log_row(i, restaurant, client, sent, feedback):
    # Made-up delivered notification.
    return (i, restaurant, f"camp-{restaurant}", "20% off", "owner", "owner@example.com", T0, T0 + 30 * DAY,
            T0, client, sent, feedback)


def test_engagement_model_finds_planted_client_habits(spark):
    # Made-up log: even clients open nearly everything, odd clients ignore nearly everything;
    # some rows carry comments or no answer and must be left out of training.
    rows, i = [], 0
    for c in range(60):
        for j in range(25):
            engaged = (j % 10 < 9) if c % 2 == 0 else (j % 10 == 0)
            feedback = [" Opened", "clicked"][j % 2] if engaged else ["ignored", "UNSUBSCRIBED"][j % 2]
            if j == 24:
                feedback = None if c % 3 else "Merci"
            rows.append(_log_row(i, f"r{c % 4}", f"c{c:02d}", T0 + j * 3600, feedback))
            i += 1
    log = spark.createDataFrame(rows, LOG_DDL)
    subs = spark.createDataFrame([(c, f"c{c:02d}", f"r{c % 4}") for c in range(60)], "id int, client_id string, restaurant_id string")
    fitted = models.fit_engagement_model(log, subs)
    # A perfect ranking of clients reaches 0.9 * 0.9 + (0.9 * 0.1 + 0.1 * 0.9) / 2 = 0.9 here.
    assert fitted.held_out_auc is not None and fitted.held_out_auc > 0.85
    assert abs(fitted.prior - 0.5) < 0.05


def test_unsubscribe_model_finds_planted_overload(spark):
    # Made-up history: heavily notified clients unsubscribe in the last days, others keep opening.
    rows, replies, i = [], [], 0
    for c in range(100):
        heavy = c % 2 == 0
        per_day = 12 if heavy else 1
        for day in range(10):
            for k in range(per_day):
                rows.append(_log_row(i, "r1", f"c{c:03d}", T0 + day * DAY + k * 600, None))
                i += 1
        answer = "unsubscribed" if heavy else "opened"
        replies.append((i - 1, f"c{c:03d}", answer, T0 + 9 * DAY + 7200))
    log = spark.createDataFrame(rows, LOG_DDL)
    reply_frame = spark.createDataFrame(replies, "feedback_id long, client_id string, feedback string, received_at long").withColumn(
        "received_at", F.timestamp_seconds("received_at")
    )
    subs = spark.createDataFrame([(c, f"c{c:03d}", "r1") for c in range(100)], "id int, client_id string, restaurant_id string")
    fitted = models.fit_unsubscribe_model(log, reply_frame, subs)
    assert T0 + 5 * DAY < fitted.cutoff < T0 + 9 * DAY
    assert fitted.held_out_auc is not None and fitted.held_out_auc > 0.9


def test_engagement_scores_every_new_notification(spark, data_root):
    tables = os.path.join(data_root, "odd")
    scored = models.engagement_model(spark, tables)
    want = notify.notify_subscribers_batch(spark, tables).count()
    stats = scored.agg(F.count("*").alias("n"), F.count("engage_probability").alias("scored"),
                       F.min("engage_probability").alias("lo"), F.max("engage_probability").alias("hi")).first()
    assert stats.n == want and stats.scored == want
    assert want == 0 or 0.0 <= stats.lo <= stats.hi <= 1.0


def test_risk_scores_every_open_subscription(spark, data_root):
    tables = os.path.join(data_root, "odd")
    scored = models.unsubscribe_risk_model(spark, tables)
    subs = read_table(spark, tables, "subscriptions").where(F.col("client_id").isNotNull() & F.col("restaurant_id").isNotNull())
    pairs = subs.select("client_id", "restaurant_id").distinct()
    assert scored.select("client_id", "restaurant_id").distinct().count() == scored.count()
    assert scored.join(pairs, ["client_id", "restaurant_id"], "left_anti").count() == 0
    assert scored.where(F.col("unsubscribe_probability").isNull() | (F.col("unsubscribe_probability") < 0)
                        | (F.col("unsubscribe_probability") > 1)).count() == 0
    assert 0 < scored.count() <= pairs.count()


def test_unsubscribe_model_reads_the_log_for_reactions_once(spark, data_root, monkeypatch):
    made = []
    reactions = models.reply_events
    monkeypatch.setattr(models, "reply_events", lambda *a: made.append(1) or reactions(*a))
    scored = models.unsubscribe_risk_model(spark, f"{data_root}/sf0.001")
    plan = scored._jdf.queryExecution().toString()
    assert len(made) == 1 and "feedback_id" not in plan  # scoring reads the written reactions and joins no replies again
