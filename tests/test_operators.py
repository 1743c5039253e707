"""Operators checked against brute force on small hand-made inputs."""

import itertools
import os

import pytest
from pyspark.sql import functions as F

from adpulse.operators import topic_log
from adpulse.operators.fanout import skew_split_join
from adpulse.operators.quality import check_required, duplicate_keys
from adpulse.plans import notify, reach, subscriptions
from adpulse.session import new_run_dir


def test_skew_split_join_equals_plain_join(spark):
    left = [(i, "hot" if i % 3 else f"k{i % 5}") for i in range(60)] + [(100, None), (101, "lonely")]
    right = [(j, "hot" if j % 2 else f"k{j % 7}") for j in range(40)] + [(200, None), (201, "k1"), (202, "k1")]
    l_df = spark.createDataFrame(left, "lid long, key string")
    r_df = spark.createDataFrame(right, "rid long, key string")
    got = sorted(tuple(r) for r in skew_split_join(l_df, r_df, "key", ["lid"], ["rid"], bucket_rows=3)
                 .select("lid", "rid", "key").collect())
    want = sorted((li, ri, lk) for (li, lk), (ri, rk) in itertools.product(left, right) if lk is not None and lk == rk)
    assert got == want


def test_skew_split_join_without_broadcasting_hot_keys(spark, monkeypatch):
    from adpulse.operators import fanout

    # With the broadcast bound at zero the hot-key table is joined by a shuffle.
    monkeypatch.setattr(fanout, "MAX_BROADCAST_HOT_KEYS", 0)
    left = [(i, "hot" if i % 3 else f"k{i % 5}") for i in range(60)] + [(100, None)]
    right = [(j, "hot" if j % 2 else f"k{j % 7}") for j in range(40)] + [(200, None), (201, "k1")]
    l_df = spark.createDataFrame(left, "lid long, key string")
    r_df = spark.createDataFrame(right, "rid long, key string")
    got = sorted(tuple(r) for r in fanout.skew_split_join(l_df, r_df, "key", ["lid"], ["rid"], bucket_rows=3)
                 .select("lid", "rid", "key").collect())
    want = sorted((li, ri, lk) for (li, lk), (ri, rk) in itertools.product(left, right) if lk is not None and lk == rk)
    assert got == want


def test_fanout_jobs_do_not_depend_on_bucket_size(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    parsed = notify.campaign_records(spark, tables_dir)
    subs = spark.read.parquet(f"{tables_dir}/subscriptions.parquet")
    small, _ = notify.notify_batch(parsed, subs, notify.DEFAULT_AS_OF, bucket_rows=5)
    large, _ = notify.notify_batch(parsed, subs, notify.DEFAULT_AS_OF)
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
    assert small.count() == large.count()


def test_offset_gaps_across_blocks(spark):
    offsets = [0, 1, 2, 5, 6, 7, 8, 15, 16, 17, 30]
    df = spark.createDataFrame([("t", 0, o) for o in offsets] + [("t", 1, 3), ("t", 1, 4)],
                               "topic string, partition int, offset long")
    got = sorted(tuple(r) for r in topic_log.offset_gaps(df, block=4).collect())
    assert got == [("t", 0, 3, 4, 2), ("t", 0, 9, 14, 6), ("t", 0, 18, 29, 12)]


def test_check_required_and_duplicate_keys(spark):
    df = spark.createDataFrame([(1, "a", ""), (2, None, "x"), (2, None, None)], "id long, a string, b string")
    valid, rejected = check_required(df, ["id", "a", "b"])
    assert [r.id for r in valid.collect()] == [1]
    assert sorted(r.reason for r in rejected.collect()) == ["a", "a,b"]
    assert [tuple(r) for r in duplicate_keys(df, ["id"]).collect()] == [(2, 2)]


def test_approx_clients_within_five_percent(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    approx = {r.restaurant_id: (r.notifications, r.clients) for r in reach.approx_clients_reached(spark, tables_dir).collect()}
    exact = {r.restaurant_id: (r.notifications, r.clients) for r in reach.campaign_fanout(spark, tables_dir)
             .groupBy("restaurant_id").agg(F.sum("notifications").alias("notifications"), F.max("clients").alias("clients"))
             .collect()}
    assert approx.keys() == exact.keys()
    for k, (n, c) in exact.items():
        assert approx[k][0] == n
        assert abs(approx[k][1] - c) <= 0.05 * c


def test_components_on_a_chain(spark):
    from adpulse.operators.graph import bipartite_components

    # A made-up chain c0-r1-c1-r2-c2-r3 plus a separate pair c9-r9.
    edges = spark.createDataFrame(
        [("c0", "r3"), ("c0", "r2"), ("c1", "r2"), ("c1", "r1"), ("c2", "r1"), ("c9", "r9")], "c string, r string"
    )
    left, right = bipartite_components(edges, "c", "r")
    assert {r.node_id: r.component for r in right.collect()} == {"r1": "r1", "r2": "r1", "r3": "r1", "r9": "r9"}
    assert {r.node_id: r.component for r in left.collect()} == {"c0": "r1", "c1": "r1", "c2": "r1", "c9": "r9"}


def test_join_size_is_sum_of_products(spark):
    from collections import Counter

    from hypothesis import given, settings
    from hypothesis import strategies as st

    keys = st.lists(st.sampled_from(["a", "b", "B", "b ", "c", None]), min_size=0, max_size=30)

    @settings(max_examples=8, deadline=None)
    @given(keys, keys, st.integers(min_value=1, max_value=4))
    def check(left_keys, right_keys, bucket_rows):
        left = spark.createDataFrame(list(enumerate(left_keys)), "lid long, key string")
        right = spark.createDataFrame(list(enumerate(right_keys)), "rid long, key string")
        got = skew_split_join(left, right, "key", ["lid"], ["rid"], bucket_rows=bucket_rows).count()
        lc, rc = Counter(k for k in left_keys if k is not None), Counter(k for k in right_keys if k is not None)
        assert got == sum(n * rc[k] for k, n in lc.items())

    check()


def test_kafka_starting_offsets_from_the_commit_log(spark, data_root):
    import json

    tables_dir = os.path.join(data_root, "sf0.01")
    records = spark.read.parquet(f"{tables_dir}/campaign_topic.parquet")
    commits = spark.read.parquet(f"{tables_dir}/batch_commits.parquet")
    offsets = json.loads(topic_log.kafka_starting_offsets(topic_log.resume_offsets(records, commits)))
    committed = commits.where("committed_at IS NOT NULL").collect()
    for (t, p), end in {(r.topic, r.partition): r.end_offset
                        for r in sorted(committed, key=lambda r: r.batch_id)}.items():
        assert offsets[t][str(p)] == end


def _recommend_brute_force(rows, k):
    """Top-k suggestions by listing every client's peers directly."""
    follows = {}
    for c, r in rows:
        if c is not None and r is not None:
            follows.setdefault(c, set()).add(r)
    want = {}
    for c, own in follows.items():
        peers = [d for d, items in follows.items() if d != c and items & own]
        scores = {}
        for d in peers:
            for r in follows[d] - own:
                scores[r] = scores.get(r, 0) + 1
        top = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        for rank, (r, s) in enumerate(top, 1):
            want[(c, rank)] = (r, s)
    return want


def test_records_meet_few_batches_however_long_the_log(spark):
    from adpulse.plans.commits import batch_blocks, batch_records

    # Made-up log: 3,000 batches of 5 offsets each, one that spans many of them, and one that is empty.
    spans = [(i, 5 * i, 5 * i + 5) for i in range(3000)] + [(3000, 7, 9007), (3001, 4, 4)]
    schema = "batch_id long, topic string, partition int, start_offset long, end_offset long"
    log = spark.createDataFrame([(b, "t", 0, lo, hi) for b, lo, hi in spans], schema)
    assert max(r["count"] for r in batch_blocks(log).groupBy("_size", "_blk").count().collect()) <= 3
    records = spark.createDataFrame([("t", 0, o) for o in range(0, 15100, 7)], "topic string, partition int, offset long")
    got = sorted((r["offset"], r["batch_id"]) for r in batch_records(records, log).collect())
    assert got == sorted((o, b) for o in range(0, 15100, 7) for b, lo, hi in spans if lo <= o < hi)


def test_keys_with_many_joined_rows_are_split(spark):
    left = spark.range(40).select(F.col("id").alias("lid"), F.lit("k").alias("key"))
    right = spark.range(30).select(F.col("id").alias("rid"), F.lit("k").alias("key"))
    joined = skew_split_join(left, right, "key", ["lid"], ["rid"], bucket_pairs=200)
    assert "_lk" in joined._jdf.queryExecution().toString()
    assert joined.distinct().count() == 40 * 30


def test_campaigns_of_a_restaurant_with_many_subscribers_are_split(spark):
    # Made-up restaurant: neither its campaigns nor its subscriptions are many, but they make 5.3 million notifications.
    folder = new_run_dir(spark, "popular-restaurant-test")
    value = """concat('{"restaurant_id":"r","adv_campaign_id":"c', id, '","adv_campaign_content":"x","adv_campaign_owner":"x",
        "adv_campaign_owner_contact":"x","adv_campaign_datetime_start":0,"adv_campaign_datetime_end":9999999999,"datetime_created":0}')"""
    records = spark.range(2300).selectExpr("'t' topic", "0 partition", "id offset", "timestamp '2026-03-15' timestamp", f"cast({value} AS binary) value")
    records.write.parquet(f"{folder}/campaign_topic.parquet")
    subs = spark.range(2300).selectExpr("id", "concat('c', id) client_id", "'r' restaurant_id")
    subs.write.parquet(f"{folder}/subscriptions.parquet")
    changes = "change_id long, op string, id long, client_id string, restaurant_id string, changed_at timestamp"
    spark.createDataFrame([], changes).write.parquet(f"{folder}/subscription_changes.parquet")
    told = subscriptions.notify_with_current_subscriptions(spark, folder)
    assert "_lk" in told._jdf.queryExecution().toString()
    assert told.count() == 2300 * 2300
