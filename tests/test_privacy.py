"""Pseudonyms of former clients."""

import hashlib
import hmac
import os

from pyspark.sql import functions as F

from adpulse.operators.subscriptions import apply_changes
from adpulse.plans.privacy import anonymise_former_clients, keyed_digest
from adpulse.session import new_run_dir


def test_keyed_digest_is_hmac(spark):
    row = spark.createDataFrame([("é client",)], "c string").select(keyed_digest(F.col("c"), b"made-up secret")).first()
    assert row[0] == hmac.new(b"made-up secret", "é client".encode(), hashlib.sha256).hexdigest()


def test_only_former_clients_are_renamed(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    replies = new_run_dir(spark, "replies-test")
    after = {r.id: r for r in anonymise_former_clients(spark, tables_dir, replies_path=replies).collect()}
    before = {r.id: r for r in read("feedback_log").collect()}
    current = {r.client_id for r in apply_changes(read("subscriptions"), read("subscription_changes")).collect()}
    known = current | {r.client_id for n in ("feedback_log", "feedback_replies", "subscription_changes") for r in read(n).collect()}
    assert after.keys() == before.keys()
    names = {}
    for i, row in before.items():
        assert [v for c, v in row.asDict().items() if c != "client_id"] == [v for c, v in after[i].asDict().items() if c != "client_id"]
        if row.client_id in current:
            assert after[i].client_id == row.client_id
        else:
            assert names.setdefault(row.client_id, after[i].client_id) == after[i].client_id and after[i].client_id not in known
    assert names and len(set(names.values())) == len(names)
    # The replies have the same pseudonyms.
    key = ("feedback_id", "received_at", "feedback")
    old = sorted((tuple(map(str, (r[k] for k in key))), r.client_id if r.client_id in current else names.get(r.client_id, "")) for r in read("feedback_replies").collect())
    new = sorted((tuple(map(str, (r[k] for k in key))), r.client_id if r.client_id in current or r.client_id in names.values() else "") for r in spark.read.parquet(replies).collect())
    assert old == new


def test_another_secret_gives_other_pseudonyms(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    runs = [{r.client_id for r in anonymise_former_clients(spark, tables_dir, secret).select("client_id").where("client_id like 'former-%'").collect()}
            for secret in (b"one", b"one", None)]
    assert runs[0] == runs[1] and runs[0].isdisjoint(runs[2]) and len(runs[0]) == len(runs[2])
