"""Keeping the feedback history without the names of clients who have left."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.subscriptions import apply_changes
from adpulse.session import new_run_dir
from adpulse.sources.tables import read_table

PSEUDONYM = "former-"


def keyed_digest(text: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 (lowercase hex) of the text, by SQL functions. The secret is at most 64 bytes long."""
    if len(secret) > 64:
        raise ValueError("the secret is longer than 64 bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in secret.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def replace_former_clients(rows: DataFrame, clients: DataFrame, secret: bytes) -> DataFrame:
    """``rows`` with a pseudonym as ``client_id`` wherever it is none of ``clients`` (one row per id).

    A pseudonym is the same in every table treated with the secret, and without it can
    neither be worked out from the id nor traced back. Null ids stay null.
    """
    known = clients.select(F.col("client_id").alias("_known"))
    left = F.col("_known").isNull() & F.col("client_id").isNotNull()
    named = F.when(left, F.concat(F.lit(PSEUDONYM), keyed_digest(F.col("client_id"), secret))).otherwise(F.col("client_id"))
    joined = rows.join(known, rows["client_id"] == known["_known"], "left")
    return joined.select(*[named.alias(c) if c == "client_id" else F.col(c) for c in rows.columns])


def anonymise_former_clients(
    spark: SparkSession, tables_dir: str, secret: bytes | None = None, feedback_path: str | None = None, replies_path: str | None = None
) -> DataFrame:
    """Rewrite the feedback table and the replies with pseudonyms for clients without a subscription; return the table.

    Both overwrite what stands at the given paths (default: new folders under the
    checkpoint root), which can't be the tables that are read. Without a ``secret`` a
    random one is used and forgotten, so that no one can connect later rows to these.
    """
    secret = secret or secrets.token_bytes(32)
    current = apply_changes(read_table(spark, tables_dir, "subscriptions"), read_table(spark, tables_dir, "subscription_changes"))
    clients = current.select("client_id").where(F.col("client_id").isNotNull()).distinct()
    feedback_path = feedback_path or new_run_dir(spark, "anonymous-feedback")
    for name, path in (("feedback_log", feedback_path), ("feedback_replies", replies_path or new_run_dir(spark, "anonymous-replies"))):
        replace_former_clients(read_table(spark, tables_dir, name), clients, secret).write.mode("overwrite").parquet(path)
    return spark.read.parquet(feedback_path)
