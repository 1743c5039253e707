"""Run the notification job from the command line.

    spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2,org.postgresql:postgresql:42.7.4 \\
        -m adpulse.streaming --brokers host:9092 --topic-in campaigns --topic-out notifications \\
        --pg-host db --pg-db app --pg-user u --pg-password-env PG_PWD \\
        --checkpoint hdfs:///shared/adpulse/notify

Passwords are read from the environment variables named on the command line, not
from arguments, so they stay out of process listings.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from adpulse.sources.store import TableStore, postgres_store, read_subscriptions
from adpulse.sources.topic import TopicSource, kafka_auth_options
from adpulse.streaming.delivery import DeliverySinks, run_notifications


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="python -m adpulse.streaming", description="Campaign notification job")
    p.add_argument("--brokers", required=True, help="Kafka bootstrap servers")
    p.add_argument("--topic-in", required=True)
    p.add_argument("--topic-out", required=True)
    p.add_argument("--security-protocol", default=None, help="e.g. SASL_SSL; omit for plaintext")
    p.add_argument("--sasl-mechanism", default="SCRAM-SHA-512")
    p.add_argument("--kafka-user", default=None)
    p.add_argument("--kafka-password-env", default="KAFKA_PASSWORD")
    p.add_argument("--pg-host", required=True)
    p.add_argument("--pg-port", type=int, default=5432)
    p.add_argument("--pg-db", required=True)
    p.add_argument("--pg-user", required=True)
    p.add_argument("--pg-password-env", default="PG_PASSWORD")
    p.add_argument("--subscriptions-table", default="public.subscribers_restaurants")
    p.add_argument("--feedback-table", default="public.subscribers_feedback")
    p.add_argument("--subscription-id-max", type=int, default=None,
                   help="upper bound of subscription ids; with it the table is read over --read-connections")
    p.add_argument("--read-connections", type=int, default=16)
    p.add_argument("--write-connections", type=int, default=None)
    p.add_argument("--quarantine", default=None, help="folder for rejected rows; without it a batch with rejects fails")
    p.add_argument("--checkpoint", required=True, help="shared folder for the query's offsets")
    p.add_argument("--max-records-per-batch", type=int, default=200_000)
    p.add_argument("--trigger", default=None, help="processing-time trigger such as '30 seconds'")
    p.add_argument("--as-written", action="store_true", help="no activity filter and no validation")
    return p.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("adpulse-notifications").getOrCreate()
    auth = {}
    if args.security_protocol:
        auth = kafka_auth_options(
            args.security_protocol, args.sasl_mechanism, args.kafka_user, os.environ[args.kafka_password_env]
        )
    pg_password = os.environ[args.pg_password_env]
    partitioned = (
        dict(partition_column="id", lower_bound=1, upper_bound=args.subscription_id_max,
             num_partitions=args.read_connections)
        if args.subscription_id_max
        else {}
    )
    subs_store = postgres_store(args.pg_host, args.pg_port, args.pg_db, args.pg_user, pg_password,
                                args.subscriptions_table, **partitioned)
    sinks = DeliverySinks(
        feedback=postgres_store(args.pg_host, args.pg_port, args.pg_db, args.pg_user, pg_password,
                                args.feedback_table),
        triggers=TopicSource(topic=args.topic_out, bootstrap_servers=args.brokers, options=auth),
        quarantine=TableStore(path=args.quarantine) if args.quarantine else None,
        max_write_connections=args.write_connections,
    )
    query = run_notifications(
        spark,
        TopicSource(topic=args.topic_in, bootstrap_servers=args.brokers, options=auth),
        lambda: read_subscriptions(spark, subs_store),
        sinks,
        checkpoint=args.checkpoint,
        processing_time=args.trigger,
        max_records_per_batch=args.max_records_per_batch,
        as_written=args.as_written,
    )
    query.awaitTermination()


if __name__ == "__main__":
    main()
