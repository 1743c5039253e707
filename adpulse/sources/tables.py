"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, e.g. ``subscriptions`` or ``feedback_log``."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Redistribute a frame read by fewer tasks than the cluster has cores.

    A small or single-row-group file is scanned by one task, and everything
    downstream of it (JSON parsing, a broadcast join's probe side) would run in
    that task too. Large inputs already scan in parallel and are returned as
    they are, with no shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def read_topic_table(spark: SparkSession, tables_dir: str, name: str = "campaign_topic") -> DataFrame:
    """Topic records of a table folder, spread over the cluster for parsing."""
    return spread(read_table(spark, tables_dir, name))
