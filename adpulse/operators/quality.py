"""Data checks that stand in for a relational store's NOT NULL and PRIMARY KEY."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_reason(columns: Sequence[str]) -> Column:
    """Names of the null columns, in the given order, joined by commas; '' if none."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def check_required(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected); rejected rows carry a ``reason``.

    A row is rejected when any required column is null. Empty strings pass.
    """
    valid = df.where(~any_null(columns))
    rejected = df.where(any_null(columns)).withColumn("reason", null_reason(columns))
    return valid, rejected


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "copies") -> DataFrame:
    """Key values occurring in more than one row, with their row count.

    The aggregation combines map-side, so only one row per key crosses the shuffle.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def assert_required(df: DataFrame, columns: Sequence[str], what: str) -> None:
    """Raise if any required column is null in some row."""
    bad = df.where(any_null(columns)).limit(1).count()
    if bad:
        raise ValueError(f"{what}: a required column ({', '.join(columns)}) is null")


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise if a key value occurs twice."""
    if duplicate_keys(df, keys).limit(1).count():
        raise ValueError(f"{what}: key ({', '.join(keys)}) is not unique")
