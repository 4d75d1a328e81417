"""Ranking operators: winners, top-k lists and per-group leaders.

Ordering follows one rule everywhere: metric descending, then key ascending
by code point (Spark compares strings by UTF-8 bytes, which is code-point
order) with NULL keys last.

* A single winner is ``orderBy(...).limit(1)``, which Spark plans as
  ``TakeOrderedAndProject``: each task keeps its best row and one task merges
  them, with no full sort.
* The leader of each group is a ``min_by`` aggregate keyed on
  ``(-metric, key is null, key)``.  It is a hash aggregate with a partial
  step before the shuffle, so a group holding a third of all rows still
  sends one row per task.
* A top-k per group is ``row_number() <= k`` over a window, which Spark
  plans with a ``WindowGroupLimit`` on both sides of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(metric: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(metric).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def top_row(df: DataFrame, metric: str, keys: Sequence[str]) -> DataFrame:
    """The row with the largest metric; ties to the smallest keys, NULLs last."""
    return df.orderBy(*_order(metric, keys)).limit(1)


def top_k(df: DataFrame, metric: str, keys: Sequence[str], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows by the ranking rule, numbered 1..k in ``rank``."""
    order = _order(metric, keys)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    metric: str,
    keys: Sequence[str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """The first k rows of every group by the ranking rule, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*_order(metric, keys))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def rank_key(metric: str, key: str) -> Column:
    """A sort key whose minimum is the winner: metric desc, key asc, NULL last."""
    return F.struct(
        (-F.col(metric)).alias("m"),
        F.col(key).isNull().alias("null_key"),
        F.col(key).alias("k"),
    )


def leader(metric: str, key: str) -> Column:
    """Aggregate: the key with the largest positive metric, as struct (key, n), or NULL."""
    present = F.col(metric) > 0
    return F.min_by(
        F.when(present, F.struct(F.col(key).alias("key"), F.col(metric).alias("n"))), F.when(present, rank_key(metric, key))
    )


def leader_per_group(
    df: DataFrame, group: Sequence[str], metric: str, key: str
) -> DataFrame:
    """For each group, the key with the largest metric and that metric."""
    best = F.min_by(F.struct(F.col(key).alias("key"), F.col(metric).alias("metric")), rank_key(metric, key))
    return (
        df.groupBy(*group)
        .agg(best.alias("_best"))
        .select(*group, F.col("_best.key").alias(key), F.col("_best.metric").alias(metric))
    )
