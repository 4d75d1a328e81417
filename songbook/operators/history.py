"""Versioned history of records: what a record looked like from when to when.

A version starts when a scrape differs from the one before it.  Late records can split a
version in two or join two into one, so a version remembers all scrapes that saw it, and
merging goes back to scrapes and forms the versions again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(scrapes: DataFrame, key: Sequence[str], time: str, compared: Sequence[str]) -> DataFrame:
    """Versions of each key: version, valid_from, valid_to, changed, ``compared`` and ``seen``.

    Scrapes equal in key and time are copies.  NULL equals NULL.  ``changed`` names the
    columns that differ from the previous version in ascending order, none for the first,
    and ``seen`` lists the times of all scrapes that saw the version.

    All scrapes of a key are sorted in one task.
    """
    in_order = Window.partitionBy(*key).orderBy(time)
    differs = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(in_order)), F.lit(c)) for c in sorted(compared)]
    is_first = F.row_number().over(in_order) == 1
    scrapes = scrapes.dropDuplicates([*key, time]).select(
        *key,
        time,
        *compared,
        F.when(is_first, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs))).alias("changed"),
        is_first.alias("is_first"),
    )
    starts = F.col("is_first") | (F.size("changed") > 0)
    scrapes = scrapes.withColumn("version", F.sum(starts.cast("int")).over(in_order).cast("int"))
    found = scrapes.groupBy(*key, "version").agg(
        F.min_by(F.struct("changed", *compared), time).alias("start"), F.array_sort(F.collect_list(time)).alias("seen")
    )
    valid_from = F.col("seen")[0]
    next_from = F.lead(valid_from).over(Window.partitionBy(*key).orderBy("version"))
    return found.select(
        *key, "version", valid_from.alias("valid_from"), next_from.alias("valid_to"), "start.*", "seen"
    )


def scrapes_of(stored: DataFrame, time: str) -> DataFrame:
    """The scrapes that stored versions were formed from."""
    return stored.withColumn(time, F.explode("seen")).drop("version", "valid_from", "valid_to", "changed", "seen")
