"""Run a stored table through a streaming job in the order its rows landed.

A backfill must not hand a job years of rows in one batch, nor in random order:
daily windows would close before their rows came.  Here the rows land in an
inbox folder one period after another, and the job runs after each landing and
stops.  All progress lies under one base folder, so a call with the same base
goes on where the last one stopped and takes only what has landed since.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from songbook.session import folder_names, move_folder
from songbook.sources.tables import wall_clock
from songbook.streaming.songs import run, song_stream

#: Inbox folders are named by their last landing time, so that names sort by time.
_STAMP = "%Y%m%dT%H%M%S.%f"


def land(records: DataFrame, base: str, period: str = "quarter") -> Iterator[str]:
    """Move records into the inbox, a period of ``landed_at`` at a time, oldest first.

    Skips what an earlier call landed.  Later deliveries must have later landing
    times.  A period shows up in the inbox whole or not at all.
    """
    spark, at = records.sparkSession, F.col("landed_at")
    landed = folder_names(spark, f"{base}/inbox")
    last = dt.datetime.strptime(max(landed), _STAMP) if landed else None
    fresh = records.where(at > wall_clock(last)) if last else records
    ends = fresh.groupBy(F.trunc(at, period)).agg(F.max(at).alias("end")).select("end").collect()
    for end in sorted(row.end for row in ends):
        due = records.where(at <= wall_clock(end))
        staged = f"{base}/staging/{uuid.uuid4().hex}"
        (due.where(at > wall_clock(last)) if last else due).write.parquet(staged)
        move_folder(spark, staged, f"{base}/inbox/{end.strftime(_STAMP)}")
        last = end
        yield f"{base}/inbox"


def replay(
    records: DataFrame, base: str, job: Callable[[DataFrame], DataStreamWriter], period: str = "quarter"
) -> None:
    """Feed song records to a streaming job in landing order; resume what ``base`` holds."""
    spark = records.sparkSession

    def catch_up() -> None:
        run(job(song_stream(spark, f"{base}/inbox/*")), os.path.join(base, "checkpoint"))

    if folder_names(spark, f"{base}/inbox"):
        catch_up()
    for _ in land(records, base, period):
        catch_up()
