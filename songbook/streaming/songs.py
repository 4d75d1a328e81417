"""Structured Streaming jobs over arriving song records and dump files.

Sources are file streams, so progress lives in the query checkpoint and a
restarted query resumes where it stopped.  Sinks are exactly-once:

* append-only results use the file sink, whose commit log makes every
  micro-batch land once;
* running aggregates run in update mode; ``foreachBatch`` writes the rows a
  batch changed into a folder keyed by the batch id, by overwrite, so a
  replayed batch rewrites the same folder.  Every so many batches a folder
  holds the whole table instead, so that the current table is the newest row
  per key from the last such folder on, and older folders are no longer read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from songbook.functions.text import drop_words, normal_genre, unicode_name, word_tokens
from songbook.operators.credits import credit_array
from songbook.operators.ranking import leader_per_group
from songbook.session import folder_names
from songbook.sources.tables import SONG_RECORDS_SCHEMA

BATCH_COLUMN = "_batch_id"

# An update log holds its whole table again after this many batches.
WHOLE_EVERY = 20

# Rows may arrive up to 21 days after they were scraped; the watermark keeps
# a day more so that no such row is late for its daily window.
LATE_ARRIVAL_WATERMARK = "22 days"


def song_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Song records arriving as Parquet files in the folder ``path``, which may be a pattern."""
    reader = spark.readStream.schema(SONG_RECORDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run(writer: DataStreamWriter, checkpoint: str, once: bool = True):
    """Start a query with its checkpoint; with ``once`` process what is there and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


# --- append-only sinks ------------------------------------------------------


def ingest_songs(stream: DataFrame, target: str) -> DataStreamWriter:
    """Append every arriving record, unchanged, to the songs table at ``target``."""
    return stream.writeStream.format("parquet").option("path", target).outputMode("append")


def late_songs(stream: DataFrame) -> DataFrame:
    """Records landing more than 24 hours after they were scraped, with the delay."""
    late = stream.where(F.col("landed_at") > F.col("scraped_at") + F.expr("INTERVAL 24 HOURS"))
    return late.select(
        "song_id",
        "scraped_at",
        "landed_at",
        F.timestamp_diff("SECOND", F.col("scraped_at"), F.col("landed_at")).cast("bigint").alias("delay_seconds"),
    )


def divert_late_songs(stream: DataFrame, target: str) -> DataStreamWriter:
    return late_songs(stream).writeStream.format("parquet").option("path", target).outputMode("append")


# --- running aggregates -----------------------------------------------------


def update_log(aggregate: DataFrame, target: str, keys: list[str], whole_every: int = WHOLE_EVERY) -> DataStreamWriter:
    """Write each batch's changed aggregate rows under ``target/_batch_id=N``.

    Every ``whole_every``-th batch writes the newest row of every key.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % whole_every == 0:
            earlier = batch.sparkSession.read.parquet(target)
            earlier = earlier.where(F.col(BATCH_COLUMN).between(batch_id - whole_every, batch_id - 1))
            batch = _newest(earlier.unionByName(batch.withColumn(BATCH_COLUMN, F.lit(batch_id))), keys)
        batch.write.mode("overwrite").parquet(os.path.join(target, f"{BATCH_COLUMN}={batch_id}"))

    return aggregate.writeStream.outputMode("update").foreachBatch(write_batch)


def _newest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    newest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN))
    return log.groupBy(*keys).agg(newest.alias("_r")).select(*keys, *[F.col(f"_r.{v}").alias(v) for v in values])


def current(
    spark: SparkSession, target: str, keys: list[str], schema: str, whole_every: int = WHOLE_EVERY
) -> DataFrame:
    """The newest row per key of an update log, read from its last whole batch on."""
    batches = [int(n.split("=")[1]) for n in folder_names(spark, target) if n.startswith(f"{BATCH_COLUMN}=")]
    if not batches:
        return spark.createDataFrame([], schema)
    whole = max(batches) // whole_every * whole_every
    return _newest(spark.read.parquet(target).where(F.col(BATCH_COLUMN) >= whole), keys)


def main_artist_counts(stream: DataFrame) -> DataFrame:
    return (
        stream.select(unicode_name("main_artist").alias("artist"))
        .where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def genre_word_counts(stream: DataFrame, stop_words: list[str]) -> DataFrame:
    return (
        stream.select(
            normal_genre("genre").alias("genre"),
            F.explode(drop_words(word_tokens("lyrics"), stop_words)).alias("word"),
        )
        .groupBy("genre", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


_MICROS_PER_DAY = 86_400_000_000


def wall_clock_instant(ntz) -> F.Column:
    """A wall-clock timestamp as the instant it names in UTC, whatever the session zone.

    Watermarks need instants; computing them from the day number and the
    time of day keeps calendar days aligned with the stored wall clock.
    """
    c = F.col(ntz) if isinstance(ntz, str) else ntz
    micros_of_day = (
        F.hour(c).cast("long") * 3_600_000_000
        + F.minute(c).cast("long") * 60_000_000
        + F.second(c).cast("long") * 1_000_000
        + F.date_format(c, "SSSSSS").cast("long")
    )
    return F.timestamp_micros(F.unix_date(F.to_date(c)).cast("long") * _MICROS_PER_DAY + micros_of_day)


def instant_day_start(ts) -> F.Column:
    """The wall-clock midnight (as timestamp_ntz) of a UTC instant's day."""
    day = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day).cast("timestamp_ntz")


def daily_genre_counts(stream: DataFrame) -> DataFrame:
    """Songs per genre in daily windows of scrape time, late rows still counted."""
    events = stream.withColumn("_event", wall_clock_instant("scraped_at"))
    return (
        events.withWatermark("_event", LATE_ARRIVAL_WATERMARK)
        .groupBy(F.window("_event", "1 day"), normal_genre("genre").alias("genre"))
        .agg(F.count(F.lit(1)).alias("songs"))
        .select(
            instant_day_start(F.col("window.start")).alias("window_start"),
            (instant_day_start(F.col("window.start")) + F.expr("INTERVAL 1 DAY")).alias("window_end"),
            "genre",
            "songs",
        )
    )


def role_credit_counts(stream: DataFrame) -> DataFrame:
    """Running credits per (role, artist) under the literal reading."""
    return (
        stream.select(F.inline(credit_array("literal", overall=True)))
        .groupBy("role", "artist")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def role_leaders(counts: DataFrame) -> DataFrame:
    return leader_per_group(counts, ["role"], "n", "artist")


def leader_log(counts: DataFrame, target: str) -> DataStreamWriter:
    """Write the leading artist per role among the rows that each batch changed.

    Counts only grow, so an artist can take the lead only in a batch that changed
    its count.  The leader so far is therefore the leader of this small log.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        role_leaders(batch).write.mode("overwrite").parquet(os.path.join(target, f"{BATCH_COLUMN}={batch_id}"))

    return counts.writeStream.outputMode("update").foreachBatch(write_batch)
