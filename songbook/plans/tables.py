"""Table jobs: load, count, clean, de-duplicate and upsert song records."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songbook.functions.features import features_literal
from songbook.functions.text import (
    UNICODE_WS,
    normal_genre,
    or_empty,
    sql_trim_set,
    strip_unicode,
    unicode_name,
)
from songbook.operators.history import scrapes_of, versions
from songbook.session import work_path
from songbook.sources.keyed import BUCKET, KeyedTable
from songbook.sources.tables import SONG_COLUMNS, SONG_RECORDS_SCHEMA, song_records, wall_clock

#: Buckets of the tables that batches are merged into.
MERGE_BUCKETS = 16

#: Columns whose changes make a new version of a song.
COMPARED = ["title", "genre", "main_artist", "release_year", "features", "lyrics", "language"]

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("changed", T.ArrayType(T.StringType())),
        *[T.StructField(name, T.StringType()) for name in COMPARED],
        T.StructField("seen", T.ArrayType(T.TimestampNTZType())),
    ]
)

# Reference SQL (DuckDB): the number of records before any filter.
COUNT_RECORDS_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM song_records"

# Reference SQL (DuckDB): songs per normalised genre, as rows and distinct ids.
GENRE_SONG_COUNTS_SQL = f"""
SELECT lower(trim(coalesce(genre, ''), {sql_trim_set(UNICODE_WS)})) AS genre,
       CAST(count(*) AS BIGINT) AS songs,
       CAST(count(DISTINCT song_id) AS BIGINT) AS song_ids
FROM song_records GROUP BY 1
"""

# Reference SQL (DuckDB): the table as stored.
READ_SONGS_TABLE_SQL = "SELECT * FROM song_records"

# Reference SQL (DuckDB): one row per distinct record.
DEDUPE_SONG_RECORDS_SQL = "SELECT DISTINCT * FROM song_records"

# Reference SQL (DuckDB): each song's most recently scraped version.
LATEST_SONG_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY scraped_at DESC) AS rn
  FROM song_records
) WHERE rn = 1
"""


def read_songs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """song_records with its declared columns and types; fails on a mismatch."""
    return song_records(spark, data_dir)


def count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of rows of song_records, before any filter."""
    return song_records(spark, data_dir).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def genre_song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct song ids per normalised genre."""
    return (
        song_records(spark, data_dir)
        .select(normal_genre("genre").alias("genre"), "song_id")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("songs"),
            F.count_distinct("song_id").cast("bigint").alias("song_ids"),
        )
    )


def clean_songs(songs: DataFrame) -> DataFrame:
    """Trimmed titles and names, normalised genres, parsed featured lists."""
    return songs.select(
        "song_id",
        strip_unicode("title").alias("title"),
        normal_genre("genre").alias("genre"),
        unicode_name("main_artist").alias("main_artist"),
        features_literal("features").alias("featured"),
        or_empty("lyrics").alias("lyrics"),
        "scraped_at",
        "landed_at",
    )


def normalize_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned songs table and return it as written."""
    path = work_path(spark, "normalized_songs")
    clean_songs(song_records(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def distinct_records(songs: DataFrame) -> DataFrame:
    """Collapse exact repeats.

    Rows equal in (song_id, scraped_at) are equal in every column, so the
    key pair decides; the shuffle is on two narrow columns' hash and the
    map side keeps one row per key before it.
    """
    return songs.dropDuplicates(["song_id", "scraped_at"])


def dedupe_song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write song_records without exact repeats and return it as written."""
    path = work_path(spark, "deduped_songs")
    distinct_records(song_records(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def merge_latest(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch into a current-songs table keyed by song_id.

    The newest scraped_at wins; an older row never replaces a newer one, and
    since rows equal in (song_id, scraped_at) are identical, merging a batch
    twice or in another grouping gives the same table.
    """
    rows = batch.select(*SONG_COLUMNS)
    if target is not None:
        rows = target.select(*SONG_COLUMNS).unionByName(rows)
    newest = F.max_by(F.struct(*SONG_COLUMNS), F.col("scraped_at"))
    return rows.groupBy("song_id").agg(newest.alias("r")).select("r.*")


def monthly_batches(songs: DataFrame) -> Iterator[DataFrame]:
    """The records that landed in each month, in order; each reads only its own month."""
    months = songs.select(F.trunc("landed_at", "month").alias("start")).distinct().collect()
    for start in sorted(row.start for row in months):
        end = (start + dt.timedelta(days=31)).replace(day=1)
        yield songs.where((F.col("landed_at") >= wall_clock(start)) & (F.col("landed_at") < wall_clock(end)))


def upsert_songs(table: KeyedTable, batch: DataFrame) -> None:
    """Merge records into a table of current songs; only the newest version of each is moved and kept."""

    def newest(stored: DataFrame, batch: DataFrame) -> DataFrame:
        rows = stored.unionByName(batch).repartition(BUCKET)
        latest = F.max_by(F.struct(*SONG_COLUMNS), F.col("scraped_at"))
        return rows.groupBy(BUCKET, "song_id").agg(latest.alias("r")).select("r.*", BUCKET)

    table.merge(merge_latest(None, batch), newest)


def latest_song_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge song_records into a current-songs table month by month of arrival.

    After every batch the stored table holds one row per song, its most recently scraped one.
    """
    table = KeyedTable(spark, work_path(spark, "current_songs"), "song_id", SONG_RECORDS_SCHEMA, MERGE_BUCKETS)
    for batch in monthly_batches(song_records(spark, data_dir)):
        upsert_songs(table, batch)
    return table.read()


def merge_history(table: KeyedTable, batch: DataFrame) -> None:
    """Merge records into a table of song versions, each at the time it was scraped."""

    def rebuilt(stored: DataFrame, batch: DataFrame) -> DataFrame:
        scrapes = scrapes_of(stored, "scraped_at").unionByName(batch).repartition(BUCKET)
        return versions(scrapes, [BUCKET, "song_id"], "scraped_at", COMPARED)

    table.merge(distinct_records(batch).select("song_id", "scraped_at", *COMPARED), rebuilt)


def song_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every song, when it was valid and what changed, merged month by month of arrival."""
    table = KeyedTable(spark, work_path(spark, "song_history"), "song_id", HISTORY_SCHEMA, MERGE_BUCKETS)
    for batch in monthly_batches(song_records(spark, data_dir)):
        merge_history(table, batch)
    return table.read().drop("seen")
