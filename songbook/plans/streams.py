"""Streaming jobs run over a data folder: each reads song_records as a stream.

Rows arrive in the order they landed, a quarter at a time.  Each job works through
what is there, stops, and returns the resulting table.  It keeps its arrivals,
table and checkpoint under ``base``: call it with the same folder again, and it
resumes there and takes only what has landed since.  Without one it starts afresh
under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.session import path_exists, work_path
from songbook.sources.tables import default_stop_words, song_records
from songbook.streaming import songs as S
from songbook.streaming.arrivals import replay

# Reference SQL (DuckDB): after the whole stream the songs table holds every record once.
STREAM_INGEST_SONGS_SQL = "SELECT * FROM song_records"

# Reference SQL (DuckDB): records landing more than a day after they were scraped.
STREAM_LATE_SONGS_SQL = """
SELECT song_id, scraped_at, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(scraped_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM song_records WHERE landed_at > scraped_at + INTERVAL 24 HOUR
"""


def _appended(spark: SparkSession, target: str, schema) -> DataFrame:
    """An append-only table; it does not exist before any row has arrived."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target)


def stream_ingest_songs(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Append arriving song records to a songs table, exactly once."""
    base = base or work_path(spark, "stream_ingest_songs")
    replay(song_records(spark, data_dir), base, lambda songs: S.ingest_songs(songs, f"{base}/table"))
    return _appended(spark, f"{base}/table", S.SONG_RECORDS_SCHEMA)


def stream_late_songs(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Divert records landing more than a day after scraping to a late table."""
    base = base or work_path(spark, "stream_late_songs")
    replay(song_records(spark, data_dir), base, lambda songs: S.divert_late_songs(songs, f"{base}/table"))
    schema = "song_id bigint, scraped_at timestamp_ntz, landed_at timestamp_ntz, delay_seconds bigint"
    return _appended(spark, f"{base}/table", schema)


def _running(spark: SparkSession, data_dir: str, base: str, aggregate, keys: list[str], schema: str) -> DataFrame:
    """Keep a running aggregate over the arriving songs; return its current rows."""
    replay(song_records(spark, data_dir), base, lambda songs: S.update_log(aggregate(songs), f"{base}/table", keys))
    return S.current(spark, f"{base}/table", keys, schema)


def stream_main_artist_counts(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Running song counts per main artist."""
    base = base or work_path(spark, "stream_main_artist_counts")
    return _running(spark, data_dir, base, S.main_artist_counts, ["artist"], "artist string, n bigint")


def stream_genre_word_counts(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Running five-letter word counts per genre ('verse' dropped)."""
    base = base or work_path(spark, "stream_genre_word_counts")
    stop = default_stop_words(spark, data_dir)
    schema = "genre string, word string, n bigint"
    return _running(spark, data_dir, base, lambda songs: S.genre_word_counts(songs, stop), ["genre", "word"], schema)


def stream_daily_genre_counts(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Songs per genre in daily scrape-time windows, late arrivals included."""
    base = base or work_path(spark, "stream_daily_genre_counts")
    schema = "window_start timestamp_ntz, genre string, window_end timestamp_ntz, songs bigint"
    out = _running(spark, data_dir, base, S.daily_genre_counts, ["window_start", "genre"], schema)
    return out.select("window_start", "window_end", "genre", "songs")


def stream_top_artists_by_role(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Leading main, featured and overall artist, kept current as records arrive."""
    base = base or work_path(spark, "stream_top_artists_by_role")
    replay(
        song_records(spark, data_dir),
        base,
        lambda songs: S.leader_log(S.role_credit_counts(songs), f"{base}/table"),
    )
    leaders = _appended(spark, f"{base}/table", "role string, artist string, n bigint")
    return S.role_leaders(leaders).select("role", "artist", "n")
