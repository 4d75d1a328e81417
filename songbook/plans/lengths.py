"""Song length jobs: word and line counts, longest songs, per-genre summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.functions.text import (
    lf_line_count,
    line_count,
    normal_genre,
    strip_ascii,
    word_count,
    word_count_trimmed,
)
from songbook.operators.ranking import top_k, top_row
from songbook.sources.tables import song_records

# Reference SQL (DuckDB) for the longest song by space-separated pieces.
LONGEST_SONG_BY_WORDS_SQL = """
SELECT title,
       CAST(length(coalesce(lyrics, '')) - length(replace(coalesce(lyrics, ''), ' ', '')) + 1 AS BIGINT) AS word_count
FROM song_records
ORDER BY word_count DESC, title ASC NULLS LAST
LIMIT 1
"""

# Reference SQL (DuckDB) for the longest song by LF-separated lines.
LONGEST_SONG_BY_LF_LINES_SQL = """
SELECT title,
       CAST(length(coalesce(lyrics, '')) - length(replace(coalesce(lyrics, ''), chr(10), '')) + 1 AS BIGINT) AS line_count
FROM song_records
ORDER BY line_count DESC, title ASC NULLS LAST
LIMIT 1
"""

# Reference SQL (DuckDB) for the ten songs with the most words.
LONGEST_SONGS_TOP_K_SQL = """
WITH m AS (
  SELECT song_id, title,
         CAST(length(coalesce(lyrics, '')) - length(replace(coalesce(lyrics, ''), ' ', '')) + 1 AS BIGINT) AS word_count
  FROM song_records
)
SELECT CAST(row_number() OVER (ORDER BY word_count DESC, title ASC NULLS LAST, song_id) AS INTEGER) AS rank,
       song_id, title, word_count
FROM m
ORDER BY word_count DESC, title ASC NULLS LAST, song_id
LIMIT 10
"""


def longest_song_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song with the most space-separated pieces (untrimmed)."""
    songs = song_records(spark, data_dir).select("title", word_count("lyrics").alias("word_count"))
    return top_row(songs, "word_count", ["title"])


def longest_song_by_words_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song with the most space-separated pieces after trimming title and lyrics."""
    songs = song_records(spark, data_dir).select(
        strip_ascii("title").alias("title"), word_count_trimmed("lyrics").alias("word_count")
    )
    return top_row(songs, "word_count", ["title"])


def longest_song_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song with the most lines on any Unicode line break."""
    songs = song_records(spark, data_dir).select(
        strip_ascii("title").alias("title"), line_count("lyrics").alias("line_count")
    )
    return top_row(songs, "line_count", ["title"])


def longest_song_by_lf_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song with the most LF-separated lines, untrimmed."""
    songs = song_records(spark, data_dir).select("title", lf_line_count("lyrics").alias("line_count"))
    return top_row(songs, "line_count", ["title"])


def song_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every song's word count, untrimmed and trimmed."""
    return song_records(spark, data_dir).select(
        "song_id",
        "title",
        word_count("lyrics").alias("word_count"),
        word_count_trimmed("lyrics").alias("word_count_trimmed"),
    )


def song_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every song's line count under the Unicode rule and the plain LF rule."""
    return song_records(spark, data_dir).select(
        "song_id",
        line_count("lyrics").alias("line_count"),
        lf_line_count("lyrics").alias("lf_line_count"),
    )


def longest_songs_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k songs with the most words, ranked 1..k."""
    songs = song_records(spark, data_dir).select(
        "song_id", "title", word_count("lyrics").alias("word_count")
    )
    return top_k(songs, "word_count", ["title", "song_id"], k).select(
        F.col("rank").cast("int"), "song_id", "title", "word_count"
    )


def longest_song_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each normalised genre, the song with the most lines."""
    songs = song_records(spark, data_dir).select(
        normal_genre("genre").alias("genre"),
        "song_id",
        "title",
        line_count("lyrics").alias("line_count"),
    )
    key = F.struct(
        (-F.col("line_count")).alias("m"),
        F.col("title").isNull().alias("t_null"),
        F.col("title").alias("t"),
        F.col("song_id").alias("id"),
    )
    best = F.min_by(F.struct("song_id", "title", "line_count"), key)
    return songs.groupBy("genre").agg(best.alias("b")).select(
        "genre", "b.song_id", "b.title", "b.line_count"
    )


def genre_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised genre: songs and the total, mean and maximum of words and lines."""
    songs = song_records(spark, data_dir).select(
        normal_genre("genre").alias("genre"),
        word_count("lyrics").alias("wc"),
        line_count("lyrics").alias("lc"),
    )
    return songs.groupBy("genre").agg(
        F.count(F.lit(1)).cast("bigint").alias("songs"),
        F.sum("wc").cast("bigint").alias("total_words"),
        (F.sum("wc") / F.count(F.lit(1))).cast("double").alias("avg_words"),
        F.max("wc").cast("bigint").alias("max_words"),
        (F.sum("lc") / F.count(F.lit(1))).cast("double").alias("avg_lines"),
        F.max("lc").cast("bigint").alias("max_lines"),
    )

