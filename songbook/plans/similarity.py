"""Similarity jobs: cover songs by lyric overlap, artists by vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.functions.text import or_empty, unicode_name, word_tokens, words
from songbook.operators.similarity import cosine_neighbours, near_copy_pairs
from songbook.plans.classify import latest_songs
from songbook.sources.tables import song_records

COVER_THRESHOLD = 0.8
MIN_DISTINCT_WORDS = 20
MIN_ARTIST_ROWS = 20


def cover_song_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different songs whose word sets have Jaccard similarity >= 0.8."""
    latest = latest_songs(song_records(spark, data_dir).select("song_id", "lyrics", "scraped_at"))
    sets = latest.select("song_id", F.array_distinct(words(F.lower(or_empty("lyrics")))).alias("words"))
    sets = sets.where(F.size("words") >= MIN_DISTINCT_WORDS)
    return near_copy_pairs(sets, COVER_THRESHOLD)


def similar_artists_by_vocabulary(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each artist with 20+ rows, the k artists with the most similar word use."""
    rows = song_records(spark, data_dir).select(
        unicode_name("main_artist").alias("key"), word_tokens("lyrics").alias("tokens")
    ).where(F.col("key").isNotNull())
    prolific = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_ARTIST_ROWS)
    vectors = (
        rows.join(prolific.select("key"), "key", "left_semi")
        .select("key", F.explode("tokens").alias("term"))
        .groupBy("key", "term")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    return cosine_neighbours(vectors, k).select(
        F.col("key").alias("artist"), "rank", F.col("other").alias("other_artist"), "similarity"
    )
