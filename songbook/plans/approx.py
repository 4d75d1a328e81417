"""One-pass estimates: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, which stays
exact while a group is small) and quantiles use Greenwald-Khanna summaries
(``percentile_approx``); both merge partial sketches map-side, so a group
holding a third of all rows still ships one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.functions.text import normal_genre, unicode_name, word_count, word_tokens
from songbook.operators.ranking import top_k
from songbook.sources.tables import song_records

# log2 of the sketch size; relative error about 1.04 / sqrt(2 ** lg_k), so
# the promised 5% (artists) and 2% (songs) bounds are over five standard
# deviations wide.
ARTIST_LG_K = 14
SONG_LG_K = 16
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct_artists_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct main artists per normalised genre."""
    rows = song_records(spark, data_dir).select(
        normal_genre("genre").alias("genre"), unicode_name("main_artist").alias("artist")
    )
    return rows.groupBy("genre").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("artist", ARTIST_LG_K)), F.lit(0))
        .cast("bigint")
        .alias("artists")
    )


def approx_daily_distinct_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct song ids per calendar day of scrape time."""
    return (
        song_records(spark, data_dir)
        .groupBy(F.to_date("scraped_at").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("song_id", SONG_LG_K)).cast("bigint").alias("songs"))
    )


def approx_word_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of word counts per normalised genre."""
    rows = song_records(spark, data_dir).select(
        normal_genre("genre").alias("genre"), word_count("lyrics").alias("wc")
    )
    q = F.percentile_approx("wc", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("genre").agg(q.alias("q")).select(
        "genre",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent five-letter words over all lyrics, ranked.

    Counts are exact (well inside the allowed error): occurrences are
    counted per word with map-side combining, so each task ships one row per
    distinct word, and the top k are taken without a full sort.
    """
    counts = (
        song_records(spark, data_dir)
        .select(F.explode(word_tokens("lyrics")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_k(counts, "n", ["word"], k).select(
        F.col("rank").cast("int"), "word", F.col("n").cast("bigint")
    )
