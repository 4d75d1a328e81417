"""Feature-list jobs: each reading per song, counts per reading, and an audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.functions.features import (
    features_json,
    features_literal,
    features_split,
    literal_malformed,
)
from songbook.functions.text import normal_genre
from songbook.sources.tables import song_records


def song_features_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each song's featured names under the literal reading, flagging bad lists."""
    return song_records(spark, data_dir).select(
        "song_id",
        features_literal("features").alias("featured"),
        literal_malformed("features").alias("malformed"),
    )


def song_features_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each song's featured names under the comma-splitting reading."""
    return song_records(spark, data_dir).select(
        "song_id", features_split("features").alias("featured")
    )


def song_features_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each song's featured names under the strict JSON reading."""
    return song_records(spark, data_dir).select(
        "song_id", features_json("features").alias("featured")
    )


def featured_artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featured credits per name under each reading, from one scan."""
    lists = F.array(
        F.struct(F.lit("literal").alias("dialect"), features_literal("features").alias("names")),
        F.struct(F.lit("split").alias("dialect"), features_split("features").alias("names")),
        F.struct(F.lit("json").alias("dialect"), features_json("features").alias("names")),
    )
    per_dialect = song_records(spark, data_dir).select(F.inline(lists))
    return (
        per_dialect.select("dialect", F.explode("names").alias("artist"))
        .groupBy("dialect", "artist")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def count_malformed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of braced feature lists that do not read under the literal reading."""
    return song_records(spark, data_dir).agg(
        F.count_if(literal_malformed("features")).cast("bigint").alias("n")
    )


def genre_feature_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: songs, songs with a featured artist (literal reading) and their share.

    A list that does not read names nobody, and its song stays in the total.
    """
    featured = F.count_if(F.size(features_literal("features")) > 0)
    counts = (
        song_records(spark, data_dir)
        .groupBy(normal_genre("genre").alias("genre"))
        .agg(F.count(F.lit(1)).alias("songs"), featured.alias("featured_songs"))
    )
    return counts.withColumn("feature_rate", F.col("featured_songs") / F.col("songs"))


def feature_dialect_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs whose three readings of the feature list are not all equal."""
    rows = song_records(spark, data_dir).select(
        "song_id",
        "features",
        features_literal("features").alias("literal"),
        features_split("features").alias("split"),
        features_json("features").alias("json"),
    )
    same = F.col("literal").eqNullSafe(F.col("split")) & F.col("split").eqNullSafe(F.col("json"))
    return rows.where(~same)
