"""Artist credits: who is credited on each song, as main or featured artist.

A song credits its main artist once and each featured name once; the
'overall' role counts both, so a song that features its own main artist
credits that name twice overall.  Credits are built in one scan as an array
of (artist, role) structs and expanded with ``inline``; counts are a grouped
count with map-side partial aggregation, so a very prolific artist costs one
row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songbook.functions.features import features_json, features_literal, features_split
from songbook.functions.text import ascii_name, unicode_name

DIALECTS = ("literal", "split", "json")


def main_name(dialect: str) -> Column:
    """The main credit of a song under a reading, NULL when absent."""
    if dialect == "literal":
        return unicode_name("main_artist")
    if dialect == "split":
        return ascii_name("main_artist")
    if dialect == "json":
        # The SQL reading keeps names as stored: '' and padded names count.
        return F.col("main_artist")
    raise ValueError(f"unknown dialect {dialect!r}")


def featured_names(dialect: str) -> Column:
    """Featured names of a song under a reading (NULL for an unreadable list)."""
    if dialect == "literal":
        return features_literal("features")
    if dialect == "split":
        return features_split("features")
    if dialect == "json":
        return features_json("features")
    raise ValueError(f"unknown dialect {dialect!r}")


def _credit(name: Column, role: str) -> Column:
    return F.struct(name.alias("artist"), F.lit(role).alias("role"))


def credit_array(dialect: str, overall: bool = True) -> Column:
    """Array of (artist, role) credits of one song, in order, repeats kept."""
    main = main_name(dialect)
    feats = F.coalesce(featured_names(dialect), F.array().cast("array<string>"))
    main_roles = [_credit(main, "main")] + ([_credit(main, "overall")] if overall else [])
    main_part = F.when(main.isNotNull(), F.array(*main_roles)).otherwise(
        F.array().cast("array<struct<artist:string,role:string>>")
    )
    if overall:
        feat_part = F.flatten(
            F.transform(feats, lambda f: F.array(_credit(f, "feature"), _credit(f, "overall")))
        )
    else:
        feat_part = F.transform(feats, lambda f: _credit(f, "feature"))
    return F.concat(main_part, feat_part)


def artist_credits(songs: DataFrame, dialect: str) -> DataFrame:
    """One row per credit: (song_id, artist, role) for main, feature and overall."""
    return songs.select("song_id", F.inline(credit_array(dialect, overall=True)))


def role_counts(songs: DataFrame, dialect: str) -> DataFrame:
    """Credits per (role, artist) for the roles main, feature and overall.

    Main and feature credits are counted from one scan; the overall count is
    their sum per artist, taken from the much smaller count table.
    """
    counted = (
        songs.select(F.inline(credit_array(dialect, overall=False)))
        .groupBy("role", "artist")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    overall = (
        counted.groupBy("artist")
        .agg(F.sum("n").alias("n"))
        .select(F.lit("overall").alias("role"), "artist", "n")
    )
    return counted.unionByName(overall)


def artist_totals(songs: DataFrame, dialect: str) -> DataFrame:
    """Per artist: main_count, feature_count and their sum n, from one scan."""
    return (
        songs.select(F.inline(credit_array(dialect, overall=False)))
        .groupBy("artist")
        .agg(
            F.count_if(F.col("role") == "main").alias("main_count"),
            F.count_if(F.col("role") == "feature").alias("feature_count"),
        )
        .withColumn("n", F.col("main_count") + F.col("feature_count"))
    )


def main_counts(songs: DataFrame, dialect: str = "literal") -> DataFrame:
    """Songs per main artist: (artist, n)."""
    return (
        songs.select(main_name(dialect).alias("artist"))
        .where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(F.count(F.lit(1)).alias("n"))
    )
