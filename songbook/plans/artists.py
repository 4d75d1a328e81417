"""Artist jobs: who is credited most, as main artist, featured artist and overall.

Each job takes a session and the folder holding the tables, reads
``song_records`` and returns a DataFrame; the caller triggers the action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.functions.features import features_literal
from songbook.functions.text import UNICODE_WS, normal_genre, sql_trim_set, unicode_name, word_count
from songbook.operators import credits as C
from songbook.operators.once import computed_once
from songbook.operators.ranking import (
    leader,
    leader_per_group,
    top_k,
    top_k_per_group,
    top_row,
)
from songbook.operators.reports import filled, report_lines, write_report
from songbook.session import work_path
from songbook.sources.tables import song_records

TOTAL_LINE = "Total Records Processed: %d"

# Reference SQL (DuckDB) for the most common main artist, over a view song_records.
MOST_COMMON_ARTIST_SQL = f"""
WITH named AS (
  SELECT trim(main_artist, {sql_trim_set(UNICODE_WS)}) AS artist FROM song_records
)
SELECT artist, CAST(count(*) AS BIGINT) AS n FROM named
WHERE artist IS NOT NULL AND artist <> ''
GROUP BY artist ORDER BY n DESC, artist LIMIT 1
"""

# Reference SQL (DuckDB): songs per main artist.
MAIN_ARTIST_COUNTS_SQL = f"""
WITH named AS (
  SELECT trim(main_artist, {sql_trim_set(UNICODE_WS)}) AS artist FROM song_records
)
SELECT artist, CAST(count(*) AS BIGINT) AS n FROM named
WHERE artist IS NOT NULL AND artist <> ''
GROUP BY artist
"""

_NAME = f"trim(main_artist, {sql_trim_set(UNICODE_WS)})"
_GENRE = f"lower(trim(coalesce(genre, ''), {sql_trim_set(UNICODE_WS)}))"
_WORDS = "length(coalesce(lyrics, '')) - length(replace(coalesce(lyrics, ''), ' ', '')) + 1"

# Reference SQL (DuckDB): the ten main artists with the most songs.
TOP_K_MAIN_ARTISTS_SQL = f"""
WITH c AS (
  SELECT {_NAME} AS artist, count(*) AS n FROM song_records
  WHERE {_NAME} IS NOT NULL AND {_NAME} <> '' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, artist) AS INTEGER) AS rank, artist, CAST(n AS BIGINT) AS n
FROM c ORDER BY n DESC, artist LIMIT 10
"""

# Reference SQL (DuckDB): stripped titles held by two or more stripped names.
SHARED_TITLES_SQL = f"""
WITH t AS (
  SELECT trim(title, {sql_trim_set(UNICODE_WS)}) AS title, {_NAME} AS artist FROM song_records
)
SELECT title, CAST(count(DISTINCT artist) AS BIGINT) AS artists, CAST(count(*) AS BIGINT) AS songs
FROM t WHERE title IS NOT NULL AND title <> '' AND artist IS NOT NULL AND artist <> ''
GROUP BY title HAVING count(DISTINCT artist) >= 2
"""

# Reference SQL (DuckDB): per main artist, rows, ids, word totals and scrape span.
ARTIST_SONG_STATS_SQL = f"""
SELECT {_NAME} AS artist, CAST(count(*) AS BIGINT) AS songs, CAST(count(DISTINCT song_id) AS BIGINT) AS song_ids,
       CAST(sum({_WORDS}) AS BIGINT) AS total_words, CAST(max({_WORDS}) AS BIGINT) AS max_words,
       min(scraped_at) AS first_scraped, max(scraped_at) AS last_scraped
FROM song_records WHERE {_NAME} IS NOT NULL AND {_NAME} <> '' GROUP BY 1
"""

# Reference SQL (DuckDB): the three main artists with most songs in every genre.
TOP_ARTISTS_PER_GENRE_SQL = f"""
WITH c AS (
  SELECT {_GENRE} AS genre, {_NAME} AS artist, count(*) AS n FROM song_records
  WHERE {_NAME} IS NOT NULL AND {_NAME} <> '' GROUP BY 1, 2
), r AS (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY n DESC, artist) AS INTEGER) AS rank,
         artist, CAST(n AS BIGINT) AS n FROM c
)
SELECT * FROM r WHERE rank <= 3
"""


def most_common_artist_of(songs: DataFrame) -> DataFrame:
    return top_row(C.main_counts(songs, "literal"), "n", ["artist"]).select(
        "artist", F.col("n").cast("bigint").alias("n")
    )


def most_common_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main artist on the most songs (Unicode-stripped names)."""
    return most_common_artist_of(song_records(spark, data_dir))


def main_artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs per main artist over the whole table."""
    return C.main_counts(song_records(spark, data_dir), "literal").select(
        "artist", F.col("n").cast("bigint").alias("n")
    )


def top_k_main_artists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k main artists with the most songs, ranked 1..k."""
    counts = C.main_counts(song_records(spark, data_dir), "literal")
    return top_k(counts, "n", ["artist"], k).select(
        F.col("rank").cast("int"), "artist", F.col("n").cast("bigint")
    )


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored main-artist spellings that fold (strip + lower-case) to one name."""
    from pyspark.sql import Window

    from songbook.functions.text import strip_unicode

    per_value = (
        song_records(spark, data_dir)
        .where(F.col("main_artist").isNotNull())
        .groupBy("main_artist")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("folded", F.lower(strip_unicode("main_artist")))
        .where(F.col("folded") != "")
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (
        per_value.withColumn("spellings", spellings)
        .where(F.col("spellings") >= 2)
        .select("folded", "main_artist", F.col("n").cast("bigint"))
    )


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped titles credited to at least two distinct main artists."""
    from songbook.functions.text import strip_unicode

    rows = song_records(spark, data_dir).select(
        F.when(strip_unicode("title") != "", strip_unicode("title")).alias("title"),
        unicode_name("main_artist").alias("artist"),
    )
    return (
        rows.where(F.col("title").isNotNull() & F.col("artist").isNotNull())
        .groupBy("title")
        .agg(
            F.count_distinct("artist").alias("artists"),
            F.count(F.lit(1)).alias("songs"),
        )
        .where(F.col("artists") >= 2)
        .select("title", F.col("artists").cast("bigint"), F.col("songs").cast("bigint"))
    )


def artist_song_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per main artist: rows, distinct ids, total and longest word counts, scrape span."""
    rows = song_records(spark, data_dir).select(
        unicode_name("main_artist").alias("artist"),
        "song_id",
        word_count("lyrics").alias("wc"),
        "scraped_at",
    )
    return (
        rows.where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("songs"),
            F.count_distinct("song_id").cast("bigint").alias("song_ids"),
            F.sum("wc").cast("bigint").alias("total_words"),
            F.max("wc").cast("bigint").alias("max_words"),
            F.min("scraped_at").alias("first_scraped"),
            F.max("scraped_at").alias("last_scraped"),
        )
    )


def _genre_artist_counts(songs: DataFrame) -> DataFrame:
    return (
        songs.select(
            normal_genre("genre").alias("genre"), unicode_name("main_artist").alias("artist")
        )
        .where(F.col("artist").isNotNull())
        .groupBy("genre", "artist")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_artists_per_genre(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k main artists with the most songs in each normalised genre."""
    counts = _genre_artist_counts(song_records(spark, data_dir))
    return top_k_per_group(counts, ["genre"], "n", ["artist"], k).select(
        "genre", F.col("rank").cast("int"), "artist", F.col("n").cast("bigint")
    )


def artist_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per main artist: songs, number of genres and the genre holding most songs."""
    counts = _genre_artist_counts(song_records(spark, data_dir))
    from songbook.operators.ranking import rank_key

    best = F.min_by(F.struct("genre", "n"), rank_key("n", "genre"))
    return counts.groupBy("artist").agg(
        F.sum("n").cast("bigint").alias("songs"),
        F.count(F.lit(1)).cast("bigint").alias("genres"),
        best["genre"].alias("top_genre"),
        best["n"].cast("bigint").alias("top_genre_songs"),
    )


def artist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-common-artist result as report lines, also written as text.

    Songs without a name are counted too, as a group of their own, so the total comes from
    the same scan as the winner.
    """
    names = song_records(spark, data_dir).groupBy(unicode_name("main_artist").alias("artist"))
    counts = names.agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("named", F.when(F.col("artist").isNotNull(), F.col("n")))
    result = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), leader("named", "artist").alias("top"))
    lines = report_lines(
        result, filled(TOTAL_LINE, "total"), filled("Most Common Artist: %s (%d songs)", "top.key", "top.n")
    )
    return write_report(spark, lines, work_path(spark, "artist_report"))


def overall_artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist: main credits, featured credits (literal reading) and their sum."""
    totals = C.artist_totals(song_records(spark, data_dir), "literal")
    return totals.select(
        "artist",
        F.col("main_count").cast("bigint"),
        F.col("feature_count").cast("bigint"),
        F.col("n").cast("bigint"),
    )


def artist_role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits per role and artist, under the comma-splitting reading."""
    counts = C.role_counts(song_records(spark, data_dir), "split")
    return counts.select("role", "artist", F.col("n").cast("bigint"))


def artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credit of every song, tagged main, feature and overall (split reading)."""
    return C.artist_credits(song_records(spark, data_dir), "split")


def combined_counts(songs: DataFrame) -> DataFrame:
    """Main counts (names as stored) beside JSON-read featured counts, per name.

    Equivalent to a full outer join of the two count tables on the name: the
    main table never holds a NULL name, so the NULL featured group stays on
    its own, and one grouped aggregate replaces the join.
    """
    totals = C.artist_totals(songs, "json")
    return totals.select(
        "artist",
        F.col("main_count").cast("bigint"),
        F.col("feature_count").cast("bigint"),
        F.col("n").cast("bigint").alias("total_appearances"),
    )


def combine_artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main and featured counts per name with total appearances (SQL reading)."""
    return combined_counts(song_records(spark, data_dir))


def artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the leading main, featured and overall names with their counts."""
    combined = combined_counts(song_records(spark, data_dir))
    return combined.agg(
        leader("main_count", "artist").alias("m"),
        leader("feature_count", "artist").alias("f"),
        leader("total_appearances", "artist").alias("o"),
    ).select(
        F.col("m.key").alias("most_common_main_artist"),
        F.col("m.n").cast("bigint").alias("main_count"),
        F.col("f.key").alias("most_common_featured_artist"),
        F.col("f.n").cast("bigint").alias("feature_count"),
        F.col("o.key").alias("most_common_overall_artist"),
        F.col("o.n").cast("bigint").alias("overall_count"),
    )


def leaders_by_role(songs: DataFrame, dialect: str) -> DataFrame:
    counts = C.role_counts(songs, dialect)
    return leader_per_group(counts, ["role"], "n", "artist").select(
        "role", "artist", F.col("n").cast("bigint")
    )


def top_artists_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading main, featured and overall artist (literal reading)."""
    return leaders_by_role(song_records(spark, data_dir), "literal")


def top_artists_by_role_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading main, featured and overall artist (comma-splitting reading)."""
    return leaders_by_role(song_records(spark, data_dir), "split")


def top_k_artists_by_role(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k leading artists in each role (literal reading)."""
    counts = C.role_counts(song_records(spark, data_dir), "literal")
    return top_k_per_group(counts, ["role"], "n", ["artist"], k).select(
        "role", F.col("rank").cast("int"), "artist", F.col("n").cast("bigint")
    )


def overall_artist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three role leaders as report lines, also written as text.

    Each song adds a nameless entry to its credits, so the total comes from the same scan.
    """
    song = F.struct(F.lit(None).cast("string").alias("artist"), F.lit("song").alias("role"))
    credits = F.concat(C.credit_array("literal", overall=False), F.array(song))
    counts = song_records(spark, data_dir).select(F.inline(credits)).groupBy("artist").agg(
        *[F.count_if(F.col("role") == role).alias(role) for role in ("song", "main", "feature")]
    )
    counts = counts.withColumn("overall", F.col("main") + F.col("feature"))
    leaders = [leader(role, "artist").alias(role) for role in ("main", "feature", "overall")]
    result = counts.agg(F.coalesce(F.sum("song"), F.lit(0)).alias("total"), *leaders)
    lines = report_lines(
        result,
        filled(TOTAL_LINE, "total"),
        filled("Most Common Main Artist: %s (%d songs)", "main.key", "main.n"),
        filled("Most Common Featured Artist: %s (%d features)", "feature.key", "feature.n"),
        filled("Most Common Artist Overall: %s (%d appearances)", "overall.key", "overall.n"),
    )
    return write_report(spark, lines, work_path(spark, "overall_artist_report"))


def _collab_rows(songs: DataFrame) -> DataFrame:
    """Per row: main name and its distinct featured names other than itself."""
    main = unicode_name("main_artist")
    feats = F.coalesce(features_literal("features"), F.array().cast("array<string>"))
    return songs.select(
        main.alias("main"), F.array_distinct(feats).alias("feats")
    ).where(F.col("main").isNotNull()).select(
        "main", F.array_remove("feats", F.col("main")).alias("others")
    )


def collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each main artist features each other name (rows per pair)."""
    rows = _collab_rows(song_records(spark, data_dir))
    return (
        rows.select(F.col("main").alias("main_artist"), F.explode("others").alias("featured_artist"))
        .groupBy("main_artist", "featured_artist")
        .agg(F.count(F.lit(1)).cast("bigint").alias("songs"))
    )


def co_featured_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of names featured together on one song, rows per pair."""
    feats = F.coalesce(features_literal("features"), F.array().cast("array<string>"))
    names = F.array_sort(F.array_distinct(feats))
    pairs = F.flatten(
        F.transform(
            names,
            lambda x, i: F.transform(
                F.slice(names, i + 2, F.greatest(F.size(names), F.lit(1))),
                lambda y: F.struct(x.alias("artist_a"), y.alias("artist_b")),
            ),
        )
    )
    return (
        song_records(spark, data_dir)
        .select(F.inline(pairs))
        .groupBy("artist_a", "artist_b")
        .agg(F.count(F.lit(1)).cast("bigint").alias("songs"))
    )


def artist_collaborator_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name: distinct collaborators and rows on which it collaborates."""
    rows = _collab_rows(song_records(spark, data_dir))
    # Main side: one struct per other name; the first carries the row's count.
    main_side = F.transform(
        "others",
        lambda o, i: F.struct(
            F.col("main").alias("artist"), o.alias("other"), (i == 0).cast("int").alias("row")
        ),
    )
    feat_side = F.transform(
        "others",
        lambda o: F.struct(o.alias("artist"), F.col("main").alias("other"), F.lit(1).alias("row")),
    )
    links = rows.select(F.inline(F.concat(main_side, feat_side)))
    return links.groupBy("artist").agg(
        F.count_distinct("other").cast("bigint").alias("collaborators"),
        F.sum("row").cast("bigint").alias("songs"),
    )


def self_credited_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose featured list names their own main artist, and how often."""
    main = unicode_name("main_artist")
    feats = F.coalesce(features_literal("features"), F.array().cast("array<string>"))
    times = F.size(F.filter(feats, lambda f: f == main))
    rows = computed_once(
        song_records(spark, data_dir).select("song_id", "main_artist", "features"),
        artist=main,
        times=times,
    )
    return rows.where(F.col("artist").isNotNull() & (F.col("times") > 0)).select(
        "song_id", "artist", F.col("times").cast("bigint")
    )


__all__ = [
    "most_common_artist",
    "main_artist_counts",
    "top_k_main_artists",
    "artist_name_variants",
    "shared_titles",
    "artist_song_stats",
    "top_artists_per_genre",
    "artist_genre_profile",
    "artist_report",
    "overall_artist_counts",
    "artist_role_counts",
    "artist_credits",
    "combine_artist_counts",
    "artist_summary",
    "top_artists_by_role",
    "top_artists_by_role_split",
    "top_k_artists_by_role",
    "overall_artist_report",
    "collaboration_pairs",
    "co_featured_pairs",
    "artist_collaborator_counts",
    "self_credited_songs",
]


def artist_first_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each main artist's first scrape day and the song seen then; ties to the smallest song_id."""
    first = F.min(F.struct("scraped_at", "song_id", "title"))
    return (
        song_records(spark, data_dir)
        .withColumn("artist", unicode_name("main_artist"))
        .where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(first.alias("first"))
        .select("artist", F.to_date("first.scraped_at").alias("first_day"), "first.song_id", "first.title")
    )
