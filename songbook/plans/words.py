"""Word jobs: five-letter words per song, per genre and per artist.

A token is a maximal run of Unicode letters, numbers and '_' of exactly five
code points.  Token lists are built per row with JVM array functions; counts
are grouped aggregates on (group, word), which Spark combines map-side
before the shuffle, so a genre holding a third of all rows still shuffles
only its distinct words per task.  The per-song vote is a fold over the
sorted token array, so voting needs no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.functions.text import (
    UNICODE_WS,
    LINE_BREAK_RE,
    NO_WORD_PLACEHOLDER,
    ascii_genre,
    ascii_tokens,
    drop_words,
    normal_genre,
    or_empty,
    sql_trim_set,
    strip_unicode,
    unicode_name,
    word_tokens,
)
from songbook.operators.ranking import leader_per_group, top_k_per_group
from songbook.operators.reports import REPORT_SCHEMA, write_report
from songbook.session import work_path
from songbook.sources.tables import (
    default_stop_words,
    genre_list,
    song_records,
)
# Reference SQL (DuckDB): five-letter word occurrences per genre, 'verse' dropped.
GENRE_WORD_COUNTS_SQL = (
    "WITH w AS ("
    f" SELECT lower(trim(coalesce(genre, ''), {sql_trim_set(UNICODE_WS)})) AS genre,"
    r" unnest(regexp_extract_all(lower(coalesce(lyrics, '')), '[\p{L}\p{N}_]+')) AS word"
    " FROM song_records)"
    " SELECT genre, word, CAST(count(*) AS BIGINT) AS n FROM w"
    " WHERE length(word) = 5"
    " AND word NOT IN (SELECT word FROM stop_words WHERE list_name = 'default')"
    " GROUP BY 1, 2"
)


def top_token(tokens: Column) -> Column:
    """The most frequent token of an array and its count; ties to the smallest.

    Sorting puts equal tokens in runs in code-point order; one left fold keeps
    the first longest run.  Linear in the tokens after the sort, with no
    shuffle.  An empty array gives a NULL word and count 0.
    """
    init = F.struct(
        F.lit(None).cast("string").alias("best"),
        F.lit(0).alias("best_n"),
        F.lit(None).cast("string").alias("cur"),
        F.lit(0).alias("cur_n"),
    )

    def step(acc: Column, w: Column) -> Column:
        cur_n = F.when(acc["cur"] == w, acc["cur_n"] + 1).otherwise(F.lit(1))
        better = cur_n > acc["best_n"]
        return F.struct(
            F.when(better, w).otherwise(acc["best"]).alias("best"),
            F.when(better, cur_n).otherwise(acc["best_n"]).alias("best_n"),
            w.alias("cur"),
            cur_n.alias("cur_n"),
        )

    return F.aggregate(F.array_sort(tokens), init, step)


def vote(tokens: Column) -> Column:
    """Zero or one vote of a song, for ``inline``: fields ``best`` and ``best_n``.

    Emitting the vote from a generator keeps the fold in one place: a filter
    on its result would be pushed below the projection and fold every song
    twice.
    """
    return F.filter(F.array(top_token(tokens)), lambda v: v["best"].isNotNull())


def genre_word_counts_of(spark: SparkSession, data_dir: str) -> DataFrame:
    # The token expression is exploded directly: exploding a projected column
    # makes Catalyst add a size filter that tokenises every lyric once more.
    tokens = drop_words(word_tokens("lyrics"), default_stop_words(spark, data_dir))
    return (
        song_records(spark, data_dir)
        .select(normal_genre("genre").alias("genre"), F.explode(tokens).alias("word"))
        .groupBy("genre", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def genre_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every five-letter word per genre ('verse' dropped)."""
    return genre_word_counts_of(spark, data_dir).select(
        "genre", "word", F.col("n").cast("bigint")
    )


def top_word_by_frequency(songs: DataFrame, stop: list[str]) -> DataFrame:
    """Per genre of ``songs`` (genre, lyrics): its most frequent word, or a placeholder and 0."""
    tokens = drop_words(word_tokens("lyrics"), stop)
    counts = (
        songs.select(normal_genre("genre").alias("genre"), F.explode_outer(tokens).alias("word"))
        .groupBy("genre", "word")
        .agg(F.count("word").alias("n"))
    )
    leaders = leader_per_group(counts, ["genre"], "n", "word")
    return leaders.select(
        "genre",
        F.coalesce("word", F.lit(NO_WORD_PLACEHOLDER)).alias("word"),
        F.col("n").cast("bigint"),
    )


def genre_top_word_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent word of every genre, or a placeholder when none is left."""
    return top_word_by_frequency(song_records(spark, data_dir), default_stop_words(spark, data_dir))


def genre_top_k_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words of every genre, ranked 1..k."""
    counts = genre_word_counts_of(spark, data_dir)
    return top_k_per_group(counts, ["genre"], "n", ["word"], k).select(
        "genre", F.col("rank").cast("int"), "word", F.col("n").cast("bigint")
    )


def genre_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top word of every genre as report lines, also written as text."""
    from pyspark.sql import Window

    pairs = genre_top_word_by_frequency(spark, data_dir)
    header = spark.createDataFrame(
        [(1, "Most Common 5-Letter Word in Each Genre (excluding 'verse'):")], REPORT_SCHEMA
    )
    body = pairs.select(
        (F.row_number().over(Window.orderBy("genre")) + 1).cast("int").alias("line_no"),
        F.concat_ws(": ", "genre", "word").alias("line"),
    )
    return write_report(spark, header.unionByName(body), work_path(spark, "genre_word_report"))


def song_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each song's five-letter Unicode tokens in order, with its normalised genre."""
    return song_records(spark, data_dir).select(
        "song_id", normal_genre("genre").alias("genre"), word_tokens("lyrics").alias("tokens")
    )


def song_ascii_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each song's five-letter ASCII tokens in order."""
    return song_records(spark, data_dir).select("song_id", ascii_tokens("lyrics").alias("tokens"))


def _song_votes(songs: DataFrame, stop: list[str]) -> DataFrame:
    voted = songs.select(
        "song_id",
        ascii_genre("genre").alias("genre"),
        F.inline(vote(drop_words(ascii_tokens("lyrics"), stop))),
    )
    return voted.select(
        "song_id", "genre", F.col("best").alias("word"), F.col("best_n").cast("bigint").alias("n")
    )


def song_top_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each song's most frequent five-letter ASCII word (its vote)."""
    stop = default_stop_words(spark, data_dir)
    return _song_votes(song_records(spark, data_dir), stop)


def _voting_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    songs = song_records(spark, data_dir).withColumn("_genre", ascii_genre("genre"))
    listed = genre_list(spark, data_dir).where("vote_default").select(F.col("genre").alias("_genre"))
    return songs.join(listed, "_genre", "left_semi").drop("_genre")


def genre_word_votes_of(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = default_stop_words(spark, data_dir)
    votes = _song_votes(_voting_songs(spark, data_dir), stop)
    return votes.groupBy("genre", "word").agg(F.count(F.lit(1)).alias("n"))


def genre_word_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed genre and word, the songs whose top word it is."""
    return genre_word_votes_of(spark, data_dir).select("genre", "word", F.col("n").cast("bigint"))


def genre_top_word_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """In each listed genre, the word that tops the most songs."""
    votes = genre_word_votes_of(spark, data_dir)
    return leader_per_group(votes, ["genre"], "n", "word").select(
        "genre", "word", F.col("n").cast("bigint")
    )


def genre_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: distinct five-letter tokens and total occurrences ('verse' counts)."""
    counts = (
        song_records(spark, data_dir)
        .select(normal_genre("genre").alias("genre"), F.explode_outer(word_tokens("lyrics")).alias("word"))
        .groupBy("genre", "word")
        .agg(F.count("word").alias("n"))
    )
    return counts.groupBy("genre").agg(
        F.count("word").cast("bigint").alias("distinct_words"),
        F.sum("n").cast("bigint").alias("tokens"),
    )


def word_song_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre and word, the rows whose lyrics contain the word at least once."""
    words = F.array_distinct(word_tokens("lyrics"))
    return (
        song_records(spark, data_dir)
        .select(normal_genre("genre").alias("genre"), F.explode(words).alias("word"))
        .groupBy("genre", "word")
        .agg(F.count(F.lit(1)).cast("bigint").alias("songs"))
    )


def genre_distinctive_words(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per genre, the k words with the highest tf x ln(G / df) score.

    The counts are stored, so that the lyrics are read and split once for all figures.
    """
    path = work_path(spark, "genre_word_counts")
    genre_word_counts_of(spark, data_dir).write.parquet(path)
    counts = spark.read.parquet(path)
    totals = counts.groupBy("genre").agg(F.sum("n").alias("genre_tokens"))
    doc_freq = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_genres = counts.select(F.count_distinct("genre")).scalar()
    scored = (
        counts.join(totals, "genre")
        .join(doc_freq, "word")
        .select(
            "genre",
            "word",
            ((F.col("n") / F.col("genre_tokens")) * F.log(n_genres / F.col("df"))).alias("score"),
        )
        .where(F.col("score") > 0)
    )
    return top_k_per_group(scored, ["genre"], "score", ["word"], k).select(
        "genre", F.col("rank").cast("int"), "word", F.col("score").cast("double")
    )


def artist_top_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each main artist's most frequent five-letter word ('verse' dropped)."""
    stop = default_stop_words(spark, data_dir)
    rows = song_records(spark, data_dir).select(
        unicode_name("main_artist").alias("artist"),
        F.explode(drop_words(word_tokens("lyrics"), stop)).alias("word"),
    )
    counts = (
        rows.where(F.col("artist").isNotNull())
        .groupBy("artist", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return leader_per_group(counts, ["artist"], "n", "word").select(
        "artist", "word", F.col("n").cast("bigint")
    )


def section_header_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section header lines such as [Verse 1] per genre and section label."""
    lines = song_records(spark, data_dir).select(
        normal_genre("genre").alias("genre"),
        F.explode(F.split(or_empty("lyrics"), LINE_BREAK_RE, -1)).alias("line"),
    )
    stripped = strip_unicode("line")
    headers = lines.select("genre", stripped.alias("h")).where(
        F.col("h").startswith("[") & F.col("h").endswith("]") & (F.length("h") >= 2)
    )
    inner = F.substr(F.col("h"), F.lit(2), F.length("h") - 2)
    label = F.regexp_replace(F.lower(strip_unicode(inner)), r"[ 0-9]+\z", "")
    return (
        headers.select("genre", label.alias("label"))
        .groupBy("genre", "label")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )


def weekly_genre_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent word of every genre in every week (Monday start) of scrape time."""
    stop = default_stop_words(spark, data_dir)
    day = F.to_date("scraped_at")
    week_start = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    rows = song_records(spark, data_dir).select(
        week_start.alias("week_start"),
        normal_genre("genre").alias("genre"),
        F.explode(drop_words(word_tokens("lyrics"), stop)).alias("word"),
    )
    counts = (
        rows.groupBy("week_start", "genre", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return leader_per_group(counts, ["week_start", "genre"], "n", "word").select(
        "week_start", "genre", "word", F.col("n").cast("bigint")
    )

