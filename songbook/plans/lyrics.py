"""What the lyrics say: shared lines, trends over the years and topics.

Each song is represented by its latest scraped version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.functions.text import LINE_BREAK_RE, or_empty, strip_unicode, unicode_name, word_counts, words
from songbook.operators.topics import (
    TOPIC_WORDS,
    coherence,
    leading_words,
    learn_topics,
    pair_counts,
    topic_shares,
    topic_vocabulary,
)
from songbook.plans.classify import latest_songs
from songbook.session import work_path
from songbook.sources.tables import song_records

TOPICS = 10
LEADING_WORDS = 10
#: Words the topic model knows; function words stand in most songs and are left out by ``COMMON``.
VOCABULARY = 2000
COMMON = 0.3
RARE = 5
PASSES = 100

#: Songs whose words one task counts.
SONGS_A_TASK = 10_000

YEAR_RE = r"\A[0-9]{4}\z"


def sung_lines(lyrics: str) -> Column:
    """Lines stripped of Unicode white space and lower-cased, without empty lines and section headers."""
    lines = F.transform(F.split(or_empty(lyrics), LINE_BREAK_RE), lambda line: F.lower(strip_unicode(line)))
    return F.filter(lines, lambda line: (line != "") & ~(line.startswith("[") & line.endswith("]")))


def shared_lyric_lines(spark: SparkSession, data_dir: str, shortest: int = 4) -> DataFrame:
    """Phrases of at least ``shortest`` words that are lines in songs of two or more artists.

    Songs are counted per phrase and artist first, so a stock phrase of very many songs
    never gathers in one task.
    """
    songs = latest_songs(song_records(spark, data_dir).select("song_id", "scraped_at", "main_artist", "lyrics"))
    named = songs.select(unicode_name("main_artist").alias("artist"), "lyrics").where(F.col("artist").isNotNull())
    spoken = F.filter(F.transform(sung_lines("lyrics"), words), lambda line: F.size(line) >= shortest)
    phrases = F.array_distinct(F.transform(spoken, lambda line: F.array_join(line, " ")))
    by_artist = named.select("artist", F.explode(phrases).alias("phrase")).groupBy("phrase", "artist").agg(F.count("phrase").alias("n"))
    shared = by_artist.groupBy("phrase").agg(F.count("artist").alias("artists"), F.sum("n").alias("songs"))
    return shared.where(F.col("artists") >= 2)


def lyric_trends_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean length, share of distinct words and share of repeated lines of the songs of every year."""
    songs = latest_songs(song_records(spark, data_dir).select("song_id", "scraped_at", "release_year", "lyrics"))
    lines = songs.where(F.col("release_year").rlike(YEAR_RE)).select("release_year", sung_lines("lyrics").alias("lines"))
    sung = lines.withColumn("words", words(F.array_join("lines", "\n"))).where(F.size("words") > 0)
    measured = sung.select(
        F.col("release_year").cast("int").alias("release_year"),
        F.size("words").alias("n_words"),
        (F.size(F.array_distinct("words")) / F.size("words")).alias("distinct_share"),
        (1 - F.size(F.array_distinct("lines")) / F.size("lines")).alias("repeated_share"),
    )
    return measured.groupBy("release_year").agg(
        F.count("n_words").alias("songs"),
        F.avg("n_words").alias("avg_words"),
        F.avg("distinct_share").alias("avg_distinct_share"),
        F.avg("repeated_share").alias("avg_repeated_share"),
    )


def artist_vocabulary_richness(spark: SparkSession, data_dir: str, drawn: int = 1000) -> DataFrame:
    """Different words to expect among ``drawn`` words of each artist, for artists who wrote that many.

    A word used n times is missed by a draw with probability C(words - n, drawn) / C(words, drawn).
    Words used equally often share that figure, so it is worked out once for them.
    """
    records = song_records(spark, data_dir).select("song_id", "scraped_at", "main_artist", "lyrics")
    said = F.array_sort(words(F.array_join(sung_lines("lyrics"), "\n")))
    named = latest_songs(records).select(unicode_name("main_artist").alias("artist"), said.alias("said"))
    used = named.where(F.col("artist").isNotNull() & (F.size("said") > 0)).select("artist", F.inline(word_counts(F.col("said"))))
    # More songs make more tasks, so no task has to count the words of more and more songs.
    used = used.repartition(1 + records.count() // SONGS_A_TASK, "artist", "word")
    uses = used.groupBy("artist", "word").agg(F.sum("f").alias("n")).groupBy("artist", "n").agg(F.count("word").alias("alike"))
    artists = uses.groupBy("artist").agg(
        F.sum(F.col("n") * F.col("alike")).alias("words"),
        F.sum("alike").alias("distinct_words"),
        F.collect_list(F.struct("n", "alike")).alias("uses"),
    )
    kept = artists.where(F.col("words") >= drawn).select("artist", "words", "distinct_words", F.inline("uses"))
    missed = F.aggregate(
        F.sequence(F.lit(0), F.lit(drawn - 1)),
        F.lit(1.0),
        lambda chance, i: chance * F.greatest(F.col("words") - F.col("n") - i, F.lit(0)) / (F.col("words") - i),
    )
    return kept.groupBy("artist", "words", "distinct_words").agg(F.sum(F.col("alike") * (1 - missed)).alias("richness"))


def lyric_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten themes of the lyrics, each by its ten likeliest words.

    Writes the topic shares of every song with words, and the coherence of the topics, as
    tables beside the result.  Few songs may leave too few words that are neither rare nor
    common; the topics are then learned from all words.
    """
    base = work_path(spark, "lyric_topics")
    songs = latest_songs(song_records(spark, data_dir).select("song_id", "scraped_at", "lyrics"))
    songs.select("song_id", words(F.lower(or_empty("lyrics"))).alias("words")).where(F.size("words") > 0).write.parquet(
        f"{base}/words"
    )
    texts = spark.read.parquet(f"{base}/words")
    vocabulary = topic_vocabulary(texts, "words", VOCABULARY, COMMON, RARE)
    if len(vocabulary) < TOPICS * LEADING_WORDS:
        vocabulary = topic_vocabulary(texts, "words", VOCABULARY, 1.0, 1)
    if not vocabulary:
        return spark.createDataFrame([], TOPIC_WORDS)
    model = learn_topics(pair_counts(texts, "words", vocabulary), TOPICS, PASSES)
    topic_shares(texts, "song_id", "words", vocabulary, model).write.parquet(f"{base}/song_topics")
    leading = leading_words(model, vocabulary, LEADING_WORDS)
    spark.createDataFrame(leading, TOPIC_WORDS).write.parquet(f"{base}/topics")
    named = [[word for topic, _, word, _ in leading if topic == t] for t in range(TOPICS)]
    coherence(texts, "words", named).write.parquet(f"{base}/coherence")
    return spark.read.schema(TOPIC_WORDS).parquet(f"{base}/topics")
