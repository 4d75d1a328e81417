"""Dump jobs: the headline questions answered end to end on raw CSV dump lines.

Lines are merged into records by quote balance (per file, across any split
boundary), records are parsed as CSV, and unparsable or narrow records are
dropped, before the same questions as the table jobs are asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.functions.text import ascii_tokens, drop_words, line_count, strip_ascii, word_count_trimmed
from songbook.operators.ranking import leader_per_group, top_row
from songbook.plans.words import top_word_by_frequency, vote
from songbook.session import work_path
from songbook.sources import dump as D
from songbook.sources.tables import default_stop_words, dump_lines, genre_list


def _lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Dump lines and the scan chunk size.

    Chunks are only keys of the scan's shuffle: tasks come from the shuffle
    partitions, so a fixed chunk of a few megabytes of text spreads the work
    at any input size without counting the input first.
    """
    return dump_lines(spark, data_dir), D.DEFAULT_CHUNK_LINES


def reassemble_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records rebuilt from dump lines by quote balance, per file."""
    lines, chunk = _lines(spark, data_dir)
    return D.reassemble_records(lines, chunk)


def dump_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, chunk = _lines(spark, data_dir)
    return D.records_to_songs(D.reassemble_records(lines, chunk))


def records_to_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song fields and field count of every record that parses."""
    return dump_songs(spark, data_dir)


def rejected_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records that cannot become songs, with reasons, and return them."""
    lines, chunk = _lines(spark, data_dir)
    rejected = D.rejected_records(D.quote_balanced_records(lines, chunk))
    path = work_path(spark, "rejected_dump_records")
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def csv_most_common_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common main artist over dump records with at least 3 fields."""
    songs = dump_songs(spark, data_dir).where(F.col("width") >= 3)
    counts = (
        songs.select(strip_ascii("main_artist").alias("artist"))
        .where(F.col("artist") != "")
        .groupBy("artist")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_row(counts, "n", ["artist"]).select("artist", F.col("n").cast("bigint"))


def csv_top_artists_by_role_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading main, featured and overall artist over dump records with 6+ fields."""
    from songbook.operators.credits import role_counts

    songs = dump_songs(spark, data_dir).where(F.col("width") >= 6)
    counts = role_counts(songs, "split")
    return leader_per_group(counts, ["role"], "n", "artist").select(
        "role", "artist", F.col("n").cast("bigint")
    )


def csv_longest_song_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump record with the most lyric lines, over records with 7+ fields."""
    songs = dump_songs(spark, data_dir).where(F.col("width") >= 7)
    measured = songs.select(
        strip_ascii("title").alias("title"), line_count("lyrics").alias("line_count")
    )
    return top_row(measured, "line_count", ["title"])


def csv_longest_song_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump record with the most space-separated pieces, over records with 7+ fields."""
    songs = dump_songs(spark, data_dir).where(F.col("width") >= 7)
    measured = songs.select(
        strip_ascii("title").alias("title"), word_count_trimmed("lyrics").alias("word_count")
    )
    return top_row(measured, "word_count", ["title"])


def csv_genre_top_word_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent word of every genre, over 7+ field records of the multi-line CSV read."""
    lines, chunk = _lines(spark, data_dir)
    songs, _ = D.parse_csv_lines(lines, chunk)
    return top_word_by_frequency(songs.where(F.col("width") >= 7), default_stop_words(spark, data_dir))


def read_songs_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the malformed records of the multi-line CSV read to a table of their own; return it."""
    lines, chunk = _lines(spark, data_dir)
    path = work_path(spark, "malformed_csv_records")
    _, malformed = D.parse_csv_lines(lines, chunk)
    malformed.write.parquet(path)
    return spark.read.parquet(path)


def csv_genre_top_word_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top word by per-song votes in each listed genre, over dump records."""
    stop = default_stop_words(spark, data_dir)
    songs = dump_songs(spark, data_dir).where(F.col("width") >= 7)
    songs = songs.withColumn("genre", F.lower(strip_ascii("genre")))
    listed = genre_list(spark, data_dir).where("vote_default").select("genre")
    voting = songs.join(listed, "genre", "left_semi")
    votes = voting.select("genre", F.inline(vote(drop_words(ascii_tokens("lyrics"), stop))))
    counts = votes.groupBy("genre", F.col("best").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return leader_per_group(counts, ["genre"], "n", "word").select(
        "genre", "word", F.col("n").cast("bigint")
    )

