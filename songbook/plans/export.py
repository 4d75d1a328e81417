"""Publish songs as CSV files that any dump reader takes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.plans.classify import latest_songs
from songbook.plans.rawdump import read_songs_csv
from songbook.session import work_path
from songbook.sources.tables import song_records

#: The fields of a dump record in order, by their names in the songs table.
DUMP_FIELDS = ["title", "genre", "main_artist", "release_year", "views", "features", "lyrics", "song_id", "language"]


class ExportError(RuntimeError):
    """Files that don't give back the songs written to them."""


def csv_record(fields: list[str]) -> Column:
    """Values in double quotes, quotes inside doubled, joined by commas; NULL leaves its field empty."""
    quoted = [F.concat(F.lit('"'), F.replace(F.col(f).cast("string"), F.lit('"'), F.lit('""')), F.lit('"')) for f in fields]
    return F.concat_ws(",", *[F.coalesce(q, F.lit("")) for q in quoted])


def changed_songs(songs: DataFrame, read: DataFrame) -> DataFrame:
    """Ids of songs that ``read`` lacks, repeats or holds with other values; CSV has no empty values, only NULL."""
    read = read.withColumnRenamed("source_id", "song_id")
    sides = [
        df.select(F.col("song_id").cast("string").alias("song_id"), F.xxhash64(*[_present(f) for f in DUMP_FIELDS]).alias("content"), F.lit(n).alias("n"))
        for df, n in ((songs, 1), (read, -1))
    ]
    # Both sides meet in one aggregate: every content must be written and read equally often.
    both = sides[0].unionByName(sides[1]).groupBy("song_id", "content").agg(F.sum("n").alias("n"))
    return both.where(F.col("n") != 0).select("song_id").distinct()


def _present(field: str) -> Column:
    text = F.col(field).cast("string")
    return F.struct(F.lit(field), F.when(text != "", text))


def write_songs_csv(songs: DataFrame, folder: str) -> DataFrame:
    """Write one CSV record a song below ``folder`` and return (song_id, record).

    There is no header.  Records end with LF and keep the line breaks of their values, and none
    is cut between files.  The files are read again, and ``ExportError`` is raised if any song
    is lost or changed.
    """
    records = songs.select("song_id", csv_record(DUMP_FIELDS).alias("record"))
    records.select("record").write.text(folder, lineSep="\n")
    changed = changed_songs(songs, read_songs_csv(songs.sparkSession, folder)).limit(5).collect()
    if changed:
        raise ExportError(f"Songs lost or changed in {folder}, such as {[r['song_id'] for r in changed]}")
    return records


def export_songs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the newest version of every song to CSV files and return their records."""
    base = work_path(spark, "song_export")
    latest_songs(song_records(spark, data_dir)).write.parquet(f"{base}/songs")
    return write_songs_csv(spark.read.parquet(f"{base}/songs"), f"{base}/csv")
