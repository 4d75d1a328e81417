"""Raw-file jobs: read dump files from a folder, in parallel, however they split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.session import stored, work_path
from songbook.sources import dump as D
from songbook.sources.rawfiles import read_dump_lines as scan_lines
from songbook.sources.tables import replace_table


def read_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of every file in a folder with file, line number and offset."""
    return scan_lines(spark, folder).select("file_name", "line_no", "byte_offset", "line")


def read_songs_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-line CSV songs of every file in a folder; malformed records set aside.

    The malformed records (file, first line, text, reason) are written to
    their own table beside the result.
    """
    good, bad = D.parse_csv_lines(scan_lines(spark, folder), keep=lambda table: stored(table, "csv_dump"))
    bad.write.parquet(work_path(spark, "malformed_csv_records"))
    return good


def number_or_null(name: str, kind: str, digits: int) -> Column:
    """A field of 1 to ``digits`` digits as a number; NULL for anything else."""
    field = F.col(name)
    return F.when(field.rlike(rf"\A[0-9]{{1,{digits}}}\z"), field).cast(kind).alias(name)


def load_dump_catalog_table(spark: SparkSession, folder: str, table: str = "songs") -> DataFrame:
    """Load the songs of every file in a folder into a catalog table and return it, read by name.

    Text stays as it is in the files; years, views and ids become numbers.  Loading again
    replaces the table's rows.  Malformed records are set aside as in ``read_songs_csv``.
    """
    songs = read_songs_csv(spark, folder).select(
        "file_name",
        "title",
        "genre",
        "main_artist",
        number_or_null("release_year", "int", 9),
        number_or_null("views", "bigint", 18),
        "features",
        "lyrics",
        number_or_null("source_id", "bigint", 18),
        "language",
    )
    return replace_table(songs, table)
