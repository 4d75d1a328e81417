"""One catalogue of all songs, from raw dumps and scraped records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songbook.plans.rawdump import number_or_null
from songbook.plans.tables import MERGE_BUCKETS, monthly_batches
from songbook.session import work_path
from songbook.sources.dump import parse_csv_lines
from songbook.sources.keyed import BUCKET, KeyedTable
from songbook.sources.tables import dump_lines, song_records

TEXTS = ["title", "genre", "main_artist", "features", "lyrics", "language"]
#: Songs of a dump have no scrape time, which puts them behind every scraped version.
STORED = T.StructType(
    [
        T.StructField("song_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("main_artist", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("views", T.LongType()),
        T.StructField("features", T.StringType()),
        T.StructField("lyrics", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
    ]
)


def _newest(songs: DataFrame, *keys: str) -> DataFrame:
    best = F.max_by(F.struct(*[f for f in STORED.names if f != "song_id"]), F.struct("scraped_at"))
    return songs.groupBy(*keys, "song_id").agg(best.alias("song")).select(*keys, "song_id", "song.*")


def merge_songs(catalogue: KeyedTable, songs: DataFrame) -> None:
    """Merge songs (columns as in ``STORED``) into a catalogue, which keeps the newest version of each.

    Batches may come in any order and more than once.
    """
    catalogue.merge(_newest(songs), lambda stored, batch: _newest(stored.unionByName(batch).repartition(BUCKET), BUCKET))


def scraped_songs(records: DataFrame) -> DataFrame:
    """Scraped records as catalogue rows: empty texts as NULL, years and views as numbers."""
    return _catalogued(records, "scrape").select(*STORED.names)


def dump_catalogue_songs(records: DataFrame) -> DataFrame:
    """Dump records with a numeric id as catalogue rows; of equal ids, the last in the last file."""
    songs = records.withColumn("song_id", number_or_null("source_id", "long", 18)).where(F.col("song_id").isNotNull())
    rows = _catalogued(songs.withColumn("scraped_at", F.lit(None).cast("timestamp_ntz")), "dump")
    last = F.max_by(F.struct(*[f for f in STORED.names if f != "song_id"]), F.struct("file_name", "first_line_no"))
    return rows.groupBy("song_id").agg(last.alias("song")).select("song_id", "song.*")


def _catalogued(songs: DataFrame, source: str) -> DataFrame:
    return songs.withColumns(
        {
            "source": F.lit(source),
            "release_year": number_or_null("release_year", "int", 9),
            "views": number_or_null("views", "long", 18),
            **{f: F.when(F.col(f) != "", F.col(f)) for f in TEXTS},
        }
    )


def build_song_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a catalogue of the dump's songs, merge the scraped records in by month, and return it.

    Dump records without a song id are written to their own table beside it.
    """
    base = work_path(spark, "song_catalogue")
    good, _ = parse_csv_lines(dump_lines(spark, data_dir), positions=True)
    good.write.parquet(f"{base}/dump_records")
    records = spark.read.schema(good.schema).parquet(f"{base}/dump_records")
    records.where(number_or_null("source_id", "long", 18).isNull()).write.parquet(f"{base}/without_id")
    catalogue = KeyedTable(spark, f"{base}/songs", "song_id", STORED, MERGE_BUCKETS)
    merge_songs(catalogue, dump_catalogue_songs(records))
    for batch in monthly_batches(song_records(spark, data_dir)):
        merge_songs(catalogue, scraped_songs(batch))
    return catalogue.read().drop("scraped_at")
