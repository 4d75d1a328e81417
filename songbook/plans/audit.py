"""Audits of a raw dump: what its fields hold, and where two ways of reading it disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.operators.ranking import leader
from songbook.plans.dump import dump_songs
from songbook.sources.dump import SONG_FIELDS, parse_csv_lines
from songbook.sources.tables import dump_lines


def profile_dump_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill, variety, numbers, length and most frequent value of each of the nine dump fields.

    Equal values are counted before anything else, so a value that fills a field costs one row a task.
    """
    songs, _ = parse_csv_lines(dump_lines(spark, data_dir))
    fields = spark.createDataFrame(list(enumerate(SONG_FIELDS, 1)), "position int, field string")
    values = songs.select(F.posexplode(F.array(*SONG_FIELDS)).alias("at", "value")).groupBy("at", "value").agg(F.count("at").alias("n"))
    counted = values.withColumn("filled", F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0))
    measures = {
        "records": F.sum("n"),
        "filled": F.sum("filled"),
        "distinct_values": F.count("value"),
        "numeric": F.sum(F.when(F.col("value").rlike(r"\A[0-9]+\z"), F.col("n")).otherwise(0)),
        "max_length": F.max(F.length("value")).cast("long"),
    }
    profile = counted.groupBy((F.col("at") + 1).alias("position")).agg(
        *[measure.alias(name) for name, measure in measures.items()], leader("filled", "value").alias("top")
    )
    return fields.join(F.broadcast(profile), "position", "left").select(
        "position",
        "field",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in measures],
        F.col("top.key").alias("top_value"),
        F.coalesce("top.n", F.lit(0)).alias("top_count"),
    )


def dump_reader_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that the CSV reader and the line merger read differently, with the reader that has more of them.

    Line breaks are compared as LF and empty fields as NULL.
    """

    def read(songs: DataFrame, n: int) -> DataFrame:
        text = {f: F.regexp_replace(f, "\r\n?", "\n") for f in SONG_FIELDS}
        return songs.select("file_name", *[F.when(t != "", t).alias(f) for f, t in text.items()], F.lit(n).alias("n"))

    both = read(parse_csv_lines(dump_lines(spark, data_dir))[0], 1).unionByName(read(dump_songs(spark, data_dir), -1))
    extra = both.groupBy("file_name", *SONG_FIELDS).agg(F.sum("n").alias("n")).where(F.col("n") != 0)
    reader = F.when(F.col("n") > 0, "csv").otherwise("lines").alias("reader")
    return extra.select("file_name", reader, *SONG_FIELDS, F.abs("n").alias("n"))
