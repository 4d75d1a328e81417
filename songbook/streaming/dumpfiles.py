"""Stream raw dump files from a folder into a songs table, each file once, whole.

A ``binaryFile`` stream only lists new files (their content column is never
read).  Each micro-batch hands its few file paths to the parallel batch
reader, which reassembles records across splits and parses them; songs and
rejected records go to batch-keyed folders by overwrite, so a replayed batch
leaves the tables unchanged.

A dump stored in parts counts as arrived with its first part, so its folder has to be
moved in whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.session import path_exists, stored
from songbook.sources import dump as D
from songbook.sources.rawfiles import read_dump_lines
from songbook.streaming.songs import BATCH_COLUMN, run

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def parse_files(
    spark: SparkSession, paths: list[str], chunk_lines: int = D.DEFAULT_CHUNK_LINES, base_path: str | None = None
):
    """(songs, rejected) of whole dump files."""
    lines = read_dump_lines(spark, paths, base_path)
    records = D.quote_balanced_records(lines, chunk_lines, keep=lambda table: stored(table, "dump_batch"))
    songs = D.records_to_songs(records.where(~F.col("open_at_end")))
    return songs, D.rejected_records(records)


def ingest_dump_files(
    spark: SparkSession,
    folder: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int = 64,
    once: bool = True,
    in_parts: bool = False,
):
    """Start the file ingest; with ``once`` process the files present and stop.

    The files of a batch are parsed side by side, so many small dumps keep a cluster busy.
    ``in_parts`` says that the folder holds dumps as ``write_dump_parts`` stores them.
    """
    listing = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(os.path.join(folder, "file_name=*", "part=0") if in_parts else folder)
        .select("path")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r.path for r in batch.collect())
        if not paths:
            return
        if in_parts:
            dumps = [os.path.dirname(os.path.dirname(path)) for path in paths]
            songs, rejected = parse_files(spark, dumps, base_path=folder)
        else:
            songs, rejected = parse_files(spark, paths)
        songs.write.mode("overwrite").parquet(os.path.join(target, f"{BATCH_COLUMN}={batch_id}"))
        rejected.write.mode("overwrite").parquet(os.path.join(quarantine, f"{BATCH_COLUMN}={batch_id}"))

    return run(listing.writeStream.foreachBatch(handle), checkpoint, once)


def ingested(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The songs table written by the file ingest."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(target).drop(BATCH_COLUMN)
