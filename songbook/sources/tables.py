"""Catalog and Parquet sources for the song tables.

Each job reads the tables it needs by name from a data folder.  Reads are
plain Parquet scans, so Catalyst prunes columns and pushes filters into the
scan; nothing is cached or collected.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songbook.session import work_path

SONG_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("main_artist", T.StringType()),
        T.StructField("release_year", T.StringType()),
        T.StructField("views", T.StringType()),
        T.StructField("features", T.StringType()),
        T.StructField("lyrics", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

DUMP_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("line_end", T.StringType()),
    ]
)

SONG_COLUMNS = [f.name for f in SONG_RECORDS_SCHEMA.fields]


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a data folder, or a table of the catalog schema of that name."""
    if data_dir.isidentifier() and spark.catalog.databaseExists(data_dir):
        return spark.table(f"{data_dir}.{name}")
    return spark.read.parquet(table_path(data_dir, name))


def check_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, failing on a missing or mistyped one."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def wall_clock(value: dt.date) -> Column:
    """A date or time as a literal without time zone, so that filters on stored times reach the scan."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song_records table with its declared schema, values unchanged."""
    return check_schema(read_table(spark, data_dir, "song_records"), SONG_RECORDS_SCHEMA)


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump_lines table: physical lines of the raw CSV dump files."""
    return check_schema(read_table(spark, data_dir, "dump_lines"), DUMP_LINES_SCHEMA)


def genre_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genre_list")


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def default_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Words of the 'default' stop list (a fixed, tiny dimension table)."""
    rows = stop_words(spark, data_dir).where("list_name = 'default'").select("word").collect()
    return sorted({r.word for r in rows})


def replace_table(rows: DataFrame, name: str) -> DataFrame:
    """Make ``rows`` the content of the catalog table ``name`` of the current database; return the table.

    The rows are written to a folder of their own, and the table is pointed there when they
    are complete, so queries see the old rows or the new ones.  The folder with the old
    rows stays.  An existing table has to have the same columns.
    """
    spark = rows.sparkSession
    # With its database, a name can't mean a temporary view.
    table = f"{spark.catalog.currentDatabase()}.{name}"
    exists = spark.catalog.tableExists(table)
    if exists:
        rows = check_schema(rows, spark.table(table).schema)
    path = work_path(spark, name)
    rows.write.parquet(path)
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path, "parquet")
    return spark.table(table)
