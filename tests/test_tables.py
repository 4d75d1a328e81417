"""Table jobs: schema checks and the idempotent upsert."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from song_rows import read_rows

from songbook.plans import tables
from songbook.sources.tables import SONG_COLUMNS, SchemaMismatch, wall_clock


def test_read_fails_on_mistyped_or_missing_column(spark, built_dir, tmp_path):
    t = pq.read_table(f"{built_dir}/song_records.parquet")
    mistyped = t.set_column(0, "song_id", pa.array([str(x) for x in t.column("song_id").to_pylist()]))
    (tmp_path / "bad_type").mkdir()
    pq.write_table(mistyped, tmp_path / "bad_type" / "song_records.parquet")
    with pytest.raises(SchemaMismatch):
        tables.read_songs_table(spark, str(tmp_path / "bad_type"))
    (tmp_path / "missing").mkdir()
    pq.write_table(t.drop(["views"]), tmp_path / "missing" / "song_records.parquet")
    with pytest.raises(SchemaMismatch):
        tables.read_songs_table(spark, str(tmp_path / "missing"))


def _bag(df):
    return sorted((tuple(r) for r in df.select(*SONG_COLUMNS).collect()), key=repr)


def test_upsert_is_idempotent_and_order_free(spark, odd_dir):
    songs = spark.read.parquet(f"{odd_dir}/song_records.parquet")
    first = songs.where("landed_at < timestamp_ntz'2026-03-15 00:00:00'")
    second = songs.where("landed_at >= timestamp_ntz'2026-03-15 00:00:00'")
    once = tables.merge_latest(tables.merge_latest(None, first), second)
    twice = tables.merge_latest(tables.merge_latest(once, second), first)
    reversed_order = tables.merge_latest(tables.merge_latest(None, second), first)
    all_at_once = tables.merge_latest(None, songs)
    assert _bag(once) == _bag(twice) == _bag(reversed_order) == _bag(all_at_once)
    latest = {}
    for r in read_rows(odd_dir):
        if r["song_id"] not in latest or r["scraped_at"] > latest[r["song_id"]]["scraped_at"]:
            latest[r["song_id"]] = r
    assert _bag(once) == sorted((tuple(r[c] for c in SONG_COLUMNS) for r in latest.values()), key=repr)


def test_tables_of_a_catalog_schema(spark, built_dir):
    """A schema's name stands in for a data folder."""
    spark.sql("CREATE DATABASE IF NOT EXISTS lyrics_site")
    spark.sql("DROP TABLE IF EXISTS lyrics_site.song_records")
    spark.sql(f"CREATE TABLE lyrics_site.song_records USING parquet LOCATION '{built_dir}/song_records.parquet'")
    assert _bag(tables.read_songs_table(spark, "lyrics_site")) == _bag(tables.read_songs_table(spark, built_dir))


def test_upsert_batches_read_only_their_month(spark, odd_dir):
    songs = spark.read.parquet(f"{odd_dir}/song_records.parquet")
    plan = songs.where(songs.landed_at >= wall_clock(dt.date(2026, 3, 1)))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(landed_at,2026-03-01" in plan
