"""Streaming jobs: staged arrivals, stops and restarts, and replayed batches."""

from __future__ import annotations

import os
from collections import Counter

import brute
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from song_rows import read_rows

from songbook.plans import streams
from songbook.sources import dump as D
from songbook.streaming import dumpfiles
from songbook.streaming import songs as S


def _stage(rows, folder, parts):
    """Write rows in landed_at order as ``parts`` Parquet files, one per arrival."""
    rows = sorted(rows, key=lambda r: r["landed_at"])
    step = max(1, -(-len(rows) // parts))
    names = []
    for i in range(0, len(rows), step):
        chunk = rows[i : i + step]
        table = pa.Table.from_pylist(chunk, schema=pq.read_schema(STAGE_SCHEMA_FILE[0]))
        name = os.path.join(folder, f"arrival_{i // step:04d}.parquet")
        pq.write_table(table, name)
        names.append(name)
    return names


STAGE_SCHEMA_FILE: list[str] = []


@pytest.fixture(scope="module")
def staged(tmp_path_factory, odd_dir):
    STAGE_SCHEMA_FILE[:] = [f"{odd_dir}/song_records.parquet"]
    rows = read_rows(odd_dir)
    src = str(tmp_path_factory.mktemp("all_arrivals"))
    files = _stage(rows, src, 4)
    return rows, files


def _forget_last_commit(ckpt):
    """Drop the newest commit of a query this test made, so that batch re-runs."""
    folder = os.path.join(ckpt, "commits")
    last = max((c for c in os.listdir(folder) if c.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(folder, name)):
            os.remove(os.path.join(folder, name))


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_survives_stop_restart_and_replay(spark, staged, tmp_path):
    rows, files = staged
    inbox, target, ckpt = (str(tmp_path / p) for p in ("inbox", "table", "ckpt"))
    os.makedirs(inbox)
    cols = [f.name for f in S.SONG_RECORDS_SCHEMA.fields]
    # First run sees two arrivals, then stops.
    for f in files[:2]:
        os.link(f, os.path.join(inbox, os.path.basename(f)))
    S.run(S.ingest_songs(S.song_stream(spark, inbox, max_files_per_trigger=1), target), ckpt)
    first = spark.read.schema(S.SONG_RECORDS_SCHEMA).parquet(target).count()
    assert 0 < first < len(rows)
    # The rest arrives; a restart resumes from the checkpoint.
    for f in files[2:]:
        os.link(f, os.path.join(inbox, os.path.basename(f)))
    S.run(S.ingest_songs(S.song_stream(spark, inbox, max_files_per_trigger=1), target), ckpt)
    # Forget the last commit so the last batch runs again.
    _forget_last_commit(ckpt)
    S.run(S.ingest_songs(S.song_stream(spark, inbox, max_files_per_trigger=1), target), ckpt)
    got = _bag(spark.read.schema(S.SONG_RECORDS_SCHEMA).parquet(target).select(*cols))
    assert got == Counter(tuple(r[c] for c in cols) for r in rows)


def test_running_counts_survive_restart_and_replay(spark, staged, tmp_path):
    rows, files = staged
    inbox, target, ckpt = (str(tmp_path / p) for p in ("inbox", "counts", "ckpt"))
    os.makedirs(inbox)
    for f in files[:1]:
        os.link(f, os.path.join(inbox, os.path.basename(f)))

    def once():
        stream = S.song_stream(spark, inbox, max_files_per_trigger=1)
        S.run(S.update_log(S.main_artist_counts(stream), target, ["artist"], whole_every=2), ckpt)

    once()
    for f in files[1:]:
        os.link(f, os.path.join(inbox, os.path.basename(f)))
    once()
    _forget_last_commit(ckpt)
    once()
    got = sorted(map(tuple, S.current(spark, target, ["artist"], "artist string, n bigint", 2).collect()))
    assert got == sorted(brute.main_counts(rows).items())


def test_stream_jobs_over_table(spark, data_dir):
    rows = read_rows(data_dir)
    assert _bag(streams.stream_ingest_songs(spark, data_dir)) == Counter(tuple(r.values()) for r in rows)
    assert sorted(map(tuple, streams.stream_top_artists_by_role(spark, data_dir).collect())) == sorted(
        brute.top_by_role(rows, "literal")
    )
    words = sorted(map(tuple, streams.stream_genre_word_counts(spark, data_dir).collect()))
    assert words == sorted((g, w, n) for (g, w), n in brute.genre_word_counts(rows).items())


def test_daily_windows_and_late_rows(spark, data_dir):
    import datetime as dt

    rows = read_rows(data_dir)
    c = Counter()
    for r in rows:
        day = dt.datetime.combine(r["scraped_at"].date(), dt.time())
        c[(day, day + dt.timedelta(days=1), brute.genre(r["genre"]))] += 1
    got = sorted(map(tuple, streams.stream_daily_genre_counts(spark, data_dir).collect()))
    assert got == sorted((a, b, g, n) for (a, b, g), n in c.items())
    late = sorted(map(tuple, streams.stream_late_songs(spark, data_dir).collect()))
    exp = sorted(
        (r["song_id"], r["scraped_at"], r["landed_at"], int((r["landed_at"] - r["scraped_at"]).total_seconds()))
        for r in rows
        if r["landed_at"] - r["scraped_at"] > dt.timedelta(hours=24)
    )
    assert late == exp


def test_dump_file_stream_processes_each_file_once(spark, tmp_path):
    from test_dump import FILE_A, FILE_B, FILE_C

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    base = str(tmp_path)
    for name, text in [("a.csv", FILE_A), ("b.csv", FILE_B)]:
        (inbox / name).write_bytes(text.encode("utf-8"))
    args = (spark, str(inbox), f"{base}/songs", f"{base}/rejected", f"{base}/ckpt")
    dumpfiles.ingest_dump_files(*args)
    (inbox / "c.csv").write_bytes(FILE_C.encode("utf-8"))
    dumpfiles.ingest_dump_files(*args)
    dumpfiles.ingest_dump_files(*args)
    got = dumpfiles.ingested(spark, f"{base}/songs", "x string")
    expected_songs, expected_rejected = dumpfiles.parse_files(spark, [str(inbox)])
    assert _bag(got.select(*expected_songs.columns)) == _bag(expected_songs)
    rejected = spark.read.parquet(f"{base}/rejected").drop(S.BATCH_COLUMN)
    assert _bag(rejected) == _bag(expected_rejected)
    assert D.DEFAULT_CHUNK_LINES > 0


def test_tables_stored_as_folders_stream_like_files(spark, staged, odd_dir, tmp_path):
    """The same rows as one file and as a folder of part files, by a file: address."""
    rows, files = staged
    table = tmp_path / "song_records.parquet"
    table.mkdir()
    for f in files:
        os.link(f, table / os.path.basename(f))
    for folder in (str(tmp_path), f"file://{tmp_path}", odd_dir):
        assert streams.stream_ingest_songs(spark, folder).count() == len(rows)
        assert sorted(map(tuple, streams.stream_main_artist_counts(spark, folder).collect())) == sorted(
            brute.main_counts(rows).items()
        )


@pytest.mark.parametrize(
    "job, expected",
    [
        (streams.stream_ingest_songs, lambda rows: [tuple(r.values()) for r in rows]),
        (streams.stream_main_artist_counts, lambda rows: brute.main_counts(rows).items()),
        (streams.stream_top_artists_by_role, lambda rows: brute.top_by_role(rows, "literal")),
    ],
)
def test_jobs_resume_in_their_own_folder(spark, staged, tmp_path, job, expected):
    """The table grows between calls; each call takes only what has landed since."""
    rows, files = staged
    table = tmp_path / "song_records.parquet"
    table.mkdir()
    base = str(tmp_path / "progress")
    for delivered in (files[:2], files[2:], []):
        for f in delivered:
            os.link(f, table / os.path.basename(f))
        result = _bag(job(spark, str(tmp_path), base))
    assert result == Counter(map(tuple, expected(rows)))
    assert len(os.listdir(f"{base}/inbox")) >= 3


def test_dump_files_that_wait_together_are_one_batch(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for i in range(5):
        (inbox / f"{i}.csv").write_text(f"Song {i},pop,Ann,2001,5,{{}},la,{i},en\n")
    base = str(tmp_path)
    dumpfiles.ingest_dump_files(spark, str(inbox), f"{base}/songs", f"{base}/rejected", f"{base}/ckpt")
    assert [p.name for p in (tmp_path / "songs").glob(f"{S.BATCH_COLUMN}=*")] == [f"{S.BATCH_COLUMN}=0"]
    songs = dumpfiles.ingested(spark, f"{base}/songs", "x string")
    assert sorted(r.title for r in songs.collect()) == [f"Song {i}" for i in range(5)]
