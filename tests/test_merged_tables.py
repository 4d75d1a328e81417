"""Tables that batches are merged into, the word index, the catalog table and report files."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from song_rows import read_rows

from songbook.operators.reports import REPORT_SCHEMA, write_report
from songbook.operators import search as index
from songbook.operators.search import search, write_word_index
from songbook.plans import rawdump, search as search_jobs, tables
from songbook.sources.keyed import KeyedTable
from songbook.sources.tables import SONG_COLUMNS, SONG_RECORDS_SCHEMA, SchemaMismatch, replace_table


def _history(rows) -> list[tuple]:
    """Versions of every song, by walking through its scrapes."""
    out = []
    for song in {r["song_id"] for r in rows}:
        scrapes = {r["scraped_at"]: r for r in rows if r["song_id"] == song}
        found: list[list] = []
        for time in sorted(scrapes):
            row, before = scrapes[time], scrapes.get(max((t for t in scrapes if t < time), default=None))
            changed = sorted(c for c in tables.COMPARED if before and before[c] != row[c])
            if changed or not before:
                if found:
                    found[-1][3] = time
                found.append([song, len(found) + 1, time, None, tuple(changed), *(row[c] for c in tables.COMPARED)])
        out += map(tuple, found)
    return out


@pytest.fixture(scope="module")
def batches(spark, built_dir):
    """Made-up scrapes of a few songs that go back and forth between states, in random batches with repeats."""
    rng = random.Random(6)
    rows = [r for r in read_rows(built_dir) if r["song_id"] < 5]
    scraped = [r["scraped_at"] for r in read_rows(built_dir)]
    scrapes = {}
    for r in rows * 12:
        time = rng.choice(scraped)
        scrapes[r["song_id"], time] = r | {"scraped_at": time, "genre": rng.choice(["pop", None]), "language": rng.choice(["en", "en", ""])}
    late = list(scrapes.values())
    rng.shuffle(late)
    return [late[:9], late[9:12], late[5:], late[:3]]


def _frame(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in SONG_COLUMNS) for r in rows], SONG_RECORDS_SCHEMA)


def test_history_is_the_same_for_any_batches(spark, batches, tmp_path):
    for i, order in enumerate((batches, batches[::-1])):
        table = KeyedTable(spark, str(tmp_path / str(i)), "song_id", tables.HISTORY_SCHEMA, 3)
        assert table.read().count() == 0
        merged: list = []
        for batch in order:
            tables.merge_history(table, _frame(spark, batch))
            merged += batch
            found = table.read().drop("seen").collect()
            assert Counter((*r[:4], tuple(r[4]), *r[5:]) for r in found) == Counter(_history(merged))


def test_upsert_keeps_one_row_a_song_and_other_buckets(spark, batches, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "song_id", SONG_RECORDS_SCHEMA, 8)
    latest: dict = {}
    for batch in batches:
        tables.upsert_songs(table, _frame(spark, batch))
        for r in batch:
            if r["song_id"] not in latest or r["scraped_at"] >= latest[r["song_id"]]["scraped_at"]:
                latest[r["song_id"]] = r
        assert Counter(map(tuple, table.read().collect())) == Counter(tuple(r[c] for c in SONG_COLUMNS) for r in latest.values())
    tables.upsert_songs(table, _frame(spark, batches[0][:1]))
    tables.upsert_songs(table, _frame(spark, []))
    assert len(list((tmp_path / f"_merge={len(batches)}").glob("_bucket=*"))) == 1
    # A merge that broke off doesn't count.
    (tmp_path / "_merge=99" / "_bucket=0").mkdir(parents=True)
    assert table.read().count() == len(latest)


def test_song_change_history(spark, data_dir):
    found = tables.song_change_history(spark, data_dir).collect()
    assert Counter((*r[:4], tuple(r[4]), *r[5:]) for r in found) == Counter(_history(read_rows(data_dir)))


def _ranked(texts: dict[int, str], query: str) -> list[tuple[int, float]]:
    words = {i: re.findall(r"\w+", (t or "").lower()) for i, t in texts.items()}
    words = {i: w for i, w in words.items() if w}
    mean = sum(map(len, words.values())) / max(len(words), 1)
    scores: Counter = Counter()
    for q in set(re.findall(r"\w+", query.lower())):
        df = sum(q in w for w in words.values())
        for i, w in words.items():
            if f := w.count(q):
                scores[i] += math.log(1 + (len(words) - df + 0.5) / (df + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(w) / mean))
    return sorted(scores.items(), key=lambda s: (-round(s[1], 9), s[0]))


def test_lyrics_search(spark, data_dir):
    latest: dict = {}
    for r in read_rows(data_dir):
        if r["song_id"] not in latest or r["scraped_at"] > latest[r["song_id"]]["scraped_at"]:
            latest[r["song_id"]] = r
    for query in ("never tonight fire", "NEVER, never light!"):
        expected = _ranked({i: r["lyrics"] for i, r in latest.items()}, query)[:10]
        found = search_jobs.lyrics_search(spark, data_dir, query).collect()
        assert [(r.rank, r.song_id, r.title) for r in found] == [(n, i, latest[i]["title"]) for n, (i, _) in enumerate(expected, 1)]
        assert all(math.isclose(r.score, s, abs_tol=1e-9) for r, (_, s) in zip(found, expected, strict=True))


def test_search_reads_only_its_words(spark, tmp_path):
    texts = spark.createDataFrame([(i, f"word{i} the") for i in range(40)] + [(40, None), (41, " ")], "id long, text string")
    write_word_index(texts, "id", "text", str(tmp_path))
    found = search(spark, str(tmp_path), "id", "word7 ?", 5)
    assert [r.id for r in found.collect()] == [7]
    plan = found._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*word_group", plan) and "EqualTo(word,word7)" in plan
    assert search(spark, str(tmp_path), "id", "...", 5).count() == 0
    assert [r.id for r in search(spark, str(tmp_path), "id", "the", 3).collect()] == [0, 1, 2]
    write_word_index(texts.limit(0), "id", "text", str(tmp_path / "none"))
    assert search(spark, str(tmp_path / "none"), "id", "the", 3).count() == 0


def test_more_texts_are_indexed_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(index, "WORDS_A_TASK", 20)
    texts = spark.createDataFrame([(i, "la la the the the b") for i in range(40)] + [(40, "")], "id long, text string")
    write_word_index(texts, "id", "text", str(tmp_path))
    postings = spark.read.parquet(str(tmp_path / "postings"))
    assert {(r.word, r.f, r.len) for r in postings.collect()} == {("la", 2, 6), ("the", 3, 6), ("b", 1, 6)}
    assert postings.count() == 120
    tasks = {f.name.split("-")[1] for f in (tmp_path / "postings").glob("*/part-*")}
    assert len(tasks) > 8


def test_catalog_table_is_replaced(spark, tmp_path):
    (tmp_path / "a.csv").write_text('title,genre,artist,year,views,features,lyrics,id,language\nEcho,pop,Ann,2001,12,{},"la\nla",7,en\n"bad"x,pop\n')
    spark.createDataFrame([(1,)], "n int").createOrReplaceTempView("dump_songs")
    for _ in range(2):
        found = rawdump.load_dump_catalog_table(spark, str(tmp_path), "dump_songs")
        assert sorted(map(tuple, found.collect())) == [
            ("a.csv", "Echo", "pop", "Ann", 2001, 12, "{}", "la\nla", 7, "en"),
            ("a.csv", "title", "genre", "artist", None, None, "features", "lyrics", None, "language"),
        ]
    counts = spark.sql("SELECT main_artist, count(*) AS n FROM default.dump_songs GROUP BY main_artist").collect()
    assert sorted(map(tuple, counts)) == [("Ann", 1), ("artist", 1)]
    with pytest.raises(SchemaMismatch):
        replace_table(spark.range(1), "dump_songs")


def test_report_files_are_in_line_order(spark, tmp_path):
    lines = [(i, f"line {i}") for i in range(1, 500)]
    report = write_report(spark, spark.createDataFrame(lines[::-1], REPORT_SCHEMA).repartition(5), str(tmp_path))
    assert sorted(map(tuple, report.collect())) == lines
    written = "".join(p.read_text() for p in sorted((tmp_path / "text").glob("part-*")))
    assert written.splitlines() == [line for _, line in lines]
