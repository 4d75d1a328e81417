"""Lyric, view and export jobs against plain Python, and the quality of the topics."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import combinations, permutations

import brute
import duckdb
import pytest
from song_rows import read_rows

from songbook.operators import topics
from songbook.plans import export, lyrics, views
from songbook.plans.rawdump import read_songs_csv

YEAR, COUNT = re.compile("[0-9]{4}"), re.compile("[0-9]{1,18}")


@pytest.fixture(scope="module")
def rows(data_dir):
    return read_rows(data_dir)


def _sung(text):
    lines = [line.strip().lower() for line in brute.BREAK_RE.split(text or "")]
    return [line for line in lines if line and not (line.startswith("[") and line.endswith("]"))]


def _collected(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_shared_lines(spark, data_dir, rows):
    artists, songs = defaultdict(set), defaultdict(set)
    for song_id, r in brute.latest_by_song(rows).items():
        if name := brute.uname(r["main_artist"]):
            for line in _sung(r["lyrics"]):
                said = brute.words(line)
                if len(said) >= 4:
                    artists[" ".join(said)].add(name)
                    songs[" ".join(said)].add(song_id)
    expected = [(p, len(names), len(songs[p])) for p, names in artists.items() if len(names) > 1]
    assert _collected(lyrics.shared_lyric_lines(spark, data_dir)) == sorted(expected, key=repr)


def test_trends_by_year(spark, data_dir, rows):
    years = defaultdict(list)
    for r in brute.latest_by_song(rows).values():
        lines = _sung(r["lyrics"])
        said = brute.words("\n".join(lines))
        if said and YEAR.fullmatch(r["release_year"] or ""):
            years[int(r["release_year"])].append((len(said), len(set(said)) / len(said), 1 - len(set(lines)) / len(lines)))
    got = {r[0]: r[1:] for r in _collected(lyrics.lyric_trends_by_release_year(spark, data_dir))}
    assert set(got) == set(years)
    for year, measured in years.items():
        means = [math.fsum(column) / len(measured) for column in zip(*measured, strict=True)]
        assert got[year] == pytest.approx((len(measured), *means))


def test_most_viewed_songs(spark, data_dir, rows):
    years = defaultdict(list)
    for song_id, r in brute.latest_by_song(rows).items():
        if YEAR.fullmatch(r["release_year"] or "") and COUNT.fullmatch(r["views"] or ""):
            years[int(r["release_year"])].append((-int(r["views"]), song_id, r["title"], r["main_artist"]))
    expected = [
        (year, rank, song_id, title, artist, -less)
        for year, songs in years.items()
        for rank, (less, song_id, title, artist) in enumerate(sorted(songs, key=lambda s: s[:2])[:10], 1)
    ]
    got = _collected(views.most_viewed_songs_by_year(spark, data_dir))
    assert got == sorted(expected, key=repr)
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW song_records AS SELECT * FROM '{data_dir}/song_records.parquet'")
        assert sorted(db.execute(views.MOST_VIEWED_SONGS_BY_YEAR_SQL).fetchall(), key=repr) == got


def test_view_growth(spark, data_dir, rows):
    scrapes = defaultdict(dict)
    for r in rows:
        if COUNT.fullmatch(r["views"] or ""):
            scrapes[r["song_id"]][r["scraped_at"]] = r
    expected = {}
    for song_id, versions in scrapes.items():
        if len(versions) > 1:
            (start, old), (end, new) = sorted(versions.items())[-2:]
            gained = int(new["views"]) - int(old["views"])
            per_day = gained / ((end - start).total_seconds() / 86400)
            expected[song_id] = (new["title"], new["main_artist"], start, end, int(new["views"]), gained, pytest.approx(per_day))
    got = {r[0]: tuple(r[1:]) for r in views.song_view_growth(spark, data_dir).collect()}
    assert got == expected


def test_exported_songs_read_back(spark, data_dir, rows):
    def field(value):
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    expected = [(i, ",".join(field(r[f]) for f in export.DUMP_FIELDS)) for i, r in brute.latest_by_song(rows).items()]
    assert _collected(export.export_songs_csv(spark, data_dir)) == sorted(expected, key=repr)


def test_changed_exports_are_noticed(spark, built_dir, tmp_path):
    songs = spark.read.parquet(f"{built_dir}/song_records.parquet").where("song_id < 4")
    export.write_songs_csv(songs, str(tmp_path / "csv"))
    read = read_songs_csv(spark, str(tmp_path / "csv")).cache()
    assert export.changed_songs(songs, read).count() == 0
    assert [r.song_id for r in export.changed_songs(songs, read.where("source_id <> '2'")).collect()] == ["2"]
    assert export.changed_songs(songs, read.union(read)).count() == 3
    assert export.changed_songs(songs.where("song_id <> 1"), read).count() == 1


def test_topics(spark, data_dir, rows):
    got = lyrics.lyric_topics(spark, data_dir).collect()
    topics = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.topic, r.rank)):
        topics[r.topic].append(r)
    assert sorted(topics) == list(range(10))
    for leading in topics.values():
        assert [r.rank for r in leading] == list(range(1, len(leading) + 1)) and len({r.word for r in leading}) == len(leading)
        assert all(a.weight >= b.weight for a, b in zip(leading, leading[1:], strict=False))
    texts = [set(brute.words((r["lyrics"] or "").lower())) for r in brute.latest_by_song(rows).values()]
    texts = [t for t in texts if t]
    if len(texts) < 500:
        return
    assert len(got) == 100 and len({r.word for r in got}) >= 60
    share = lambda *said: sum(t.issuperset(said) for t in texts) / len(texts)
    pairs = [(a.word, b.word) for leading in topics.values() for a, b in combinations(leading, 2)]
    met = [(share(a, b), share(a) * share(b)) for a, b in pairs]
    assert sum(math.log(p / q) / -math.log(p) if 0 < p < 1 else 2 * p - 1 for p, q in met) / len(met) >= 0.25


def test_topics_come_from_one_count_of_all_word_pairs(spark):
    """Made-up texts about two things; every text counts, and the learner needs the texts no more."""
    said = [["sun", "sea", "sand", "sea"], ["sun", "sand"], ["snow", "ice"], ["ice", "snow", "frost"], ["sun"], ["other"], []]
    texts = spark.createDataFrame(list(enumerate(said * 40)), "id long, words array<string>").repartition(5)
    vocabulary = ["sun", "sea", "sand", "snow", "ice", "frost"]
    expected = [[0.0] * 6 for _ in vocabulary]
    for text in said * 40:
        known = [vocabulary.index(w) for w in text if w in vocabulary]
        for a, b in permutations(known, 2):
            expected[a][b] += (a != b) / (len(known) - 1)
    met = topics.pair_counts(texts, "words", vocabulary)
    assert met.tolist() == [pytest.approx(row, rel=1e-5) for row in expected]
    model = topics.learn_topics(met, 2, 50)
    leading = [[word for t, _, word, _ in topics.leading_words(model, vocabulary, 3) if t == topic] for topic in (0, 1)]
    assert sorted(map(sorted, leading)) == [["frost", "ice", "snow"], ["sand", "sea", "sun"]]
    warm = 0 if "sun" in leading[0] else 1
    for row in topics.topic_shares(texts, "id", "words", vocabulary, model).collect():
        text = said[row.id % len(said)]
        assert sum(row.shares) == pytest.approx(1 if set(text) & set(vocabulary) else 0)
        assert not sum(row.shares) or (row.shares[warm] > 0.9) == ("sun" in text)
    pairs = [(a, b) for words in leading for a, b in combinations(words, 2)]
    share = lambda *words: sum(set(words) <= set(text) for text in said) / len(said)
    gain = [math.log(share(a, b) / share(a) / share(b)) / -math.log(share(a, b)) for a, b in pairs]
    assert topics.coherence(texts, "words", leading).first().coherence == pytest.approx(sum(gain) / len(gain))


def test_more_songs_are_counted_by_more_tasks(spark, data_dir, rows, monkeypatch):
    monkeypatch.setattr(lyrics, "SONGS_A_TASK", 5)
    plan = lyrics.artist_vocabulary_richness(spark, data_dir)._jdf.queryExecution().toString()
    tasks = re.search(r"hashpartitioning\(artist#\d+, word#\d+, (\d+)\), REPARTITION_BY_NUM", plan)
    assert int(tasks[1]) == 1 + len(rows) // 5
