"""Dump ingest against sequential parsers, for many ways of chunking lines."""

from __future__ import annotations

from collections import defaultdict

import brute
import pytest
from song_rows import read_rows

from songbook.plans import dump as jobs
from songbook.sources import dump as D

# Made-up dump files for the tests: a header, short and wide rows, blank
# lines, a bare quote in an unquoted title, text after a closing quote, a
# backslash before a closing quote, CRLF line ends, quoted commas and a
# record left open at the end of the file.
FILE_A = (
    'title,tag,artist,year,views,features,lyrics,id,language\n'
    '"Song A","pop","Ann","2001","5","{""Bob""}","line one\nline two, ""quoted""\n\nend","1","en"\n'
    '"Short","rap","Bob"\n'
    '\n'
    '12" Mix,rock,Cy,2002,1,{},plain lyrics,2,en\n'
    '"Wide","rock","Cy","2003","1","{}","w","3","en","extra"\n'
    '"Bad"x,"pop","Dee","2004","1","{}","lyr","4","en"\n'
    '"Back","pop","Eve","2005","1","{}","back\\","5","en"\n'
    '"Sp" ,"pop" ,"Eve","2005","1","{}","spaces after quotes","6","en"\n'
    '"Open","pop","Zed","2006","1","{}","never closed\nstill open\n'
)
FILE_B = (
    '"Crlf","country","Ann","2001","5","{}","r1\r\nr2","7","en"\r\n'
    '"Next","country","Ann","2001","5","{}","r3","8","en"\r\n'
    'x,y'
)

FILE_C = (
    '"Bad"x,"pop","Dee","2004","1","{}","lyr","4","en"\n'
    '"Fine","pop","Dee","2004","1","{}","lyr","5","en"\n'
    '"Open","pop","Zed","2006","1","{}","never closed\nstill open\n'
)


def lines_of(name, text):
    rows, pos, line_no = [], 0, 0
    while pos < len(text):
        j = pos
        while j < len(text) and text[j] not in "\r\n":
            j += 1
        if text.startswith("\r\n", j):
            end = "\r\n"
        elif j < len(text):
            end = text[j]
        else:
            end = ""
        line_no += 1
        rows.append((name, line_no, text[pos:j], end))
        pos = j + len(end)
    return rows


@pytest.fixture(scope="module")
def built_lines(spark):
    rows = lines_of("a.csv", FILE_A) + lines_of("b.csv", FILE_B) + lines_of("c.csv", FILE_C)
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, line_end string")


def _files(lines_df):
    files = defaultdict(list)
    for r in lines_df.collect():
        files[r.file_name].append((r.line_no, r.line, r.line_end))
    return {k: sorted(v) for k, v in files.items()}


def expected_merge(files):
    out = []
    for name, ls in files.items():
        for rec in brute.merge_lines([(n, line) for n, line, _ in ls]):
            out.append((name, *rec))
    return out


@pytest.mark.parametrize("chunk", [1, 2, 3, 5, 64])
def test_reassemble_built(spark, built_lines, chunk):
    exp = expected_merge(_files(built_lines))
    got = D.quote_balanced_records(built_lines, chunk).collect()
    assert sorted(map(tuple, got)) == sorted(exp)


def test_open_tail_is_dropped_before_lines_are_joined(built_lines, monkeypatch):
    joined, assemble = [], D.assemble
    monkeypatch.setattr(D, "assemble", lambda scanned, *rest: joined.append(scanned) or assemble(scanned, *rest))
    D.reassemble_records(built_lines, 2)
    D.parse_csv_lines(built_lines, 2)
    for scanned in joined[:2]:
        assert scanned.where("line = 'line one' OR line LIKE '%Next%'").count() > 0
        assert scanned.where("file_name = 'c.csv' AND line = 'still open'").count() == 0


@pytest.mark.parametrize("chunk", [3, 7, 4096])
def test_reassemble_tables(spark, odd_dir, sf001_dir, chunk):
    for d in (odd_dir, sf001_dir):
        lines = spark.read.parquet(f"{d}/dump_lines.parquet")
        files = defaultdict(list)
        for r in read_rows(d, "dump_lines"):
            files[r["file_name"]].append((r["line_no"], r["line"], r["line_end"]))
        exp = [(f, n, first, rec) for f, n, first, rec, open_ in expected_merge({k: sorted(v) for k, v in files.items()}) if not open_]
        got = D.reassemble_records(lines, chunk).collect()
        assert sorted(map(tuple, got)) == sorted(exp)


def test_records_to_songs_and_rejects(spark, built_lines):
    exp_songs, exp_rejects = [], []
    for name, _, first, rec, open_ in expected_merge(_files(built_lines)):
        fields, fault = brute.parse_record(rec)
        if open_:
            exp_rejects.append((name, first, rec, "unterminated"))
            continue
        if fault:
            exp_rejects.append((name, first, rec, fault))
            continue
        padded = (fields + [None] * 9)[:9]
        exp_songs.append((name, first, len(fields), *padded))
        if len(fields) < 7:
            exp_rejects.append((name, first, rec, "short"))
    records = D.quote_balanced_records(built_lines, 2)
    got = D.records_to_songs(records.where("not open_at_end")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(exp_songs, key=repr)
    rejected = D.rejected_records(records).collect()
    assert sorted(map(tuple, rejected)) == sorted(exp_rejects)
    reasons = {r.reason for r in rejected}
    assert {"unterminated", "text_after_quote", "short"} <= reasons


@pytest.mark.parametrize("chunk", [1, 2, 4, 64])
def test_parse_csv_lines_built(spark, built_lines, chunk):
    exp_good, exp_bad = [], []
    for name, ls in _files(built_lines).items():
        text = "".join(line + end for _, line, end in ls)
        good, bad = brute.parse_csv_text(text)
        for f in good:
            vals = [(x if x != "" else None) for x in (f + [None] * 9)[:9]]
            exp_good.append((name, *vals, len(f)))
        exp_bad += [(name, *b) for b in bad]
    good, bad = D.parse_csv_lines(built_lines, chunk)
    assert sorted(map(tuple, good.collect()), key=repr) == sorted(exp_good, key=repr)
    assert sorted(map(tuple, bad.collect())) == sorted(exp_bad)
    texts = {r.title: r.lyrics for r in good.collect()}
    assert texts["Crlf"] == "r1\r\nr2"
    assert texts["Song A"] == 'line one\nline two, "quoted"\n\nend'
    assert texts['12" Mix'] == "plain lyrics"


@pytest.mark.parametrize("table", ["odd_dir", "sf001_dir"])
def test_questions_on_dump_files(spark, request, table):
    folder = request.getfixturevalue(table)
    files = defaultdict(list)
    for r in read_rows(folder, "dump_lines"):
        files[r["file_name"]].append((r["line_no"], r["line"], r["line_end"]))
    files = {name: sorted(ls) for name, ls in files.items()}

    songs, rejects = [], []
    for name, ls in files.items():
        good, bad = brute.parse_csv_text("".join(line + end for _, line, end in ls))
        songs += [{"genre": f[1], "lyrics": f[6]} for f in good if len(f) >= 7]
        rejects += [(name, *b) for b in bad]
    assert sorted(map(tuple, jobs.read_songs_csv_rejects(spark, folder).collect())) == sorted(rejects)
    top = jobs.csv_genre_top_word_by_frequency(spark, folder).collect()
    assert sorted(map(tuple, top)) == sorted(brute.genre_top_word_by_frequency(songs))

    parsed = [brute.parse_record(rec)[0] for _, _, _, rec, open_ in expected_merge(files) if not open_]
    measured = [(-brute.word_count_trimmed(f[6]), brute.astrip(f[0])) for f in parsed if f and len(f) >= 7]
    words, title = min(measured)
    assert [tuple(r) for r in jobs.csv_longest_song_by_words(spark, folder).collect()] == [(title, -words)]
