"""Raw files: positions and text however the files are split, marked or cut into parts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from songbook.plans.rawdump import read_songs_csv
from songbook.sources.rawfiles import read_dump_lines, write_dump_parts
from songbook.streaming import dumpfiles

LINE = re.compile(r"([^\r\n]*)(\r\n|\r|\n|\Z)")


def _made_up_files() -> dict[str, str]:
    rng = random.Random(4)
    mixed = "".join(rng.choice(["ü", "x" * 9, "", '"a,b"', " ", "漢字"]) + rng.choice(["\n", "\r\n", "\r", "\n"]) for _ in range(400))
    return {
        "marked.csv": "\ufeff" + mixed,
        "marked_open.csv": "\ufefftitle\nlast",
        "marked_line.csv": "\ufeff\n\ufeffsecond\n",
        "open end.csv": mixed + "ü",
        "cr=only.csv": "a\rb\r\rc\r",
        "2024-01-05": "one line",
        "blank.csv": "\n",
    }


def _lines(name: str, text: str) -> list[tuple]:
    """Every physical line of a text, read from front to back."""
    out, at = [], 0
    for m in LINE.finditer(text):
        if m.group():
            out.append((name, len(out) + 1, at, m[1], m[2]))
            at += len(m.group().encode())
    return out


@pytest.fixture(params=[None, "7b"])
def split_spark(spark, request):
    """The session, also with splits of a few bytes."""
    if request.param:
        spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield spark
    for key in ("maxPartitionBytes", "openCostInBytes", "minPartitionNum"):
        spark.conf.unset(f"spark.sql.files.{key}")


@pytest.mark.parametrize("part_bytes", [10, 1000, 1 << 20])
def test_dumps_in_parts_read_back(spark, tmp_path, part_bytes):
    expected = [line for name, text in _made_up_files().items() for line in _lines(name, text)]
    lines = spark.createDataFrame(expected, "file_name string, line_no long, byte_offset long, line string, line_end string")
    folder = str(tmp_path / "dumps")
    write_dump_parts(lines.repartition(3), folder, part_bytes)
    assert Counter(map(tuple, read_dump_lines(spark, folder).collect())) == Counter(expected)
    stored = {p.name.removeprefix("file_name=") for p in (tmp_path / "dumps").glob("file_name=*")}
    assert len(stored) == len(_made_up_files())
    marked = sorted((tmp_path / "dumps" / "file_name=marked.csv").glob("part=*"), key=lambda p: int(p.name[5:]))
    assert b"".join(f.read_bytes() for p in marked for f in p.glob("part-*")).decode() == _made_up_files()["marked.csv"]


def test_whole_files_in_tiny_splits(split_spark, tmp_path):
    names = ["marked.csv", "marked_open.csv", "marked_line.csv", "blank.csv", "2024-01-05"]
    files = {name: _made_up_files()[name][:300] for name in names}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    found = read_dump_lines(split_spark, str(tmp_path)).collect()
    assert Counter(map(tuple, found)) == Counter(line for name, text in files.items() for line in _lines(name, text))


def test_dumps_in_parts_arrive_once(spark, tmp_path):
    """Two deliveries and an empty run, with records that cross parts."""
    schema = "file_name string, line_no long, byte_offset long, line string, line_end string"
    inbox, base = str(tmp_path / "inbox"), str(tmp_path)
    args = (spark, inbox, f"{base}/songs", f"{base}/rejected", f"{base}/ckpt")
    for name in ("a.csv", "b.csv", None):
        if name:
            text = "".join(f'{name} {i},pop,"Ann\nB",2001,5,{{}},"la\nla ""{i}""",{i},en\n' for i in range(20))
            write_dump_parts(spark.createDataFrame(_lines(name, text), schema), inbox, part_bytes=50)
        dumpfiles.ingest_dump_files(*args, in_parts=True)
    songs = dumpfiles.ingested(spark, f"{base}/songs", "x string").select("title", "lyrics").collect()
    assert Counter(map(tuple, songs)) == Counter((f"{n} {i}", f'la\nla "{i}"') for n in ("a.csv", "b.csv") for i in range(20))


def test_csv_files_are_parsed_once_for_songs_and_malformed_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Echo,pop,Ann,2001,12,{},"la\nla",7,en\n"bad"x,pop\n"open,pop\n')
    songs = read_songs_csv(spark, str(tmp_path))
    assert [(r.title, r.lyrics) for r in songs.collect()] == [("Echo", "la\nla")]
    assert all(name.endswith(".parquet") for name in songs.inputFiles())
