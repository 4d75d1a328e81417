"""Shared fixtures: a local session, the test-data folders and built rows."""

from __future__ import annotations

import datetime as dt
import os
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

DATA_ROOT = os.environ["TEST_DATA_DIR"]

SONG_FIELDS = [
    ("song_id", pa.int64()),
    ("title", pa.string()),
    ("genre", pa.string()),
    ("main_artist", pa.string()),
    ("release_year", pa.string()),
    ("views", pa.string()),
    ("features", pa.string()),
    ("lyrics", pa.string()),
    ("language", pa.string()),
    ("scraped_at", pa.timestamp("us")),
    ("landed_at", pa.timestamp("us")),
]


def _t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=day, hours=hour)


# Made-up songs for the tests, chosen so that each reading and rule differs:
# padded and upper-cased names, self-features, unquoted and malformed lists,
# CRLF and U+2028 breaks, NULLs, an exact repeat and a re-scrape.
BUILT_ROWS = [
    (1, "Echo", "rock", "Ann", "2001", "5", "{}", "[Verse 1]\nnever never never never never never", "en", _t(0), _t(0, 1)),
    (2, "Dawn", " Rock ", " Ann ", "", "", '{"Bob","Cy"}', "light light never", "en", _t(1), _t(1, 2)),
    (3, "Dusk", "rock", "Ann", "0", "9", '{"Cy"}', "verse verse verse light", "en", _t(2), _t(2, 1)),
    (4, "Steps", "POP", "Bob", None, "1", '{"Bob"," Cy "}', "a\nb\nc\nheart\n", "en", _t(3), _t(25)),
    (5, "Gaps", "pop", "Bob", "1999", "", "{Dee}", "niños  niños  12345  corazón  x", "es", _t(4), _t(4, 3)),
    (6, "Flow", "rap", "", "2010", "3", '{"Dee, Jr."}', "money money", "en", _t(5), _t(5, 1)),
    (7, "Hush", "misc", "Eve", "2011", "4", "{Dee,Dee}", "verse", None, _t(6), _t(6, 1)),
    (8, "Road", "country", None, "2012", "5", "", "truck there's", "en", _t(7), _t(7, 1)),
    (9, " Road ", None, "ANN", "2012", "5", "{'Ann', \"Zoë\"}", "a\r\nb\rc\u2028d", "en", _t(8), _t(8, 1)),
    (9, " Road ", None, "ANN", "2012", "5", "{'Ann', \"Zoë\"}", "a\r\nb\rc\u2028d", "en", _t(8), _t(8, 1)),
    (10, None, "Misc", "Ann\t", "", "", '{"Ann",null,"",1.50}', None, "fr", _t(9), _t(31)),
    (10, "Later", "misc", "Ann", "", "", '{"Ann"}', "light there there", "fr", _t(20), _t(20, 2)),
    (11, "Odd", " rb ", "Cy", "", "", '{"A",}', "\u2028", "ko", _t(10), _t(10, 1)),
    (12, "Longer title", "rb", "Cy", "", "", '{"say \\"hi\\""}', "[Chorus]\r\n[Verse 2]\nsongs songs", "ko", _t(11), _t(11, 1)),
    (13, "Tab", "k-pop", "Zoë", "", "", '{"a{b}"}', "", "ko", _t(12), _t(12, 1)),
]


def write_built_tables(folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*BUILT_ROWS))
    arrays = [pa.array(list(c), type=t) for c, (_, t) in zip(cols, SONG_FIELDS)]
    pq.write_table(pa.table(arrays, names=[n for n, _ in SONG_FIELDS]), f"{folder}/song_records.parquet")
    genres = ["pop", "rap", "rock", "rb", "misc", "country", "instrumental", "spoken word", "k-pop"]
    pq.write_table(
        pa.table({"genre": genres, "vote_default": [g in ("rock", "pop", "country", "misc") for g in genres]}),
        f"{folder}/genre_list.parquet",
    )
    words = ["verse", "chorus", "intro", "outro", "bridge", "hook", "refrain"]
    pq.write_table(
        pa.table({"word": words, "list_name": ["default"] + ["section_tags"] * 6}),
        f"{folder}/stop_words.parquet",
    )
    return folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    session = (
        SparkSession.builder.master("local[*]")
        .appName("songbook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture(scope="session")
def built_dir(tmp_path_factory):
    return write_built_tables(str(tmp_path_factory.mktemp("built")))


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def sf001_dir():
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session", params=["built", "odd", "sf0.01"])
def data_dir(request, built_dir):
    if request.param == "built":
        return built_dir
    return os.path.join(DATA_ROOT, request.param)
