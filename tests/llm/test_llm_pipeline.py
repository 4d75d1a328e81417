"""Every stage of the corpus pipeline, on documents made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_lines string"
STAGES = dict(corpus_pipeline.STAGES)
DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("the of and re in on er le ha ti".split(), k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def kept_by(spark):
    def kept(stage: str, rows: list[tuple]) -> list[tuple]:
        docs = spark.createDataFrame([(i, t, "en", "x", len(t or ""), "own") for i, t in rows], SCHEMA)
        out = STAGES[stage](spark, docs, DATA)
        assert out.columns == docs.columns
        assert STAGES[stage](spark, docs.limit(0), DATA).count() == 0
        found = out.collect()
        assert all(r.n_lines == "own" for r in found)
        return sorted(((r.doc_id, r.text) for r in found), key=repr)

    return kept


def test_quality_stage(kept_by):
    good = [(i, _prose(i)) for i in range(6)] + [(None, _prose(7))]
    bad = [(10, None), (11, ""), (12, "too short"), (None, "too short too"), (13, "same three words " * 40)]
    assert kept_by("quality_rules", good + bad) == sorted(good, key=repr)


def test_line_stage(kept_by):
    menu = "Home | News | About us | Contact"
    rows = [(i, f"{menu}\n{_prose(i, 9)}") for i in range(3)] + [(3, " \n\t"), (4, None), (None, menu)]
    expected = [(0, _prose(0, 9)), (1, _prose(1, 9)), (2, rows[2][1]), (None, menu)]
    assert kept_by("line_dedup", rows) == sorted(expected, key=repr)


def test_near_copy_stage(kept_by):
    rows = [(i, _prose(i)) for i in range(4)]
    copies = [(10, _prose(0)), (11, _prose(1) + " more")]
    found = kept_by("near_copies", rows + copies)
    assert sorted(i % 10 for i, _ in found) == [0, 1, 2, 3]


def test_decontamination_stage(spark, kept_by):
    item = spark.read.parquet(f"{DATA}/benchmark.parquet").orderBy("item_id").first().text
    clean = [(1, _prose(1)), (None, _prose(2)), (3, None)]
    leaked = [(4, f"{_prose(4)} {item} {_prose(5)}"), (None, f"{_prose(6)} {item}")]
    assert kept_by("decontamination", clean + leaked) == sorted(clean, key=repr)


def test_all_stages_in_turn(spark):
    pieces = corpus_pipeline.run(spark, DATA)
    n_documents = spark.read.parquet(f"{DATA}/documents.parquet").count()
    assert 0 < pieces.select("doc_id").distinct().count() < n_documents
