"""Similarity jobs against exhaustive pair comparison."""

from __future__ import annotations

import brute
import pytest
from song_rows import read_rows

from songbook.operators.similarity import candidate_pairs, cosine_neighbours, near_copy_pairs
from songbook.plans import similarity


@pytest.fixture(scope="module", params=["built", "odd", "sf0.01"])
def small_dir(request, built_dir, odd_dir, sf001_dir):
    return {"built": built_dir, "odd": odd_dir, "sf0.01": sf001_dir}[request.param]


def test_cover_song_pairs(spark, small_dir):
    got = {(a, b): j for a, b, j in similarity.cover_song_pairs(spark, small_dir).collect()}
    exp = {(a, b): j for a, b, j in brute.jaccard_pairs(read_rows(small_dir))}
    assert set(got) <= set(exp)
    assert all(abs(got[k] - exp[k]) < 1e-12 for k in got)
    assert len(got) >= 0.95 * len(exp)


def test_similar_artists(spark, small_dir):
    got = sorted(map(tuple, similarity.similar_artists_by_vocabulary(spark, small_dir).collect()))
    exp = sorted(brute.cosine_top3(read_rows(small_dir)))
    assert [g[:3] for g in got] == [e[:3] for e in exp]
    assert all(abs(g[3] - e[3]) < 1e-9 for g, e in zip(got, exp))


def test_neighbours_in_small_blocks_with_a_word_that_all_share(spark):
    rows = [(f"artist {i:02}", w, float(n)) for i in range(30) for w, n in (("never", 5), (f"w{i % 7}", i), (f"x{i % 4}", 3))]
    vectors = spark.createDataFrame([r for r in rows if r[2]], "key string, term string, weight double")
    whole, blocks = (
        {(r.key, r.rank): r.other for r in cosine_neighbours(vectors, 3, size).collect()} for size in (1000, 4)
    )
    assert len(whole) == 90 and whole == blocks


def test_copies_of_one_song_pair_with_each_other_and_its_near_copies(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(5, words), (2, words[::-1]), (9, words), (7, words[:-1]), (1, ["other", "words"])]
    pairs = near_copy_pairs(spark.createDataFrame(rows, "song_id long, words array<string>"), 0.8).collect()
    exact = {(2, 5), (2, 9), (5, 9)}
    assert {(p.song_a, p.song_b): p.jaccard for p in pairs} == dict.fromkeys(exact, 1.0) | dict.fromkeys(
        {(2, 7), (5, 7), (7, 9)}, 0.95
    )


def test_everyday_words_alone_make_no_candidates(spark):
    everyday = [f"the{i}" for i in range(50)]
    rows = [(i, everyday + [f"own{i}-{k}" for k in range(20)]) for i in range(60)] + [(60, everyday + [f"own7-{k}" for k in range(18)])]
    sets = spark.createDataFrame(rows, "song_id long, words array<string>")
    assert [tuple(p) for p in candidate_pairs(sets, 0.8).collect()] == [(7, 60)]
