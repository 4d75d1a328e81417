"""Graph jobs against exhaustive search; estimates against their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import brute
import pytest
from song_rows import read_rows

from songbook.operators.graph import connected_components, hop_counts
from songbook.plans import approx, graph


@pytest.fixture(scope="module", params=["built", "odd"])
def small_dir(request, built_dir, odd_dir):
    return built_dir if request.param == "built" else odd_dir


def test_components(spark, small_dir):
    got = sorted(map(tuple, graph.artist_collaboration_components(spark, small_dir).collect()))
    assert got == sorted(brute.components(read_rows(small_dir)))


def test_hops(spark, small_dir):
    got = sorted(map(tuple, graph.collaboration_hops(spark, small_dir).collect()))
    assert got == sorted(brute.hops(read_rows(small_dir)))


def test_influence_rank(spark, small_dir):
    got = dict(map(tuple, graph.artist_influence_rank(spark, small_dir).collect()))
    exp = dict(brute.pagerank(read_rows(small_dir)))
    assert set(got) == set(exp)
    assert all(abs(got[k] - exp[k]) < 1e-9 for k in exp)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_distinct_estimates(spark, data_dir):
    rows = read_rows(data_dir)
    artists = defaultdict(set)
    for r in rows:
        a = brute.uname(r["main_artist"])
        artists[brute.genre(r["genre"])]
        if a:
            artists[brute.genre(r["genre"])].add(a)
    got = dict(map(tuple, approx.approx_distinct_artists_per_genre(spark, data_dir).collect()))
    assert set(got) == set(artists)
    assert all(abs(got[g] - len(v)) <= 0.05 * len(v) for g, v in artists.items())
    days = defaultdict(set)
    for r in rows:
        days[r["scraped_at"].date()].add(r["song_id"])
    got = dict(map(tuple, approx.approx_daily_distinct_songs(spark, data_dir).collect()))
    assert set(got) == set(days)
    assert all(abs(got[d] - len(v)) <= 0.02 * len(v) for d, v in days.items())


def test_quantiles(spark, data_dir):
    wc = defaultdict(list)
    for r in read_rows(data_dir):
        wc[brute.genre(r["genre"])].append(brute.word_count(r["lyrics"]))
    got = approx.approx_word_count_quantiles(spark, data_dir).collect()
    assert {r.genre for r in got} == set(wc)
    for r in got:
        v = sorted(wc[r.genre])
        n = len(v)
        for p, val in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i + 1 for i, x in enumerate(v) if x == val]
            assert any(abs(k - math.ceil(p * n)) <= 0.01 * n for k in ranks)


def test_top_words(spark, data_dir):
    c = Counter()
    for r in read_rows(data_dir):
        c.update(brute.tokens(r["lyrics"]))
    got = approx.approx_top_words(spark, data_dir).collect()
    total = sum(c.values())
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert len(got) == min(20, len(c))
    if got:
        t = sorted(c.values(), reverse=True)[len(got) - 1]
        listed = {r.word for r in got}
        for r in got:
            assert abs(r.n - c[r.word]) <= 0.001 * total
            assert c[r.word] >= t - 0.002 * total
        assert all(w in listed for w, n in c.items() if n > t + 0.002 * total)


def test_unfinished_rounds_raise(spark):
    edges = spark.createDataFrame([(f"v{i}", f"v{i + 1}") for i in range(9)], "a string, b string")
    with pytest.raises(RuntimeError):
        connected_components(spark, edges, max_rounds=1)
    with pytest.raises(RuntimeError):
        hop_counts(spark, edges, "v0", max_rounds=2)
