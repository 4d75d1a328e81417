"""Physical-plan properties the jobs rely on for scale."""

from __future__ import annotations

import pytest

from songbook.plans import artists, features, lengths, tables, words


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE_JOBS = [
    artists.most_common_artist,
    artists.top_artists_by_role,
    artists.top_artists_by_role_split,
    artists.artist_summary,
    artists.overall_artist_counts,
    features.song_features_literal,
    lengths.longest_song_by_words,
    lengths.longest_song_by_lines,
    words.genre_top_word_by_frequency,
    words.genre_top_word_by_votes,
    words.genre_top_k_words,
    tables.genre_song_counts,
]


@pytest.mark.parametrize("job", CORE_JOBS, ids=lambda j: j.__name__)
def test_core_jobs_stay_in_the_jvm(spark, sf001_dir, job):
    plan = plan_of(job(spark, sf001_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_counts_combine_before_the_shuffle(spark, sf001_dir):
    plan = plan_of(artists.main_artist_counts(spark, sf001_dir))
    assert "partial_count" in plan and "Exchange hashpartitioning" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001_dir):
    plan = plan_of(words.genre_top_k_words(spark, sf001_dir))
    assert plan.count("WindowGroupLimit") >= 2


def test_single_winner_needs_no_full_sort(spark, sf001_dir):
    plan = plan_of(lengths.longest_song_by_words(spark, sf001_dir))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, sf001_dir):
    plan = plan_of(artists.most_common_artist(spark, sf001_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "main_artist" in scan and "lyrics" not in scan and "features" not in scan


def test_credits_scan_the_table_once(spark, sf001_dir):
    df = artists.top_artists_by_role(spark, sf001_dir)
    df.collect()
    plan = plan_of(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) <= 1 or "ReusedExchange" in plan


def test_votes_fold_each_song_once(spark, sf001_dir):
    plan = plan_of(words.song_top_word(spark, sf001_dir))
    assert plan.count("aggregate(array_sort") == 1
