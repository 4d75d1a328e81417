"""Classifiers: held-out songs stay out of training and are predicted well."""

from __future__ import annotations

from pyspark.sql import functions as F

from songbook.functions.text import normal_genre
from songbook.plans import classify


def _latest(spark, d):
    return classify.latest_songs(spark.read.parquet(f"{d}/song_records.parquet"))


def test_genre_classifier(spark, sf001_dir):
    pred = classify.genre_classifier(spark, sf001_dir)
    songs = _latest(spark, sf001_dir)
    held_ids = {r.song_id for r in songs.where(F.col("song_id") % 5 == 0).select("song_id").collect()}
    got = pred.collect()
    assert {r.song_id for r in got} == held_ids
    genres = {r.genre for r in spark.read.parquet(f"{sf001_dir}/genre_list.parquet").collect()}
    j = pred.join(songs.select("song_id", normal_genre("genre").alias("truth")), "song_id").where(
        F.col("truth").isin(*genres)
    )
    acc = j.select(F.avg((F.col("predicted_genre") == F.col("truth")).cast("double"))).first()[0]
    top = j.groupBy("truth").count().orderBy(F.desc("count")).first()["count"] / j.count()
    assert acc >= 0.7 and acc >= top + 0.2


def test_language_classifier(spark, sf001_dir):
    pred = classify.language_classifier(spark, sf001_dir)
    songs = _latest(spark, sf001_dir)
    want = songs.where((F.col("song_id") % 5 == 0) | F.col("language").isNull()).select("song_id")
    assert {r.song_id for r in pred.collect()} == {r.song_id for r in want.collect()}
    held = pred.join(songs, "song_id").where((F.col("song_id") % 5 == 0) & F.col("language").isNotNull())
    acc = held.select(F.avg((F.col("predicted_language") == F.col("language")).cast("double"))).first()[0]
    assert acc >= 0.9
    train_labels = {r.language for r in songs.where(F.col("language").isNotNull()).collect()}
    assert {r.predicted_language for r in pred.collect()} <= train_labels


def test_held_out_songs_do_not_inform_training(spark, sf001_dir, tmp_path):
    # Changing held-out lyrics must not change any prediction for other held-out songs.
    import pyarrow.parquet as pq
    import shutil

    for t in ("genre_list", "stop_words"):
        shutil.copy(f"{sf001_dir}/{t}.parquet", tmp_path / f"{t}.parquet")
    table = pq.read_table(f"{sf001_dir}/song_records.parquet").to_pandas()
    held = table["song_id"] % 5 == 0
    first = table[held]["song_id"].iloc[0]
    table.loc[table["song_id"] == first, "lyrics"] = "made up words for this test only"
    pq.write_table(
        __import__("pyarrow").Table.from_pandas(table, preserve_index=False, schema=pq.read_schema(f"{sf001_dir}/song_records.parquet")),
        tmp_path / "song_records.parquet",
    )
    a = {r.song_id: r.predicted_genre for r in classify.genre_classifier(spark, sf001_dir).collect()}
    b = {r.song_id: r.predicted_genre for r in classify.genre_classifier(spark, str(tmp_path)).collect()}
    assert {k: v for k, v in a.items() if k != first} == {k: v for k, v in b.items() if k != first}
