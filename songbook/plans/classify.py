"""Lyrics classifiers: genre and language, trained and scored with Spark ML.

Each song is represented by its latest scraped version.  Songs whose id is
divisible by five are held out: they never reach training and are the ones
scored for accuracy.  The only feature source is the lyrics, turned into
hashed word frequencies.  Genre uses IDF weights and a multinomial logistic
regression; language, whose vocabularies barely overlap, uses a multinomial
naive Bayes model, which trains in a single aggregation pass.  Held-out
accuracy is written beside the result.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.functions.text import normal_genre, or_empty, words
from songbook.session import work_path
from songbook.sources.tables import genre_list, song_records

HOLD_OUT_MOD = 5
FEATURES = 1 << 16


def latest_songs(songs: DataFrame) -> DataFrame:
    """The row with the greatest scraped_at for every song_id."""
    newest = F.max_by(F.struct(*[c for c in songs.columns if c != "song_id"]), F.col("scraped_at"))
    return songs.groupBy("song_id").agg(newest.alias("r")).select("song_id", "r.*")


def _prepare(df: DataFrame) -> DataFrame:
    return df.withColumn("words", words(F.lower(or_empty("lyrics"))))


def train_and_predict(labelled: DataFrame, to_score: DataFrame, model_kind: str) -> DataFrame:
    """Fit on ``labelled`` (song_id, lyrics, label), predict ``to_score``."""
    indexer = StringIndexer(inputCol="label", outputCol="label_idx").fit(labelled)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=FEATURES)
    if model_kind == "logistic":
        stages = [tf, IDF(inputCol="tf", outputCol="vec"),
                  LogisticRegression(featuresCol="vec", labelCol="label_idx", maxIter=100, regParam=0.01)]
    else:
        stages = [tf, NaiveBayes(featuresCol="tf", labelCol="label_idx", modelType="multinomial")]
    model = Pipeline(stages=stages).fit(indexer.transform(_prepare(labelled)))
    labels = indexer.labels
    # Scoring uses only the feature and model stages, so no song is dropped.
    scored = model.transform(_prepare(to_score))
    out = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(scored)
    return out.select("song_id", "predicted", "label")


def _stored(scored: DataFrame, path: str) -> DataFrame:
    """Write the predictions, so that the report and the caller don't score again."""
    scored.write.parquet(path)
    return scored.sparkSession.read.parquet(path)


def _report(scored: DataFrame, path: str) -> None:
    """Write held-out accuracy (labelled held-out songs only) as a one-row table."""
    scored.where(F.col("label").isNotNull()).agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
    ).write.mode("overwrite").parquet(path)


def genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the genre of held-out songs from lyrics alone."""
    songs = latest_songs(song_records(spark, data_dir).select("song_id", "scraped_at", "lyrics", "genre"))
    known = genre_list(spark, data_dir).select(F.col("genre").alias("label"))
    songs = songs.withColumn("_g", normal_genre("genre")).join(
        known.withColumnRenamed("label", "_g").withColumn("label", F.col("_g")), "_g", "left"
    )
    held = F.col("song_id") % HOLD_OUT_MOD == 0
    train = songs.where(~held & F.col("label").isNotNull()).select("song_id", "lyrics", "label")
    test = songs.where(held).select("song_id", "lyrics", "label")
    base = work_path(spark, "genre_classifier")
    scored = _stored(train_and_predict(train, test, "logistic"), f"{base}/predictions")
    _report(scored, f"{base}/metrics")
    return scored.select("song_id", F.col("predicted").alias("predicted_genre"))


def language_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of held-out songs and of songs lacking one."""
    songs = latest_songs(
        song_records(spark, data_dir).select("song_id", "scraped_at", "lyrics", F.col("language").alias("label"))
    )
    held = F.col("song_id") % HOLD_OUT_MOD == 0
    train = songs.where(~held & F.col("label").isNotNull()).select("song_id", "lyrics", "label")
    test = songs.where(held | F.col("label").isNull()).select("song_id", "lyrics", "label")
    base = work_path(spark, "language_classifier")
    scored = _stored(train_and_predict(train, test, "naive_bayes"), f"{base}/predictions")
    _report(scored.where(held), f"{base}/metrics")
    return scored.select("song_id", F.col("predicted").alias("predicted_language"))
