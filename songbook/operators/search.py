"""A stored word index over texts, and ranked search in it (BM25).

The index is a table of postings, one row for each word of each text, kept in folders by
a hash of the word and sorted within them.  A search opens the folders of its own words
only, and the sort order lets Parquet skip most of what else lies there.  Writing deals
postings by ranges of word and text, so a word found in most texts is spread over tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.functions.text import or_empty, word_counts, words

#: Folders of the index.
GROUPS = 32

#: Words of the texts for each task that sorts postings; more texts make more tasks, not larger ones.
WORDS_A_TASK = 2_000_000

#: How soon repeats of a word stop counting, and how much long texts are marked down.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75

#: Scores that differ by less than this many decimals are equal.
SCORE_DECIMALS = 9


def _words(text: Column) -> Column:
    return words(F.lower(or_empty(text)))


def _group(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(GROUPS))


def write_word_index(texts: DataFrame, key: str, text: str, path: str) -> None:
    """Index ``text`` under ``key``, which is unique: tables ``postings`` and ``totals`` at ``path``.

    A posting holds the word, the key, the word's count ``f`` and the text's word count
    ``len``.  Texts without words don't count.
    """
    found = texts.select(key, _words(F.col(text)).alias("words"))
    lengths = found.select(key, F.size("words").cast("long").alias("len")).where("len > 0")
    totals = lengths.agg(F.count(F.lit(1)).alias("n_texts"), F.avg("len").alias("mean_len"), F.max(key).alias("last_key"))
    totals.write.mode("overwrite").parquet(os.path.join(path, "totals"))
    n_texts, mean_len = texts.sparkSession.read.parquet(os.path.join(path, "totals")).select("n_texts", "mean_len").first()
    # Words are counted within their text, so no task has to hold the counts of many texts.
    ordered = found.select(key, F.size("words").cast("long").alias("len"), F.array_sort("words").alias("words")).where("len > 0")
    postings = ordered.select(key, "len", F.inline(word_counts(F.col("words")))).withColumn("word_group", _group(F.col("word")))
    order = ["word_group", "word", key]
    tasks = 1 + int(n_texts * (mean_len or 0)) // WORDS_A_TASK
    postings = postings.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    postings.write.mode("overwrite").partitionBy("word_group").parquet(os.path.join(path, "postings"))


def search(spark: SparkSession, path: str, key: str, query: str, k: int) -> DataFrame:
    """The ``k`` best texts for the words of ``query``: key and ``score``, best first.

    A rare word counts more than a frequent one, a repeated word more than a single one,
    and a long text less than a short one.  Equal scores are ordered by key.
    """
    asked = spark.range(1).select(F.explode(F.array_distinct(_words(F.lit(query)))).alias("word"))
    asked = asked.select("word", _group(F.col("word")).alias("word_group")).collect()
    totals = spark.read.parquet(os.path.join(path, "totals"))
    n_texts, mean_len = totals.select("n_texts", "mean_len").first()
    key_type = totals.schema["last_key"].dataType.simpleString()
    schema = f"`{key}` {key_type}, len long, word string, f long, word_group int"
    postings = spark.read.schema(schema).parquet(os.path.join(path, "postings"))
    postings = postings.where(
        F.col("word_group").isin([w.word_group for w in asked]) & F.col("word").isin([w.word for w in asked])
    )
    df = F.col("df")
    known = postings.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    known = known.select("word", F.log(1 + (n_texts - df + 0.5) / (df + 0.5)).alias("rarity"))
    f, relative = F.col("f"), F.col("len") / (mean_len or 1.0)
    damped = (SATURATION + 1) * f / (f + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative))
    # Adding in a fixed order keeps equal texts equal.
    parts = F.array_sort(F.collect_list(F.col("rarity") * damped))
    score = F.aggregate(parts, F.lit(0.0), lambda total, part: total + part)
    # ``known`` has a row for each word of the query, no more.
    scored = postings.join(F.broadcast(known), "word").groupBy(key).agg(score.alias("score"))
    return scored.orderBy(F.round("score", SCORE_DECIMALS).desc(), key).limit(k)
