"""Topics: themes learned from the words of texts, and how well their leading words belong together.

The model takes two words that share a text as said about one topic.  All it needs to know of the
texts is how often each pair of words meets, which one pass over them counts.  The vocabulary has a
bounded size, and so have the table of pairs and the model, however many texts there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songbook.session import ship_package

#: Texts whose word pairs are counted at a time.
TEXTS_AT_ONCE = 1000

TOPIC_WORDS = "topic int, rank int, word string, weight double"


def topic_vocabulary(texts: DataFrame, words: str, size: int, most: float, fewest: int) -> list[str]:
    """The ``size`` words found in most texts, of those in ``fewest`` texts or more and a share of ``most`` at most."""
    n = texts.where(F.size(words) > 0).count()
    found = texts.select(F.explode(F.array_distinct(words)).alias("word")).groupBy("word").agg(F.count("word").alias("n"))
    kept = found.where((F.col("n") >= fewest) & (F.col("n") <= most * n))
    return [r["word"] for r in kept.orderBy(F.desc("n"), "word").limit(size).collect()]


def _word_counts(words: pa.ListArray, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each text says each word of the vocabulary, as (text, word, count) in order."""
    known = pc.fill_null(pc.index_in(words.flatten(), vocabulary), -1).to_numpy()
    text = pc.list_parent_indices(words).to_numpy()
    said, n = np.unique((text * len(vocabulary) + known)[known >= 0], return_counts=True)
    return said // len(vocabulary), said % len(vocabulary), n


def _added(texts: DataFrame, words: str, vocabulary: list[str], table: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all texts of a word-by-word ``table``, made from the word counts of some texts at a time."""
    ship_package(texts.sparkSession)
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, met = pa.array(vocabulary), np.zeros((size, size))
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.column(0).slice(start, TEXTS_AT_ONCE)
                text, word, n = _word_counts(part, names)
                said = np.zeros((len(part), size), np.float32)
                said[text, word] = n
                met += table(said)
        for i in range(0, size, 100):
            rows = [pa.array(range(i, min(i + 100, size)), pa.int32()), pa.array(list(met[i : i + 100]))]
            yield pa.RecordBatch.from_arrays(rows, names=["word", "met"])

    def add(rows: pa.Table) -> pa.Table:
        met = rows["met"].combine_chunks().flatten().to_numpy().reshape(-1, size).sum(0)
        return pa.table({"word": rows["word"][:1], "met": pa.array([met])})

    schema = "word int, met array<double>"
    met = np.zeros((size, size))
    for row in texts.select(words).mapInArrow(count, schema).groupBy("word").applyInArrow(add, schema).collect():
        met[row["word"]] = row["met"]
    return met


def pair_counts(texts: DataFrame, words: str, vocabulary: list[str]) -> np.ndarray:
    """How often each two different words meet in a text, where a text weighs as much as it has words."""
    met = _added(texts, words, vocabulary, lambda said: said.T @ (said / np.maximum(said.sum(1, keepdims=True) - 1, 1)))
    np.fill_diagonal(met, 0)
    return met


@dataclass
class TopicModel:
    """``share[topic]`` of all word pairs, and ``words[topic, word]``: each topic's word probabilities."""

    share: np.ndarray
    words: np.ndarray

    def topics_of(self, word: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Topic shares of a text that says each ``word`` ``n`` times: the mean over its word pairs."""
        likely = self.words[:, word]
        if len(word) > 1:
            pairs = np.outer(n, n) / ((likely.T * self.share) @ likely)
            np.fill_diagonal(pairs, 0)
            found = self.share * ((likely @ pairs) * likely).sum(1)
        else:
            found = self.share * likely.sum(1)
        return found / max(found.sum(), 1e-300)


def learn_topics(met: np.ndarray, topics: int, passes: int) -> TopicModel:
    """Fit a topic model to the pair counts by expectation maximisation."""
    size = len(met)
    share = np.full(topics, 1 / topics)
    words = np.random.default_rng(11).dirichlet(np.ones(size), topics) + 1 / size
    words *= met.sum(1) + 1e-3
    words /= words.sum(1, keepdims=True)
    for _ in range(passes):
        pairs = met / ((words.T * share) @ words)
        found = share[:, None] * words * (words @ pairs) + 1e-3 / size
        share = found.sum(1) / found.sum()
        words = found / found.sum(1, keepdims=True)
    return TopicModel(share, words)


def topic_shares(texts: DataFrame, key: str, words: str, vocabulary: list[str], model: TopicModel) -> DataFrame:
    """(key, shares): each text's topic shares, all 0 for a text without words of the vocabulary."""
    ship_package(texts.sparkSession)

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(vocabulary)
        for batch in batches:
            text, word, n = _word_counts(batch.column(1), names)
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
            found = [model.topics_of(word[a:b], n[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=[key, "shares"])

    schema = f"{key} {texts.schema[key].dataType.simpleString()}, shares array<double>"
    return texts.select(key, words).mapInArrow(share, schema)


def leading_words(model: TopicModel, vocabulary: list[str], k: int) -> list[tuple[int, int, str, float]]:
    """(topic, rank, word, weight) for the ``k`` likeliest words of every topic."""
    return [
        (topic, rank, vocabulary[word], float(weights[word]))
        for topic, weights in enumerate(model.words)
        for rank, word in enumerate(np.argsort(-weights, kind="stable")[:k].tolist(), 1)
    ]


def coherence(texts: DataFrame, words: str, leading: list[list[str]]) -> DataFrame:
    """One row ``coherence``: how much more often than by chance two leading words of a topic share a text.

    The mean normalised pointwise mutual information over each topic's word pairs: -1 for pairs that
    never meet, 0 for independent words, 1 for words that only come together.
    """
    vocabulary = sorted({word for topic in leading for word in topic})
    share = _added(texts, words, vocabulary, lambda said: (said > 0).T.astype(np.float32) @ (said > 0)) / max(texts.count(), 1)
    at = {word: i for i, word in enumerate(vocabulary)}
    gains = []
    for a, b in ((at[a], at[b]) for topic in leading for a, b in combinations(topic, 2)):
        together = share[a, b]
        if 0 < together < 1:
            gains.append(float(np.log(together / (share[a, a] * share[b, b])) / -np.log(together)))
        else:
            gains.append(2 * float(together) - 1)
    return texts.sparkSession.createDataFrame([(sum(gains) / len(gains) if gains else None,)], "coherence double")
