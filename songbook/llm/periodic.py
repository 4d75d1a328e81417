"""Find stretches of text that repeat the same words over and over, and collapse them.

A run is a stretch of words with a period: each word equals the one ``period`` places on.
Every run ends in exactly one square, two equal pieces side by side, that the next word
breaks off.  Such branching squares are found in a suffix array of the words:

* suffixes that agree on exactly d words form an interval of the array, with one child
  for each way to go on;
* two suffixes of different children, d places apart, begin a branching square;
* it is enough to look d places ahead of and behind the suffixes outside the largest
  child, which is n log n steps in all.

A square is then rotated to the left as far as it stays one, which gives the run.
Words that occur too rarely in their text to be part of a run are left out beforehand;
what remains is usually a small part.  Each text is worked on as a whole, in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songbook.llm.strings import text_slices
from songbook.session import ship_package

MIN_WORDS = 6
MIN_REPEATS = 4

RUNS = "array<struct<start:long,length:long,period:long>>"
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SuffixArray:
    """Suffixes of an array of symbols in which the last symbol occurs once.

    ``ranks[k]`` ranks all positions by the 2**k symbols that start there, so equal ranks
    mean equal symbols.  The last entry ranks whole suffixes.
    """

    def __init__(self, symbols: np.ndarray):
        rank = np.unique(symbols, return_inverse=True)[1]
        self.ranks = [rank]
        while rank.max() + 1 < len(rank):
            ahead = np.zeros_like(rank)
            step = 1 << len(self.ranks) - 1
            ahead[:-step] = rank[step:] + 1
            rank = np.unique(rank * (len(rank) + 1) + ahead, return_inverse=True)[1]
            self.ranks.append(rank)
        self.order = np.argsort(rank)

    def agreement(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many symbols agree from the different positions x and y onward."""
        same = np.zeros(len(x), np.int64)
        for k in reversed(range(len(self.ranks) - 1)):
            same += (self.ranks[k][x + same] == self.ranks[k][y + same]).astype(np.int64) << k
        return same

    def agreement_before(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many symbols agree before the positions x and y, with x < y."""
        same = np.zeros(len(x), np.int64)
        for k in reversed(range(len(self.ranks) - 1)):
            at = x - same - (1 << k)
            equal = (at >= 0) & (self.ranks[k][np.maximum(at, 0)] == self.ranks[k][np.maximum(at, 0) + y - x])
            same += equal.astype(np.int64) << k
        return same


def smaller_children(depths: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Children of all intervals but for the largest of each, as (begin, end, interval's begin and end, depth).

    ``depths[i]`` says how far the suffixes of ranks i and i + 1 agree.
    """
    found, opened = [], []
    for rank, depth in enumerate([*depths, 0], 1):
        begin = rank - 1
        while opened and opened[-1][0] > depth:
            inner, cuts = opened.pop()
            begin = cuts[0]
            children = sorted(pairwise([*cuts, rank]), key=lambda child: child[1] - child[0])
            found += [(*child, begin, rank, inner) for child in children[:-1]]
        if depth and opened and opened[-1][0] == depth:
            opened[-1][1].append(rank)
        elif depth:
            opened.append((depth, [begin, rank]))
    return found


def branching_squares(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square whose period the next symbol breaks."""
    order, rank = suffixes.order, suffixes.ranks[-1]
    children = smaller_children(suffixes.agreement(order[:-1], order[1:]).tolist())
    begin, end, low, high, depth = np.array(children, np.int64).reshape(-1, 5).T
    size = end - begin
    child = np.repeat(np.arange(len(size)), size)
    here = order[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + begin[child]]
    starts, halves = [], []
    for direction in (1, -1):
        there = here + direction * depth[child]
        inside = np.flatnonzero((there >= 0) & (there < len(order)))
        at, of = rank[there[inside]], child[inside]
        inside = inside[(at >= low[of]) & (at < high[of]) & ((at < begin[of]) | (at >= end[of]))]
        starts.append(np.minimum(here[inside], there[inside]))
        halves.append(depth[child[inside]])
    squares = np.unique(np.stack((np.concatenate(starts), np.concatenate(halves)), 1), axis=0)
    return squares[:, 0], squares[:, 1]


def word_runs(words: list[list[bytes]], min_words: int, min_repeats: int) -> tuple[np.ndarray, ...]:
    """Runs in several texts, given as words: text number, start, length and period."""
    n_words = np.array([len(w) for w in words], np.int64)
    text = np.repeat(np.arange(len(words)), n_words)
    nothing = (np.zeros(0, np.int64),) * 4
    if not len(text):
        return nothing
    word = pa.array([w for t in words for w in t], pa.binary()).dictionary_encode().indices.to_numpy()
    _, symbol, count = np.unique(text * (len(word) + 1) + word, return_inverse=True, return_counts=True)
    place = np.flatnonzero(count[symbol] >= min_repeats)
    if not len(place):
        return nothing
    # Neighbouring frequent words form stretches; each ends with a symbol of its own.
    new = np.append(True, (np.diff(place) != 1) | (text[place[1:]] != text[place[:-1]]))
    stretch = np.cumsum(new) - 1
    long = np.bincount(stretch)[stretch] >= min_words
    place, new = place[long], new[long]
    if not len(place):
        return nothing
    stretch = np.cumsum(new) - 1
    symbols = len(count) + np.arange(len(place) + stretch[-1] + 1)
    at = np.arange(len(place)) + stretch
    symbols[at] = symbol[place]
    original = np.zeros(len(symbols), np.int64)
    original[at] = place
    suffixes = SuffixArray(symbols)
    start, period = branching_squares(suffixes)
    back = suffixes.agreement_before(start, start + period)
    length = 2 * period + back
    long = length >= np.maximum(min_words, min_repeats * period)
    start, length, period = (start - back)[long], length[long], period[long]
    # A run is found once for each multiple of its period; the smallest one counts.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[: len(start)]
    first = original[start[new]]
    owner = text[first]
    return owner, first - (np.cumsum(n_words) - n_words)[owner], length[new], period[new]


def collapse_runs(min_words: int, min_repeats: int):
    """Task function: each text's runs, and its words without the repeats."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            words = [text.split() for text in texts]
            runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for owner, *run in zip(*(c.tolist() for c in word_runs(words, min_words, min_repeats)), strict=True):
                runs[owner].append(tuple(run))
            collapsed = []
            for found, of in zip(runs, words, strict=True):
                found.sort(key=lambda run: (run[0], run[2]))
                kept, at = [], 0
                for start, end in sorted((start + period, start + length) for start, length, period in found):
                    kept += of[at:start]
                    at = max(at, end)
                collapsed.append(b" ".join(kept + of[at:]))
            rows = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(rows, pa.list_(RUN_TYPE)),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "runs", "collapsed"],
            )

    return collapse


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """One row per document: doc_id, ``runs`` and ``collapsed``.

    Words are what ASCII white space separates.  A run is a stretch of at least
    ``min_words`` words and ``min_repeats`` times its smallest period that can't be
    extended.  ``runs`` lists start (word number from 0), length and period, by start and
    period.  ``collapsed`` is the text without the words that lie in a run after its first
    period, joined by single spaces.

    A NULL text counts as empty.  Repeated rows give repeated results.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        collapse_runs(min_words, min_repeats), f"doc_id long, runs {RUNS}, collapsed string"
    )


def run_digest(runs: str) -> Column:
    """SHA-256 of a list of runs, each as a line of start, length and period."""
    line = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return F.sha2(F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), ""), 256)


def longest_run(runs: str) -> Column:
    """The longest run of a list, with the first start and then the smallest period among equals; or NULL."""
    ranked = F.transform(runs, lambda r: F.struct((-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period")))
    return F.array_min(ranked)
