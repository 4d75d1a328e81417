"""Similarity joins: near-copy lyrics by MinHash LSH, artists by cosine.

Near copies: every song's distinct words are hashed in the JVM; a pandas
UDF turns each hash array into a MinHash signature with numpy (one
vectorised pass per song).  Signatures are cut into bands; songs sharing a
band bucket are candidates.  With ``BANDS`` bands of ``ROWS`` rows a pair at
Jaccard 0.8 becomes a candidate with probability 1 - (1 - 0.8**8)**40 > 0.999.

Lyrics share so many everyday words that most songs in a bucket are not alike.
Each song therefore carries a small bitmap of its words into its buckets.  A
bit says whether an odd number of words hash to it, so two sets differ in at
least as many words as bits.  Pairs that differ too much are dropped on the spot
and never stored.  All others are verified with their exact Jaccard value, so
reported pairs are always true pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songbook.session import ship_by_value

BANDS = 40
ROWS = 8
#: Bits of a song's word bitmap, kept in 64-bit numbers.
BITS = 128
SEED = 20260101

#: Similarities this close count as equal.
TIE = 1e-12
TERMS_AT_ONCE = 4096

_rng = np.random.default_rng(SEED)
_MULT = (_rng.integers(1, 2**63 - 1, size=BANDS * ROWS, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1))
_ADD = _rng.integers(0, 2**63 - 1, size=BANDS * ROWS, dtype=np.int64).astype(np.uint64)


def _signatures(hashes: pd.Series) -> pd.Series:
    """MinHash signature of each array of 64-bit word hashes (multiply-shift family)."""
    out = []
    with np.errstate(over="ignore"):
        for h in hashes:
            if h is None or len(h) == 0:
                out.append(np.zeros(0, dtype=np.int64))
                continue
            x = np.asarray(h, dtype=np.int64).astype(np.uint64)
            mixed = (_MULT[:, None] * x[None, :] + _ADD[:, None]) >> np.uint64(32)
            out.append(mixed.min(axis=1).astype(np.int64))
    return pd.Series(out)


def _bitmaps(hashes: pd.Series) -> pd.Series:
    """For each array of word hashes, whether an odd number of them falls on each of ``BITS`` bits."""
    odd = [np.bincount(np.asarray(h, dtype=np.int64) & (BITS - 1), minlength=BITS) & 1 for h in hashes]
    return pd.Series([np.packbits(bits.astype(bool)).view(np.int64) for bits in odd])


ship_by_value(__name__)


def minhash(hashes) -> F.Column:
    """MinHash signature column of an array<bigint> column of word hashes."""
    return F.pandas_udf(_signatures, "array<bigint>")(hashes)


def word_bitmap(hashes) -> F.Column:
    """Bitmap column (array<bigint>) of an array<bigint> column of word hashes."""
    return F.pandas_udf(_bitmaps, "array<bigint>")(hashes)


def band_buckets(signature) -> F.Column:
    """One bucket id per band: a hash of the band index and its rows."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda j: F.xxhash64(j, F.slice(signature, j * ROWS + 1, ROWS)),
    )


def near_copy_pairs(word_sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (song_a < song_b) with Jaccard >= threshold of their word sets.

    Input: (song_id, words) with ``words`` a distinct array.  Songs with the same
    words are compared as one, so that many copies of a song do not meet in every
    band; their pairs are added back at the end.
    """
    sets = word_sets.select("song_id", F.array_sort("words").alias("words"))
    firsts = sets.groupBy("words").agg(F.min("song_id").alias("first"))
    members = sets.join(firsts, "words").select("song_id", "first")
    unequal = _unequal_pairs(firsts.select(F.col("first").alias("song_id"), "words"), threshold)
    same = firsts.select(F.col("first").alias("first_a"), F.col("first").alias("first_b"), F.lit(1.0).alias("jaccard"))
    a = members.select(F.col("song_id").alias("a"), F.col("first").alias("first_a"))
    b = members.select(F.col("song_id").alias("b"), F.col("first").alias("first_b"))
    pairs = unequal.unionByName(same).join(a, "first_a").join(b, "first_b")
    return pairs.where((F.col("first_a") != F.col("first_b")) | (F.col("a") < F.col("b"))).select(
        F.least("a", "b").alias("song_a"), F.greatest("a", "b").alias("song_b"), "jaccard"
    )


def candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """(first_a, first_b) of sets that share a bucket and whose bitmaps allow that similarity."""
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    signed = sets.select("song_id", F.size("words").alias("n"), minhash(hashes).alias("sig"), word_bitmap(hashes).alias("bits"))
    bits = [F.get("bits", F.lit(i)).alias(f"bits{i}") for i in range(BITS // 64)]
    buckets = signed.select("song_id", "n", *bits, F.explode(band_buckets(F.col("sig"))).alias("bucket"))
    apart = sum(F.bit_count(F.col(f"l.bits{i}").bitwiseXOR(F.col(f"r.bits{i}"))) for i in range(BITS // 64))
    words = F.col("l.n") + F.col("r.n")
    # Sets of a and b words that differ in d have Jaccard (a + b - d) / (a + b + d).
    alike = words - apart >= threshold * (words + apart) - TIE * words
    # The buckets hold many rows for each song, too many to send to every task.
    return (
        buckets.alias("l")
        .join(buckets.alias("r").hint("merge"), "bucket")
        .where((F.col("l.song_id") < F.col("r.song_id")) & alike)
        .select(F.col("l.song_id").alias("first_a"), F.col("r.song_id").alias("first_b"))
        .distinct()
    )


def _unequal_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """(first_a, first_b, jaccard) of similar sets among sets that all differ."""
    candidates = candidate_pairs(sets, threshold)
    a = sets.select(F.col("song_id").alias("first_a"), F.col("words").alias("wa"))
    b = sets.select(F.col("song_id").alias("first_b"), F.col("words").alias("wb"))
    inter = F.size(F.array_intersect("wa", "wb"))
    union = F.size("wa") + F.size("wb") - inter
    scored = candidates.join(a, "first_a").join(b, "first_b")
    return scored.select("first_a", "first_b", (inter / union).alias("jaccard")).where(F.col("jaccard") >= threshold)


def _in_tie_order(similarity: np.ndarray, names: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first k by falling similarity; near-equal ones go by name."""
    order = np.argsort(-similarity, kind="stable")
    tie = np.cumsum(np.diff(similarity[order], prepend=similarity[order[:1]]) < -TIE)
    # Only ties that reach into the first k matter.
    head = order[: np.searchsorted(tie, tie[min(k, len(tie)) - 1], "right")]
    return head[np.lexsort((names[head], tie[: len(head)]))][:k]


def _block_neighbours(k: int):
    """The k nearest keys of one block for each key of another, by dense products of term slices."""

    def neighbours(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        keys, rows = np.unique(left["key"].to_numpy(str), return_inverse=True)
        others, columns = np.unique(right["key"].to_numpy(str), return_inverse=True)
        terms, term = np.unique(np.concatenate([left["term"], right["term"]]).astype(str), return_inverse=True)
        sides = []
        for part, at, size in ((left, rows, len(keys)), (right, columns, len(others))):
            own, term = term[: len(part)], term[len(part) :]
            order = np.argsort(own, kind="stable")
            sides.append((own[order], at[order], part["x"].to_numpy()[order], size))
        dots = np.zeros((len(keys), len(others)))
        for start in range(0, len(terms), TERMS_AT_ONCE):
            slices = []
            for own, at, x, size in sides:
                lo, hi = np.searchsorted(own, [start, start + TERMS_AT_ONCE])
                dense = np.zeros((size, TERMS_AT_ONCE))
                dense[at[lo:hi], own[lo:hi] - start] = x[lo:hi]
                slices.append(dense)
            dots += slices[0] @ slices[1].T
        out = []
        for key, similarity in zip(keys, dots, strict=True):
            rest = np.flatnonzero(others != key)
            if len(rest):
                best = rest[_in_tie_order(similarity[rest], others[rest], k)]
                out += [(key, others[i], similarity[i]) for i in best]
        return pd.DataFrame(out, columns=["key", "other", "similarity"])

    return neighbours


def cosine_neighbours(vectors: DataFrame, k: int, block: int = 1000) -> DataFrame:
    """For each key, the k others with the highest cosine similarity.

    Input: (key, term, weight) sparse vectors.  Keys are dealt into blocks of
    about ``block``.  One task multiplies two blocks and keeps k neighbours per
    key, so a term that all keys share costs no more than its share of a matrix
    product and no pairs are shuffled.  Similarities within 1e-12 of each other
    are ties and go by name.  Output: (key, rank, other, similarity).
    """
    norms = vectors.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    blocks = max(1, -(-norms.count() // block))
    unit = vectors.join(norms, "key").select(
        "key", "term", (F.col("weight") / F.col("norm")).alias("x"), F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("own")
    )
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    values = [F.col(c).alias(c) for c in ("key", "term", "x")]
    left = unit.select(*values, F.col("own").alias("l"), every.alias("r")).groupBy("l", "r")
    right = unit.select(*values, every.alias("l"), F.col("own").alias("r")).groupBy("l", "r")
    near = left.cogroup(right).applyInPandas(_block_neighbours(k), "key string, other string, similarity double")
    falling = Window.partitionBy("key").orderBy(F.desc("similarity"), "other")
    drop = F.lag("similarity").over(falling) - F.col("similarity") > TIE
    tied = near.withColumn("drop", F.coalesce(drop, F.lit(False)).cast("int")).withColumn("tie", F.sum("drop").over(falling))
    rank = F.row_number().over(Window.partitionBy("key").orderBy("tie", "other"))
    return tied.select("key", rank.alias("rank"), "other", "similarity").where(F.col("rank") <= k)
