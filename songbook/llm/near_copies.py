"""Group documents whose five-word shingle sets are nearly the same.

The result is exact: every pair with enough similarity is linked.

* Documents with equal sets form one class, and one of each class goes on.
* Two similar sets must share one of their smallest hashes (prefix filter), so
  only those hashes are shuffled, and only shared ones are kept.
* Each shared hash first suggests links to its smallest document.  In a family of
  near copies, these few comparisons connect nearly everything.
* What is still apart is compared tile by tile: documents under one hash, in bands
  of similar size, have hashed bitmaps of their sets.  A bit says whether an odd
  number of members hash to it, so differing bits bound the difference of the sets
  from below and most pairs need no further look.  Larger sets have wider bitmaps.
* Every suggested pair is decided by intersecting the two sets.

A hash shared by very many documents is cut into tiles of bounded size, which are
spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songbook.llm.strings import PrefixHash, join_texts, mixed, text_slices, word_hashes
from songbook.llm.tables import documents, free_name, stored
from songbook.session import ship_package

WORDS = 5
PERCENT = 80
#: Bits of the narrowest bitmaps.
BITS = 1024
#: Documents per side of a tile.
TILE = 4096
#: Documents under one hash from which on more leaders are tried before comparing in pairs.
CROWDED = 64
NEW_LEADERS = 3


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct shingle, in order of both."""
    data, starts, _ = join_texts([t.lower() for t in texts], b"\n")
    at, words = word_hashes(data)
    owner = np.searchsorted(starts, at, "right") - 1
    n = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(n) - n
    short = np.flatnonzero((n > 0) & (n < WORDS))
    begin = np.concatenate((np.flatnonzero(owner[: 1 - WORDS] == owner[WORDS - 1 :]), first[short])).astype(np.int64)
    size = np.concatenate((np.full(len(begin) - len(short), WORDS), n[short]))
    shingles = mixed(PrefixHash(words.view(np.uint64)).of(begin, begin + size) + size.astype(np.uint64))
    owners = owner[begin]
    order = np.lexsort((shingles, owners))
    owners, shingles = owners[order], shingles[order]
    new = np.ones(len(order), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (shingles[1:] != shingles[:-1])
    return owners[new], shingles[new]


def _ranges(n: np.ndarray) -> np.ndarray:
    """0..n[0]-1, 0..n[1]-1 and so on."""
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, digest, smallest hashes and bitmap of every document."""
    for batch, texts in text_slices(batches):
        owner, shingles = shingle_sets(texts)
        n = np.bincount(owner, minlength=len(texts))
        first = np.cumsum(n) - n
        digest = mixed(PrefixHash(shingles.view(np.uint64)).of(first, first + n))
        prefix = np.where(n > 0, n - -(-n * PERCENT // 100) + 1, 0)
        width = np.maximum(BITS, 1 << np.ceil(np.log2(np.maximum(n, 1))).astype(np.int64))
        edge = np.concatenate(([0], np.cumsum(width)))
        odd = np.bincount(edge[owner] + (shingles & (width[owner] - 1)), minlength=edge[-1]) & 1
        bits = np.packbits(odd.astype(bool)).tobytes()
        keys = pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum(prefix))), pa.int32()),
            pa.array(shingles[np.repeat(first, prefix) + _ranges(prefix)]),
        )
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(n),
                pa.array(digest),
                keys,
                pa.array([bits[a // 8 : b // 8] for a, b in zip(edge[:-1], edge[1:], strict=True)], pa.binary()),
            ],
            names=["doc_id", "n", "digest", "keys", "bits"],
        )


def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b) whose sets are similar enough."""
    for batch in batches:
        for start in range(0, len(batch), 128):
            part = batch.slice(start, 128)
            sides = [shingle_sets([(t or "").encode() for t in part.column(c).to_pylist()]) for c in ("text_a", "text_b")]
            sizes = sum(np.bincount(owner, minlength=len(part)) for owner, _ in sides)
            owner, shingles = (np.concatenate(x) for x in zip(*sides))
            order = np.lexsort((shingles, owner))
            owner, shingles = owner[order], shingles[order]
            same = (owner[1:] == owner[:-1]) & (shingles[1:] == shingles[:-1])
            both = np.bincount(owner[1:][same], minlength=len(part))
            keep = pa.array((100 * both >= PERCENT * (sizes - both)) & (both > 0))
            yield part.select(["a", "b"]).filter(keep)


def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs under one tile whose bitmaps allow enough similarity.

    Rows come sorted by tile (key, low, high), so a tile is complete when the
    next one begins.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        marks = np.stack([batch.column(c).to_numpy() for c in ("key", "low", "high")])
        cuts = np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1
        if waiting and any(waiting[-1].column(c)[-1] != batch.column(c)[0] for c in ("key", "low", "high")):
            yield from _tile_pairs(waiting)
            waiting = []
        for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            waiting.append(batch.slice(start, end - start))
            if end < len(batch):
                yield from _tile_pairs(waiting)
                waiting = []
    if waiting:
        yield from _tile_pairs(waiting)


def _maps(bits: list[bytes], width: int) -> np.ndarray:
    """Bitmaps folded to ``width`` bytes; folding keeps what each bit says: odd or even."""
    return np.array([np.bitwise_xor.reduce(np.frombuffer(b, np.uint64).reshape(-1, width // 8)) for b in bits])


def _tile_pairs(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with those of at least its bitmap's width."""
    table = pa.Table.from_batches(parts)
    bits = table.column("bits").to_pylist()
    wide = np.array([len(b) for b in bits])
    order = np.argsort(wide, kind="stable")
    bits, wide = [bits[i] for i in order], wide[order]
    doc, n, group, side, low, high = (
        table.column(c).to_numpy()[order] for c in ("doc", "n", "component", "side", "low", "high")
    )
    for width in np.unique(wide):
        begin, end, last = np.searchsorted(wide, [width, width + 1, 2 * width + 1])
        maps = _maps(bits[begin:last], int(width))
        for i in range(begin, end):
            j = np.arange(i + 1, last)
            crosses = ((side[i] == low[0]) & (side[j] == high[0])) | ((side[i] == high[0]) & (side[j] == low[0]))
            alike = 100 * np.minimum(n[j], n[i]) >= PERCENT * np.maximum(n[j], n[i])
            j = j[crosses & alike & (group[j] != group[i])]
            apart = np.bitwise_count(maps[j - begin] ^ maps[i - begin]).sum(1, dtype=np.int64)
            j = j[_close_enough(apart, n[j] + n[i])]
            if len(j):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(doc[j], doc[i])), pa.array(np.maximum(doc[j], doc[i]))], names=["a", "b"]
                )


def may_match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b) whose bitmaps allow enough similarity."""
    for batch in batches:
        a, b = (batch.column(c).to_pylist() for c in ("bits_a", "bits_b"))
        width = np.array([min(len(x), len(y)) for x, y in zip(a, b, strict=True)])
        apart = np.zeros(len(batch), np.int64)
        for w in np.unique(width):
            at = np.flatnonzero(width == w)
            differ = _maps([a[i] for i in at], int(w)) ^ _maps([b[i] for i in at], int(w))
            apart[at] = np.bitwise_count(differ).sum(1, dtype=np.int64)
        yield batch.select(["a", "b"]).filter(pa.array(_close_enough(apart, batch.column("n").to_numpy())))


def _close_enough(apart: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Whether sets of ``total`` members that differ in ``apart`` or more can be similar."""
    return apart * (100 + PERCENT) <= (100 - PERCENT) * total


def _confirmed(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The similar pairs among those suggested, in both directions."""
    pairs = stored(pairs.distinct(), "suggested_pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sides = [texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b")]
    links = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b")
    links = stored(links.mapInArrow(confirm, "a long, b long"), "links")
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """(doc, component): the smallest document reachable by links (a, b), given both ways.

    Every round takes the smallest label around a document and then that label's
    own label.  Rounds are stored, which keeps each query plan as short as the first.
    """
    labels = stored(
        links.groupBy(F.col("a").alias("doc")).agg(F.least(F.min("b"), F.min("a")).alias("component")), "labels"
    )
    while True:
        around = links.join(labels.select(F.col("doc").alias("b"), "component"), "b").select(
            F.col("a").alias("doc"), "component", F.lit(None).cast("long").alias("old")
        )
        smallest = (
            labels.withColumn("old", F.col("component"))
            .unionByName(around)
            .groupBy("doc")
            .agg(F.min("component").alias("near"), F.max("old").alias("old"))
        )
        step = smallest.join(labels.select(F.col("doc").alias("near"), "component"), "near").select(
            "doc", F.least("near", "component").alias("component"), "old"
        )
        step = stored(step, "labels")
        labels = step.select("doc", "component")
        if step.where(F.col("component") != F.col("old")).isEmpty():
            return labels


def _labelled(rows: DataFrame, found: DataFrame) -> DataFrame:
    return rows.join(found, "doc", "left").withColumn("component", F.coalesce("component", "doc"))


def _with_other_leaders(crowded: DataFrame) -> DataFrame:
    """Set documents beside leaders picked by hash from which they are still apart.

    The first leader of a large group may itself be an odd copy that few others
    resemble.  Without new leaders, all of them would have to be compared in pairs.
    """
    picks = [F.min_by(F.struct("doc", "n", "component"), F.xxhash64("doc", F.lit(i))) for i in range(NEW_LEADERS)]
    leaders = crowded.groupBy("key").agg(F.array_distinct(F.array(*picks)).alias("leaders"))
    leaders = leaders.select("key", F.explode("leaders").alias("leader"))
    return crowded.join(leaders, "key").where(F.col("component") != F.col("leader.component"))


def _like_leader(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents and leaders whose sizes and bitmaps allow enough similarity."""
    alike = 100 * F.least("n", "leader.n") >= PERCENT * F.greatest("n", "leader.n")
    pairs = rows.where(alike).select(
        F.least("leader.doc", "doc").alias("a"), F.greatest("leader.doc", "doc").alias("b")
    )
    sides = [marks.select(*[F.col(c).alias(f"{c}_{x}") for c in ("doc", "n", "bits")]) for x in ("a", "b")]
    return (
        pairs.distinct()
        .join(sides[0], F.col("a") == F.col("doc_a"))
        .join(sides[1], F.col("b") == F.col("doc_b"))
        .select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "bits_a", "bits_b")
        .mapInArrow(may_match, "a long, b long")
    )


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Texts are split at ASCII white space after lower-casing A-Z.  Documents are
    linked if their shingle sets have a Jaccard similarity of at least 0.8;
    ``component_id`` is the smallest doc_id that links lead to.  A text of fewer
    than five words has one shingle, the whole.  Texts without words have none and
    stand alone.  Rows that repeat a doc_id are one document.  Rows without a
    doc_id get no component.
    """
    ship_package(docs.sparkSession)
    sets = stored(
        docs.select("doc_id", "text").mapInArrow(
            summarise, "doc_id long, n long, digest long, keys array<long>, bits binary"
        ),
        "shingle_sets",
    )
    classes = sets.where((F.col("n") > 0) & F.col("doc_id").isNotNull()).groupBy("n", "digest").agg(
        F.min("doc_id").alias("doc")
    )
    chosen = sets.withColumnRenamed("doc_id", "doc").join(classes, ["n", "digest", "doc"], "left_semi")
    keys = chosen.select(F.explode("keys").alias("key"), "doc", "n")
    shared = stored(
        keys.withColumn("size", F.count("doc").over(Window.partitionBy("key"))).where(F.col("size") > 1), "shared_hashes"
    )
    marks = chosen.select("doc", "n", "bits").dropDuplicates(["doc"])
    leaders = shared.groupBy("key").agg(F.min(F.struct("doc", "n")).alias("leader"))
    bounded = _like_leader(shared.join(leaders, "key").where(F.col("doc") != F.col("leader.doc")), marks)
    links = _confirmed(docs, bounded)
    found = components(links)

    crowded = _labelled(shared.where(F.col("size") >= CROWDED), found)
    more = _confirmed(docs, _like_leader(_with_other_leaders(crowded), marks))
    if not more.isEmpty():
        links = links.unionByName(more)
        found = components(links)

    labelled = _labelled(shared, found)
    apart = labelled.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    open_keys = apart.where(F.col("x") != F.col("y")).select("key")
    sides = F.ceil(F.col("size") / TILE).cast("int")
    rows = (
        labelled.join(open_keys, "key", "left_semi")
        .join(marks.select("doc", "bits"), "doc")
        .withColumn("side", F.pmod(F.hash("doc"), sides))
        .withColumn("other", F.explode(F.sequence(F.lit(0), sides - 1)))
        .withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})
        .select("key", "low", "high", "side", "doc", "n", "component", "bits")
    )
    crossing = (
        rows.repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
        .mapInArrow(compare_tiles, "a long, b long")
    )
    more = _confirmed(docs, crossing)
    if not more.isEmpty():
        found = components(links.unionByName(more))
    groups = classes.join(found, "doc", "left").select(
        "n", "digest", F.coalesce("component", "doc").alias("component_id")
    )
    return sets.join(groups, ["n", "digest"], "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Keep one document of each group, the one with the smallest id."""
    doc = free_name(docs, "copy_id")
    groups = near_copy_groups(docs)
    copies = groups.where(F.col("component_id") != F.col("doc_id")).select(F.col("doc_id").alias(doc)).distinct()
    return docs.join(copies, F.col("doc_id") == F.col(doc), "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return near_copy_groups(documents(spark, data_dir))
