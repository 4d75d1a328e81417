"""Merkle manifest of a document table: digests that show which rows changed.

Every row is a leaf, every source a tree of leaves, and the sources' top nodes form one
last tree, whose top is the digest of the whole table.  A row's proof lists the digests
beside its path to the top.  Whoever holds the top digest can check a single row with its
proof alone::

    received = docs.select("doc_id", row_digest("doc_id", "source", "lang", "n_chars", "text").alias("now"))
    checked = received.join(manifest, "doc_id")
    changed = checked.where(folded("now", "proof") != F.col("root"))

A level of all trees is one table.  Nodes find their siblings by an equijoin with the
siblings' computed numbers, and the first node of each run emits the parent.  Each level
is a third of the one below, and no join key has more rows than a run, so a source with
most of the rows is no slower than many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songbook.llm.tables import stored

#: How many consecutive nodes share a parent.
ARITY = 3

#: ``monotonically_increasing_id`` holds the partition above this many bits.
ROW_BITS = 33


def row_digest(*names: str) -> Column:
    """SHA-256 of the named columns, each with its length, so that values can't run into each other."""

    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, names)), 256)


def folded(leaf: str, proof: str) -> Column:
    """The top digest that a leaf leads to by its proof."""
    return F.aggregate(proof, F.col(leaf), lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_digest(proof: str) -> Column:
    """One digest for a proof: its siblings, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``at``, a node's number in its tree from 0, and ``size``, the tree's node count.

    Nodes are sorted over all tasks by ranges.  What each task holds of each tree is
    counted, and the counts shift the tasks' own numbers.
    """
    spread = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(spread.withColumn("place", F.monotonically_increasing_id()), "manifest_order")
    placed = placed.withColumn("part", F.shiftright("place", ROW_BITS))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        placed.groupBy("tree", "part")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
        .select(
            "tree",
            "part",
            (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("n").over(whole).alias("size"),
        )
    )
    return placed.join(shifts, ["tree", "part"]).withColumn("at", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``left`` and ``right``: the digests before and after a node in its run, joined."""
    slot = F.col("at") % ARITY
    out, before, after = nodes, [], []
    for step in range(1, ARITY):
        tree, at, digest = f"tree_{step}", f"at_{step}", f"node_{step}"
        sibling = nodes.select(F.col("tree").alias(tree), F.col("at").alias(at), F.col("node").alias(digest))
        wanted = F.col("at") - slot + (slot + step) % ARITY
        out = out.join(sibling, (F.col("tree") == F.col(tree)) & (wanted == F.col(at)), "left")
        before.append(F.when(F.col(at) < F.col("at"), F.col(digest)))
        after.append(F.when(F.col(at) > F.col("at"), F.col(digest)))
    return out.select(*nodes.columns, F.concat_ws("", *before).alias("left"), F.concat_ws("", *after).alias("right"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels of all trees from the leaves up; a tree ends with a level where its ``size`` is 1."""
    levels = [stored(_with_siblings(nodes), "manifest_level")]
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    while largest > 1:
        parents = levels[-1].where((F.col("size") > 1) & (F.col("at") % ARITY == 0)).select(
            "tree",
            F.floor(F.col("at") / ARITY).alias("at"),
            F.ceil(F.col("size") / ARITY).alias("size"),
            F.sha2(F.concat("node", "right"), 256).alias("node"),
        )
        levels.append(stored(_with_siblings(parents), "manifest_level"))
        largest = -(-largest // ARITY)
    return levels


def _with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level with proofs, handed down from ``tops`` (tree, proof and further columns)."""
    handed = [c for c in tops.columns if c not in ("tree", "proof")]
    above = None
    for level in reversed(levels):
        out = level.where(F.col("size") == 1).join(tops, "tree")
        if above is not None:
            parents = above.select("tree", F.col("at").alias("parent"), F.col("proof").alias("rest"), *handed)
            beside = F.array(F.struct("left", "right"))
            inner = level.where(F.col("size") > 1).withColumn("parent", F.floor(F.col("at") / ARITY))
            inner = inner.join(parents, ["tree", "parent"]).withColumn("proof", F.concat(beside, "rest"))
            out = out.unionByName(inner.select(*out.columns))
        above = out
    return above


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), keep: Sequence[str] = ()
) -> DataFrame:
    """One row per document: doc_id, ``leaf``, ``subroot``, ``root``, ``proof`` and the columns in ``keep``.

    ``leaf`` is the digest of ``fields``.  Leaves of a source are ordered by doc_id, those
    without one first.  Every three consecutive nodes, or what is left at the end, become
    their common digest until one node remains, the source's ``subroot``.  Subroots,
    ordered by source with the missing source first, lead to ``root`` likewise.  ``proof``
    holds the digests on either side of the path, from the leaf up.

    Rows that share a doc_id are separate leaves, ordered by their digest.  Missing values
    differ from empty ones.  An empty table has an empty manifest.
    """
    # The prefix keeps a missing source apart from an empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = docs.select("doc_id", tree.alias("tree"), row_digest(*fields).alias("node"), *keep)
    levels = _levels(_numbered(leaves, ["doc_id", "node"]))
    subroots = levels[0].where(F.col("size") == 1).select("tree", "node")
    for level in levels[1:]:
        subroots = subroots.unionByName(level.where(F.col("size") == 1).select("tree", "node"))
    sources = _levels(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "node"), ["source_tree"]))
    no_proof = F.array().cast("array<struct<left:string,right:string>>")
    top = sources[-1].select("tree", no_proof.alias("proof"), F.col("node").alias("root"))
    tops = _with_proofs(sources, top).select(F.col("source_tree").alias("tree"), "proof", F.col("node").alias("subroot"), "root")
    return _with_proofs(levels, stored(tops, "manifest_sources")).select("doc_id", F.col("node").alias("leaf"), "subroot", "root", "proof", *keep)
