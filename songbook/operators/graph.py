"""Collaboration graph operators: links, components, link analysis, hop counts.

Names are vertices; a song links its main artist to each featured name.
Every algorithm is an iteration of joins and grouped aggregates over edge
and vertex tables, so each round is one or two shuffles whatever the graph
size.  Each round is persisted; every few rounds a reliable checkpoint in
the session's checkpoint folder cuts the lineage, so a lost executor
recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.functions.features import features_literal
from songbook.functions.text import unicode_name
from songbook.session import checkpoint_dir

CHECKPOINT_EVERY = 4


def directed_links(songs: DataFrame) -> DataFrame:
    """Weighted links (src main name, dst featured name, w rows), self-links dropped."""
    main = unicode_name("main_artist")
    feats = F.coalesce(features_literal("features"), F.array().cast("array<string>"))
    per_row = songs.select(main.alias("src"), F.array_distinct(feats).alias("f")).where(
        F.col("src").isNotNull()
    )
    return (
        per_row.select("src", F.explode(F.array_remove("f", F.col("src"))).alias("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("w"))
    )


def undirected_edges(links: DataFrame) -> DataFrame:
    """Both directions of every link, once each."""
    fwd = links.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    back = links.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return fwd.unionByName(back).distinct()


class _Rounds:
    """Persist each round; checkpoint every few rounds; drop the old round."""

    def __init__(self, spark: SparkSession):
        checkpoint_dir(spark)
        self.n = 0
        self.prev: DataFrame | None = None

    def keep(self, df: DataFrame, *stats) -> tuple[DataFrame, list]:
        """Materialise a round; ``stats`` are aggregates computed in the same job."""
        self.n += 1
        if self.n % CHECKPOINT_EVERY == 0:
            kept = df.checkpoint(eager=True)
            values = list(kept.agg(*stats).first()) if stats else []
        else:
            kept = df.persist()
            values = list(kept.agg(F.count(F.lit(1)), *stats).first())[1:]
        if self.prev is not None:
            self.prev.unpersist()
        self.prev = kept
        return kept, values


def connected_components(spark: SparkSession, edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """(v, component): the smallest vertex name reachable from v.

    Each round takes the smallest label among a vertex and its neighbours,
    then jumps every label to its own label (pointer jumping), which
    shortens long chains quickly.  Stops when no label changes.
    """
    rounds = _Rounds(spark)
    edges = edges.persist()
    labels, _ = rounds.keep(
        edges.select(F.col("a").alias("v")).distinct().withColumn("label", F.col("v"))
    )
    for _ in range(max_rounds):
        from_nbrs = edges.join(labels.withColumnRenamed("v", "a"), "a").select(
            F.col("b").alias("v"), "label"
        )
        smallest = labels.unionByName(from_nbrs).groupBy("v").agg(F.min("label").alias("label"))
        jumped = (
            smallest.alias("s")
            .join(smallest.alias("t"), F.col("s.label") == F.col("t.v"), "left")
            .select(
                F.col("s.v").alias("v"),
                F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label"),
            )
            .join(labels.withColumnRenamed("label", "old"), "v")
            .select("v", "label", (F.col("label") != F.col("old")).alias("changed"))
        )
        new, (changed,) = rounds.keep(jumped, F.count_if("changed"))
        labels = new.drop("changed")
        if not changed:
            break
    else:
        raise RuntimeError(f"Components still changed after {max_rounds} rounds.")
    edges.unpersist()
    return labels.withColumnRenamed("label", "component")


def pagerank(
    spark: SparkSession,
    links: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_rounds: int = 500,
) -> DataFrame:
    """(v, score) solving s = (1-d)/N + d * sum(s(u) w(u,v) / W(u)) + d * D / N.

    D is the score held by vertices without out-links, spread evenly.  Runs
    power iterations until the largest change is below ``tol``, and in large
    graphs, whose scores are smaller, below a fixed part of the average score.
    """
    rounds = _Rounds(spark)
    vertices = (
        links.select(F.col("src").alias("v"))
        .unionByName(links.select(F.col("dst").alias("v")))
        .distinct()
    )
    links = links.persist()
    out_w = links.groupBy("src").agg(F.sum("w").alias("total_w"))
    n = vertices.count()
    if n == 0:
        return vertices.withColumn("score", F.lit(0.0))
    norm = links.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("total_w")).alias("p")).persist()
    has_out = out_w.select(F.col("src").alias("v"), F.lit(True).alias("has_out"))
    dangling_of = F.sum(F.when(~F.col("has_out"), F.col("score")).otherwise(F.lit(0.0)))
    scores, (dangling,) = rounds.keep(
        vertices.join(has_out, "v", "left")
        .select("v", F.coalesce("has_out", F.lit(False)).alias("has_out"))
        .withColumn("score", F.lit(1.0 / n)),
        dangling_of,
    )
    base = (1.0 - damping) / n
    for _ in range(max_rounds):
        dangling = dangling or 0.0
        contrib = (
            norm.join(scores.select(F.col("v").alias("src"), "score"), "src")
            .groupBy(F.col("dst").alias("v"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("c"))
        )
        new = scores.select("v", "has_out", F.col("score").alias("old")).join(contrib, "v", "left").select(
            "v",
            "has_out",
            (F.lit(base + damping * dangling / n) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("score"),
            "old",
        )
        new, (delta, dangling) = rounds.keep(new, F.max(F.abs(F.col("score") - F.col("old"))), dangling_of)
        scores = new.drop("old")
        if delta is None or delta < min(tol, 1e-8 / n):
            break
    else:
        raise RuntimeError(f"Scores still changed by {delta} after {max_rounds} rounds.")
    norm.unpersist()
    links.unpersist()
    return scores.select("v", "score")


def hop_counts(spark: SparkSession, edges: DataFrame, source: str, max_rounds: int = 100000) -> DataFrame:
    """(v, hops): fewest links from ``source`` to every reachable vertex."""
    rounds = _Rounds(spark)
    edges = edges.persist()
    seen, _ = rounds.keep(spark.createDataFrame([(source, 0)], "v string, hops int"))
    frontier_hops = 0
    for _ in range(max_rounds):
        frontier = seen.where(F.col("hops") == frontier_hops).select(F.col("v").alias("a"))
        nxt = (
            frontier.join(edges, "a")
            .select(F.col("b").alias("v"))
            .distinct()
            .join(seen, "v", "left_anti")
            .withColumn("hops", F.lit(frontier_hops + 1))
        )
        grown, (added,) = rounds.keep(seen.unionByName(nxt), F.count_if(F.col("hops") == frontier_hops + 1))
        seen = grown
        frontier_hops += 1
        if added == 0:
            break
    else:
        raise RuntimeError(f"New vertices still turned up after {max_rounds} rounds.")
    edges.unpersist()
    return seen
