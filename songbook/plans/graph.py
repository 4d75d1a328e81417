"""Collaboration network jobs: communities, influence and distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.operators import graph as G
from songbook.plans.artists import most_common_artist_of
from songbook.sources.tables import song_records


def artist_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each linked name, its community (smallest member) and community size."""
    edges = G.undirected_edges(G.directed_links(song_records(spark, data_dir)))
    comp = G.connected_components(spark, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("v").alias("artist"), "component", F.col("size").cast("bigint")
    )


def artist_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link-analysis score of every linked name over who features whom."""
    links = G.directed_links(song_records(spark, data_dir))
    return G.pagerank(spark, links).select(F.col("v").alias("artist"), F.col("score").cast("double"))


def collaboration_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest collaboration links from the most common main artist to every name."""
    songs = song_records(spark, data_dir)
    top = most_common_artist_of(songs).first()
    if top is None:
        return spark.createDataFrame([], "artist string, hops int")
    edges = G.undirected_edges(G.directed_links(songs))
    return G.hop_counts(spark, edges, top.artist).select(
        F.col("v").alias("artist"), F.col("hops").cast("int")
    )
