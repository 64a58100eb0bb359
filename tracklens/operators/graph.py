"""Connected components of an undirected graph, computed with DataFrame joins.

Every round, each vertex joins the vertex of its closed neighbourhood that ranks lowest in
a fresh pseudo-random order, and the edges are rewritten between the merged vertices.
Edges inside a merged vertex disappear, so the graph shrinks by a constant factor per
round whatever its shape, long chains included. Neighbourhoods are reduced by partial
aggregates before they are shuffled, and the joins read checkpointed tables directly, so
adaptive execution can split the rows of a vertex with very many edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rank(vertex: str, turn: int) -> Column:
    return F.struct(F.xxhash64(F.col(vertex), F.lit(turn)).alias("rank"), F.col(vertex).alias("id"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex, component)`` for every vertex with an edge; ``component`` is the smallest vertex id.

    Repeated edges count once. Edges with a null end, and edges from a vertex to itself,
    link nothing and are left out.
    """
    left = (edges.select(F.col(src).alias("v"), F.col(dst).alias("u"))
            .unionByName(edges.select(F.col(dst).alias("v"), F.col(src).alias("u")))
            .where(F.col("v") != F.col("u")).distinct()).checkpoint()
    merged = left.select(F.col("v").alias("vertex"), F.col("v").alias("label")).distinct()
    turn = 0
    while not left.isEmpty():
        target = (left.groupBy("v").agg(F.min(_rank("u", turn)).alias("near"))
                  .select("v", F.least("near", _rank("v", turn))["id"].alias("to")).checkpoint())
        merged = (merged.join(target.withColumnRenamed("v", "label"), on="label", how="left")
                  .select("vertex", F.coalesce("to", "label").alias("label")).checkpoint())
        left = (left.join(target, on="v").select(F.col("to").alias("from"), F.col("u").alias("v"))
                .join(target, on="v").select(F.col("from").alias("v"), F.col("to").alias("u"))
                .where(F.col("v") != F.col("u")).distinct().checkpoint())
        turn += 1
    smallest = merged.groupBy("label").agg(F.min("vertex").alias("component"))
    return merged.join(smallest, on="label").select("vertex", "component")


def component_sizes(components: DataFrame) -> DataFrame:
    """Add ``component_size``, the number of vertices sharing the component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, on="component")
