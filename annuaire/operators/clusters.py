"""Connected components of a graph held as DataFrames.

Two steps alternate until nothing changes. The large-star step links every
neighbour above a vertex to the vertex's smallest neighbour; the small-star step
does the same for the neighbours below. Each pair of steps shortens paths by a
constant factor, so even a long chain needs few rounds, and the result is a star
around each component's smallest vertex.

A round consists of grouped minimums and inner joins, so a vertex with very many
links is pre-aggregated and its join partition can be split. Each round's links
are checkpointed under the cluster's checkpoint folder: lineage stays short and a
lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    return both.where("dst > src").join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("src").agg(F.min("dst").alias("low"))
    moved = links.join(lowest, "src").where("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(lowest.select("src", F.col("low").alias("dst"))).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``id, root`` for every vertex with an edge: the smallest vertex it is connected to."""
    checkpoint_root(edges.sparkSession)
    ends = edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    links, before = ends.distinct().checkpoint(), None
    while True:
        # Equal sets of links have equal row counts and sums of row hashes.
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            break
        links, before = _small_star(_large_star(links)).checkpoint(), state
    roots = links.select("dst").distinct()
    return links.select(F.col("src").alias("id"), F.col("dst").alias("root")) \
        .unionByName(roots.select(F.col("dst").alias("id"), F.col("dst").alias("root")))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label of every vertex.

    ``vertices`` has columns ``id`` and ``label`` (the vertex's own label, any
    orderable type); ``edges`` has ``src`` and ``dst`` (undirected). Returns
    ``id, component`` where ``component`` is the smallest label in the
    vertex's connected component.
    """
    member = vertices.join(component_roots(edges), "id", "left").withColumn("root", F.coalesce("root", "id"))
    lowest = member.groupBy("root").agg(F.min("label").alias("component"))
    return member.join(lowest, "root").select("id", "component")
