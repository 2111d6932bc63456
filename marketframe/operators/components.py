"""Connected components of an undirected graph, by alternating star rewrites.

Each round replaces every edge list by stars around local minima: a "large
star" links the larger neighbours of a vertex to the smallest vertex it
knows, a "small star" does the same for its smaller neighbours. The number of
rounds grows with the logarithm of the graph's size rather than with its
diameter, so long chains finish quickly, and rounds go on until nothing
changes. All work is grouping and joining of two-column rows. A vertex with
very many neighbours is reduced map-side; its join is one task, which holds
two numbers a neighbour and spills where these exceed its memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.session import materialize


def _stars(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every vertex to the smallest vertex among it and its neighbours."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    hubs = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("hub"))
    return both.where(F.col("v") > F.col("u")).join(hubs, "u").select(F.col("v").alias("u"), F.col("hub").alias("v"))


def _small_stars(edges: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of these; edges point from larger to smaller."""
    hubs = edges.groupBy("u").agg(F.min("v").alias("hub"))
    moved = edges.join(hubs, "u").where(F.col("v") != F.col("hub")).select(F.col("v").alias("u"), F.col("hub").alias("v"))
    return moved.union(hubs.select("u", F.col("hub").alias("v"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row ``(vertex, component)`` per vertex with an edge; the component is its smallest vertex.

    ``edges`` may list each link in one direction or both, and repeat links;
    self-links and links with a null end are ignored. Vertices may be of any
    orderable type, structs included.
    """
    u, v = F.col(src), F.col(dst)
    current = materialize(
        edges.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct()
    )
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
        current = materialize(_small_stars(_stars(current)))
    hubs = current.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("vertex"), F.col("v").alias("component")).union(hubs)
