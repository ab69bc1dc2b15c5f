"""Connected components of a graph held as an edge table.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond"): a large-star step links every larger
neighbour of a vertex to the smallest vertex around it, a small-star step
does the same for the smaller neighbours.  Both keep connectivity, and the
graph shrinks to one star per component in a logarithmic number of rounds,
whatever the shape of the graph; the loop ends when a round changes nothing.

The smallest neighbour is a grouped minimum, combined before the shuffle, so
a vertex with very many neighbours is never gathered in one task.  Each round
is written to the shared work folder: the lineage stays short and a lost
executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    """``u, m``: the smallest of a vertex and its neighbours, from (u, v) pairs."""
    return pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    pairs = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    linked = pairs.join(_smallest_neighbour(pairs), "u").filter(F.col("v") > F.col("u"))
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lows = _smallest_neighbour(down)
    moved = down.join(lows, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = lows.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).filter(F.col("u") != F.col("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")).first()
    return row["n"], row["x"]


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``vertex, component``: the smallest vertex reachable from each vertex that has an edge.

    Loops, repeated edges and edges with a null end are ignored.  Vertices
    without an edge are not returned: they are their own component.
    """
    current = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).filter("u <> v").distinct()
    current = materialize(current, "components")
    before = _fingerprint(current)
    while before[0]:
        current = materialize(_small_star(_large_star(current)), "components")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    roots = current.select("v").distinct().select(F.col("v").alias("vertex"), F.col("v").alias("component"))
    return current.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(roots)
