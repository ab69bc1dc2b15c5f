"""Connected components of points linked by per-dimension closeness.

Two points are linked when, in every dimension k, their coordinates differ
by at most ``w[k]``.  Links are transitive through components.

Points are bucketed into grid cells exactly ``w`` wide.  Any two points of
one cell differ by less than ``w`` everywhere, so a cell is a clique and
becomes a single graph node; no pair inside a cell is ever formed.  Two
neighbouring cells are adjacent when some cross pair is linked:

* for neighbours that differ in one dimension only, the other dimensions
  are always close, so comparing the cells' extremes in that dimension
  (a per-cell min/max aggregate) is exact;
* for neighbours diagonal in two dimensions, only each cell's skyline
  toward the other can hold the closest pair, so only skyline points are
  paired (see :func:`_skyline_edges`);
* for neighbours across a corner in three dimensions, candidate pairs of
  the two cells are tested.

Components of the cell graph come from :mod:`.graph`.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .graph import connected_components


def _forward_offsets(d: int) -> list[tuple[int, ...]]:
    """Neighbour offsets in {-1, 0, 1}^d, one of each +/- pair."""
    out = []
    for off in itertools.product((-1, 0, 1), repeat=d):
        if any(off) and next(x for x in off if x) > 0:
            out.append(off)
    return out


def _cell_key(cols: list[Column]) -> Column:
    return F.concat_ws(":", *[c.cast("string") for c in cols])


def _offset_key(dims: list[str], off: tuple[int, ...]) -> Column:
    return _cell_key([F.col(f"c_{k}") + F.lit(o) for k, o in zip(dims, off)])


def cell_graph(points: DataFrame, id_col: str, dims: list[str], widths: list[float]) -> tuple[DataFrame, DataFrame]:
    """(``point_cells(id, *dims, cell)``, ``edges(a, b)``) of the cell graph."""
    cells = [F.floor(F.col(k) / F.lit(w)).cast("bigint").alias(f"c_{k}") for k, w in zip(dims, widths)]
    ensure_checkpoint_dir(points.sparkSession)
    p = points.select(id_col, *dims, *cells)
    # Materialized once: the cell table feeds every neighbour test below.
    p = p.withColumn("cell", _cell_key([F.col(f"c_{k}") for k in dims])).checkpoint()
    stats = p.groupBy("cell", *[f"c_{k}" for k in dims]).agg(
        *[F.min(k).alias(f"min_{k}") for k in dims], *[F.max(k).alias(f"max_{k}") for k in dims])

    offsets = _forward_offsets(len(dims))
    single = [o for o in offsets if sum(1 for x in o if x) == 1]
    diagonal = [o for o in offsets if sum(1 for x in o if x) > 1]

    # Face neighbours: one exact comparison of extremes per neighbouring pair.
    probes = stats.select(
        "cell", *[f"max_{k}" for k in dims],
        F.explode(F.array(*[
            F.struct(F.lit(dims[o.index(1)]).alias("dim"), _offset_key(dims, o).alias("nb"))
            for o in single
        ])).alias("probe"),
    )
    other = stats.select(F.col("cell").alias("nb"), *[F.col(f"min_{k}").alias(f"nb_min_{k}") for k in dims])
    face = probes.join(other, F.col("probe.nb") == F.col("nb"))
    gap = F.lit(None).cast("double")
    within = F.lit(False)
    for k, w in zip(dims, widths):
        gap = F.when(F.col("probe.dim") == k, F.col(f"nb_min_{k}") - F.col(f"max_{k}")).otherwise(gap)
        within = within | ((F.col("probe.dim") == k) & (F.col(f"nb_min_{k}") - F.col(f"max_{k}") <= F.lit(w)))
    face_edges = face.filter(within).select(F.col("cell").alias("a"), F.col("nb").alias("b"))

    edges = face_edges
    two = [o for o in diagonal if sum(1 for x in o if x) == 2]
    corner = [o for o in diagonal if sum(1 for x in o if x) > 2]
    if two:
        edges = edges.unionByName(_skyline_edges(p, id_col, dims, widths, two))
    if corner:
        # Neighbours across a corner in three or more dimensions: test candidate pairs.
        src = p.select(
            F.col(id_col).alias("src"), F.col("cell").alias("a"),
            *[F.col(k).alias(f"s_{k}") for k in dims],
            F.explode(F.array(*[_offset_key(dims, o) for o in corner])).alias("b"),
        )
        dst = p.select(F.col("cell").alias("b"), *[F.col(k).alias(f"d_{k}") for k in dims])
        close = F.lit(True)
        for k, w in zip(dims, widths):
            close = close & (F.abs(F.col(f"s_{k}") - F.col(f"d_{k}")) <= F.lit(w))
        diag_edges = src.join(dst, "b").filter(close).select("a", "b").distinct()
        edges = edges.unionByName(diag_edges)
    return p.select(id_col, *dims, "cell"), edges


def _skyline_edges(p: DataFrame, id_col: str, dims: list[str], widths: list[float],
                   offsets: list[tuple[int, ...]], salts: int = 16) -> DataFrame:
    """Edges between cells that are diagonal neighbours in exactly two dimensions.

    Toward a neighbour in direction ``s`` (two non-zero signs), a point of a
    cell that another point of the same cell dominates (at least as far
    along ``s`` in both dimensions) cannot link to anything the dominating
    point does not link to, and the third dimension, if any, is always
    close.  So only each cell's skyline toward ``s`` and the neighbour's
    skyline toward ``-s`` are paired.  Skylines come from a running maximum
    in two salted stages, so a crowded cell is split before it is sorted.
    """
    directions = sorted({o for o in offsets} | {tuple(-x for x in o) for o in offsets})
    index = {d: i for i, d in enumerate(directions)}

    def keys(d: tuple[int, ...]) -> Column:
        k1, k2 = [k for k, x in zip(dims, d) if x]
        s1, s2 = [x for x in d if x]
        return F.struct(F.lit(index[d]).alias("dir"), (F.col(k1) * F.lit(float(s1))).alias("u"),
                        (F.col(k2) * F.lit(float(s2))).alias("v"), _offset_key(dims, d).alias("target"))

    rows = p.select(id_col, "cell", *dims, *[f"c_{k}" for k in dims],
                    F.explode(F.array(*[keys(d) for d in directions])).alias("k"))
    rows = rows.select(id_col, "cell", *dims, "k.*",
                       F.pmod(F.xxhash64(F.col(id_col)), F.lit(salts)).alias("salt"))

    def skyline(df: DataFrame, group: list[str]) -> DataFrame:
        w = Window.partitionBy(*group).orderBy(F.desc("u"), F.desc("v"), F.asc(id_col))
        best = F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1))
        return df.withColumn("_best", best).filter(F.col("_best").isNull() | (F.col("v") > F.col("_best"))).drop("_best")

    sky = skyline(skyline(rows, ["cell", "dir", "salt"]), ["cell", "dir"]).checkpoint()
    edges = None
    for o in offsets:
        back = tuple(-x for x in o)
        src = sky.filter(F.col("dir") == index[o]).select(
            F.col("cell").alias("a"), F.col("target").alias("b"), *[F.col(k).alias(f"s_{k}") for k in dims])
        dst = sky.filter(F.col("dir") == index[back]).select(
            F.col("cell").alias("b"), *[F.col(k).alias(f"d_{k}") for k in dims])
        close = F.lit(True)
        for k, w in zip(dims, widths):
            close = close & (F.abs(F.col(f"s_{k}") - F.col(f"d_{k}")) <= F.lit(w))
        found = src.join(dst, "b").filter(close).select("a", "b").distinct()
        edges = found if edges is None else edges.unionByName(found)
    return edges


def proximity_components(points: DataFrame, id_col: str, dims: list[str], widths: list[float]) -> DataFrame:
    """``id, *dims, component, component_size``; ``component`` is the smallest id of the component."""
    point_cells, edges = cell_graph(points, id_col, dims, widths)
    labels = connected_components(edges).select(F.col("vertex").alias("cell"), F.col("component").alias("label"))
    # Sizes and names come from one row per cell, so a component that holds
    # most points is never gathered: points are joined by cell only.
    cells = point_cells.groupBy("cell").agg(F.min(id_col).alias("low"), F.count(F.lit(1)).alias("n"))
    cells = cells.join(labels, "cell", "left").withColumn("label", F.coalesce("label", "cell"))
    per = cells.groupBy("label").agg(F.min("low").alias("component"), F.sum("n").alias("component_size"))
    named = cells.join(per, "label").select("cell", "component", "component_size")
    return point_cells.join(named, "cell").select(id_col, *dims, "component", "component_size")
