"""Planar point operators: radius join, neighbour counts and the farthest pair.

None of them compares all pairs of points.

* The radius join cuts the plane into square cells whose side is the radius;
  a pair closer than the radius lies in the same or an adjacent cell, so one
  side is copied to its own cell and half of its neighbours (five cells) and
  an equi-join on the cell (a hash join, not a nested loop) yields every
  candidate pair once.
* Neighbour counting uses a finer grid and the cell counts: when two cells
  are so close that every pair across them is within the radius, their
  points are counted by multiplying cell sizes instead of listing pairs.
  A tight cluster therefore costs one cell-level row, not the square of its size.
* The farthest pair of a set lies on its convex hull, and the hull of partial
  hulls is the full hull, so each task reduces its points to their hull first
  and hulls are merged in a tree; on the final hull only antipodal vertex
  pairs (those with parallel supporting lines) are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Planar distance ``sqrt((x1-x2)^2 + (y1-y2)^2)``."""
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def _check_radius(radius: float) -> None:
    if not (radius > 0 and math.isfinite(radius)):
        raise ValueError("radius must be a positive finite number")


def _cells(points: DataFrame, side: float, id_col: str, x: str, y: str) -> DataFrame:
    return points.select(
        F.col(id_col).alias("id"),
        F.col(x).alias("x"),
        F.col(y).alias("y"),
        F.floor(F.col(x) / F.lit(side)).alias("cx"),
        F.floor(F.col(y) / F.lit(side)).alias("cy"),
    ).where(F.col("cx").isNotNull() & F.col("cy").isNotNull())


def _offset_array(offsets: list[tuple]) -> Column:
    """A literal array of offset structs, exploded per row instead of joining a table."""
    names = ["dx", "dy", "full"]
    return F.array(
        *[F.struct(*[F.lit(v).alias(names[i]) for i, v in enumerate(off)]) for off in offsets]
    )


# Offsets to a cell itself and half of its neighbours: every pair of adjacent
# cells is covered exactly once, in one direction.
_HALF_BLOCK = [(0, 0), (1, -1), (1, 0), (1, 1), (0, 1)]


def radius_pairs(
    points: DataFrame, radius: float, id_col: str = "id", x: str = "x", y: str = "y"
) -> DataFrame:
    """Every unordered pair of distinct ids closer than ``radius``: ``id_a < id_b``, distance.

    Points must have finite coordinates and unique ids.  One side is copied
    to its own cell and half of the neighbouring cells (five copies rather
    than nine), so each pair of cells meets once; within one cell the pair
    is kept in id order.
    """
    _check_radius(radius)
    a = _cells(points, radius, id_col, x, y)
    b = (
        _cells(points, radius, id_col, x, y)
        .withColumn("o", F.explode(_offset_array(_HALF_BLOCK)))
        .select(
            F.col("id").alias("id_b"),
            F.col("x").alias("xb"),
            F.col("y").alias("yb"),
            ((F.col("o.dx") == 0) & (F.col("o.dy") == 0)).alias("same"),
            (F.col("cx") + F.col("o.dx")).alias("cx"),
            (F.col("cy") + F.col("o.dy")).alias("cy"),
        )
    )
    joined = a.join(b, ["cx", "cy"]).where(~F.col("same") | (F.col("id") < F.col("id_b")))
    d = distance(F.col("x"), F.col("y"), F.col("xb"), F.col("yb"))
    close = joined.select("id", "id_b", d.alias("distance")).where(F.col("distance") < F.lit(radius))
    return close.select(
        F.least("id", "id_b").alias("id_a"), F.greatest("id", "id_b").alias("id_b"), "distance"
    )


# Fine cells have side radius / _SPLIT; cells up to _SPLIT apart can hold a close pair.
_SPLIT = 4


def neighbour_counts(
    points: DataFrame, radius: float, id_col: str = "id", x: str = "x", y: str = "y"
) -> DataFrame:
    """For every point, the number of points (itself included) closer than ``radius``.

    Returns ``id, n``.  Points must have finite coordinates and unique ids.
    """
    _check_radius(radius)
    side = radius / _SPLIT
    pts = _cells(points, side, id_col, x, y)
    cells = pts.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("size"))

    # Offset classes, decided once per offset from the cell geometry:
    #   full    - every pair of points across the two cells is closer than radius
    #   partial - some pairs may be, so pairs are checked point by point
    # Offsets farther than _SPLIT cells can hold no close pair.
    rows = []
    for dx in range(-_SPLIT, _SPLIT + 1):
        for dy in range(-_SPLIT, _SPLIT + 1):
            far = math.hypot(abs(dx) + 1, abs(dy) + 1) * side
            near = math.hypot(max(abs(dx) - 1, 0), max(abs(dy) - 1, 0)) * side
            if near >= radius:
                continue
            rows.append((dx, dy, far < radius))

    reach = cells.withColumn("o", F.explode(_offset_array(rows))).select(
        "cx",
        "cy",
        F.col("o.full").alias("full"),
        (F.col("cx") + F.col("o.dx")).alias("ox"),
        (F.col("cy") + F.col("o.dy")).alias("oy"),
    )
    other = cells.select(F.col("cx").alias("ox"), F.col("cy").alias("oy"), F.col("size").alias("osize"))
    cell_pairs = reach.join(other, ["ox", "oy"])

    full = (
        cell_pairs.where(F.col("full"))
        .groupBy("cx", "cy")
        .agg(F.sum("osize").alias("n_full"))
    )
    partial_cells = cell_pairs.where(~F.col("full")).select("cx", "cy", "ox", "oy")
    q = pts.select(
        F.col("id").alias("qid"), F.col("x").alias("qx"), F.col("y").alias("qy"),
        F.col("cx").alias("ox"), F.col("cy").alias("oy"),
    )
    partial = (
        pts.join(partial_cells, ["cx", "cy"])
        .join(q, ["ox", "oy"])
        .where(distance(F.col("x"), F.col("y"), F.col("qx"), F.col("qy")) < F.lit(radius))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_partial"))
    )
    return (
        pts.join(full, ["cx", "cy"], "left")
        .join(partial, "id", "left")
        .select(
            "id",
            (F.coalesce(F.col("n_full"), F.lit(0)) + F.coalesce(F.col("n_partial"), F.lit(0))).cast("bigint").alias("n"),
        )
    )


# Points per searched place whose neighbours are counted to learn how many the best have.
_TRIED = 10


def crowded_points(points: DataFrame, radius: float, k: int, x: str = "x", y: str = "y") -> DataFrame:
    """The rows that decide which ``k`` points have the most neighbours closer than ``radius``.

    The neighbours of a few points in the fullest cells are counted first: the
    best ``k`` must reach the ``k``-th of these counts.  A point has no more
    neighbours than the three by three cells of side ``radius`` around it hold.
    Only cells that can reach that count are kept, with the cells around them:
    there neighbour counts stay whole, and a point whose neighbours are cut
    can't have been among the best.
    """
    _check_radius(radius)
    half = [F.floor(F.col(c) / F.lit(radius / 2)) for c in (x, y)]
    small = points.groupBy(half[0].alias("hx"), half[1].alias("hy")).agg(F.count(F.lit(1)).alias("n"))
    fullest = small.orderBy(F.col("n").desc()).limit(k)
    around = F.explode(_offset_array([(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])).alias("o")
    moved = [(F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy")]

    placed = points.select(F.col(x).alias("px"), F.col(y).alias("py"), half[0].alias("hx"), half[1].alias("hy"))
    tried = placed.join(F.broadcast(fullest), ["hx", "hy"]).orderBy(F.col("n").desc()).limit(k * _TRIED)
    tried = tried.agg(F.collect_list(F.struct("px", "py", "hx", "hy")).alias("all")).select(F.posexplode("all").alias("nr", "t"))
    tried = tried.select("nr", "t", F.shiftright("t.hx", 1).alias("cx"), F.shiftright("t.hy", 1).alias("cy"))
    near = placed.withColumns({"cx": F.shiftright("hx", 1), "cy": F.shiftright("hy", 1)}).join(
        F.broadcast(tried.select("*", around).select("nr", "t", *moved)), ["cx", "cy"]
    )
    close = near.where(distance(F.col("px"), F.col("py"), F.col("t.px"), F.col("t.py")) < F.lit(radius))
    counts = close.groupBy("nr").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc()).limit(k)
    reached = counts.agg(F.when(F.count(F.lit(1)) == k, F.min("n")).otherwise(0).alias("least"))

    cells = small.groupBy(F.shiftright("hx", 1).alias("cx"), F.shiftright("hy", 1).alias("cy")).agg(F.sum("n").alias("n"))
    held = cells.select("*", around).select(*moved, "n").groupBy("cx", "cy").agg(F.sum("n").alias("most"))
    able = held.crossJoin(F.broadcast(reached)).where("most >= least")
    kept = able.select("*", around).select(*moved).distinct()
    at = points.select("*", F.shiftright(half[0], 1).alias("cx"), F.shiftright(half[1], 1).alias("cy"))
    return at.join(kept, ["cx", "cy"], "left_semi").select(*points.columns)


# ---------------------------------------------------------------------------
# Farthest pair
# ---------------------------------------------------------------------------

_HULL_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)

_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("id_a", T.StringType()),
        T.StructField("id_b", T.StringType()),
        T.StructField("distance", T.DoubleType()),
    ]
)


def _hull_indices(xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Indices of convex-hull vertices (Andrew's monotone chain); collinear points dropped.

    Input points must have distinct coordinates.
    """
    n = len(xs)
    if n <= 2:
        return np.arange(n)
    order = np.lexsort((ys, xs))

    def cross(o: int, a: int, b: int) -> float:
        return (xs[a] - xs[o]) * (ys[b] - ys[o]) - (ys[a] - ys[o]) * (xs[b] - xs[o])

    lower: list[int] = []
    for i in order:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], i) <= 0:
            lower.pop()
        lower.append(i)
    upper: list[int] = []
    for i in order[::-1]:
        while len(upper) >= 2 and cross(upper[-2], upper[-1], i) <= 0:
            upper.pop()
        upper.append(i)
    return np.array(lower[:-1] + upper[:-1], dtype=np.int64)


def _reduce_to_hull(pdf: pd.DataFrame) -> pd.DataFrame:
    """Hull vertices of a batch.

    Coincident points keep their two smallest ids: the smallest decides ties,
    the second is needed only when every point shares one position.
    """
    if pdf.empty:
        return pdf
    pdf = pdf.sort_values(["x", "y", "id"])
    firsts = pdf.drop_duplicates(["x", "y"], keep="first")
    idx = _hull_indices(firsts["x"].to_numpy(), firsts["y"].to_numpy())
    vertices = firsts.iloc[idx][["x", "y"]]
    keep = pdf.groupby(["x", "y"], sort=False).head(2)
    return keep.merge(vertices, on=["x", "y"])[["id", "x", "y"]]


def _partial_hulls(batches):
    """Hull of one task's points, folded batch by batch so memory stays bounded."""
    hull = None
    for batch in batches:
        if batch.empty:
            continue
        merged = batch if hull is None else pd.concat([hull, batch], ignore_index=True)
        hull = _reduce_to_hull(merged)
    if hull is not None:
        yield hull


def _antipodal_candidates(xs: np.ndarray, ys: np.ndarray, eps: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """Vertex pairs of a convex polygon (counter-clockwise) that admit parallel supporting lines.

    Vertex ``i`` supports the polygon for outward normal angles between those
    of its two edges; ``j`` is antipodal to ``i`` when its range meets ``i``'s
    range turned by pi.  Every farthest pair is antipodal, and a convex
    polygon has O(n) antipodal pairs.  Ranges are widened by ``eps`` so that
    rounding never loses a pair; extra candidates only cost a distance each.
    """
    n = len(xs)
    ex = np.roll(xs, -1) - xs
    ey = np.roll(ys, -1) - ys
    normal = np.unwrap(np.arctan2(-ex, ey))  # angle of edge i's outward normal, increasing
    if normal[-1] < normal[0]:
        normal = normal[::-1]  # not expected for counter-clockwise input
    start = np.roll(normal, 1)  # vertex i supports angles [normal[i-1], normal[i]]
    start[0] = normal[-1] - 2 * np.pi
    two_pi = 2 * np.pi
    # ends of vertex ranges over three turns, so shifted windows never wrap
    ends = np.concatenate([normal - two_pi, normal, normal + two_pi])
    starts = np.concatenate([start - two_pi, start, start + two_pi])
    owner = np.concatenate([np.arange(n)] * 3)
    lo = start + np.pi - eps
    hi = normal + np.pi + eps
    first = np.searchsorted(ends, lo, side="left")
    last = np.searchsorted(starts, hi, side="right")
    ia, ib = [], []
    for i in range(n):
        js = owner[first[i]:last[i]]
        ia.append(np.full(len(js), i))
        ib.append(js)
    return np.concatenate(ia), np.concatenate(ib)


def _farthest_in_hull(batches):
    """Final step: global hull, then the farthest pair among its vertices."""
    frames = [b for b in batches if not b.empty]
    if not frames:
        return
    merged = _reduce_to_hull(pd.concat(frames, ignore_index=True))
    firsts = merged.sort_values(["x", "y", "id"]).drop_duplicates(["x", "y"], keep="first")
    order = _hull_indices(firsts["x"].to_numpy(), firsts["y"].to_numpy())
    hull = firsts.iloc[order].reset_index(drop=True)
    ids = hull["id"].to_numpy(dtype=object)
    xs = hull["x"].to_numpy()
    ys = hull["y"].to_numpy()
    n = len(ids)
    if n == 1:
        both = sorted(merged["id"])[:2]
        yield pd.DataFrame({"id_a": [both[0]], "id_b": [both[-1]], "distance": [0.0]})
        return
    if n == 2:  # a line has no inside, and so no order of its edges
        ia, ib = np.array([0]), np.array([1])
    else:
        ia, ib = _antipodal_candidates(xs, ys)
        keep = ia != ib
        ia, ib = ia[keep], ib[keep]
    dx = xs[ia] - xs[ib]
    dy = ys[ia] - ys[ib]
    d = np.sqrt(dx * dx + dy * dy)
    top = d.max()
    best = min(tuple(sorted((ids[i], ids[j]))) for i, j in zip(ia[d == top], ib[d == top]))
    yield pd.DataFrame({"id_a": [best[0]], "id_b": [best[1]], "distance": [float(top)]})


# Tasks that merge the partial hulls before the last one.
_HULL_MERGERS = 64


def farthest_pair(points: DataFrame, id_col: str = "id", x: str = "x", y: str = "y") -> DataFrame:
    """The pair of points farthest apart: ``id_a <= id_b`` (text order), distance.

    Ties go to the smallest ``(id_a, id_b)``; a single point pairs with itself at 0.
    Every task first keeps only the hull of its own points.  These hulls are
    merged by ``_HULL_MERGERS`` tasks, batch by batch, and the last task takes
    what remains of them and compares the vertices of the global hull.
    """
    pts = points.select(
        F.col(id_col).cast("string").alias("id"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    candidates = pts.mapInPandas(_partial_hulls, _HULL_SCHEMA)
    candidates = candidates.repartition(_HULL_MERGERS).mapInPandas(_partial_hulls, _HULL_SCHEMA)
    return candidates.repartition(1).mapInPandas(_farthest_in_hull, _PAIR_SCHEMA)
