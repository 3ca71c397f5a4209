"""Groups of planar points that hang together through neighbours.

Points are first put into square cells so small that any two points of a cell
are neighbours.  A cell is therefore one node, however many points it holds,
and groups are the connected components of cells.  Two nearby cells are linked
if any point of one is a neighbour of any point of the other.  For sparse cells
the points are compared.  Crowded cells are cut into quarters instead, until the
position of two occupied quarters alone proves a link or rules it out, so that
two dense clusters side by side are never expanded into pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.graph import connected_components
from tablecraft.operators.spatial import distance
from tablecraft.session import checkpoint_dir

#: Cells per radius; above the square root of two, so that a cell's diagonal is shorter than the radius.
CELLS_PER_RADIUS = 1.5
#: Pairs of points up to which two cells are compared point by point.
PAIRS_AT_ONCE = 4096
#: Cuts into quarters after which all that is still open is compared point by point.
MOST_CUTS = 20
#: Allowance for rounding, in cell sides: cells this close to the limit are judged by their points.
ROUNDING = 1e-6


def _part(coordinate: str, cuts: int) -> Column:
    return F.floor(F.col(coordinate) * F.lit(2.0**cuts))


def _parts(spots: DataFrame, cuts: int, end: str) -> DataFrame:
    """The occupied parts of every cell after some cuts and the positions in each, with ``end`` before all names."""
    keys = [F.col("cell").alias(f"{end}cell"), _part("u", cuts).alias(f"{end}u"), _part("v", cuts).alias(f"{end}v")]
    return spots.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{end}size"))


def _points(spots: DataFrame, cuts: int, end: str) -> DataFrame:
    return spots.select(
        F.col("cell").alias(f"{end}cell"), _part("u", cuts).alias(f"{end}u"), _part("v", cuts).alias(f"{end}v"),
        F.col("x").alias(f"{end}x"), F.col("y").alias(f"{end}y"),
    )


def _cell_links(spots: DataFrame, radius: float) -> DataFrame:
    """Pairs of cells ``a, b`` with a point in each that are closer than ``radius``.

    ``spots`` holds every distinct position ``x, y`` with its ``cell`` and ``u, v``, the position in cell sides.
    """
    reach = math.ceil(CELLS_PER_RADIUS)
    ahead = [(i, j) for i in range(reach + 1) for j in range(-reach, reach + 1) if (i, j) > (0, 0)]
    steps = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in ahead]))
    near_a = _parts(spots, 0, "a").withColumn("_step", steps)
    near_a = near_a.withColumns({"bu": F.col("au") + F.col("_step.i"), "bv": F.col("av") + F.col("_step.j")})
    pairs = near_a.drop("_step").join(_parts(spots, 0, "b"), ["bu", "bv"])

    found = []
    for cuts in range(MOST_CUTS + 1):
        side = 2.0**-cuts
        du, dv = F.abs(F.col("au") - F.col("bu")), F.abs(F.col("av") - F.col("bv"))
        nearest = F.hypot(F.greatest(du - 1, F.lit(0)) * side, F.greatest(dv - 1, F.lit(0)) * side)
        farthest = F.hypot((du + 1) * side, (dv + 1) * side)
        few = F.lit(True) if cuts == MOST_CUTS else F.col("asize") * F.col("bsize") <= PAIRS_AT_ONCE
        judged = (
            pairs.where(nearest < CELLS_PER_RADIUS + ROUNDING)
            .select("acell", "au", "av", "bcell", "bu", "bv", few.alias("few"), (farthest < CELLS_PER_RADIUS - ROUNDING).alias("linked"))
            .checkpoint()
        )
        linked = judged.where("linked").select("acell", "bcell").distinct()
        unsure = judged.where("NOT linked").join(linked, ["acell", "bcell"], "left_anti")
        close = (
            unsure.where("few")
            .join(_points(spots, cuts, "a"), ["acell", "au", "av"])
            .join(_points(spots, cuts, "b"), ["bcell", "bu", "bv"])
            .where(distance(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")) < radius)
        )
        found += [linked, close.select("acell", "bcell")]
        pairs = unsure.where("NOT few").select("acell", "au", "av", "bcell", "bu", "bv")
        if pairs.isEmpty():
            break
        for end in "ab":
            quarters = _parts(spots, cuts + 1, end)
            whole = {f"{end}{c}": F.shiftright(f"{end}{c}", 1) for c in "uv"}
            inner = quarters.select(
                f"{end}cell", *[c.alias(name) for name, c in whole.items()], f"{end}size",
                *[F.col(name).alias(f"{name}_") for name in whole],
            )
            pairs = pairs.join(inner, [f"{end}cell", *whole]).drop(*whole).withColumnsRenamed({f"{n}_": n for n in whole})
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links.select(F.col("acell").alias("a"), F.col("bcell").alias("b"))


def radius_groups(points: DataFrame, radius: float, id_col: str = "id", x: str = "x", y: str = "y") -> DataFrame:
    """The group of every point: ``id, group_id, group_size``.

    Two points closer than ``radius`` are in one group, and so are points that a
    chain of such neighbours joins; a point without neighbours is a group of its
    own.  ``group_id`` is the group's smallest id.  Ids must be unique and
    coordinates finite; points without coordinates are left out.
    """
    if not (radius > 0 and math.isfinite(radius)):
        raise ValueError("radius must be a positive finite number")
    checkpoint_dir(points.sparkSession)  # checkpoint() needs the shared folder to be set
    side = F.lit(radius / CELLS_PER_RADIUS)
    placed = points.select(F.col(id_col).alias("id"), F.col(x).alias("x"), F.col(y).alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    placed = placed.withColumns({"u": F.col("x") / side, "v": F.col("y") / side})
    placed = placed.withColumns({"cu": F.floor("u"), "cv": F.floor("v")}).checkpoint()
    cells = placed.groupBy("cu", "cv").agg(F.min("id").alias("cell"), F.count(F.lit(1)).alias("n")).checkpoint()

    spots = placed.select("cu", "cv", "u", "v", "x", "y").distinct().join(cells, ["cu", "cv"]).select("cell", "u", "v", "x", "y")
    components = connected_components(_cell_links(spots, radius)).withColumnRenamed("id", "cell")
    grouped = cells.join(components, "cell", "left").withColumn("group_id", F.coalesce("component", "cell"))
    sizes = grouped.groupBy("group_id").agg(F.sum("n").alias("group_size"))
    return placed.join(grouped.join(sizes, "group_id"), ["cu", "cv"]).select("id", "group_id", "group_size")
