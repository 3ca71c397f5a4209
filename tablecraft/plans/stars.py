"""Point-catalogue analytics: magnitude statistics, extremes and neighbourhoods.

Catalogue lines are ``objid,x,y,mag,extra``.  Ids are text; positions are
planar (no wrap-around).  Neighbour searches use the grid operators in
:mod:`tablecraft.operators.spatial` and never enumerate all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions import finite_double, split_fields
from tablecraft.operators.groups import radius_groups
from tablecraft.operators.ranking import top_k
from tablecraft.operators.relational import describe, histogram, hit_rate
from tablecraft.operators.spatial import farthest_pair as farthest_pair_of
from tablecraft.operators.spatial import crowded_points, neighbour_counts, radius_pairs
from tablecraft.session import source_table_path
from tablecraft.sources.store import overwrite_table
from tablecraft.sources.tables import read_raw

POINT_COLUMNS = ["id", "x", "y", "magnitude", "extra"]
_NAMES = ["x", "y", "magnitude", "extra"]


def _classified(lines: DataFrame) -> DataFrame:
    f = F.transform(split_fields(F.col("line"), ","), lambda s: F.trim(s, F.lit(" ")))
    parsed = lines.select("line_id", "line", f.alias("_f")).select(
        "line_id",
        "line",
        F.size("_f").alias("_n"),
        F.get("_f", 0).alias("id"),
        *[finite_double(F.get("_f", i + 1)).alias(name) for i, name in enumerate(_NAMES)],
    )
    ok = (F.col("_n") == 5) & F.col("x").isNotNull() & F.col("y").isNotNull()
    ok = ok & F.col("magnitude").isNotNull() & F.col("extra").isNotNull()
    return parsed.withColumn("_ok", ok)


def parse_points(lines: DataFrame) -> DataFrame:
    """One typed point per id; among repeated ids the smallest line_id wins."""
    good = _classified(lines).where("_ok")
    # line_id is unique, so every min_by takes its value from the same, first line
    return good.groupBy("id").agg(*[F.min_by(c, "line_id").alias(c) for c in _NAMES])


def point_rejects(lines: DataFrame) -> DataFrame:
    """Catalogue lines that are not five fields with finite numbers, with line_id and line."""
    return _classified(lines).where(~F.col("_ok")).select("line_id", "line")


def magnitude_summary(points: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of magnitudes."""
    return describe(points, "magnitude")


def brightest(points: DataFrame) -> DataFrame:
    """The row with the smallest magnitude; ties to the smallest id."""
    return points.orderBy(F.col("magnitude").asc(), F.col("id").asc()).limit(1).select(*POINT_COLUMNS)


def magnitude_histogram(points: DataFrame, width: float = 1.0) -> DataFrame:
    """Counts per whole-magnitude bin (truncated toward zero); empty bins absent."""
    return histogram(points, "magnitude", width)


def densest(points: DataFrame, radius: float = 10.0, k: int = 10) -> DataFrame:
    """The ``k`` objects with the most neighbours closer than ``radius`` (itself included)."""
    counts = neighbour_counts(crowded_points(points.select("id", "x", "y"), radius, k), radius)
    return top_k(counts, [F.col("n").desc(), F.col("id").asc()], k).select("rank", "id", "n")


def neighbour_pairs(points: DataFrame, radius: float = 10.0) -> DataFrame:
    """Every pair of distinct objects closer than ``radius``."""
    return radius_pairs(points, radius)


def star_groups(points: DataFrame, radius: float = 10.0) -> DataFrame:
    """The group of every object, where neighbours closer than ``radius`` hang together: id, group_id, group_size."""
    return radius_groups(points, radius)


def star_catalogue_report(points: DataFrame, radius: float = 10.0, k: int = 10) -> DataFrame:
    """Summary, brightest object, histogram, farthest pair and densest objects as one table."""
    s = magnitude_summary(points)
    summary = s.select(
        F.lit("summary").alias("section"),
        F.inline(
            F.array(
                F.struct(F.lit("count").alias("label"), F.col("n").cast("double").alias("value")),
                F.struct(F.lit("mean").alias("label"), F.col("mean").alias("value")),
                F.struct(F.lit("stddev").alias("label"), F.col("stddev").alias("value")),
                F.struct(F.lit("min").alias("label"), F.col("min").alias("value")),
                F.struct(F.lit("max").alias("label"), F.col("max").alias("value")),
            )
        ),
    )
    bright = brightest(points).select(
        F.lit("brightest").alias("section"), F.col("id").alias("label"), F.col("magnitude").alias("value")
    )
    hist = magnitude_histogram(points).select(
        F.lit("histogram").alias("section"), F.col("bin").cast("string").alias("label"),
        F.col("n").cast("double").alias("value"),
    )
    far = farthest_pair_of(points).select(
        F.lit("farthest").alias("section"), F.concat_ws("|", "id_a", "id_b").alias("label"),
        F.col("distance").alias("value"),
    )
    dense = densest(points, radius, k).select(
        F.lit("densest").alias("section"), F.col("id").alias("label"), F.col("n").cast("double").alias("value")
    )
    return summary.unionByName(bright).unionByName(hist).unionByName(far).unionByName(dense)


# ---------------------------------------------------------------------------
# Job entry points
# ---------------------------------------------------------------------------


def load_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed point per id from the ``star_lines`` table below ``base_dir``."""
    return parse_points(read_raw(spark, base_dir, "star_lines"))


def ingest_star_catalogue_job(spark, base_dir):
    """Parse the catalogue, quarantine rejected lines, store and return the points."""
    lines = read_raw(spark, base_dir, "star_lines")
    overwrite_table(point_rejects(lines), source_table_path(spark, base_dir, "quarantine", "star_lines"))
    return overwrite_table(parse_points(lines), source_table_path(spark, base_dir, "star_catalogue"))


def star_catalogue_report_job(spark, base_dir):
    """Ingest the catalogue, then summary, brightest, histogram, farthest pair and densest objects."""
    return star_catalogue_report(ingest_star_catalogue_job(spark, base_dir))


def magnitude_summary_job(spark, base_dir):
    """Summary statistics of catalogue magnitudes."""
    return magnitude_summary(load_points(spark, base_dir))


def brightest_star_job(spark, base_dir):
    """The catalogue object with the smallest magnitude."""
    return brightest(load_points(spark, base_dir))


def magnitude_histogram_job(spark, base_dir):
    """Objects per whole-magnitude bin."""
    return magnitude_histogram(load_points(spark, base_dir))


def farthest_pair_job(spark, base_dir):
    """The two catalogue objects farthest apart."""
    return farthest_pair_of(load_points(spark, base_dir))


def densest_stars_job(spark, base_dir):
    """The ten objects with the most neighbours within radius ten."""
    return densest(load_points(spark, base_dir), 10.0, 10)


def star_neighbour_pairs_job(spark, base_dir):
    """All pairs of distinct objects closer than radius ten."""
    return neighbour_pairs(load_points(spark, base_dir), 10.0)


def star_groups_job(spark, base_dir):
    """Groups of objects that hang together through neighbours closer than radius ten."""
    return star_groups(load_points(spark, base_dir), 10.0)


def region_star_share_job(spark, base_dir):
    """Share of objects brighter than magnitude 20."""
    return hit_rate(load_points(spark, base_dir), F.col("magnitude") < 20, 1.0)
