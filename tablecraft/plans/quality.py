"""Data-quality reports over the raw landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.plans import census, meter, ratings, stars, weblog
from tablecraft.sources.tables import read_raw

# Each raw table and the rule by which its ingest job rejects a line.
_REJECTS = {
    "weblog_lines": weblog.access_log_rejects,
    "meter_lines": meter.meter_rejects,
    "rating_lines": ratings.rating_rejects,
    "title_lines": ratings.title_rejects,
    "census_lines": census.census_rejects,
    "star_lines": stars.point_rejects,
}


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw table: its line count and how many lines its ingest job rejects.

    Lines lost only to deduplication are not rejections.
    """
    parts = []
    for source, rejects in _REJECTS.items():
        lines = read_raw(spark, base_dir, source)
        rejected = rejects(lines).select(F.count(F.lit(1))).scalar()
        parts.append(
            lines.agg(F.count(F.lit(1)).alias("lines")).select(
                F.lit(source).alias("source"), "lines", rejected.alias("rejected")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_summary_job(spark, base_dir):
    """Lines and rejected lines of every raw table."""
    return quarantine_summary(spark, base_dir)
