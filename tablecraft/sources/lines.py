"""Generic sources: text lines and delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str, parts: int | None = None) -> DataFrame:
    """One row per text line (``line``) of any Hadoop-readable path; gzip is decompressed.

    A gzip file cannot be split, so ``parts`` spreads its lines over more tasks
    before any heavy per-line work.
    """
    df = spark.read.text(path).withColumnRenamed("value", "line")
    return df.repartition(parts) if parts else df


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str) -> DataFrame:
    """Delimited text with a declared schema, no header and no quoting."""
    return spark.read.csv(path, schema=schema, sep=sep, quote="", header=False, mode="PERMISSIVE")
