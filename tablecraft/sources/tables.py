"""Declared schemas of the raw landing tables.

Every landing table holds the text lines of one input file, untouched, with a
``line_id`` giving the line's arrival position.  Reading with a declared
schema keeps the scan free of inference and lets Catalyst prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LINE = [
    T.StructField("line_id", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
]

RAW_SCHEMAS: dict[str, T.StructType] = {
    "weblog_lines": T.StructType(_LINE),
    "corpus_lines": T.StructType(_LINE),
    "star_lines": T.StructType(_LINE),
    "rating_lines": T.StructType(_LINE),
    "title_lines": T.StructType(_LINE),
    "meter_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType(), False),
            T.StructField("meter_id", T.LongType(), False),
            T.StructField("line", T.StringType(), False),
        ]
    ),
    "census_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType(), False),
            T.StructField("split", T.StringType(), False),
            T.StructField("line", T.StringType(), False),
        ]
    ),
}


def raw_path(base_dir: str, name: str) -> str:
    """Location of landing table ``name`` below ``base_dir`` (one Parquet dataset each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read landing table ``name`` from ``base_dir`` with its declared schema.

    Parsing a line costs far more than reading it.  When the scan would keep at
    most a quarter of the cluster's task slots busy (a table written as one
    large row group, for instance), ``spread`` deals the lines round-robin over
    all slots first.  A table that already scans as many partitions is left
    alone: a full shuffle of raw text to at most double the parallelism would
    cost more than it saves.
    """
    df = spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(base_dir, name))
    if spread:
        slots = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() * 4 <= slots:
            df = df.repartition(slots)
    return df
