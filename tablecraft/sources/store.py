"""Writing job outputs as Parquet tables that a rerun replaces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


def is_missing(error: AnalysisException) -> bool:
    """Whether reading failed because no table has been written yet, not because it can't be read."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` replacing what was there, and return the stored table.

    A partitioned write is rebalanced on its partition columns first: adaptive
    execution then sizes the write tasks per partition value, merging small
    ones and splitting large ones, so each folder gets a few files of a
    reasonable size rather than one file per task, and a large value is still
    written by many tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
