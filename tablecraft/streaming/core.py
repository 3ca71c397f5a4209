"""Shared pieces of the streaming jobs: sources, idempotent sinks, changelog reads."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.session import local_path, source_tag, table_path
from tablecraft.sources.store import is_missing
from tablecraft.sources.tables import RAW_SCHEMAS, raw_path

BATCH = "batch_id"


def stream_raw(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A landing table as a stream of its files in arrival order.

    A table stored as a folder of Parquet files is streamed as that folder, so
    files added later arrive as new micro-batches.  A table stored as a
    single local file is streamed from its parent folder, restricted to that
    file's name.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    plain = local_path(path)
    if "://" not in path.replace("file://", "") and os.path.isfile(plain):
        folder, file_name = os.path.split(plain)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def stream_locations(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """Checkpoint and output folders of a streaming job, one pair per source location.

    They lie in one folder, so neither outlives the other and a new application
    goes on where the last one stopped.
    """
    tag = source_tag(source)
    folder = table_path(spark, "streams", f"{job}-{tag}")
    return f"{folder}/progress", f"{folder}/rows"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batch folders under ``path`` (empty when none was written)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH} bigint")


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Collapse an update changelog to the newest row per key."""
    newest = changes.groupBy(*keys).agg(F.max(F.struct(BATCH, *values)).alias("_r"))
    return newest.select(*keys, *[F.col(f"_r.{v}").alias(v) for v in values])


def run_available(query) -> None:
    """Block until an available-now query has processed all input, surfacing failures."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def source_path(base_dir: str, name: str) -> str:
    """Location of landing table ``name`` below ``base_dir``."""
    return raw_path(base_dir, name)
