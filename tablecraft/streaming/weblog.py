"""Streaming access-log jobs: continuous ingest and live status counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.plans.weblog import REQUEST_COLUMNS, access_log_rejects, parse_access_log
from tablecraft.streaming.core import (
    latest_per_key,
    read_batches,
    run_available,
    source_path,
    stream_locations,
    stream_raw,
    write_batch,
)

_REQUEST_SCHEMA = "line_id bigint, host string, ts timestamp_ntz, method string, request string, status string, bytes bigint"


def ingest_access_log_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None, job: str = "access_log_ingest"
) -> DataFrame:
    """Ingest log lines as they arrive, with the batch ingest's parsing and quarantine.

    Runs until the available input is processed and returns the request
    table.  Restarting with the same checkpoint continues where it stopped.
    """
    ckpt, out = stream_locations(spark, job, source)
    lines = stream_raw(spark, source, "weblog_lines", files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(parse_access_log(batch), f"{out}/requests", batch_id)
            write_batch(access_log_rejects(batch), f"{out}/quarantine", batch_id)
        finally:
            batch.unpersist()

    query = (
        lines.writeStream.foreachBatch(sink)
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return read_batches(spark, f"{out}/requests", _REQUEST_SCHEMA).select(*REQUEST_COLUMNS)


def status_counts_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None, job: str = "status_counts"
) -> DataFrame:
    """Requests per status kept current as lines stream in; returns the current counts."""
    ckpt, out = stream_locations(spark, job, source)
    lines = stream_raw(spark, source, "weblog_lines", files_per_batch)
    counts = parse_access_log(lines).groupBy("status").agg(F.count(F.lit(1)).alias("n"))

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id))
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return latest_per_key(read_batches(spark, out, "status string, n bigint"), ["status"], ["n"])


def stream_ingest_access_log_job(spark, base_dir):
    """Ingest the access log as a checkpointed stream; returns the request table."""
    return ingest_access_log_stream(spark, source_path(base_dir, "weblog_lines"))


def stream_status_counts_job(spark, base_dir):
    """Requests per status kept current by a checkpointed stream."""
    return status_counts_stream(spark, source_path(base_dir, "weblog_lines"))
