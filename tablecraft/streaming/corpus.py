"""Streaming word counts over arriving corpus lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.plans.corpus import words
from tablecraft.streaming.core import (
    latest_per_key,
    read_batches,
    run_available,
    source_path,
    stream_locations,
    stream_raw,
    write_batch,
)


def word_counts_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None, job: str = "word_counts"
) -> DataFrame:
    """Word counts kept in the checkpointed state store; each batch emits only changed words."""
    ckpt, out = stream_locations(spark, job, source)
    lines = stream_raw(spark, source, "corpus_lines", files_per_batch)
    counts = words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id))
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return latest_per_key(read_batches(spark, out, "word string, n bigint"), ["word"], ["n"])


def stream_word_counts_job(spark, base_dir):
    """Word counts of the corpus kept current by a checkpointed stream."""
    return word_counts_stream(spark, source_path(base_dir, "corpus_lines"))
