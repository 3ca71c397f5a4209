"""Deal documents to shards so that every shard has the mixture of the whole.

Within each source the documents get a seeded random order and a fractional
rank in (0, 1).  Sorting all documents by that rank interleaves the sources in
proportion, and cutting the sequence into equal parts gives shards whose
document counts differ by one at most.

Neither ranking orders a whole source or the whole table in one task: both
orders are uniform numbers by construction, so they are cut into ranges of
equal width that hold about ``rows_per_range`` rows each, and only the counts
per range are added up across ranges.  Texts are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.operators.sampling import hash_uniform


def _numbered(df: DataFrame, group: list[str], at: str, ranges: int, ties: list[str], out: str) -> DataFrame:
    """Number rows 0, 1, 2, ... within ``group`` by ``at``, a number in [0, 1) spread evenly."""
    cut = df.withColumn("_range", F.least(F.floor(F.col(at) * ranges), F.lit(ranges - 1)))
    keys = [*group, "_range"]
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = cut.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys).orderBy(at, *ties)
    return (
        cut.withColumn("_row", F.row_number().over(within))
        .join(offsets, keys)
        .withColumn(out, F.col("_offset") + F.col("_row") - 1)
        .drop("_range", "_row", "_offset")
    )


def assign_shards(docs: DataFrame, shards: int = 8, seed: int = 11, rows_per_range: int = 5_000) -> DataFrame:
    """The place of every document: (doc_id, size, text_crc32, shard, slot).

    ``docs`` needs doc_id, text and source; other columns are ignored.
    ``size`` is the text's UTF-8 bytes plus 1 and ``text_crc32`` its checksum,
    a null text counting as empty.  ``slot`` numbers a shard's documents from 0
    without gaps.  A null source is a source of its own; rows that repeat a
    doc_id each get a place.
    """
    text: Column = F.coalesce("text", F.lit(""))
    total = max(1, docs.count())
    ranges = 1 + total // rows_per_range
    rows = docs.select(
        "doc_id",
        F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source"))).alias("_source"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        hash_uniform(seed, "doc_id").alias("_order"),
    )
    ties = ["doc_id", "text_crc32", "size"]
    ranked = _numbered(rows, ["_source"], "_order", ranges, ties, "_rank")
    per_source = rows.groupBy("_source").agg(F.count(F.lit(1)).alias("_in_source"))
    placed = ranked.join(per_source, "_source").withColumn("_at", (F.col("_rank") + 0.5) / F.col("_in_source"))
    numbered = _numbered(placed, [], "_at", ranges, ["_source", *ties], "_index")
    return numbered.withColumn("shard", F.expr(f"_index * {shards} div {total}")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.col("shard").cast("int").alias("shard"),
        F.expr(f"_index - (shard * {total} + {shards - 1}) div {shards}").alias("slot"),
    )


def write_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 11) -> None:
    """Write ``docs`` below ``path``, one folder per shard, each file sorted by slot; doc_id must be unique."""
    places = assign_shards(docs, shards, seed).select(F.col("doc_id").alias("_id"), "shard", "slot")
    placed = docs.join(places, docs["doc_id"].eqNullSafe(F.col("_id"))).drop("_id")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
