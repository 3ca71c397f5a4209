"""Mix sources of documents to target weights.

Words are counted per source, each source gets a target and with it a
repetition rate, and every document is taken floor(rate) times, plus once
more with a probability equal to the rate's fraction.  That draw is a seeded
hash of the document's id, so a rerun, a retried task or another partitioning
takes the same copies.  Of some seeds, each source uses the one that meets its
target best.

The only shuffles carry one row per source and task; the rates come back to
the documents through a join that Spark broadcasts when it has measured the
rates as small, and otherwise splits where a source is much larger than the
rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.words import word_count
from tablecraft.operators.sampling import hash_uniform

#: Seeds tried per source.
SEEDS = 32


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Add ``target`` to rows of (source, source_size), one row per source.

    Sources in code-point order, null last, get the ``weights`` in turn and
    split ``share`` times all words by them.  A target stops at ``most`` times
    its source's size; what is cut off goes to the others by weight, until
    none is above.  The result is one common level: each target is the smaller
    of level x weight and its limit.  With sources ordered by limit / weight,
    the level is the greatest of "what is left for me and those after me, per
    unit of weight".
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), "_place")
    turn = (F.col("_place") - 1) % len(weights) + 1
    everything = Window.partitionBy()
    return (
        sizes.withColumn("_place", F.row_number().over(by_name))
        .withColumn("_weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
        .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("_up_to", F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_weights", F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_left", F.sum("source_size").over(everything) * share - F.col("_up_to") + F.col("_limit"))
        .withColumn("_level", F.max(F.col("_left") / F.col("_weights")).over(everything))
        .select("source", "source_size", F.least("_limit", F.col("_level") * F.col("_weight")).alias("target"))
    )


def _source_rates(docs: DataFrame, weights: Sequence[float], share: float, most: float, seed: int) -> DataFrame:
    """Per source: (source, source_size, target, rate, seed), the seed being the one whose draws come nearest the target.

    A source of few documents can be far off with any one seed, so the words
    that ``SEEDS`` seeds would take are added up in one aggregation.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    targets = targets.withColumn("rate", rate)
    drawn = sized.withColumnRenamed("source", "_source").join(targets, F.col("_source").eqNullSafe(F.col("source")))
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    off = [
        F.struct(F.abs(F.sum(F.when(_once_more(F.lit(s)), F.col("size")).otherwise(0)) - missing).alias("off"), F.lit(s).alias("seed"))
        for s in range(seed, seed + SEEDS)
    ]
    return (
        drawn.groupBy("source", "source_size", "target", "rate").agg(F.array_min(F.array(*off)).alias("best"))
        .select("source", "source_size", "target", "rate", F.col("best.seed").alias("seed"))
    )


def _once_more(seed: Column, doc_id: str = "doc_id") -> Column:
    """Whether a document gets the copy that its rate's fraction gives with that probability."""
    return hash_uniform(seed, doc_id) < F.col("rate") - F.floor("rate")


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 7
) -> DataFrame:
    """How often the mix takes each document: (doc_id, size, source_size, target, copies, taken).

    ``docs`` needs doc_id, text and source; other columns are ignored.  A null
    or empty text has size 0 and takes nothing from the target.  A null source
    is a source of its own.  Rows that repeat a doc_id are drawn alike.
    """
    rates = _source_rates(docs, weights, share, most, seed)
    sized = docs.select("doc_id", F.col("source").alias("_source"), word_count("text").alias("size"))
    return (
        sized.join(rates, F.col("_source").eqNullSafe(F.col("source")))
        .withColumn("copies", F.floor("rate") + _once_more(F.col("seed")).cast("long"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 7
) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the mix takes it, with the same columns.

    A source whose texts hold no words passes through once.  Columns may have any names.
    """
    rates = _source_rates(docs, weights, share, most, seed)
    copies = F.floor("rate") + _once_more(F.col("seed"), "doc.doc_id").cast("long")
    return (
        docs.select(F.struct("*").alias("doc"))
        .join(rates, F.col("doc.source").eqNullSafe(F.col("source")))
        .select("doc", copies.alias("copies"))
        .where("copies > 0")
        .select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select("doc.*")
    )
