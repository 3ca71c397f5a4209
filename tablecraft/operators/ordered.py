"""Order-dependent operators that stay distributed.

A window ordered over a whole table with no partition key moves every row
into one task.  These operators instead cut a unique integer id, such as a
line number, into ranges of fixed width.  A range never holds more rows than
its width, however many rows there are, and needs no pass over the data to be
found.  The ordered work happens inside each range, and what crosses borders
comes from a table with one row per range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.times import epoch_micros

_RANGE = "_id_range"
#: Ids per range, and ranges per block when what lies before a range is combined.
WIDTH, BLOCK = 100_000, 1_000


def _combined_before(df: DataFrame, value: Column, over_ranges: Callable[[str], Column]) -> DataFrame:
    """``value`` aggregated per range, then over what lies before it: (range, _in_block, _in_blocks).

    The second aggregate is taken inside blocks of ranges and over blocks, so
    that no window holds all ranges.
    """
    earlier = (Window.unboundedPreceding, -1)
    ranges = df.groupBy(_RANGE).agg(value.alias("_v")).withColumn("_block", F.floor(F.col(_RANGE) / BLOCK))
    blocks = ranges.groupBy("_block").agg(over_ranges("_v").alias("_b"))
    before = blocks.select("_block", over_ranges("_b").over(Window.orderBy("_block").rowsBetween(*earlier)).alias("_in_blocks"))
    inside = Window.partitionBy("_block").orderBy(_RANGE).rowsBetween(*earlier)
    return ranges.withColumn("_in_block", over_ranges("_v").over(inside)).join(before, "_block").select(
        _RANGE, "_in_block", "_in_blocks"
    )


def with_index(df: DataFrame, order_col: str, index_col: str = "row_index", width: int = WIDTH) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order_col`` order with no gaps; ``order_col`` holds unique integers."""
    ranged = df.withColumn(_RANGE, F.floor(F.col(order_col) / width))
    offsets = _combined_before(ranged, F.count(F.lit(1)), F.sum)
    numbered = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy(_RANGE).orderBy(order_col)))
    index = F.coalesce("_in_block", F.lit(0)) + F.coalesce("_in_blocks", F.lit(0)) + F.col("_rn") - 1
    return (
        numbered.join(offsets, _RANGE)
        .withColumn(index_col, index.cast("bigint"))
        .drop(_RANGE, "_rn", "_in_block", "_in_blocks")
    )


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str, width: int = WIDTH) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over all rows with a smaller ``order_col``.

    NULL for the first row.  ``order_col`` holds unique integers.
    """
    ranged = df.withColumn(_RANGE, F.floor(F.col(order_col) / width))
    carried = _combined_before(ranged, F.max(value_col), F.max)
    within = Window.partitionBy(_RANGE).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_local", F.max(value_col).over(within))
        .join(carried, _RANGE)
        .withColumn(out_col, F.greatest("_local", "_in_block", "_in_blocks"))
        .drop(_RANGE, "_local", "_in_block", "_in_blocks")
    )


def zip_rows(a: DataFrame, b: DataFrame, order_a: str, order_b: str) -> DataFrame:
    """Pair the rows of ``a`` and ``b`` by position in their orders; sizes must match."""
    ia = with_index(a, order_a, "_pos")
    ib = with_index(b, order_b, "_pos")
    na, nb = a.count(), b.count()
    if na != nb:
        raise ValueError(f"zip_rows needs equal sizes, got {na} and {nb}")
    return ia.join(ib, "_pos").drop("_pos")


def consecutive_pairs(df: DataFrame, keys: list[str], ts: str) -> DataFrame:
    """Every pair of consecutive timestamps per key: ``keys..., prev_ts, ts``.

    Ordering a hot key's whole history in one window would put it in one
    task.  Instead pairs are found at three levels, each window bounded by
    time rather than by data volume: inside each (key, minute); between the
    minutes of each (key, day), from per-minute first/last times (at most
    1440 rows a window); and between days, from per-day first/last times.
    Equal timestamps form pairs with a zero gap.  NULL timestamps are ignored.
    """
    r = df.where(F.col(ts).isNotNull()).select(
        *keys,
        F.col(ts).alias("_t"),
        F.to_date(ts).alias("_day"),
        F.floor(epoch_micros(F.col(ts)) / F.lit(60_000_000)).alias("_min"),
    )
    w1 = Window.partitionBy(*keys, "_min").orderBy("_t")
    inner = r.select(*keys, F.lag("_t").over(w1).alias("prev_ts"), F.col("_t").alias("ts"))
    per_min = r.groupBy(*keys, "_day", "_min").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    w2 = Window.partitionBy(*keys, "_day").orderBy("_min")
    mid = per_min.select(*keys, F.lag("_last").over(w2).alias("prev_ts"), F.col("_first").alias("ts"))
    per_day = per_min.groupBy(*keys, "_day").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    w3 = Window.partitionBy(*keys).orderBy("_day")
    outer = per_day.select(*keys, F.lag("_last").over(w3).alias("prev_ts"), F.col("_first").alias("ts"))
    return inner.unionByName(mid).unionByName(outer).where(F.col("prev_ts").isNotNull())
