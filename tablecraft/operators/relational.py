"""Table operators whose meaning goes beyond a single Spark built-in.

Plain equi-joins, unions, counts, sorts and limits are Spark calls
(``join``, ``unionByName``, ``count``, ``orderBy``) and get no wrapper here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def subtract_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` not found in ``b`` (whole rows, NULLs equal); surviving duplicates kept.

    ``[1, 1, 2, 2, NULL]`` minus ``[2, NULL]`` is ``[1, 1]``; ``subtract``
    would give ``[1]`` and ``exceptAll`` ``[1, 1, 2]``.
    """
    cols = a.columns
    right = b.select(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(cols)]).distinct()
    cond = [a[c].eqNullSafe(right[f"_r{i}"]) for i, c in enumerate(cols)]
    return a.join(right, cond, "left_anti")


def delivery_changes(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every distinct record of two deliveries with its copies: ``columns``, kept, added, removed.

    A record is a row's ``columns``, NULL being equal to NULL.  Both deliveries
    are counted in one aggregation, which adds up copies before the shuffle, so
    no join is needed and a record repeated very often is no hot key.
    """
    copies = old.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    counted = copies.groupBy(*columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    kept = F.least("_old", "_new")
    return counted.select(
        *columns, kept.alias("kept"), (F.col("_new") - kept).alias("added"), (F.col("_old") - kept).alias("removed")
    )


def concat_by_key(
    df: DataFrame, keys: Sequence[str], col: str, order: Sequence[str], out: str = "text", also: Sequence[Column] = ()
) -> DataFrame:
    """Per key, the values of ``col`` joined with no separator in ``order`` (NULLs first), and the aggregates ``also``."""
    parts = []
    for i, o in enumerate(order):
        parts += [F.col(o).isNotNull().alias(f"_has{i}"), F.col(o).alias(f"_o{i}")]
    keyed = F.struct(*parts, F.col(col).alias("_v"))
    return df.groupBy(*keys).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(keyed)), lambda s: s["_v"]), "").alias(out), *also
    )


def collect_by_key(df: DataFrame, keys: Sequence[str], col: str, out: str = "values", distinct: bool = False) -> DataFrame:
    """Per key, all values of ``col`` as a sorted array (duplicates kept unless ``distinct``)."""
    agg = F.collect_set(col) if distinct else F.collect_list(col)
    return df.groupBy(*keys).agg(F.array_sort(agg).alias(out))


def fold_sum(df: DataFrame, col: str, zero: float, bucket: Column | str, keys: Sequence[str] = ()) -> DataFrame:
    """A fold whose zero is applied once per bucket and once more overall.

    Per key: ``zero + sum over buckets (zero + sum of col)``, i.e.
    ``sum + zero * (buckets + 1)``.  NULL values are skipped.
    """
    per_bucket = df.groupBy(*keys, F.col(bucket) if isinstance(bucket, str) else bucket.alias("_bucket")).agg(
        (F.lit(zero) + F.coalesce(F.sum(col), F.lit(0.0))).alias("_folded")
    )
    return per_bucket.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("buckets"), (F.lit(zero) + F.sum("_folded")).alias("total")
    )


def two_level_aggregate(
    df: DataFrame, col: str, zero: float, bucket: Column | str, keys: Sequence[str] = (), out: str = "total"
) -> DataFrame:
    """``zero + sum over buckets of greatest(zero, max(col))``; a bucket of NULLs counts as ``zero``."""
    per_bucket = df.groupBy(*keys, F.col(bucket) if isinstance(bucket, str) else bucket.alias("_bucket")).agg(
        F.greatest(F.lit(zero), F.max(col)).alias("_peak")
    )
    return per_bucket.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("buckets"), (F.lit(zero) + F.sum("_peak")).alias(out)
    )


def histogram(df: DataFrame, col: str, width: float = 1.0) -> DataFrame:
    """Counts per bin ``col / width`` truncated toward zero; empty bins absent; ascending."""
    scaled = F.col(col) if width == 1.0 else F.col(col) / F.lit(width)
    return df.groupBy(scaled.try_cast("bigint").alias("bin")).agg(F.count(F.lit(1)).alias("n")).orderBy("bin")


def hit_rate(df: DataFrame, predicate: Column, scale: float = 1.0) -> DataFrame:
    """Rows, rows meeting ``predicate``, and ``scale * hits / rows`` (NULL for no rows)."""
    return df.agg(F.count(F.lit(1)).alias("n"), F.count_if(predicate).alias("hits")).withColumn(
        "share", F.lit(scale) * F.try_divide(F.col("hits"), F.col("n"))
    )


def describe(df: DataFrame, col: str) -> DataFrame:
    """Typed summary of one column: n, mean, sample stddev (NULL below 2 rows), min, max."""
    return df.agg(
        F.count(col).alias("n"),
        F.avg(col).alias("mean"),
        F.stddev_samp(col).alias("stddev"),
        F.min(col).alias("min"),
        F.max(col).alias("max"),
    )


def sample_n(df: DataFrame, n: int, id_cols: Sequence[str], seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by a seeded hash of the ids.

    The choice does not depend on partitioning; ids must be unique.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])
    return df.withColumn("_h", h).orderBy("_h", *id_cols).limit(n).drop("_h")
