"""Seeded sampling that does not depend on how the data is partitioned.

Every decision comes from a 64-bit hash of the seed and a row's identity, so
the same input gives the same sample under any partitioning and after any
task retry.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = 2**53


def hash_uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform number in [0, 1) derived from the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(_MANTISSA)).cast("double") / F.lit(float(_MANTISSA)))


def poisson_thresholds(mean: float, tail: float = 1e-17) -> list[float]:
    """Cumulative Poisson probabilities P(K <= j) until the remaining tail is negligible.

    The table grows with the mean, which must not be above 500.
    """
    if mean > 500:
        raise ValueError(f"a mean of {mean} copies is too large to draw; repeat the table first")
    out, cdf, term, j = [], 0.0, math.exp(-mean), 0
    while True:
        cdf += term
        out.append(min(cdf, 1.0))
        if j > mean and term <= tail:
            return out
        j += 1
        term *= mean / j


def sample_with_replacement(df: DataFrame, fraction: float, seed: int, id_cols: list[str]) -> DataFrame:
    """Poisson sample: each row appears K ~ Poisson(fraction) times, K drawn from its hash."""
    u = hash_uniform(seed, *id_cols)
    copies = sum((F.when(u >= F.lit(t), 1).otherwise(0) for t in poisson_thresholds(fraction)), F.lit(0))
    drawn = df.withColumn("_copies", copies).where(F.col("_copies") > 0)
    return drawn.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies", "_copy")


def sample_distinct(df: DataFrame, col: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, distinct values)`` distinct values of ``col``, each equally likely.

    Values are ranked by a seeded hash, so a value's chance does not depend on
    how often it occurs; the top-n merge keeps only n rows per task.
    """
    values = df.select(col).distinct()
    return (
        values.withColumn("_h", F.xxhash64(F.lit(seed), F.col(col)))
        .orderBy(F.col("_h"), F.col(col))
        .limit(n)
        .drop("_h")
    )
