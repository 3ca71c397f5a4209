"""Top-k and ranking operators.

A global top-k is planned as ``TakeOrderedAndProject``: every task keeps its
own best ``k`` rows and only those reach the final merge, so no global sort
happens.  Ranks are then numbered over at most ``k`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with ``rank`` 1..k (order must be total for stable ranks)."""
    if k <= 0:
        raise ValueError("k must be positive")
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def most_frequent(df: DataFrame, key: str, k: int, count_col: str = "n") -> DataFrame:
    """The ``k`` most frequent values of ``key``; ties broken by ascending key."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return top_k(counts, [F.col(count_col).desc(), F.col(key).asc()], k)


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every key group, ranked 1..k.

    Spark plans the ``rank <= k`` filter as a partial ``WindowGroupLimit``
    before the shuffle, so a hot key sends only its best ``k`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
