"""Exact top-k search by inner product, with vectors ordered by length.

Vectors become whole numbers, so scores are exact and ties are real.  They are
rotated to the axes of greatest variance, where the first few components carry
most of a product; what the rest can add is at most the product of the two
remainders' lengths (Cauchy-Schwarz).  A task compares a block of queries with
a block of vectors of similar length, longest first, and stops computing a pair
as soon as that bound can't reach the query's k-th best score.

A task holds one block of queries and one of vectors, whatever the size of the
table.
Only a square matrix as wide as the vectors, summed over all rows, reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.session import checkpoint_dir

#: Rotated components that are compared first; after each step the bound is checked again.
STEPS = (16, 32)


def whole_numbers(vector: Column | str, scale: int = 1024) -> Column:
    """floor(scale * x) of every component; null for vectors that are null, empty or hold null or non-finite components."""
    v = F.transform(vector, lambda x: x.cast("double"))
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when((F.size(v) > 0) & ~odd, F.transform(v, lambda x: F.floor(x * scale)))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Orthogonal axes of the ``v`` arrays as columns, by falling share of their squared length."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                m = np.stack(batch["v"].to_numpy(zero_copy_only=False)).astype(np.float64)
                total = m.T @ m if total is None else total + m.T @ m
        if total is not None:
            i, j = np.indices(total.shape)
            columns = [pa.array(x.ravel()) for x in (i, j, total)]
            yield pa.RecordBatch.from_arrays(columns, names=["i", "j", "x"])

    cells = vectors.select("v").mapInArrow(products, "i long, j long, x double").groupBy("i", "j").agg(F.sum("x").alias("x"))
    found = cells.toPandas()
    size = int(found["i"].max()) + 1 if len(found) else 0
    gram = np.zeros((size, size))
    gram[found["i"], found["j"]] = found["x"]
    return np.linalg.eigh(gram)[1][:, ::-1] if size else gram


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, axes: np.ndarray, k: int) -> list:
    """The k best of a block of vectors for each query: rows (query id, vector id, score).

    Scores that decide are products of whole numbers; the rotated components
    only rule vectors out, with a margin for their rounding.
    """
    turned, aim = vectors @ axes, queries @ axes
    order = np.argsort(-np.square(turned).sum(axis=1), kind="stable")  # longest first
    vectors, ids, turned = vectors[order], ids[order], turned[order]
    steps = [*(s for s in STEPS if s < axes.shape[0]), axes.shape[0]]
    rest = {s: np.sqrt(np.square(turned[:, s:]).sum(axis=1)) for s in [0, *steps]}
    own = {s: np.sqrt(np.square(aim[:, s:]).sum(axis=1)) for s in [0, *steps]}
    found = []
    for q, name in enumerate(query_ids):
        margin = 1e-9 * (1 + own[0][q] * rest[0][0])
        first = np.flatnonzero(ids[: k + 1] != name)[:k]
        bar = (vectors[first] @ queries[q]).min() - margin if len(first) == k else -np.inf
        # from here on, even a vector in the query's direction would be too short
        left = np.arange(np.searchsorted(-rest[0] * own[0][q], -bar, side="right"))
        left = left[ids[left] != name]
        partial, done = np.zeros(len(left)), 0
        for step in steps:
            partial = partial + turned[left, done:step] @ aim[q, done:step]
            reach = rest[step][left] * own[step][q] + margin
            if len(left) > k:  # the k-th best of what is certain raises the bar
                bar = max(bar, np.partition(partial - reach, -k)[-k])
            likely = partial + reach >= bar
            left, partial, done = left[likely], partial[likely], step
        scores = vectors[left] @ queries[q]
        found += [(int(name), int(ids[left[b]]), int(scores[b])) for b in _best(scores, ids[left], k)]
    return found


def _matrix(table: pa.Table) -> np.ndarray:
    return table["v"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def top_k(
    table: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    query_block: int = 1_024,
    vector_block: int = 8_192,
) -> DataFrame:
    """Each query's k best other rows by inner product: (query_id, rank, vec_id, score).

    Components count as floor(1024 x).  Ties go to the smaller id; a query with
    fewer than k others gets all of them.  Vectors that are null, empty, or hold
    null or non-finite components take no part, nor do rows without an id or
    vectors whose length isn't the table's most common one.  Of rows that repeat
    an id, one counts.
    """
    checkpoint_dir(table.sparkSession)  # checkpoint() needs the shared folder to be set
    whole = table.select(F.col(id_col).alias("id"), whole_numbers(vector_col).alias("v"), is_query.alias("asks"))
    whole = whole.where("id is not null and v is not null").dropDuplicates(["id"]).checkpoint()
    sizes = whole.groupBy(F.size("v").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asks"))
    common = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    vectors = whole.where(F.size("v") == common["size"])
    axes = principal_axes(vectors)
    blocks = {"query_block": 1 + common["asks"] // query_block, "vector_block": 1 + common["n"] // vector_block}

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Rows with the number of their own block, once for each block of the other side."""
        return rows.select(
            "id",
            "v",
            F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1))).alias(other),
        ).select("id", "v", "query_block", "vector_block")

    def best(queries: pa.Table, others: pa.Table) -> pa.Table:
        rows = []
        if queries.num_rows and others.num_rows:
            names = [t["id"].to_numpy() for t in (queries, others)]
            rows = search_block(_matrix(queries), names[0], _matrix(others), names[1], axes, k)
        columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
        return pa.Table.from_arrays(columns, names=["query_id", "vec_id", "score"])

    keys = ["query_block", "vector_block"]
    asked = dealt(vectors.where("asks"), *keys).groupBy(*keys)
    others = dealt(vectors, *reversed(keys)).groupBy(*keys)
    found = asked.cogroup(others).applyInArrow(best, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
