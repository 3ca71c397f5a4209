"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: (id, component).

    ``links`` has two id columns, ``a`` and ``b``; direction, order and repeats
    don't matter.  Two steps alternate until nothing changes: every id's larger
    neighbours are linked to its smallest neighbour, then its smaller ones are.
    Each step keeps the components and never adds links, and all ids of a
    component end up linked to its smallest after about log(ids) rounds.

    An id with very many links is no bottleneck: the smallest neighbour is a
    minimum, computed partially in each task, and comes back through a join
    that adaptive execution splits where one key dominates.
    """
    checkpoint_dir(links.sparkSession)  # checkpoint() needs the shared folder to be set
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = links.select(low.alias("a"), high.alias("b")).where("a < b").distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        larger = both.where("b > a").join(least, "a").select(F.col("to").alias("a"), "b").where("a < b").distinct()
        least = larger.groupBy("b").agg(F.min("a").alias("to"))
        smaller = larger.join(least, "b").select(F.col("to"), F.when(F.col("a") == F.col("to"), F.col("b")).otherwise(F.col("a")).alias("b"))
        after = smaller.select(F.col("to").alias("a"), "b").where("a < b").distinct().checkpoint()
        changed = after.join(edges, ["a", "b"], "left_anti").limit(1).count()
        if not changed and after.count() == edges.count():
            return after.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("component")).unionByName(
                after.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
            )
        edges = after
