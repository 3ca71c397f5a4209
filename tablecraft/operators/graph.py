"""Connected components of a link table, without gathering links in any task or in the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.session import checkpoint_dir


def _fingerprint(links: DataFrame):
    """Two values that are the same for the same set of links."""
    return links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``id, component``.

    ``links`` has two columns ``a`` and ``b`` of one sortable type; direction,
    order and repeats don't matter, and ids without links are absent.

    Links are turned into stars: first every id's larger neighbours are linked
    to the smallest id among it and its neighbours, then its smaller ones are.
    Neither step adds links or parts a component.  After a number of rounds that
    grows with the logarithm of the longest chain, nothing changes and every id
    is linked to the smallest of its component.  Each round is checkpointed, so
    a lost executor costs one round.
    """
    checkpoint_dir(links.sparkSession)  # checkpoint() needs the shared folder to be set
    smaller, larger = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    links = links.select(smaller, larger).where("a < b").distinct().checkpoint()
    before = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        outward = both.where("b > a").join(least, "a").select(F.col("to").alias("a"), "b").distinct()
        least = outward.groupBy("b").agg(F.min("a").alias("to"))
        inward = outward.join(least, "b").select("to", F.when(F.col("a") == F.col("to"), F.col("b")).otherwise(F.col("a")).alias("b"))
        after = inward.select(F.col("to").alias("a"), "b").distinct().checkpoint()
        state = _fingerprint(after)
        if state == before:
            members = after.select(F.col("b").alias("id"), F.col("a").alias("component"))
            return members.unionByName(after.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct())
        links, before = after, state
