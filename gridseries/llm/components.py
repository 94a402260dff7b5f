"""Connected components of a table of links, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.session import checkpoint_dir


def _nearest(links: DataFrame) -> DataFrame:
    """Point every node's neighbours ``b`` of ``a`` at the smallest of them all (itself included)."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each linked node: columns ``node`` and ``root``, its smallest node.

    ``links`` has columns ``a`` and ``b``, in any direction. Two steps repeat
    until nothing changes: each node links its larger neighbours to the smallest
    node around it, then its smaller ones and itself. This ends with a star for
    each component after a number of rounds that grows with the logarithm of its
    size. Every round is a table in the checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _nearest(larger.distinct())
        links = (
            smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a > b").distinct().checkpoint()
        )
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
