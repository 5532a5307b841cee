"""Groups of nodes that links connect, found with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """For each node of `links` (a, b) its group's smallest node: columns node, smallest.

    Each pass hangs every node's larger neighbours, then its smaller ones, on the smallest node it knows, so that the
    groups shrink to stars in a number of passes that grows with the logarithm of the longest chain. Each pass is
    written to the checkpoint folder. No links give no rows.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        links = hang(both_ways(links), larger=True)
        links = hang(links, larger=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("smallest")).union(links.select("b", "b").distinct())
        before = now


def both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a"))


def hang(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours b, and for smaller ones the node a itself, to the smallest."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    met = links.join(smallest, "a")
    if larger:
        found = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = met.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link")).select("link.*")
    return found.where("a != b").distinct()
