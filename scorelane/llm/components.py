"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelane.session import cut_lineage


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Each node's neighbours linked to the smallest node of its neighbourhood instead."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = links.join(smallest, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(smallest.select("a", F.col("least").alias("b"))))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from every node of ``links`` (a, b: long).

    Every pass links the larger neighbours of each node to the smallest one, then the
    smaller ones, until only stars are left; the number of passes grows with the logarithm
    of the longest chain. Nodes stay in Spark throughout, and each pass is checkpointed.
    Nodes without a link to another node are not returned.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = cut_lineage(links), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = cut_lineage(_toward_smallest(_toward_smallest(both, larger_only=True), larger_only=False))
