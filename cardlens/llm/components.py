"""Connected components of a large graph of links, without collecting any of it."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.session import cut_lineage


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        both.join(_smallest_neighbour(both), "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; every edge has a > b."""
    least = _smallest_neighbour(edges)
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


# Links are small, so one task takes many of them.
LINKS_PER_TASK = 200_000


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    Returns ``node`` and ``component``, one row per node that has a link to
    another one.  Links may repeat, run either way or join a node to itself;
    those with a null end are ignored.  Alternating large and small stars flatten
    each component to a star in a number of steps that grows with the logarithm
    of its size; edges are spread by node and hot nodes are pre-aggregated.
    """
    edges = cut_lineage(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .distinct()
    )
    state = None
    while True:
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if row == state or row[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = row
        edges = cut_lineage(_small_star(_large_star(edges)).coalesce(ceil(2 * row[0] / LINKS_PER_TASK)))
