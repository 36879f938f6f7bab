"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdrift.llm.storage import stored


def _small_star(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where("v != m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Point every node's larger neighbours at the smallest node around it."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _settled(links: DataFrame) -> bool:
    """Whether every node has one neighbour that is smaller or is such a neighbour, never both."""
    ups = links.select(F.col("a").alias("node"), F.col("b").alias("up")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("up")))
    return ups.groupBy("node").agg(F.min("up").alias("least"), F.max("up").alias("most")).where("least != most").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """One row ``node, root`` for every linked node; ``root`` is the smallest node of its
    component.

    ``links`` holds pairs ``a, b`` of long node ids.  Stars are contracted in turn until
    only stars are left, in about the logarithm of the longest chain of passes.  Each pass
    is written to the shared folder, so lost executors never cost more than one pass.
    """
    at = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _settled(at):
        at = stored(_small_star(_large_star(at)), "links")
    roots = at.select(F.col("b").alias("node")).distinct()
    return at.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root")))
