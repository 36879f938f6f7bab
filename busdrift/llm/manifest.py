"""Merkle manifest of a dataset: a digest for every row, and proof that it belongs.

Rows are the leaves, in order, of one tree per group; the groups' roots are the leaves of
a tree above them.  Up to ``WIDTH`` neighbours are hashed to one parent until one node is
left.  A node is labelled with the interval of leaf ranks that it covers.  Siblings are
found by those labels: a node's parent is the one on the next level whose interval
contains it, found in the bucket that both fall in, and what the parent covers beside the
node itself is its siblings, on the left and on the right.

The digest H of some inputs is the lower-case hexadecimal SHA-256 of their concatenation;
digests go in as such text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busdrift.llm.storage import stored

WIDTH = 8
PATH = "array<struct<left: string, right: string>>"


def leaf_digest(*fields: Column) -> Column:
    """H of a row's fields: ``-`` for a null, else its UTF-8 byte count, ``:`` and its text."""
    parts = []
    for field in fields:
        text = field.cast("string")
        parts.append(F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(path, leaf, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def proof_digest(path: Column) -> Column:
    """H of all siblings, level by level from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _ranked(rows: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with their ``rank`` from 0 within their ``tree``, and the size of each tree.

    Rows are sorted by range, so a large tree spreads over many tasks.  Each is numbered
    where it lies, and each task's share of a tree starts where the ones before it end.
    """
    placed = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("place", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("place", 33)
    shares = placed.groupBy("tree", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = stored(shares.select(F.col("tree").alias("_tree"), F.col("part").alias("_part"), "n",
                                  (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift")), "shares")
    ranked = placed.join(starts, (F.col("tree") == F.col("_tree")) & (part == F.col("_part"))).select(
        *rows.columns, (F.col("place") + F.col("shift")).alias("rank"))
    return ranked, starts.groupBy(F.col("_tree").alias("tree")).agg(F.sum("n").alias("leaves"))


def _levels(leaves: DataFrame, sizes: DataFrame, extra: list[str]) -> list[DataFrame]:
    """The nodes above the leaves, level by level, each with its children.

    A tree of one leaf gets one node, which takes the leaf's digest over unchanged.
    """
    tallest = sizes.agg(F.max("leaves")).first()[0] or 0
    below = leaves.join(sizes, "tree").select("tree", "leaves", F.col("rank").alias("first"), F.col("rank").alias("last"), "digest", *extra)
    levels, span = [], 1
    while span < tallest or not levels:
        children = F.array_sort(F.collect_list(F.struct("first", "last", "digest", *(extra if span == 1 else []))))
        runs = below.where(F.col("leaves") > span if span > 1 else F.lit(True)).groupBy(
            "tree", "leaves", F.floor(F.col("first") / (span * WIDTH)).alias("bucket")).agg(children.alias("children"))
        hashed = F.sha2(F.array_join("children.digest", ""), 256)
        below = stored(runs.select("tree", "leaves", F.col("children")[0]["first"].alias("first"), F.element_at("children", -1)["last"].alias("last"),
                                   F.when(F.col("leaves") == 1, F.col("children")[0]["digest"]).otherwise(hashed).alias("digest"), "children"), "nodes")
        levels.append(below)
        span *= WIDTH
    return levels


def _siblings(child: str) -> Column:
    """What the parent's interval covers beside the child: one step of a path."""
    def side(keep):
        return F.array_join(F.transform(F.filter("children", keep), lambda c: c["digest"]), "")
    return F.array(F.struct(side(lambda c: c["last"] < F.col(f"{child}first")).alias("left"),
                            side(lambda c: c["first"] > F.col(f"{child}last")).alias("right")))


def _tops(levels: list[DataFrame]) -> DataFrame:
    """Each tree's root: its one node that covers all of its leaves, on whichever level."""
    found = [level.where("first = 0 AND last = leaves - 1").select("tree", F.col("digest").alias("top"), F.lit(n).alias("level"))
             for n, level in enumerate(levels)]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every


def _with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest nodes with the path from each to the top, ``above`` giving the part of the
    path beyond each tree's own root."""
    parents = None
    for n in reversed(range(len(levels))):
        nodes = levels[n]
        tops = nodes.where("first = 0 AND last = leaves - 1").join(above, "tree").select(*nodes.columns, "path")
        if parents is None:
            parents = tops
            continue
        bucket = F.floor(F.col("first") / WIDTH ** (n + 2))
        upper = parents.select("tree", bucket.alias("bucket"), F.col("first").alias("from"), F.col("last").alias("to"),
                               F.col("children"), F.col("path").alias("rest"))
        lower = nodes.select("tree", "leaves", bucket.alias("bucket"), "first", "last", "digest", F.col("children").alias("own"))
        inside = lower.join(upper, ["tree", "bucket"]).where("first >= from AND last <= to").select(
            "tree", "leaves", "first", "last", "digest", F.col("own").alias("children"), F.concat(_siblings(""), "rest").alias("path"))
        parents = stored(inside.unionByName(tops), "paths")
    return parents


def manifest(leaves: DataFrame, group: str, order: str, digest: str = "leaf") -> DataFrame:
    """Every row with ``subroot`` (its group's root), ``root`` and ``path``, its siblings on
    every level from the leaf up.

    Groups are ordered by their UTF-8 bytes, null first; rows of a group by ``order``, null
    first, and rows that share it by their digest.  Columns beside these three are kept.
    An empty table has no rows and no root.
    """
    kept = [c for c in leaves.columns if c not in (group, digest)]
    key = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    rows = leaves.select(key.alias("tree"), F.col(digest).alias("digest"), F.col(group).alias("group"), F.struct(*kept).alias("row"),
                         F.col(order).alias("place_in_group"))
    ranked, sizes = _ranked(rows, ["place_in_group", "digest"])
    levels = _levels(ranked, sizes, ["group", "row"])
    roots = stored(_tops(levels).drop("level"), "subroots")

    upper, count = _ranked(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest")), ["name"])
    upper_levels = _levels(upper, count, ["name"])
    root = _tops(upper_levels).select(F.col("top").alias("root"), F.lit("").alias("tree"))
    above = _leaf_paths(_with_paths(upper_levels, root.select("tree", F.array().cast(PATH).alias("path"))), ["name"])
    above = above.join(root, "tree").select(F.col("name").alias("tree"), F.struct("root", F.col("digest").alias("subroot"), "path").alias("above"))
    above = stored(above, "root_paths")
    found = _leaf_paths(_with_paths(levels, above.select("tree", F.col("above.path").alias("path"))), ["group", "row"])
    return found.join(above, "tree").select(*[F.col(f"row.{c}").alias(c) for c in kept], F.col("group").alias(group), F.col("digest").alias(digest),
                                            "above.subroot", "above.root", "path")


def _leaf_paths(lowest: DataFrame, extra: list[str]) -> DataFrame:
    """The leaves under the lowest nodes, with their paths; a lone leaf is its own root."""
    leaves = lowest.select("tree", "leaves", "children", F.col("path").alias("rest"), F.explode("children").alias("leaf")).withColumns(
        {"leaf_first": F.col("leaf.first"), "leaf_last": F.col("leaf.last")})
    path = F.when(F.col("leaves") == 1, F.col("rest")).otherwise(F.concat(_siblings("leaf_"), "rest"))
    return leaves.select("tree", "leaf.digest", *[f"leaf.{c}" for c in extra], path.alias("path"))
