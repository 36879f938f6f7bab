"""Approximate nearest neighbours by permutations of pivots.

A vector is represented by the order in which it meets its nearest pivots.  Each pivot's
inverted file lists the vectors that have it among theirs, with its rank.  A query walks
the files of its own pivots, which adds up Spearman's footrule distance between the two
orders, and the nearest tenth by footrule is ranked again by exact distance.

Vectors are dealt evenly to blocks by a hash, whatever their values, and every block of
queries meets every block of vectors.  Each block returns only its nearest few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busdrift.llm.storage import read, stored

PIVOTS, NEAREST_PIVOTS, SHARE = 128, 48, 0.1
BLOCK_VECTORS, BLOCK_QUERIES, PIVOT_SAMPLE = 5_000, 2_000, 2_000


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """The indexes of every vector's ``k`` nearest pivots, nearest first."""
    gap = (pivots ** 2).sum(1) - 2 * vectors @ pivots.T
    return np.argsort(gap, axis=1, kind="stable")[:, :k]


class PivotFiles:
    """The inverted files of one block of vectors."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, k: int):
        order = nearest_pivots(vectors, pivots, k)
        self.size, self.k = len(vectors), order.shape[1]
        at = np.argsort(order, axis=None, kind="stable")
        self.rows, self.left = at // self.k, (self.k - at % self.k).astype(np.int32)
        self.bounds = np.searchsorted(order.ravel()[at], np.arange(len(pivots) + 1))

    def candidates(self, order: np.ndarray, wanted: int) -> np.ndarray:
        """The ``wanted`` vectors with the smallest footrule distance to a query's order,
        and all that tie with the last of them.

        A pivot outside an order counts as rank k.  The distance is then a constant less
        twice the sum of k - max(rank, rank) over shared pivots, which is what adds up.
        """
        near = np.zeros(self.size, np.int32)
        for rank, pivot in enumerate(order):
            part = slice(self.bounds[pivot], self.bounds[pivot + 1])
            near[self.rows[part]] += np.minimum(self.left[part], self.k - rank)
        if wanted >= self.size:
            return np.arange(self.size)
        return np.flatnonzero(near >= np.partition(near, self.size - wanted)[self.size - wanted])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _search(pivots: np.ndarray, top: int, share: float, k: int):
    def run(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and block.num_rows:
            ids, vectors = block["vec_id"].to_numpy(), _matrix(block["embedding"])
            files = PivotFiles(vectors, pivots, k)
            asked = _matrix(queries["embedding"])
            wanted = max(20 * top, int(len(ids) * share))
            for query, vector, order in zip(queries["vec_id"].to_pylist(), asked, nearest_pivots(asked, pivots, k)):
                at = files.candidates(order, wanted)
                at = at[ids[at] != query]
                gap = np.sqrt(((vectors[at] - vector) ** 2).sum(1))
                best = np.lexsort((ids[at], gap))[:top]
                found.append((np.full(len(best), query), ids[at][best], gap[best]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return run


def nearest(vectors: DataFrame, is_query: str, top: int = 10, share: float = SHARE, nearest_k: int = NEAREST_PIVOTS) -> DataFrame:
    """The ``top`` nearest vectors found for every row that ``is_query`` (SQL) selects.

    Columns query_id, rank, vec_id, score: Euclidean distance in double precision,
    nearest first, ties to the smaller vec_id.  Rows take no part if vec_id or the vector
    is null, the vector is zero, has a null or non-finite component, or another length
    than most.  Of rows that share a vec_id, the smallest vector counts.  Pivots are a
    fixed sample of ``PIVOTS`` vectors; every vector is indexed and can be found.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    rows = stored(whole.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    lengths = rows.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if lengths is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == lengths["d"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).collect()
    pivots = np.array([*dict.fromkeys(tuple(r["embedding"]) for r in sample)][:PIVOTS], np.float64)

    queries = rows.where(is_query)
    blocks, query_blocks = lengths["count"] // BLOCK_VECTORS + 1, queries.count() // BLOCK_QUERIES + 1
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(n)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("q", dealt(query_blocks)).withColumn("b", every(blocks))
    right = rows.withColumn("b", dealt(blocks)).withColumn("q", every(query_blocks))
    near = left.groupBy("q", "b").cogroup(right.groupBy("q", "b")).applyInArrow(
        _search(pivots, top, share, nearest_k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest ``embeddings`` of every vector whose vec_id is divisible by 100."""
    return nearest(read(spark, tables_dir, "embeddings"), "vec_id % 100 = 0")
