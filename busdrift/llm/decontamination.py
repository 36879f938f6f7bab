"""Benchmark items contained in documents, by size-partitioned MinHash.

A short item inside a long document has almost no Jaccard similarity with it, so one
signature length cannot serve every document.  Documents are therefore partitioned by
size, and each size class gets as many MinHash bins (one permutation, split in bins) as
its documents have shingles.  An item's shingle that the document holds is then its
bin's minimum with a probability that does not depend on the document's length.  Items
found that way are verified on the exact words.

Everything here is DataFrame functions; no Python runs on the executors.  Arrays are
exploded with ``explode_outer``: for ``explode`` the optimizer derives a filter on the
array's size and moves it below the projections, where it would split every text again
for each of its words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busdrift.llm.storage import read, stored

MISSED = 1e-5  # chance that all shared shingles of a contained item escape the signature


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(tokens: str, size: int, of) -> Column:
    """``of`` applied to every run of ``size`` words; none if there are fewer."""
    starts = F.when(F.size(tokens) >= size, F.sequence(F.lit(0), F.size(tokens) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: of(*[F.get(F.col(tokens), i + k) for k in range(size)]))


def _joined(*tokens: Column) -> Column:
    return F.concat_ws(" ", *tokens)


def item_shingles(items: DataFrame, size: int) -> DataFrame:
    """Distinct shingles of every distinct item text: ``item_id, shingle, hash, n_item``."""
    tokens = items.select("item_id", words("text").alias("w")).distinct()
    whole = tokens.select("item_id", F.array_distinct(_shingles("w", size, _joined)).alias("s"))
    rows = whole.select("item_id", F.size("s").alias("n_item"), F.explode_outer("s").alias("shingle")).where("shingle IS NOT NULL")
    return rows.withColumn("hash", F.xxhash64(*[F.get(F.split("shingle", " "), k) for k in range(size)]))


def _bin_minima(docs: DataFrame, size: int, bits: int) -> DataFrame:
    """``text_key, hash``: the smallest shingle hash of every bin of every text.

    A text of n shingles has 2**(ceil(log2 n) + bits) bins, the leading bits of the hash.
    In a sorted array the minimum of a bin is the first of its run.
    """
    hashed = (docs.select(F.xxhash64("text").alias("text_key"), words("text").alias("w"))
              .select("text_key", F.sort_array(_shingles("w", size, F.xxhash64)).alias("h"))
              .withColumn("shift", 64 - F.least(F.ceil(F.log2(F.greatest(F.size("h"), F.lit(1)))).cast("int") + bits, F.lit(62))))
    of = lambda x: F.call_function("shiftright", x, F.col("shift"))
    first = F.filter("h", lambda x, i: (i == 0) | (of(x) != of(F.get(F.col("h"), i - 1))))
    return hashed.select("text_key", F.explode_outer(first).alias("hash"))


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """Rows ``doc_id, item_id, containment, text_key`` for every item whose distinct
    ``size``-word shingles are in a document's text to ``threshold`` or more.

    Words are runs of letters and digits, case ignored.  Items of fewer than ``size``
    words have no shingles and are never reported; null texts are empty.  Repeated rows
    give one row, and an item_id with several texts is matched by any of them.
    """
    shingles = stored(item_shingles(items, size), "item_shingles")
    least = shingles.agg(F.min("n_item")).first()[0] or 1
    bits = max(0, math.ceil(-math.log2(2 * MISSED ** (1 / math.ceil(threshold * least)))))
    found = (_bin_minima(docs, size, bits).join(shingles.select("item_id", "hash"), "hash")
             .select("text_key", "item_id").distinct())
    found = stored(found, "contained_candidates")
    texts = (docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
             .join(found.select("text_key").distinct(), "text_key", "left_semi")
             .dropDuplicates(["doc_id", "text_key"]).select("doc_id", "text_key", words("text").alias("w")))
    exact = (texts.select("doc_id", "text_key", F.explode_outer(F.array_distinct(_shingles("w", size, _joined))).alias("shingle"))
             .join(shingles.select("item_id", "n_item", "shingle"), "shingle")
             .groupBy("doc_id", "text_key", "item_id", "n_item").agg(F.count("*").alias("shared")))
    return (exact.where(F.col("shared") >= threshold * F.col("n_item"))
            .join(found, ["text_key", "item_id"], "left_semi")
            .groupBy("doc_id", "text_key", "item_id").agg(F.max(F.col("shared") / F.col("n_item")).alias("containment"))
            .select("doc_id", "item_id", "containment", "text_key"))


def without_benchmark(docs: DataFrame, items: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """The documents that contain no benchmark item."""
    bad = stored(contained_items(docs, items, threshold, size).select(F.col("text_key").alias("bad_key")).distinct(), "contaminated")
    return docs.join(bad, F.xxhash64("text") == bad["bad_key"], "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``benchmark`` item contained in a document of ``documents``."""
    return contained_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")).drop("text_key")
