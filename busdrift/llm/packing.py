"""Training batches of documents of similar length.

A batch is padded to its longest sequence, so sequences are sorted into length buckets.
The bucket boundaries come from dynamic programming over the histogram of all lengths
and make the padding as small as that number of buckets allows.  Inside each bucket,
batches fill a budget of tokens, padding included.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busdrift.llm import tokens
from busdrift.llm.storage import read, stored

MAX_TOKENS, BUCKETS, BATCH_TOKENS = 4096, 16, 65_536
SHARD_ROWS = 20_000


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` upper bounds that minimise the padding of all sequences.

    ``lengths`` are distinct and ascending.  ``cost[j]`` is the least number of padded
    tokens of the first j lengths; the best start of the last bucket never moves back as
    j grows, so each bucket more takes about n log n steps.
    """
    n = len(lengths)
    upto = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    starts = []
    for _ in range(min(buckets, n)):
        now, start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        now[0] = 0
        spans = [(1, n, 0, n - 1)]
        while spans:
            low, high, first, last = spans.pop()
            if low > high:
                continue
            mid = (low + high) // 2
            i = np.arange(first, min(last, mid - 1) + 1)
            padded = cost[i] + (upto[mid] - upto[i]) * lengths[mid - 1]
            best = int(np.argmin(padded))
            now[mid], start[mid] = padded[best], i[best]
            spans += [(low, mid - 1, first, int(i[best])), (mid + 1, high, int(i[best]), last)]
        cost = now
        starts.append(start)
    bounds, end = [], n
    for start in reversed(starts):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = int(start[end])
    return bounds[::-1]


def pack(sequences: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Add ``bucket`` (the padded length) and ``batch`` to sequences with ``n_tokens``.

    The histogram that comes to the driver has one row per length, so lengths must be
    bounded, as those of ``cut`` are.  Large buckets are numbered in shards of about
    ``SHARD_ROWS`` rows, of which each may leave one batch part full.  Sequences without tokens get no
    bucket and no batch.
    """
    histogram = sorted(sequences.where("n_tokens > 0").groupBy("n_tokens").count().collect())
    lengths, counts = (np.array([r[k] for r in histogram], np.int64) for k in (0, 1))
    bounds = best_boundaries(lengths, counts, buckets) if histogram else []
    if not bounds:
        return sequences.withColumns({"bucket": F.lit(None).cast("long"), "batch": F.lit(None).cast("string")})
    rows = np.bincount(np.searchsorted(bounds, lengths), counts, len(bounds))
    shards = F.element_at(F.array(*[F.lit(int(r // SHARD_ROWS) + 1) for r in rows]), F.col("__b"))
    keys = [F.xxhash64(*sequences.columns), *[F.col(c) for c in sequences.columns]]
    # Sequences without tokens are spread as well, though their numbers are not used.
    place = F.row_number().over(Window.partitionBy("__b", "__s").orderBy(*keys)) - 1
    bucket = F.element_at(F.array(*[F.lit(b) for b in bounds]), F.col("__b")).cast("long")
    numbered = (sequences
                .withColumn("__b", sum((F.col("n_tokens") > b).cast("int") for b in bounds) + 1)
                .withColumn("__s", F.pmod(keys[0], shards)).withColumn("__n", place)
                .withColumn("bucket", F.when(F.col("n_tokens") > 0, bucket)))
    number = F.floor(F.col("__n") / F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket"))))
    return numbered.withColumn("batch", F.when(F.col("bucket").isNotNull(), F.concat_ws("-", "bucket", "__s", number))).drop("__b", "__s", "__n")


def cut(lengths: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Split documents of more than ``max_tokens`` tokens into consecutive sequences:
    ``first_token`` is where each begins."""
    begin = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n_tokens") - 1, F.lit(0)), F.lit(max_tokens).cast("long")))
    return (lengths.withColumnRenamed("n_tokens", "__all").withColumn("n_tokens", F.col("__all"))
            .withColumn("first_token", begin)
            .withColumn("n_tokens", F.least(F.col("__all") - F.col("first_token"), F.lit(max_tokens))).drop("__all"))


def packed(docs: DataFrame, tokenizer: str = tokens.ENGLISH, max_tokens: int = MAX_TOKENS,
           buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Every sequence of every document with its place in the training batches.

    Columns: doc_id, first_token, n_tokens, bucket, batch.  Repeated rows are packed as
    often as they occur; null and empty texts give one row without bucket and batch.
    """
    lengths = stored(tokens.token_lengths(docs, ["doc_id"], tokenizer), "token_lengths")
    return (pack(cut(lengths, max_tokens), buckets, batch_tokens)
            .select("doc_id", "first_token", "n_tokens", "bucket", "batch"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of ``documents`` packed into length-bucketed training batches."""
    return packed(read(spark, tables_dir, "documents"))
