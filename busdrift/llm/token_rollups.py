"""Token totals by source, language and tokenizer version, kept current by deltas.

Changes to the corpus arrive in batches.  A change carries the document's image before
and after: an insert has no image before, a delete none after, a revision both.  Each
batch is summed to one signed row per group and appended to the store; the totals are
the sums over all batches, so no batch reads an older one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "tokenizer"]
SCHEMA = "batch_id string, attempt string, source string, lang string, tokenizer string, documents long, tokens long"


def image(n_tokens: str = "n_tokens"):
    """A document as the rollups see it, made from its columns."""
    return F.struct("source", "lang", "tokenizer", F.col(n_tokens).alias("n_tokens"))


def signed(changes: DataFrame) -> DataFrame:
    """The deltas of a batch: per group, the change in documents and in tokens.

    ``changes`` has the structs ``before`` and ``after``, each null or with source, lang,
    tokenizer and n_tokens.  A null in source, lang or tokenizer is a group of its own; a
    null count adds no tokens.
    """
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("i")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("i")))
    rows = changes.select(F.explode(sides).alias("c")).where("c.i IS NOT NULL").select("c.sign", "c.i.*")
    return (rows.groupBy(*GROUP).agg(F.sum("sign").cast("long").alias("documents"),
                                     F.coalesce(F.sum(F.col("sign") * F.col("n_tokens")), F.lit(0)).alias("tokens"))
            .where("documents != 0 OR tokens != 0"))


def commit(store: str, batch_id: str, changes: DataFrame) -> None:
    """Append a batch's deltas to the store; committing it again changes nothing.

    A commit writes one small file, which appears whole or not at all.  Readers count
    one attempt of every batch, so a retry after a lost answer is harmless.
    """
    rows = signed(changes).select(F.lit(batch_id).alias("batch_id"), F.lit(uuid.uuid4().hex).alias("attempt"), *GROUP, "documents", "tokens")
    rows.coalesce(1).write.mode("append").parquet(store)


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Current ``documents`` and ``tokens`` of every group that still has any."""
    deltas = spark.read.schema(SCHEMA).parquet(store)
    counted = deltas.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return (deltas.join(counted, ["batch_id", "attempt"], "left_semi")
            .groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 OR tokens != 0"))
