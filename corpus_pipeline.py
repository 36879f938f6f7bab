"""From raw documents to training batches.

Bad text goes first, so that nothing later spends work on it.  Passages repeated from
earlier documents are cut out, then near-duplicate documents and documents that hold
benchmark items go, and what is left is packed into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busdrift.llm import bag_minhash, decontamination, line_alignment, packing, quality
from busdrift.llm.storage import read, stored


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.accepted(docs, quality.train_on_labels(docs, read(spark, tables_dir, "labels")))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing left go."""
    cut = line_alignment.without_repeated_blocks(docs)
    left = cut.where("removed_lines = 0 OR trim(text) != ''")
    n_chars = F.when(F.col("removed_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", n_chars).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate class."""
    return bag_minhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.without_benchmark(docs, read(spark, tables_dir, "benchmark"))


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign every sequence of every document to a training batch."""
    return packing.packed(docs)


STAGES = [
    ("quality", keep_good_text),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written before the next reads it."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
