"""Intermediate tables of the corpus jobs.

A job that uses a result more than once writes it as Parquet under the session's
shared checkpoint folder and reads it back.  That cuts the lineage (a lost executor
costs no recomputation of earlier steps) and tells Spark the table's real size, from
which it chooses between broadcast and shuffle joins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from busdrift.sources.sinks import stored

__all__ = ["read", "stored"]


def read(spark, tables_dir: str, name: str) -> DataFrame:
    """One of the corpus tables, ``tables_dir/name.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
