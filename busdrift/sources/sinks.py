"""Writers for the stored tables.

Tables are written partitioned by date with dynamic partition overwrite, so a run
replaces exactly the dates it writes and leaves every other date (and, on empty
input, everything) untouched.  Reading back always uses the explicit schema, so
stop codes keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from busdrift.session import run_folder


def write_by_date(df: DataFrame, path: str, fmt: str = "parquet",
                  partition_cols: tuple[str, ...] = ("date",), **options) -> None:
    """Overwrite only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).options(**options).format(fmt).save(path))


def write_kpis(kpis: DataFrame, path: str) -> None:
    """Replace the dates present in ``kpis``, each in few files: rows are gathered by date
    first, and Spark splits dates that are too large for one task."""
    write_by_date(kpis.hint("rebalance", "date"), path)


def append_by_date(df: DataFrame, path: str, partition_cols: tuple[str, ...] = ("date",)) -> None:
    """Append rows, partitioned by date."""
    df.write.mode("append").partitionBy(*partition_cols).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet", **options) -> DataFrame:
    """Read a stored table with its explicit schema, columns in schema order."""
    df = spark.read.schema(schema).options(**options).format(fmt).load(path)
    return df.select(*schema.fieldNames())


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it read back.

    Several uses then share one computation, and Spark knows the table's real size, by
    which it chooses between a broadcast and a shuffle join.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write an unpartitioned Parquet table, replacing it."""
    df.write.mode("overwrite").parquet(path)
