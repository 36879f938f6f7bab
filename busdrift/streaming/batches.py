"""Tables that streaming batches add to.

A batch stores its rows under ``date=D/batch_id=N``, so running it again replaces what it
stored.  A day polled every two minutes gets hundreds of small folders that way.  As soon
as a date has ``MERGE_AFTER`` loose ones, they are copied together to
``_merged/date=D/upto=N``, and readers take the merged folders and the loose ones after
them.  A merged folder counts once its writer has marked it complete, so a merge that was
interrupted is simply made again.

Loose folders that were merged are not read any more.  They are left where they are, for
the storage's own retention rule to remove.  A table belongs to one stream: batch ids must
not start again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busdrift.sources.sinks import write_by_date

MERGE_AFTER = 32


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern``, on whatever file system it names."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(jpath)
    return [s.getPath().toString() for s in statuses or []]


def _number(path: str, key: str) -> int:
    return int(path.rsplit(f"/{key}=", 1)[1].split("/")[0])


def folders(spark: SparkSession, table: str, date: str) -> tuple[list[str], list[str]]:
    """The merged folders of a date and the loose ones that came after them, oldest first."""
    merged = sorted((_number(p, "upto"), p.removesuffix("/_SUCCESS"))
                    for p in _found(spark, f"{table}/_merged/date={date}/upto=*/_SUCCESS"))
    last = merged[-1][0] if merged else -1
    loose = sorted((_number(p, "batch_id"), p) for p in _found(spark, f"{table}/date={date}/batch_id=*"))
    return [p for _, p in merged], [p for n, p in loose if n > last]


def add_batch(rows: DataFrame, table: str, batch_id: int, order: list[str]) -> list[str]:
    """Store the rows of a batch and return the dates they have, merging where it is due.

    Files are sorted by ``order``, so that reads of a few keys skip most row groups.
    ``rows`` is computed once: whoever needs it again reads it back with ``read_batch``.
    """
    order = [c for c in order if c != "date"]
    numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    write_by_date(numbered.sortWithinPartitions("date", *order), table, partition_cols=("date", "batch_id"))
    spark, kept = rows.sparkSession, T.StructType([f for f in rows.schema if f.name != "date"])
    dates = sorted(p.rsplit("/date=", 1)[1].split("/")[0] for p in _found(spark, f"{table}/date=*/batch_id={batch_id}"))
    for date in dates:
        loose = folders(spark, table, date)[1]
        if len(loose) >= MERGE_AFTER:
            (spark.read.schema(kept).parquet(*loose).hint("rebalance").sortWithinPartitions(*order)
             .write.mode("overwrite").parquet(f"{table}/_merged/date={date}/upto={_number(loose[-1], 'batch_id')}"))
    return dates


def read_batch(spark: SparkSession, table: str, schema: T.StructType, dates: list[str], batch_id: int) -> DataFrame:
    """The rows that a batch stored under ``dates``."""
    paths = [f"{table}/date={d}/batch_id={batch_id}" for d in dates]
    return spark.read.schema(schema).option("basePath", table).parquet(*paths).select(*schema.fieldNames())


def dates_of(spark: SparkSession, table: str) -> list[str]:
    """The dates that a table has, in order."""
    return sorted(p.rsplit("/date=", 1)[1] for p in _found(spark, f"{table}/date=*"))


def read_dates(spark: SparkSession, table: str, schema: T.StructType, dates: list[str] | None = None) -> DataFrame:
    """Rows of some dates, or of all, in the columns of ``schema``; no other date is listed."""
    if dates is None:
        dates = dates_of(spark, table)
    merged, loose = (sum(found, []) for found in zip(*(folders(spark, table, d) for d in dates))) if dates else ([], [])
    parts = [spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.fieldNames())
             for base, paths in ((f"{table}/_merged", merged), (table, loose)) if paths]
    if not parts:
        return spark.createDataFrame([], schema)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
