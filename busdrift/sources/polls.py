"""Landed poll files: reading, scanning and selecting a day.

A landed poll is one poller response wrapped in an envelope with its poll time and
stop code.  Polls are read either from a Parquet table of landed files or from the
JSON Lines envelopes the landing job writes; both come out with the ``POLLS`` schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busdrift.functions.timeparse import base_name, resolve_poll_time
from busdrift.sources import schemas


def read_polls(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of landed polls with the explicit nested schema."""
    return spark.read.schema(schemas.POLLS).parquet(path)


def read_envelopes(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """Read landed JSON envelopes as polls.

    ``file_mtime`` is the envelope's request time, or the file's modification time
    for envelopes without one.  With ``day``, only the ``date=day`` partition is read.
    Fields of an unexpected type read as NULL.
    """
    df = spark.read.schema(schemas.ENVELOPE).json(path)
    if day is not None:
        df = df.where(F.col("date") == day)
    landed = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return df.select(
        "source_file", "ingestion_timestamp", "bus_stop_code",
        F.coalesce(F.col("requested_at").try_cast("timestamp_ntz"), landed).alias("file_mtime"),
        "data")


def _raw_polls(documents: DataFrame, day: str | None) -> DataFrame:
    name = F.col("_metadata.file_name")
    return documents.where(name.startswith(day or "") & name.endswith(".json")).select(
        name.alias("source_file"), "ingestion_timestamp", "bus_stop_code",
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_mtime"), "data")


RAW_OPTIONS = {"multiLine": "true", "recursiveFileLookup": "true"}


def read_raw_folder(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """Read a poller's raw folder: one JSON document per file, named by poll time, over as
    many lines as it likes.  With ``day``, only files whose name starts with it are read."""
    return _raw_polls(spark.read.schema(schemas.RAW_POLL).options(**RAW_OPTIONS).json(path), day)


def stream_raw_folder(spark: SparkSession, path: str, max_file_age: str = "36500d") -> DataFrame:
    """The same folder as a stream of polls; no file is too old unless ``max_file_age`` says so."""
    return _raw_polls(spark.readStream.schema(schemas.RAW_POLL).options(maxFileAge=max_file_age, **RAW_OPTIONS).json(path), None)


def fallback_time(as_of: str | None) -> Column:
    """Time used for polls whose own time cannot be read.

    A given ``as_of`` ('YYYY-MM-DD HH:MM:SS' local) is used as is; without one, the
    file's landing time stands in for the clock at processing.
    """
    if as_of is None:
        return F.col("file_mtime")
    return F.lit(as_of).cast("timestamp_ntz")


def with_poll_time(polls: DataFrame, as_of: str | None = None) -> DataFrame:
    """Add ``fetch_timestamp``, ``date`` and ``time_source`` to landed polls."""
    fetch_timestamp, time_source = resolve_poll_time(
        F.col("ingestion_timestamp"), F.col("source_file"), fallback_time(as_of))
    return (polls.withColumn("fetch_timestamp", fetch_timestamp)
            .withColumn("time_source", time_source)
            .withColumn("date", F.substring("fetch_timestamp", 1, 10)))


def snapshot_scan(polls: DataFrame, as_of: str | None = None) -> DataFrame:
    """One row per landed poll with its resolved time, where it came from and the
    number of services it lists (0 when the payload or its list is missing)."""
    return with_poll_time(polls, as_of).select(
        "source_file", "bus_stop_code", "file_mtime", "fetch_timestamp", "date",
        "time_source",
        F.coalesce(F.array_size("data.Services"), F.lit(0)).cast("long").alias("service_count"))


def select_day(polls: DataFrame, day: str) -> DataFrame:
    """Poll files of ``day`` by file name, as the daily run lists them.

    The base name must start with ``day`` and end with '.json' (case-sensitive); the
    envelope's own date plays no part.
    """
    name = base_name(F.col("source_file"))
    return polls.where(name.startswith(day) & name.endswith(".json")).select(
        "source_file", "bus_stop_code", "ingestion_timestamp", "file_mtime")
