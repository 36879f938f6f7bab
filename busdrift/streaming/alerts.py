"""Alerts for stops that fall silent while they should be served.

A stop gives a sign of life when a poll with bus predictions lands in good time.  Every
stop's silences are judged against the newest sign of any stop, so an alert appears with
the next batch of files, whichever stops they are from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from busdrift.operators.observations import SLOT_NAMES
from busdrift.operators.outages import minutes, quiet_stretches, service_spans
from busdrift.operators.service_hours import stop_timetable
from busdrift.session import checkpoint_root
from busdrift.sources import schemas
from busdrift.sources.polls import with_poll_time
from busdrift.sources.sinks import read_table, stored, write_kpis
from busdrift.streaming.batches import add_batch, dates_of, read_dates
from busdrift.streaming.jobs import KEEP_ALL, _run, read_poll_stream

SIGNS = T.StructType([T.StructField("date", schemas.S), T.StructField("bus_stop_code", schemas.S), T.StructField("at", schemas.NTZ)])
ALERTS = T.StructType([T.StructField("bus_stop_code", schemas.S), *[T.StructField(c, schemas.NTZ) for c in ("silent_from", "alert_at", "back_at")],
                       T.StructField("date", schemas.S)])


def _has_predictions() -> Column:
    """Whether a poll gives any observation: a slot with an arrival time."""
    found = F.lit(False)
    for name in SLOT_NAMES:
        found = found | F.coalesce(F.exists(f"data.Services.{name}.EstimatedArrival", lambda eta: F.coalesce(eta != "", F.lit(False))), F.lit(False))
    return found


def signs_of_life(polls: DataFrame, silent_minutes: float, as_of: str | None = None) -> DataFrame:
    """When each stop delivered predictions: the landing times of polls that have some and
    landed at most ``silent_minutes`` after they were made."""
    fresh = F.col("file_mtime") <= F.col("fetch_timestamp").cast("timestamp_ntz") + minutes(silent_minutes)
    return with_poll_time(polls, as_of).where(fresh & _has_predictions()).select(
        F.col("file_mtime").cast("date").cast("string").alias("date"), "bus_stop_code", F.col("file_mtime").alias("at")).distinct()


def silence_batch(routes: DataFrame, store: str, alerts: str, silent_minutes: float = 10, as_of: str | None = None):
    """The work of one batch of ``start_silence_alerts``; safe to run twice.

    A batch moves the newest sign on, which can prolong silences of the dates it has and
    of the last date before them; those dates' alerts are judged again and replaced.
    """
    spark = routes.sparkSession
    checkpoint_root(spark)
    timetable = stored(stop_timetable(routes), "stop_timetable")

    def each(batch: DataFrame, batch_id: int) -> None:
        signs = signs_of_life(batch, silent_minutes, as_of).persist()
        try:
            touched = add_batch(signs, f"{store}/signs", batch_id, ["bus_stop_code"])
            if not touched:
                return
            first = signs.groupBy("bus_stop_code").agg(F.min("at").alias("at")).withColumn("date", F.lit("first"))
            add_batch(stored(_earlier(first, f"{store}/stops"), "new_stops"), f"{store}/stops", batch_id, ["bus_stop_code"])
        finally:
            signs.unpersist()
        known = dates_of(spark, f"{store}/signs")
        dates = sorted({*touched, *[d for d in known if d < min(touched)][-1:]})
        last = F.lit(read_dates(spark, f"{store}/signs", SIGNS, known[-1:]).agg(F.max("at")).first()[0]).cast("timestamp_ntz")
        stops = read_dates(spark, f"{store}/stops", SIGNS).groupBy("bus_stop_code").agg(F.min("at").alias("watched_from"))
        days = stops.select("*", F.explode(F.array(*map(F.lit, dates))).alias("date"))
        spans = stored(service_spans(days, timetable, F.col("watched_from"), last), "watched")
        quiet = quiet_stretches(spans, read_dates(spark, f"{store}/signs", SIGNS, dates), silent_minutes)
        write_kpis(quiet.select("bus_stop_code", F.col("quiet_from").alias("silent_from"),
                                (F.col("quiet_from") + minutes(silent_minutes)).alias("alert_at"), "back_at", "date"), alerts)

    return each


def _earlier(first: DataFrame, table: str) -> DataFrame:
    """First signs of stops that were not known, or not so early."""
    known = read_dates(first.sparkSession, table, SIGNS).groupBy("bus_stop_code").agg(F.min("at").alias("known"))
    return first.join(known, "bus_stop_code", "left").where("known IS NULL OR at < known").select(*SIGNS.fieldNames())


def start_silence_alerts(spark: SparkSession, source: str, routes: DataFrame, store: str, alerts: str, checkpoint: str,
                         silent_minutes: float = 10, fmt: str = "parquet", as_of: str | None = None,
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         max_file_age: str = KEEP_ALL) -> StreamingQuery:
    """Keep a table of silences: stops in service without predictions for ``silent_minutes``.

    A stop is watched from its first sign of life to the newest sign of any stop, within
    its service window of each date.  ``back_at`` is filled when the stop is heard again.
    Files must be read in landing order.
    """
    each = silence_batch(routes, store, alerts, silent_minutes, as_of)
    return _run(read_poll_stream(spark, source, fmt, max_files_per_trigger, max_file_age), each, checkpoint, available_now)


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """One row per silence, by stop and start."""
    return read_table(spark, alerts, ALERTS).drop("date")
