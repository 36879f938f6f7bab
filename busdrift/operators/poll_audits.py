"""Audits of the landed polls themselves: coverage, gaps, repeats and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busdrift.functions.categories import load_category
from busdrift.functions.rounding import as_value, seconds_between, seconds_to_hundredths
from busdrift.functions.timeparse import eta_form
from busdrift.sources.sinks import stored


def _distinct_polls(scan: DataFrame) -> DataFrame:
    """Distinct poll times per stop and day, each with its number of landed rows and the
    gap since the previous one."""
    distinct = scan.groupBy("date", "bus_stop_code", F.col("fetch_timestamp").cast("timestamp_ntz").alias("poll")).agg(
        F.count("*").alias("landed"))
    w = Window.partitionBy("date", "bus_stop_code").orderBy("poll")
    return distinct.withColumn("prev_poll", F.lag("poll").over(w)).withColumn(
        "gap_s", seconds_between(F.col("poll"), F.col("prev_poll")))


def poll_coverage(scan: DataFrame) -> DataFrame:
    return _distinct_polls(scan).groupBy("date", "bus_stop_code").agg(
        F.sum("landed").alias("landed_rows"), F.count("*").alias("distinct_polls"),
        (F.sum("landed") - F.count("*")).alias("repeated_rows"),
        F.min("poll").alias("first_poll"), F.max("poll").alias("last_poll"),
        as_value(seconds_to_hundredths(F.max("gap_s"))).alias("max_gap_minutes"))


def poll_gaps(scan: DataFrame, gap_minutes: float = 5) -> DataFrame:
    gaps = _distinct_polls(scan).where(F.col("gap_s") > F.lit(gap_minutes * 60))
    return gaps.select(
        "date", "bus_stop_code", F.col("prev_poll").alias("gap_start"),
        F.col("poll").alias("gap_end"),
        as_value(seconds_to_hundredths(F.col("gap_s"))).alias("gap_minutes_actual"))


def duplicate_polls(scan_with_data: DataFrame) -> DataFrame:
    """Polls of a stop landed more than once, and whether all copies carry equal data.

    The repeated polls are found without reading payloads; only theirs are then compared,
    with map-side partial aggregation, so a poll landed very many times stays cheap.
    """
    repeated = stored(scan_with_data.groupBy(F.col("bus_stop_code").alias("_stop"), F.col("fetch_timestamp").alias("_time")).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("distinct_files"))
        .where(F.col("copies") > 1), "repeated_polls")
    copies = scan_with_data.join(repeated, F.col("bus_stop_code").eqNullSafe(F.col("_stop"))
                                 & F.col("fetch_timestamp").eqNullSafe(F.col("_time")))
    g = copies.groupBy("bus_stop_code", "fetch_timestamp", "copies", "distinct_files").agg(
        F.count("data").alias("_nn"), F.min("data").alias("_lo"), F.max("data").alias("_hi"))
    same = ((F.col("_nn") == 0)
            | ((F.col("_nn") == F.col("copies")) & F.col("_lo").eqNullSafe(F.col("_hi"))))
    return g.select(
        "bus_stop_code", "fetch_timestamp", "copies", "distinct_files", same.alias("same_payload"))


def late_landings(scan: DataFrame, close_hours: float = 3) -> DataFrame:
    """Files that landed after their day closed (close_hours after the next midnight)."""
    close = (F.date_add(F.col("date").cast("date"), 1).cast("timestamp_ntz")
             + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(round(close_hours * 60)))))
    late = scan.withColumn("_close", close).where(F.col("file_mtime") > F.col("_close"))
    return late.select(
        "source_file", "bus_stop_code", "date", "fetch_timestamp", "file_mtime",
        F.floor(seconds_between(F.col("file_mtime"), F.col("_close")) / 60).cast("long")
        .alias("lateness_minutes"))


def eta_format_audit(obs: DataFrame) -> DataFrame:
    return obs.groupBy("date", "bus_stop_code",
                       eta_form(F.col("estimated_arrival_str")).alias("eta_form")).agg(
        F.count(F.lit(1)).alias("observations"))


def load_code_audit(obs: DataFrame) -> DataFrame:
    return obs.groupBy("date", "operator", "load").agg(
        F.count(F.lit(1)).alias("observations")).select(
        "date", "operator", "load", load_category(F.col("load")).alias("load_category"),
        "observations")
