"""Timetables as they stood at any moment in the past.

Route pages are fetched again and again.  The timetable in force at a moment holds, for
each page, its latest fetch until then.  Successive fetches mostly repeat each other, so a
stop's timetable is kept as a few spans of time in which it did not change, and polls are
matched to the span they fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busdrift.config import DAY_TYPES
from busdrift.operators.service_hours import stop_timetable, window_columns
from busdrift.sources.sinks import stored

FIRSTS, LASTS = [f"{d}_first" for d in DAY_TYPES], [f"{d}_last" for d in DAY_TYPES]


def page_spans(pages: DataFrame) -> DataFrame:
    """Per page and stop, the spans in which the page gave the stop the same times."""
    next_fetch = F.lead("fetched_at").over(Window.partitionBy("page_skip").orderBy("fetched_at"))
    fetches = pages.select("page_skip", "fetched_at").distinct().withColumn("until", next_fetch)
    rows = pages.select("page_skip", "fetched_at", F.inline("value"))
    times = stop_timetable(rows, "page_skip", "fetched_at").drop("route_rows").join(fetches, ["page_skip", "fetched_at"])
    by_fetch = Window.partitionBy("page_skip", "bus_stop_code").orderBy("fetched_at")
    same = F.lag("until").over(by_fetch).eqNullSafe(F.col("fetched_at"))
    for c in FIRSTS + LASTS:
        same = same & F.lag(c).over(by_fetch).eqNullSafe(F.col(c))
    return (times.withColumn("new", (~same).cast("int")).withColumn("span", F.sum("new").over(by_fetch))
            .groupBy("page_skip", "bus_stop_code", "span", *FIRSTS, *LASTS)
            .agg(F.min("fetched_at").alias("since"), F.max_by("until", "fetched_at").alias("until")))


def timetable_spans(pages: DataFrame) -> DataFrame:
    """Per stop, the times in force from ``since`` to before ``until`` (NULL: still)."""
    spans = stored(page_spans(pages), "page_spans")
    cuts = spans.select("bus_stop_code", F.explode(F.array("since", "until")).alias("from")).where("from IS NOT NULL").distinct()
    cuts = cuts.withColumn("to", F.lead("from").over(Window.partitionBy("bus_stop_code").orderBy("from")))
    return (cuts.join(spans, "bus_stop_code").where("since <= from AND (until IS NULL OR from < until)")
            .groupBy("bus_stop_code", F.col("from").alias("since"), F.col("to").alias("until"))
            .agg(*[F.min(c).alias(c) for c in FIRSTS], *[F.max(c).alias(c) for c in LASTS]))


def latest_fetch(times: DataFrame, pages: DataFrame) -> DataFrame:
    """For each distinct ``fetch_timestamp``, when the newest page in force was fetched.

    Times are put in order within their date, which holds at most one per second; what
    earlier dates leave behind is carried over by date.
    """
    at = F.col("fetch_timestamp").cast("timestamp_ntz")
    polls = times.select("fetch_timestamp", at.alias("at"), F.lit(None).cast("timestamp_ntz").alias("fetched_at"))
    fetches = pages.select(F.lit(None).cast("string").alias("fetch_timestamp"), F.col("fetched_at").alias("at"), "fetched_at")
    both = polls.unionByName(fetches).distinct().withColumn("day", F.col("at").cast("date"))
    by_day = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("day").agg(F.max("fetched_at").alias("last")).select("day", F.max("last").over(by_day).alias("carried"))
    so_far = F.max("fetched_at").over(Window.partitionBy("day").orderBy("at"))
    return both.withColumn("so_far", so_far).where("fetch_timestamp IS NOT NULL").join(days, "day").select(
        "fetch_timestamp", F.coalesce("so_far", "carried").alias("timetable_at"))


def gate_by_version(polls: DataFrame, pages: DataFrame) -> DataFrame:
    """Each distinct poll with the window that the timetable in force gave its stop.

    ``polls`` has bus_stop_code and fetch_timestamp.
    """
    spans = stored(timetable_spans(pages), "timetable_spans")
    at = F.col("fetch_timestamp").cast("timestamp_ntz")
    fetched = stored(latest_fetch(polls.select("fetch_timestamp").distinct(), pages), "latest_fetches")
    windows = window_columns(at.cast("date"))
    in_force = (polls["bus_stop_code"] == spans["bus_stop_code"]) & (at >= spans["since"]) & (
        spans["until"].isNull() | (at < spans["until"]))
    return polls.join(spans, in_force, "left").drop(spans["bus_stop_code"]).join(fetched, "fetch_timestamp", "left").select(
        "bus_stop_code", "fetch_timestamp", "timetable_at", windows[3], windows[4]).withColumn(
        "in_window", F.coalesce(at.between(F.col("window_start"), F.col("window_end")), F.lit(False)))
