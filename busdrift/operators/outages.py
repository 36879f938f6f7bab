"""Quiet stretches of stops within their service hours, and outages that many stops share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busdrift.operators.service_hours import window_columns
from busdrift.sources.sinks import stored

STOP_DAY = ["date", "bus_stop_code"]


def minutes(n: float) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(round(n * 60)).cast("decimal(18,6)"))


def service_spans(stop_days: DataFrame, timetable: DataFrame, earliest: Column | None, latest: Column) -> DataFrame:
    """The service time of each (date, stop), from ``start`` to ``end``.

    That is the buffered window of the stop's timetable, cut to the date itself and to the
    time from ``earliest`` to ``latest``.  Stop-days without any have no row.
    """
    day = F.col("date").cast("date")
    windows = window_columns(day)
    start = F.greatest(windows[3], day.cast("timestamp_ntz"), *([] if earliest is None else [earliest]))
    end = F.least(windows[4], F.date_add(day, 1).cast("timestamp_ntz"), latest)
    both = windows[3].isNotNull() & windows[4].isNotNull()
    return stop_days.join(timetable, "bus_stop_code").where(both).select(
        *STOP_DAY, start.alias("start"), end.alias("end")).where("start < end")


def quiet_stretches(spans: DataFrame, signs: DataFrame, longer_than: float) -> DataFrame:
    """Stretches of a span with no sign for more than ``longer_than`` minutes.

    ``signs`` has date, bus_stop_code and the time ``at``.  A stretch runs from a sign or
    the start of the span (``quiet_from``) to the next sign or the end of the span
    (``quiet_to``); ``back_at`` is the sign that ends it, if one does.
    """
    inside = signs.distinct().join(spans, STOP_DAY).where("at BETWEEN start AND end")
    points = inside.select(*STOP_DAY, "at", "end").unionByName(spans.select(*STOP_DAY, F.col("start").alias("at"), "end"))
    following = F.lead("at").over(Window.partitionBy(*STOP_DAY).orderBy("at"))
    return (points.withColumn("back_at", following)
            .select(*STOP_DAY, F.col("at").alias("quiet_from"), F.coalesce("back_at", "end").alias("quiet_to"), "back_at")
            .where(F.col("quiet_to") > F.col("quiet_from") + minutes(longer_than)))


def shared_outages(spans: DataFrame, gaps: DataFrame, min_pct: float) -> DataFrame:
    """Longest stretches of a date in which ``min_pct`` percent of its stops are in a gap.

    Starts and ends of gaps are counted per second before they are put in order, so a date
    has at most 86,401 rows there, however many stops it has.
    """
    stops = spans.groupBy("date").agg(F.count("*").alias("stops"))
    edges = F.array(F.struct(F.col("quiet_from").alias("at"), F.lit(1).alias("step")),
                    F.struct(F.col("quiet_to").alias("at"), F.lit(-1).alias("step")))
    steps = gaps.select("date", F.inline(edges)).groupBy("date", "at").agg(F.sum("step").alias("step"))
    in_order = Window.partitionBy("date").orderBy("at")
    level = (steps.select("date", "at", F.lead("at").over(in_order).alias("until"), F.sum("step").over(in_order).alias("in_gap"))
             .join(stops, "date")
             .withColumn("out", (F.col("in_gap") > 0) & (F.col("in_gap") * 100 >= F.col("stops") * min_pct)))
    begins = F.col("out") & ~F.coalesce(F.lag("out").over(in_order), F.lit(False))
    outages = stored(
        level.withColumn("begins", begins.cast("int")).withColumn("number", F.sum("begins").over(in_order)).where("out")
        .groupBy("date", "number", "stops")
        .agg(F.min("at").alias("outage_start"), F.max("until").alias("outage_end"), F.max("in_gap").alias("peak_stops")), "outages")
    hit = (gaps.join(outages, "date").where("quiet_from < outage_end AND quiet_to > outage_start")
           .groupBy("date", "outage_start").agg(F.count_distinct("bus_stop_code").alias("stops_hit")))
    return outages.join(hit, ["date", "outage_start"]).select(
        "date", "outage_start", "outage_end", "stops", "stops_hit", "peak_stops")
