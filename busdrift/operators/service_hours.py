"""Service hours from route timetables, and the gate that keeps polls inside them.

Route pages are concatenated into route rows.  Per stop, the earliest valid first bus
and the latest valid last bus of each day type give the stop's timetable; placed on
a date and buffered they give that date's service window.  A poll passes the gate if
its time lies inside the window of its stop on its own calendar date.

The per-stop timetable has one row per stop of the network.  It is stored before it
meets the polls, so Spark knows its size in bytes: a small one is broadcast, which keeps
a heavily polled stop from landing in one join task, a large one is joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busdrift.config import DAY_TYPES, POST_MINUTES, PRE_MINUTES
from busdrift.functions.categories import day_type
from busdrift.functions.timeparse import hhmm_minutes
from busdrift.sources.sinks import stored

ROUTE_FIELDS = ["ServiceNo", "Operator", "Direction", "StopSequence", "BusStopCode",
                "Distance", "WD_FirstBus", "WD_LastBus", "SAT_FirstBus", "SAT_LastBus",
                "SUN_FirstBus", "SUN_LastBus"]
TIME_FIELDS = [f"{d}_{e}" for d in DAY_TYPES for e in ("FirstBus", "LastBus")]


def route_rows(pages: DataFrame) -> DataFrame:
    """One row per element of every page's ``value``; repeated pages repeat rows."""
    return pages.select("page_skip", F.inline("value")).select("page_skip", *ROUTE_FIELDS)


def stop_timetable(routes: DataFrame, *keys: str) -> DataFrame:
    """Per stop (and ``keys``, if given): route row count and, per day type, earliest valid
    first bus and latest valid last bus in minutes after midnight (each taken independently)."""
    aggs = [F.count(F.lit(1)).alias("route_rows")]
    for d in DAY_TYPES:
        aggs += [F.min(hhmm_minutes(F.col(f"{d}_FirstBus"))).alias(f"{d}_first"),
                 F.max(hhmm_minutes(F.col(f"{d}_LastBus"))).alias(f"{d}_last")]
    return routes.groupBy(*keys, F.col("BusStopCode").alias("bus_stop_code")).agg(*aggs)


def _pick(dt: Column, suffix: str) -> Column:
    expr = None
    for d in DAY_TYPES:
        expr = (F.when(dt == d, F.col(f"{d}_{suffix}")) if expr is None
                else expr.when(dt == d, F.col(f"{d}_{suffix}")))
    return expr


def _at(date: Column, minutes: Column) -> Column:
    return date.cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), minutes.cast("int"))


def window_columns(date: Column, pre_minutes: int = PRE_MINUTES,
                   post_minutes: int = POST_MINUTES) -> list[Column]:
    """Window of a stop-timetable row on ``date``: day_type, first and last bus
    minutes (both NULL if either is), buffered window_start and window_end."""
    dt = day_type(date)
    first, last = _pick(dt, "first"), _pick(dt, "last")
    both = first.isNotNull() & last.isNotNull()
    first = F.when(both, first)
    last = F.when(both, last)
    return [dt.alias("day_type"), first.alias("first_bus_minutes"),
            last.alias("last_bus_minutes"),
            _at(date, first - pre_minutes).alias("window_start"),
            _at(date, last + post_minutes).alias("window_end")]


def service_windows(routes: DataFrame, start_date: str, end_date: str,
                    pre_minutes: int = PRE_MINUTES, post_minutes: int = POST_MINUTES) -> DataFrame:
    """One row per stop found in the routes and per date from start_date to end_date."""
    dates = F.sequence(F.lit(start_date).cast("date"), F.lit(end_date).cast("date"))
    per_day = stop_timetable(routes).select("*", F.explode(dates).alias("date"))
    return per_day.select(
        "bus_stop_code", "date", *window_columns(F.col("date"), pre_minutes, post_minutes),
        "route_rows")


def window_anomalies(windows: DataFrame) -> DataFrame:
    """Stop-days with route rows whose window is missing or ends before it starts."""
    reason = (F.when(F.col("window_start").isNull() | F.col("window_end").isNull(), "no_window")
              .when(F.col("window_end") < F.col("window_start"), "inverted"))
    return (windows.where(F.col("route_rows") > 0).withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("bus_stop_code", "date", "day_type", "reason", "window_start",
                    "window_end", "route_rows"))


def gate_polls(timed: DataFrame, routes: DataFrame, start_date: str | None = None,
               end_date: str | None = None, pre_minutes: int = PRE_MINUTES,
               post_minutes: int = POST_MINUTES, poll_time: Column | None = None) -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``in_window`` to polls with resolved times.

    A poll is in its window if its stop has a window on the poll's own calendar date
    (within the optional date range) and window_start <= poll time <= window_end.
    The poll time is ``fetch_timestamp`` unless ``poll_time`` (a TIMESTAMP_NTZ
    column) is given.
    """
    timetable = stored(stop_timetable(routes), "stop_timetable")
    poll_ts = (F.col("fetch_timestamp").cast("timestamp_ntz") if poll_time is None
               else poll_time)
    poll_date = poll_ts.cast("date")
    joined = timed.join(timetable, "bus_stop_code", "left")
    in_range = F.lit(True)
    if start_date is not None:
        in_range = in_range & (poll_date >= F.lit(start_date).cast("date"))
    if end_date is not None:
        in_range = in_range & (poll_date <= F.lit(end_date).cast("date"))
    w = window_columns(poll_date, pre_minutes, post_minutes)
    start = F.when(in_range & F.col("route_rows").isNotNull(), w[3])
    end = F.when(in_range & F.col("route_rows").isNotNull(), w[4])
    return joined.select(
        *timed.columns, start.alias("window_start"), end.alias("window_end"),
        F.coalesce((poll_ts >= start) & (poll_ts <= end), F.lit(False)).alias("in_window"))


def time_status(value: Column) -> Column:
    """valid, dash ('-' after stripping white space), empty (NULL or blank) or invalid."""
    stripped = F.regexp_replace(value, r"^\s+|\s+\z", "")
    return (F.when(hhmm_minutes(value).isNotNull(), "valid")
            .when(value.isNull() | (stripped == ""), "empty")
            .when(stripped == "-", "dash").otherwise("invalid"))


def stack_time_fields(routes: DataFrame) -> DataFrame:
    """One row per route row and timetable column: BusStopCode, field, value."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))
                      for f in TIME_FIELDS])
    return routes.select("BusStopCode", "ServiceNo", "Operator", F.inline(pairs))


def route_time_audit(routes: DataFrame) -> DataFrame:
    return (stack_time_fields(routes)
            .groupBy(F.col("BusStopCode").alias("bus_stop_code"), "field",
                     time_status(F.col("value")).alias("status"))
            .agg(F.count(F.lit(1)).alias("rows")))


def stop_service_counts(routes: DataFrame) -> DataFrame:
    """Per stop and day type: route rows, services with a valid first bus, and
    services marked as not running ('-')."""
    per_type = F.array(*[F.struct(F.lit(d).alias("day_type"),
                                  F.col(f"{d}_FirstBus").alias("first_bus"))
                         for d in DAY_TYPES])
    stacked = routes.select("BusStopCode", "ServiceNo", "Operator", F.inline(per_type))
    svc = F.struct("ServiceNo", "Operator")
    first = F.col("first_bus")
    return stacked.groupBy(F.col("BusStopCode").alias("bus_stop_code"), "day_type").agg(
        F.count(F.lit(1)).alias("route_rows"),
        F.count_distinct(F.when(hhmm_minutes(first).isNotNull(), svc)).alias("services"),
        F.count_distinct(F.when(time_status(first) == "dash", svc)).alias("no_service"))


def service_timetable(routes: DataFrame) -> DataFrame:
    """Per (stop, service, operator): earliest valid first and latest valid last bus of
    each day type, taken independently."""
    aggs = []
    for d in DAY_TYPES:
        aggs += [F.min(hhmm_minutes(F.col(f"{d}_FirstBus"))).alias(f"{d}_first"),
                 F.max(hhmm_minutes(F.col(f"{d}_LastBus"))).alias(f"{d}_last")]
    return routes.groupBy(F.col("BusStopCode").alias("bus_stop_code"),
                          F.col("ServiceNo").alias("service_no"),
                          F.col("Operator").alias("operator")).agg(*aggs)


def pick_day_type(dt: Column, suffix: str) -> Column:
    """The ``{day_type}_{suffix}`` column for each row's day type."""
    return _pick(dt, suffix)
