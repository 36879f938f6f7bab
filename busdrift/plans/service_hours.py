"""Jobs over route timetables and the service-hours gate.

Without explicit dates, windows are built for every date from the first to the last
date on which a poll was made, which is the span the gate needs.  A poll whose clock was
far out adds no dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busdrift.config import MAX_LANDING_DAYS
from busdrift.functions.categories import day_type
from busdrift.functions.rounding import as_value, pct_hundredths
from busdrift.operators import service_hours as sh
from busdrift.operators.kpis import daily_kpis as kpis_of
from busdrift.operators.matching import match_snapshots
from busdrift.operators.observations import KPI_SLOT_FIELDS, observations
from busdrift.operators.snapshots import snapshot_view
from busdrift.plans import sql_fragments as q
from busdrift.plans.core import snapshots_of, polls_table, store_kpis
from busdrift.session import run_folder
from busdrift.sources.polls import snapshot_scan, with_poll_time
from busdrift.sources.routes import read_route_pages
from busdrift.sources.sinks import read_table, write_table

WINDOWS = T.StructType([
    T.StructField("bus_stop_code", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("day_type", T.StringType()),
    T.StructField("first_bus_minutes", T.LongType()),
    T.StructField("last_bus_minutes", T.LongType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("route_rows", T.LongType())])


def routes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sh.route_rows(read_route_pages(spark, f"{tables_dir}/route_pages.parquet"))


def poll_date_span(spark: SparkSession, tables_dir: str) -> tuple[str | None, str | None]:
    """First and last date on which polls were made (two scalars of one aggregate).

    A poll dated after its file landed, or over ``MAX_LANDING_DAYS`` before, comes from a
    clock that was wrong; it does not stretch the span.
    """
    landed, made = F.col("file_mtime").cast("date"), F.col("date").cast("date")
    row = (snapshot_scan(polls_table(spark, tables_dir))
           .where(made.between(F.date_sub(landed, MAX_LANDING_DAYS), landed))
           .agg(F.min("date").alias("d0"), F.max("date").alias("d1")).first())
    return row["d0"], row["d1"]


def route_pages_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All route rows of all fetched timetable pages, repeats kept."""
    return routes_table(spark, tables_dir)


def service_window_table(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                         end_date: str | None = None, pre_minutes: int = sh.PRE_MINUTES,
                         post_minutes: int = sh.POST_MINUTES, out: str | None = None) -> DataFrame:
    """Each stop's buffered service window per date, written as a table."""
    if start_date is None or end_date is None:
        span = poll_date_span(spark, tables_dir)
        start_date, end_date = start_date or span[0], end_date or span[1]
    out = out or run_folder(spark, "service_window_table")
    windows = sh.service_windows(routes_table(spark, tables_dir), start_date, end_date,
                                 pre_minutes, post_minutes)
    write_table(windows, out)
    return read_table(spark, out, WINDOWS)


def service_window_anomalies(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                             end_date: str | None = None) -> DataFrame:
    """Stop-days whose window is missing or inverted, so the gate drops all their polls."""
    return sh.window_anomalies(service_window_table(spark, tables_dir, start_date, end_date))


def route_time_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timetable times per stop and column by status: valid, dash, empty, invalid."""
    return sh.route_time_audit(routes_table(spark, tables_dir))


def stop_service_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services timetabled at each stop per day type."""
    return sh.stop_service_counts(routes_table(spark, tables_dir))


def gated_polls(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                end_date: str | None = None, as_of: str | None = None) -> DataFrame:
    """Landed polls with resolved time and their window verdict."""
    timed = with_poll_time(polls_table(spark, tables_dir), as_of)
    return sh.gate_polls(timed, routes_table(spark, tables_dir), start_date, end_date)


def poll_service_gate(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                      end_date: str | None = None) -> DataFrame:
    """For every distinct poll of a stop: inside its buffered window on its own date?"""
    distinct = snapshot_scan(polls_table(spark, tables_dir)).select(
        "bus_stop_code", "fetch_timestamp", "date").distinct()
    return sh.gate_polls(distinct, routes_table(spark, tables_dir), start_date, end_date).select(
        "bus_stop_code", "fetch_timestamp", "window_start", "window_end", "in_window")


def gate_pass_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stop and day: distinct polls inside and outside the window."""
    gate = poll_service_gate(spark, tables_dir)
    return (gate.groupBy(F.substring("fetch_timestamp", 1, 10).alias("date"), "bus_stop_code")
            .agg(F.count(F.lit(1)).alias("polls"),
                 F.count_if(F.col("in_window")).alias("in_window"))
            .withColumn("pct_in_window",
                        as_value(pct_hundredths(F.col("in_window"), F.col("polls")))))


def gated_daily_kpis(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                     end_date: str | None = None, out: str | None = None) -> DataFrame:
    """Daily KPIs from only the polls made inside their stop's service window."""
    gated = gated_polls(spark, tables_dir, start_date, end_date).where("in_window")
    kpis = kpis_of(match_snapshots(snapshots_of(gated)))
    return store_kpis(spark, kpis, out or run_folder(spark, "gated_daily_kpis"))


def observed_service_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last predicted bus of each service at a stop per day, beside the
    timetable's first and last bus for that day type."""
    snaps = snapshot_view(snapshots_of(polls_table(spark, tables_dir)))
    seen = (snaps.where(F.col("bus1_eta").isNotNull())
            .groupBy("date", "bus_stop_code", "service_no", "operator")
            .agg(F.min("fetch_timestamp_ts").alias("observed_first"),
                 F.max("fetch_timestamp_ts").alias("observed_last")))
    tt = sh.service_timetable(routes_table(spark, tables_dir))
    joined = seen.join(tt, ["bus_stop_code", "service_no", "operator"], "left")
    dt = F.col("date").cast("date")
    return joined.select(
        "date", "bus_stop_code", "service_no", "operator", "observed_first", "observed_last",
        sh.pick_day_type(day_type(dt), "first").alias("timetable_first_minutes"),
        sh.pick_day_type(day_type(dt), "last").alias("timetable_last_minutes"))


def unrouted_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services seen at a stop that the timetable does not place there."""
    snaps = snapshot_view(snapshots_of(polls_table(spark, tables_dir)))
    seen = snaps.groupBy("bus_stop_code", "service_no", "operator").agg(
        F.count(F.lit(1)).alias("snapshots"), F.min("date").alias("first_date"))
    routed = routes_table(spark, tables_dir).select(
        F.col("BusStopCode").alias("bus_stop_code"), F.col("ServiceNo").alias("service_no"),
        F.col("Operator").alias("operator")).distinct()
    return seen.join(routed, ["bus_stop_code", "service_no", "operator"], "left_anti")


def silent_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed services that never showed a predicted bus at a polled stop on a day."""
    polls = polls_table(spark, tables_dir)
    polled = snapshot_scan(polls).select("date", "bus_stop_code").distinct()
    routed = routes_table(spark, tables_dir).select(
        F.col("BusStopCode").alias("bus_stop_code"), F.col("ServiceNo").alias("service_no"),
        F.col("Operator").alias("operator")).distinct()
    expected = polled.join(routed, "bus_stop_code")
    seen = observations(polls, slot_fields=KPI_SLOT_FIELDS).select(
        "date", "bus_stop_code", "service_no", "operator").distinct()
    cond = [expected[c].eqNullSafe(seen[c]) for c in ("date", "bus_stop_code", "service_no",
                                                       "operator")]
    return expected.join(seen, cond, "left_anti").select(
        "date", "bus_stop_code", "service_no", "operator")


_W = q.window_sql("dates.date")
ROUTE_PAGES_SCAN_SQL = f"""WITH {q.ROUTES}
SELECT * FROM route_flat"""

SERVICE_WINDOW_TABLE_SQL = f"""WITH {q.POLL_TIME}, {q.POLL_SPAN}, {q.STOP_TIMETABLE}
SELECT bus_stop_code, dates.date, {_W['day_type']} AS day_type,
  {_W['first_bus_minutes']} AS first_bus_minutes, {_W['last_bus_minutes']} AS last_bus_minutes,
  {_W['window_start']} AS window_start, {_W['window_end']} AS window_end, route_rows
FROM stop_tt, dates"""

SERVICE_WINDOW_ANOMALIES_SQL = f"""WITH w AS ({SERVICE_WINDOW_TABLE_SQL})
SELECT bus_stop_code, date, day_type,
  CASE WHEN window_start IS NULL OR window_end IS NULL THEN 'no_window' ELSE 'inverted' END AS reason,
  window_start, window_end, route_rows
FROM w WHERE route_rows > 0 AND (window_start IS NULL OR window_end IS NULL OR window_end < window_start)"""

_STATUS = ("CASE WHEN {v} IS NOT NULL AND " + q.hhmm_minutes("{v}") + " IS NOT NULL THEN 'valid' "
           "WHEN {v} IS NULL OR regexp_full_match({v}, '\\s*') THEN 'empty' "
           "WHEN regexp_full_match({v}, '\\s*-\\s*') THEN 'dash' ELSE 'invalid' END")
_FIELDS = ["WD_FirstBus", "WD_LastBus", "SAT_FirstBus", "SAT_LastBus", "SUN_FirstBus",
           "SUN_LastBus"]

ROUTE_TIME_AUDIT_SQL = f"""WITH {q.ROUTES},
stacked AS (
  SELECT BusStopCode, x.f AS field, x.v AS value
  FROM (SELECT BusStopCode, unnest([{", ".join(f"{{'f': '{f}', 'v': {f}}}" for f in _FIELDS)}]) AS x
        FROM route_flat))
SELECT BusStopCode AS bus_stop_code, field, {_STATUS.replace('{v}', 'value')} AS status,
  CAST(count(*) AS BIGINT) AS rows
FROM stacked GROUP BY ALL"""

STOP_SERVICE_COUNTS_SQL = f"""WITH {q.ROUTES},
stacked AS (
  SELECT BusStopCode, ServiceNo, Operator, x.d AS day_type, x.v AS first_bus
  FROM (SELECT *, unnest([{{'d': 'WD', 'v': WD_FirstBus}}, {{'d': 'SAT', 'v': SAT_FirstBus}},
                          {{'d': 'SUN', 'v': SUN_FirstBus}}]) AS x FROM route_flat))
SELECT BusStopCode AS bus_stop_code, day_type, CAST(count(*) AS BIGINT) AS route_rows,
  CAST(count(DISTINCT CASE WHEN {q.hhmm_minutes('first_bus')} IS NOT NULL
        THEN {{'s': ServiceNo, 'o': Operator}} END) AS BIGINT) AS services,
  CAST(count(DISTINCT CASE WHEN regexp_full_match(first_bus, '\\s*-\\s*')
        THEN {{'s': ServiceNo, 'o': Operator}} END) AS BIGINT) AS no_service
FROM stacked GROUP BY ALL"""

POLL_SERVICE_GATE_SQL = f"""WITH {q.POLL_TIME}{q.GATE}
SELECT DISTINCT bus_stop_code, fetch_timestamp, window_start, window_end, in_window FROM gate"""

GATE_PASS_RATES_SQL = f"""WITH g AS ({POLL_SERVICE_GATE_SQL})
SELECT substr(fetch_timestamp, 1, 10) AS date, bus_stop_code, CAST(count(*) AS BIGINT) AS polls,
  CAST(count(*) FILTER (WHERE in_window) AS BIGINT) AS in_window,
  {q.PCT('count(*) FILTER (WHERE in_window)', 'count(*)')} AS pct_in_window
FROM g GROUP BY ALL"""

GATED_DAILY_KPIS_SQL = f"""WITH {q.POLL_TIME}{q.GATE},
gated AS (SELECT * FROM gate WHERE in_window){q.matched_from('gated')}{q.DAILY_KPI_CTE}
SELECT * FROM kpis"""

_SVC_TT = q.ROUTES + f""",
svc_tt AS (
  SELECT BusStopCode AS bus_stop_code, ServiceNo AS service_no, Operator AS operator,
    min({q.hhmm_minutes('WD_FirstBus')}) AS WD_first, max({q.hhmm_minutes('WD_LastBus')}) AS WD_last,
    min({q.hhmm_minutes('SAT_FirstBus')}) AS SAT_first, max({q.hhmm_minutes('SAT_LastBus')}) AS SAT_last,
    min({q.hhmm_minutes('SUN_FirstBus')}) AS SUN_first, max({q.hhmm_minutes('SUN_LastBus')}) AS SUN_last
  FROM route_flat GROUP BY ALL)"""

OBSERVED_SERVICE_HOURS_SQL = f"""WITH {q.SNAPSHOTS}, {_SVC_TT},
seen AS (
  SELECT date, bus_stop_code, service_no, operator, min(fetch_timestamp_ts) AS observed_first,
    max(fetch_timestamp_ts) AS observed_last
  FROM snaps WHERE bus1_eta_h IS NOT NULL GROUP BY ALL)
SELECT seen.date, seen.bus_stop_code, seen.service_no, seen.operator, observed_first, observed_last,
  {q.pick('seen.date', 'first')} AS timetable_first_minutes,
  {q.pick('seen.date', 'last')} AS timetable_last_minutes
FROM seen LEFT JOIN svc_tt ON seen.bus_stop_code = svc_tt.bus_stop_code
  AND seen.service_no = svc_tt.service_no AND seen.operator = svc_tt.operator"""

UNROUTED_SERVICES_SQL = f"""WITH {q.SNAPSHOTS}, {q.ROUTES}
SELECT bus_stop_code, service_no, operator, CAST(count(*) AS BIGINT) AS snapshots,
  min(date) AS first_date
FROM snaps s
WHERE NOT EXISTS (SELECT 1 FROM route_flat r WHERE r.BusStopCode = s.bus_stop_code
                  AND r.ServiceNo = s.service_no AND r.Operator = s.operator)
GROUP BY ALL"""

SILENT_SERVICES_SQL = f"""WITH {q.SNAPSHOTS}, {q.ROUTES},
polled AS (SELECT DISTINCT date, bus_stop_code FROM scan),
routed AS (SELECT DISTINCT BusStopCode AS bus_stop_code, ServiceNo AS service_no,
           Operator AS operator FROM route_flat)
SELECT p.date, p.bus_stop_code, r.service_no, r.operator
FROM polled p JOIN routed r ON p.bus_stop_code = r.bus_stop_code
WHERE NOT EXISTS (SELECT 1 FROM snaps s WHERE s.date = p.date
  AND s.bus_stop_code = p.bus_stop_code AND s.service_no IS NOT DISTINCT FROM r.service_no
  AND s.operator IS NOT DISTINCT FROM r.operator)"""
