"""Jobs that look at the whole network: outages, past timetables and journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busdrift.operators.outages import STOP_DAY, quiet_stretches, service_spans, shared_outages as outages_of
from busdrift.operators.reachability import reachable
from busdrift.operators.service_hours import stop_timetable
from busdrift.operators.timetable_versions import gate_by_version
from busdrift.plans import sql_fragments as q
from busdrift.plans.core import polls_table, snapshots_of
from busdrift.plans.service_hours import routes_table
from busdrift.sources.polls import snapshot_scan
from busdrift.sources.sinks import stored


def shared_outages(spark: SparkSession, tables_dir: str, gap_minutes: float = 5, min_pct: float = 10) -> DataFrame:
    """When ``min_pct`` percent of the stops or more went unpolled at once: a failing poller,
    rather than trouble at single stops."""
    polls = stored(snapshot_scan(polls_table(spark, tables_dir)).select(
        *STOP_DAY, F.col("fetch_timestamp").cast("timestamp_ntz").alias("at")).distinct(), "poll_times")
    last = F.lit(polls.agg(F.max("at")).first()[0]).cast("timestamp_ntz")
    timetable = stored(stop_timetable(routes_table(spark, tables_dir)), "stop_timetable")
    spans = stored(service_spans(polls.select(*STOP_DAY).distinct(), timetable, None, last), "service_spans")
    gaps = stored(quiet_stretches(spans, polls, gap_minutes), "poll_gaps")
    return outages_of(spans, gaps, min_pct)


def timetable_gate_replay(spark: SparkSession, tables_dir: str, pages: DataFrame) -> DataFrame:
    """The service-hours verdict of every past poll, by the timetable in force at that moment.

    ``pages`` holds every fetch of every timetable page.
    """
    polls = snapshot_scan(polls_table(spark, tables_dir)).select("bus_stop_code", "fetch_timestamp").distinct()
    return gate_by_version(stored(polls, "distinct_polls"), pages)


def reachable_stops(spark: SparkSession, tables_dir: str, origin: str = "47011", max_minutes: float = 60) -> DataFrame:
    """Every stop within ``max_minutes`` by bus from ``origin``, waits included."""
    return reachable(routes_table(spark, tables_dir), snapshots_of(polls_table(spark, tables_dir)), origin, max_minutes)


_W = q.window_sql("d.date")


def quiet_sql(source: str, minutes: int) -> str:
    """CTE ``quiet``: stretches over ``minutes`` without a time of CTE ``source`` (date, stop,
    ts), within the spans of CTE ``spans``."""
    return f"""
points AS (
  SELECT DISTINCT date, bus_stop_code, ts, e FROM {source} JOIN spans USING (date, bus_stop_code) WHERE ts BETWEEN s AND e
  UNION ALL SELECT date, bus_stop_code, s, e FROM spans),
quiet AS (
  SELECT *, coalesce(back_at, e) AS quiet_to
  FROM (SELECT *, lead(ts) OVER (PARTITION BY date, bus_stop_code ORDER BY ts) AS back_at FROM points)
  WHERE coalesce(back_at, e) > ts + INTERVAL {minutes} MINUTE)"""


SHARED_OUTAGES_SQL = f"""WITH {q.POLL_TIME}, {q.STOP_TIMETABLE},
seen AS (SELECT DISTINCT date, bus_stop_code, CAST(fetch_timestamp AS TIMESTAMP) AS ts FROM scan),
spans AS (
  SELECT date, bus_stop_code, greatest(w_start, CAST(CAST(date AS DATE) AS TIMESTAMP)) AS s,
    least(w_end, CAST(CAST(date AS DATE) + 1 AS TIMESTAMP), (SELECT max(ts) FROM seen)) AS e
  FROM (SELECT d.*, {_W['window_start']} AS w_start, {_W['window_end']} AS w_end
        FROM (SELECT DISTINCT date, bus_stop_code FROM seen) d JOIN stop_tt USING (bus_stop_code))
  WHERE w_start IS NOT NULL AND greatest(w_start, CAST(CAST(date AS DATE) AS TIMESTAMP)) <
    least(w_end, CAST(CAST(date AS DATE) + 1 AS TIMESTAMP), (SELECT max(ts) FROM seen))),
counted AS (SELECT date, count(*) AS stops FROM spans GROUP BY date),{quiet_sql('seen', 5)},
moments AS (SELECT DISTINCT date, ts AS t FROM quiet UNION SELECT date, quiet_to FROM quiet),
levels AS (
  SELECT m.date, t, lead(t) OVER (PARTITION BY m.date ORDER BY t) AS until, stops,
    (SELECT count(*) FROM quiet q WHERE q.date = m.date AND q.ts <= t AND t < q.quiet_to) AS in_gap
  FROM moments m JOIN counted c ON c.date = m.date),
flagged AS (SELECT *, in_gap > 0 AND 100 * in_gap >= 10 * stops AS hit FROM levels),
numbered AS (SELECT *, count(*) FILTER (WHERE NOT hit) OVER (PARTITION BY date ORDER BY t) AS n FROM flagged),
outages AS (
  SELECT date, min(t) AS outage_start, max(until) AS outage_end, any_value(stops) AS stops, max(in_gap) AS peak_stops
  FROM numbered WHERE hit GROUP BY date, n)
SELECT date, outage_start, outage_end, CAST(stops AS BIGINT) AS stops,
  (SELECT count(DISTINCT bus_stop_code) FROM quiet q
   WHERE q.date = o.date AND q.ts < outage_end AND q.quiet_to > outage_start) AS stops_hit,
  CAST(peak_stops AS BIGINT) AS peak_stops
FROM outages o"""

_V = q.window_sql("p.fetch_timestamp")
TIMETABLE_GATE_REPLAY_SQL = f"""WITH {q.POLL_TIME},
p AS (SELECT DISTINCT bus_stop_code, fetch_timestamp, CAST(fetch_timestamp AS TIMESTAMP) AS ts FROM scan),
moments AS (SELECT DISTINCT ts FROM p),
in_force AS (
  SELECT ts, page_skip, fetched_at, value
  FROM (SELECT ts, page_skip, fetched_at, value, rank() OVER (PARTITION BY ts, page_skip ORDER BY fetched_at DESC) AS r
        FROM moments JOIN route_pages ON fetched_at <= ts)
  WHERE r = 1),
latest AS (SELECT ts, max(fetched_at) AS timetable_at FROM in_force GROUP BY ts),
wanted AS (SELECT DISTINCT bus_stop_code FROM p),
tt AS (
  SELECT ts, r.BusStopCode AS bus_stop_code,
    {', '.join(f"min({q.hhmm_minutes(f'r.{d}_FirstBus')}) AS {d}_first, max({q.hhmm_minutes(f'r.{d}_LastBus')}) AS {d}_last" for d in ('WD', 'SAT', 'SUN'))}
  FROM (SELECT ts, unnest(value) AS r FROM in_force) WHERE r.BusStopCode IN (SELECT bus_stop_code FROM wanted)
  GROUP BY ts, r.BusStopCode),
w AS (
  SELECT p.bus_stop_code, p.fetch_timestamp, p.ts, {_V['window_start'].replace('p.fetch_timestamp', 'substr(p.fetch_timestamp, 1, 10)')} AS window_start,
    {_V['window_end'].replace('p.fetch_timestamp', 'substr(p.fetch_timestamp, 1, 10)')} AS window_end
  FROM p LEFT JOIN tt ON tt.ts = p.ts AND tt.bus_stop_code = p.bus_stop_code)
SELECT bus_stop_code, fetch_timestamp, timetable_at, window_start, window_end,
  coalesce(w.ts BETWEEN window_start AND window_end, false) AS in_window
FROM w LEFT JOIN latest ON latest.ts = w.ts"""
