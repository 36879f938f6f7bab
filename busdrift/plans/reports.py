"""Summary, ranking and audit jobs over the core chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busdrift.operators import reports as r
from busdrift.operators.chains import prediction_errors, trip_chains
from busdrift.operators.kpis import SHORT_MEASURES, report_order
from busdrift.operators.observations import KPI_SLOT_FIELDS, observations
from busdrift.operators.snapshots import dedup_observations
from busdrift.plans import sql_fragments as q
from busdrift.plans.core import snapshots_of, kpis_from_polls, matched_of, polls_table
from busdrift.plans.service_hours import route_pages_scan
from busdrift.sources.polls import read_polls


def _matched(spark, tables_dir):
    return matched_of(polls_table(spark, tables_dir))


def _snaps(spark, tables_dir):
    return snapshots_of(polls_table(spark, tables_dir))


def _kpis(spark, tables_dir):
    return kpis_from_polls(polls_table(spark, tables_dir))


def operator_week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each operator's delay and punctuality changed from week to week."""
    later = read_polls(spark, f"{tables_dir}/later_polls.parquet")
    return r.operator_weeks(matched_of(polls_table(spark, tables_dir).unionByName(later)))


def stop_headway_regularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether buses bunch at a stop in an hour of the day, or are merely few."""
    return r.headway_regularity(_snaps(spark, tables_dir))


def route_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where along its route each service loses or makes up time."""
    return r.delays_along_routes(_matched(spark, tables_dir), route_pages_scan(spark, tables_dir))


def service_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each service per day across all the stops where it was polled."""
    return r.service_daily(_matched(spark, tables_dir))


def network_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One network-wide line per day."""
    return r.network_daily(_matched(spark, tables_dir))


def stop_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stop per day over all its services."""
    return r.stop_daily(_matched(spark, tables_dir))


def operator_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each operator per day across its stops and services."""
    return r.operator_daily(_matched(spark, tables_dir))


def weekly_service_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each service at each stop per calendar week from Monday."""
    return r.weekly_service(_matched(spark, tables_dir))


def hourly_wait_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each service at each stop by hour of the day (matched over the whole day)."""
    return r.hourly_profile(_matched(spark, tables_dir))


def punctuality_by_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each service at each stop on weekdays, Saturdays and Sundays."""
    return r.by_day_type(_matched(spark, tables_dir))


def crowding_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crowding shares per stop, day type and hour over the whole period."""
    return r.crowding_by_hour(_snaps(spark, tables_dir))


def worst_delay_services(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per day, the k stop-service combinations with the highest average delay."""
    return r.worst_delay(_kpis(spark, tables_dir), k)


def most_crowded_stops(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per day, the k stops whose buses were most often heavily loaded."""
    return r.most_crowded(stop_daily_kpis(spark, tables_dir), k)


def kpi_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in delay and punctuality since the previous day a series was polled."""
    return r.day_over_day(_kpis(spark, tables_dir))


def rolling_punctuality(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Seven-day moving punctuality and delay per series, weighted by snapshots."""
    return r.rolling(_kpis(spark, tables_dir), days)


def kpi_preview(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """The first rows of the daily KPIs in report order, with their position."""
    first = _kpis(spark, tables_dir).orderBy(*report_order()).limit(rows)
    w = Window.orderBy(*report_order())
    return first.withColumn("position", F.row_number().over(w).cast("long"))


def rollover_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and day: rollovers, vanished buses, drift at the caps, early buses."""
    return r.rollover_counts(_matched(spark, tables_dir))


def drift_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-bus capped drift in one-minute bins per operator and day."""
    return r.drift_histogram(_matched(spark, tables_dir))


def drift_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift against how far ahead the bus was expected, per operator."""
    return r.drift_by_horizon(_matched(spark, tables_dir))


def bus_bunching(spark: SparkSession, tables_dir: str, gap_minutes: float = 1.0) -> DataFrame:
    """Polls whose next two buses were predicted to arrive almost together."""
    return r.bunching(_snaps(spark, tables_dir), gap_minutes)


def headway_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap between the next two buses per series and day."""
    return r.headways(_snaps(spark, tables_dir))


def slot_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each of the three slots carried a readable prediction."""
    return r.slot_fill(_snaps(spark, tables_dir))


def monitored_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of predicted buses tracked live, per operator and day."""
    return r.monitored_share(dedup_observations(observations(polls_table(spark, tables_dir))))


def dedup_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations and files the duplicate rule removes per stop and day."""
    obs = observations(polls_table(spark, tables_dir), slot_fields=KPI_SLOT_FIELDS)
    return r.dedup_impact(obs, dedup_observations(obs, full=False))


def wait_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile wait for the next bus per stop and day."""
    return r.wait_quantiles(_snaps(spark, tables_dir))


def approx_active_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of series and stops that showed a bus each day."""
    return r.active_series(_snaps(spark, tables_dir))


_SHORT = q.kpi_select(SHORT_MEASURES)
_M = f"WITH {q.MATCHED}\n"

SERVICE_DAILY_KPIS_SQL = _M + f"""SELECT date, service_no, operator,
  CAST(count(DISTINCT bus_stop_code) AS BIGINT) AS stops, {_SHORT}
FROM matched GROUP BY date, service_no, operator"""

NETWORK_DAILY_KPIS_SQL = _M + f"""SELECT date, CAST(count(DISTINCT bus_stop_code) AS BIGINT) AS stops,
  CAST(count(DISTINCT {{'s': bus_stop_code, 'n': service_no, 'o': operator}}) AS BIGINT) AS series,
  {_SHORT}
FROM matched GROUP BY date"""

STOP_DAILY_KPIS_SQL = _M + f"""SELECT date, bus_stop_code,
  CAST(count(DISTINCT {{'n': service_no, 'o': operator}}) AS BIGINT) AS services, {_SHORT}
FROM matched GROUP BY date, bus_stop_code"""

OPERATOR_DAILY_KPIS_SQL = _M + f"""SELECT date, operator,
  CAST(count(DISTINCT service_no) AS BIGINT) AS services,
  CAST(count(DISTINCT bus_stop_code) AS BIGINT) AS stops, {_SHORT}
FROM matched GROUP BY date, operator"""

WEEKLY_SERVICE_KPIS_SQL = _M + f"""SELECT CAST(CAST(date AS DATE) - CAST(isodow(CAST(date AS DATE)) - 1 AS INTEGER) AS DATE) AS week_start,
  bus_stop_code, service_no, operator, CAST(count(DISTINCT date) AS BIGINT) AS days, {_SHORT}
FROM matched GROUP BY ALL"""

HOURLY_WAIT_PROFILE_SQL = _M + f"""SELECT date, bus_stop_code, service_no, operator,
  CAST(substr(fetch_timestamp, 12, 2) AS BIGINT) AS hour, {_SHORT}
FROM matched GROUP BY ALL"""

PUNCTUALITY_BY_DAY_TYPE_SQL = _M + f"""SELECT bus_stop_code, service_no, operator,
  {q.day_type('date')} AS day_type, CAST(count(DISTINCT date) AS BIGINT) AS days, {_SHORT}
FROM matched GROUP BY ALL"""


def _slot_count(code: int) -> str:
    return "sum(" + " + ".join(f"(CASE WHEN bus{i}_load_code = {code} THEN 1 ELSE 0 END)"
                               for i in (1, 2, 3)) + ")"


CROWDING_BY_HOUR_SQL = f"""WITH {q.SNAPSHOTS}
SELECT bus_stop_code, {q.day_type('date')} AS day_type,
  CAST(substr(fetch_timestamp, 12, 2) AS BIGINT) AS hour, CAST(3 * count(*) AS BIGINT) AS slots,
  {q.PCT(_slot_count(3), '3 * count(*)')} AS pct_heavy_load,
  {q.PCT(_slot_count(2), '3 * count(*)')} AS pct_medium_load,
  {q.PCT(_slot_count(1), '3 * count(*)')} AS pct_light_load,
  {q.PCT(f"3 * count(*) - {_slot_count(3)} - {_slot_count(2)} - {_slot_count(1)}", '3 * count(*)')} AS pct_unknown_load
FROM snaps GROUP BY ALL"""

_K = f"WITH {q.MATCHED}{q.DAILY_KPI_CTE}\n"

WORST_DELAY_SERVICES_SQL = _K + """SELECT date, rank, bus_stop_code, service_no, operator,
  avg_delay_minutes, pct_on_time, num_snapshots
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY avg_delay_minutes DESC NULLS LAST,
        bus_stop_code ASC NULLS LAST, service_no ASC NULLS LAST, operator ASC NULLS LAST) AS BIGINT) AS rank
      FROM kpis) WHERE rank <= 10"""

MOST_CROWDED_STOPS_SQL = f"""WITH s AS ({STOP_DAILY_KPIS_SQL})
SELECT date, rank, bus_stop_code, pct_heavy_load, pct_medium_load, num_snapshots
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY pct_heavy_load DESC NULLS LAST,
        pct_medium_load DESC NULLS LAST, bus_stop_code ASC NULLS LAST) AS BIGINT) AS rank FROM s)
WHERE rank <= 10"""

_H = "CAST(round({c} * 100) AS BIGINT)"
KPI_DAY_OVER_DAY_SQL = _K + f"""SELECT date, bus_stop_code, service_no, operator,
  lag(date) OVER w AS prev_date,
  {q.V(f"({_H.format(c='avg_delay_minutes')} - lag({_H.format(c='avg_delay_minutes')}) OVER w)")} AS delta_avg_delay_minutes,
  {q.V(f"({_H.format(c='pct_on_time')} - lag({_H.format(c='pct_on_time')}) OVER w)")} AS delta_pct_on_time
FROM kpis WINDOW w AS (PARTITION BY bus_stop_code, service_no, operator ORDER BY date)"""

ROLLING_PUNCTUALITY_SQL = _K + f"""SELECT date, bus_stop_code, service_no, operator, window_days,
  window_snapshots, {q.MEAN('p', 'window_snapshots')} AS rolling_pct_on_time,
  {q.MEAN('d', 'window_snapshots')} AS rolling_avg_delay_minutes
FROM (SELECT *, CAST(count(*) OVER w AS BIGINT) AS window_days,
        CAST(sum(num_snapshots) OVER w AS BIGINT) AS window_snapshots,
        sum({_H.format(c='pct_on_time')} * num_snapshots) OVER w AS p,
        sum({_H.format(c='avg_delay_minutes')} * num_snapshots) OVER w AS d
      FROM kpis WINDOW w AS (PARTITION BY bus_stop_code, service_no, operator
        ORDER BY CAST(date AS DATE) RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))"""

KPI_PREVIEW_SQL = _K + """SELECT *, CAST(row_number() OVER (ORDER BY date ASC NULLS FIRST,
    service_no ASC NULLS FIRST, operator ASC NULLS FIRST, bus_stop_code ASC NULLS FIRST) AS BIGINT) AS position
FROM kpis ORDER BY position LIMIT 20"""

ROLLOVER_COUNTS_SQL = _M + """SELECT date, bus_stop_code, service_no, operator,
  CAST(count(*) AS BIGINT) AS snapshots, CAST(sum(rollover_shift_1) AS BIGINT) AS rollovers,
  CAST(count(*) FILTER (WHERE expected1_h IS NOT NULL AND bus1_eta_h IS NULL) AS BIGINT) AS vanished,
  CAST(count(*) FILTER (WHERE drift1_h > 1000) AS BIGINT) AS capped_high,
  CAST(count(*) FILTER (WHERE drift1_h < -1000) AS BIGINT) AS capped_low,
  CAST(count(*) FILTER (WHERE capped1_h < -200) AS BIGINT) AS early
FROM matched GROUP BY ALL"""

DRIFT_HISTOGRAM_SQL = _M + f"""SELECT date, operator, bin, rows,
  {q.PCT('rows', 'sum(rows) OVER (PARTITION BY date, operator)')} AS share
FROM (SELECT date, operator, CAST(floor(capped1_h / 100) AS BIGINT) AS bin,
        CAST(count(*) AS BIGINT) AS rows
      FROM matched WHERE capped1_h IS NOT NULL GROUP BY ALL)"""

DRIFT_BY_HORIZON_SQL = _M + f"""SELECT operator, horizon, CAST(count(*) AS BIGINT) AS rows,
  {q.MEAN('sum(abs(drift1_h))', 'count(*)')} AS mean_abs_drift,
  {q.MEAN('sum(drift1_h)', 'count(*)')} AS mean_drift
FROM (SELECT *, CAST(floor(expected1_h / 500) * 5 AS BIGINT) AS horizon FROM matched
      WHERE expected1_h IS NOT NULL AND drift1_h IS NOT NULL)
GROUP BY operator, horizon"""

_S = f"WITH {q.SNAPSHOTS}\n"
_PAIR = "bus1_eta_h IS NOT NULL AND bus2_eta_h IS NOT NULL"
BUS_BUNCHING_SQL = _S + f"""SELECT date, bus_stop_code, service_no, operator,
  CAST(count(*) FILTER (WHERE {_PAIR}) AS BIGINT) AS pairs,
  CAST(count(*) FILTER (WHERE {_PAIR} AND bus2_eta_h - bus1_eta_h <= 100) AS BIGINT) AS bunched,
  {q.PCT(f"count(*) FILTER (WHERE {_PAIR} AND bus2_eta_h - bus1_eta_h <= 100)", f"count(*) FILTER (WHERE {_PAIR})")} AS pct_bunched
FROM snaps GROUP BY ALL"""

HEADWAY_ESTIMATE_SQL = _S + f"""SELECT date, bus_stop_code, service_no, operator,
  CAST(count(*) AS BIGINT) AS pairs,
  {q.MEAN('sum(bus2_eta_h - bus1_eta_h)', 'count(*)')} AS avg_headway_minutes,
  {q.V('min(bus2_eta_h - bus1_eta_h)')} AS min_headway_minutes,
  {q.V('max(bus2_eta_h - bus1_eta_h)')} AS max_headway_minutes
FROM snaps WHERE {_PAIR} GROUP BY ALL"""

SLOT_FILL_RATES_SQL = _S + f"""SELECT date, bus_stop_code, x.r AS bus_rank, snapshots, x.f AS filled,
  {q.PCT('x.f', 'snapshots')} AS pct_filled
FROM (SELECT date, bus_stop_code, CAST(count(*) AS BIGINT) AS snapshots,
        unnest([{{'r': 1::BIGINT, 'f': count(bus1_eta_h)::BIGINT}}, {{'r': 2::BIGINT, 'f': count(bus2_eta_h)::BIGINT}},
                {{'r': 3::BIGINT, 'f': count(bus3_eta_h)::BIGINT}}]) AS x
      FROM snaps GROUP BY date, bus_stop_code)"""

MONITORED_SHARE_SQL = f"""WITH {q.KEPT}
SELECT date, operator, CAST(count(*) AS BIGINT) AS observations,
  CAST(count(*) FILTER (WHERE monitored = '1') AS BIGINT) AS monitored,
  {q.PCT("count(*) FILTER (WHERE monitored = '1')", 'count(*)')} AS pct_monitored
FROM kept GROUP BY ALL"""

DEDUP_IMPACT_SQL = f"""WITH {q.KEPT},
a AS (SELECT date, bus_stop_code, count(*) AS observations, count(DISTINCT source_file) AS files
      FROM obs GROUP BY ALL),
k AS (SELECT date, bus_stop_code, count(*) AS kept, count(DISTINCT source_file) AS kept_files
      FROM kept GROUP BY ALL)
SELECT a.date, a.bus_stop_code, CAST(observations AS BIGINT) AS observations,
  CAST(kept AS BIGINT) AS kept, CAST(observations - kept AS BIGINT) AS removed,
  CAST(files AS BIGINT) AS files, CAST(kept_files AS BIGINT) AS kept_files
FROM a JOIN k ON a.date = k.date AND a.bus_stop_code IS NOT DISTINCT FROM k.bus_stop_code"""


def bus_trip_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per predicted bus followed across consecutive polls."""
    return trip_chains(_matched(spark, tables_dir))


def prediction_error_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far earlier predictions of each followed bus missed its last one, by horizon."""
    return prediction_errors(_matched(spark, tables_dir))


_CHAIN_SLOTS = f"""WITH {q.MATCHED},
r AS (
  SELECT date, bus_stop_code, service_no, operator, fetch_timestamp_ts AS poll,
    row_number() OVER w AS poll_index,
    sum(rollover_shift_1) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS shifts,
    bus1_eta_h, bus2_eta_h, bus3_eta_h
  FROM matched
  WINDOW w AS (PARTITION BY date, bus_stop_code, service_no, operator
               ORDER BY fetch_timestamp_ts, source_file)),
n AS (
  SELECT date, bus_stop_code, service_no, operator, poll, poll_index, x.r AS bus_rank,
    x.e AS eta_h, x.r + shifts AS lane
  FROM (SELECT *, unnest([{{'r': 1, 'e': bus1_eta_h}}, {{'r': 2, 'e': bus2_eta_h}},
                          {{'r': 3, 'e': bus3_eta_h}}]) AS x FROM r)
  WHERE x.e IS NOT NULL),
s AS (
  SELECT *, CASE WHEN lag(poll_index) OVER l = poll_index - 1 AND bus_rank <= 2 THEN 0 ELSE 1 END AS st
  FROM n WINDOW l AS (PARTITION BY date, bus_stop_code, service_no, operator, lane ORDER BY poll_index)),
c AS (
  SELECT *, sum(st) OVER (PARTITION BY date, bus_stop_code, service_no, operator, lane
                          ORDER BY poll_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain_no
  FROM s)"""

BUS_TRIP_CHAINS_SQL = _CHAIN_SLOTS + f"""
SELECT date, bus_stop_code, service_no, operator, arg_min(poll, poll_index) AS first_poll,
  CAST(arg_min(bus_rank, poll_index) AS BIGINT) AS first_rank, arg_max(poll, poll_index) AS last_poll,
  CAST(arg_max(bus_rank, poll_index) AS BIGINT) AS last_rank, CAST(count(*) AS BIGINT) AS polls,
  {q.V('arg_min(eta_h, poll_index)')} AS first_eta, {q.V('arg_max(eta_h, poll_index)')} AS last_eta,
  arg_max(poll, poll_index) + to_seconds(CAST(floor(arg_max(eta_h, poll_index) * 6 / 10) AS BIGINT)) AS predicted_arrival
FROM c GROUP BY date, bus_stop_code, service_no, operator, lane, chain_no"""

PREDICTION_ERROR_BY_HORIZON_SQL = _CHAIN_SLOTS + f""",
e AS (
  SELECT operator, CAST(floor(eta_h / 500) * 5 AS BIGINT) AS horizon,
    (eta_h - last_value(eta_h) OVER k) * 3
      + CAST(epoch(poll) - epoch(last_value(poll) OVER k) AS BIGINT) * 5 AS err_u,
    count(*) OVER k AS n
  FROM c WINDOW k AS (PARTITION BY date, bus_stop_code, service_no, operator, lane, chain_no
                      ORDER BY poll_index ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT operator, horizon, CAST(count(*) AS BIGINT) AS slots,
  {q.MEAN('sum(abs(err_u))', '3 * count(*)')} AS mean_abs_error,
  {q.MEAN('sum(err_u)', '3 * count(*)')} AS mean_error
FROM e WHERE n >= 2 GROUP BY operator, horizon"""


def delay_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPI rows with their series' recent baseline and anomaly flags."""
    return r.delay_anomalies(_kpis(spark, tables_dir))

OPERATOR_WEEK_OVER_WEEK_SQL = f"""WITH both_polls AS (
  SELECT * FROM arrival_polls UNION ALL BY NAME SELECT * FROM later_polls),
{q.MATCHED.replace('FROM arrival_polls', 'FROM both_polls')},
weeks AS (
  SELECT CAST(CAST(date AS DATE) - CAST(isodow(CAST(date AS DATE)) - 1 AS INTEGER) AS DATE) AS week_start, operator,
    CAST(count(DISTINCT date) AS BIGINT) AS days,
    {q.kpi_select(['num_snapshots', 'avg_delay_minutes', 'pct_on_time'])}
  FROM matched GROUP BY ALL)
SELECT w.*, p.avg_delay_minutes AS prev_avg_delay_minutes, p.pct_on_time AS prev_pct_on_time,
  round(100 * w.avg_delay_minutes - 100 * p.avg_delay_minutes) / 100 AS delta_avg_delay_minutes,
  round(100 * w.pct_on_time - 100 * p.pct_on_time) / 100 AS delta_pct_on_time
FROM weeks w LEFT JOIN weeks p ON w.operator IS NOT DISTINCT FROM p.operator AND p.week_start = w.week_start - 7"""

STOP_HEADWAY_REGULARITY_SQL = f"""WITH {q.SNAPSHOTS},
pairs AS (
  SELECT bus_stop_code, service_no, operator, CAST(substr(fetch_timestamp, 12, 2) AS BIGINT) AS hour,
    bus2_eta_h - bus1_eta_h AS h FROM snaps WHERE bus1_eta_h IS NOT NULL AND bus2_eta_h IS NOT NULL),
centred AS (
  SELECT *, h - avg(h) OVER (PARTITION BY bus_stop_code, hour, service_no, operator) AS off FROM pairs),
stops AS (
  SELECT bus_stop_code, hour, CAST(count(*) AS BIGINT) AS pairs, {q.MEAN('sum(h)', 'count(*)')} AS mean_headway_minutes,
    sqrt(avg(off * off)) / 100 AS spread, avg(h) / 100 AS mean
  FROM centred GROUP BY bus_stop_code, hour)
SELECT bus_stop_code, hour, pairs, mean_headway_minutes, round(spread, 4) AS spread_minutes,
  CASE WHEN mean > 0 THEN round(spread / mean, 4) END AS variation
FROM stops"""

ROUTE_DELAY_PROFILE_SQL = f"""WITH {q.MATCHED},{q.ROUTES},
stops AS (SELECT DISTINCT ServiceNo, Operator, Direction, StopSequence, BusStopCode FROM route_flat),
profile AS (
  SELECT s.ServiceNo AS service_no, s.Operator AS operator, s.Direction AS direction, s.StopSequence AS stop_sequence,
    s.BusStopCode AS bus_stop_code, CAST(count(*) AS BIGINT) AS snapshots,
    {q.kpi_select(['avg_delay_minutes', 'pct_on_time'])}
  FROM stops s JOIN matched m ON s.ServiceNo = m.service_no AND s.Operator = m.operator AND s.BusStopCode = m.bus_stop_code
  GROUP BY ALL)
SELECT *, lag(bus_stop_code) OVER w AS prev_stop_code,
  round(100 * avg_delay_minutes - 100 * lag(avg_delay_minutes) OVER w) / 100 AS delta_avg_delay_minutes
FROM profile
WINDOW w AS (PARTITION BY service_no, operator, direction ORDER BY stop_sequence NULLS FIRST, bus_stop_code NULLS FIRST)"""
