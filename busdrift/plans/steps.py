"""Each step of the chain as a job of its own over the whole tables.

These expose the intermediate results (parsed times, flattened services, matching
steps, single KPI measures, service windows) so that a step can be inspected or
reused on its own.  Every job reads the input tables and returns its step's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busdrift.config import DAY_TYPES
from busdrift.functions.categories import load_category as load_label
from busdrift.functions.rounding import as_value, seconds_to_hundredths
from busdrift.functions.timeparse import (envelope_time_text, eta_local_time, eta_seconds_after,
                                          file_name_time_text, hhmm_minutes)
from busdrift.operators import observations as ob
from busdrift.operators import service_hours as sh
from busdrift.operators.kpis import summarise
from busdrift.operators.matching import matched_view
from busdrift.operators.snapshots import dedup_observations, snapshot_view
from busdrift.plans import sql_fragments as q
from busdrift.plans.core import kpis_from_polls, matched_of, polls_table, snapshots_of, store_kpis
from busdrift.plans.service_hours import poll_date_span, routes_table
from busdrift.session import run_folder
from busdrift.sources.kpi_sinks import with_report_position
from busdrift.sources.polls import with_poll_time
from busdrift.sources.schemas import SERIES_KEY
from busdrift.sources.sinks import stored

SNAP_KEY = ["date", "bus_stop_code", "fetch_timestamp", "source_file", "service_no", "operator"]


def _obs(spark, tables_dir):
    return ob.observations(polls_table(spark, tables_dir))


def explode_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed service of every landed poll."""
    return ob.explode_services(polls_table(spark, tables_dir)).drop("slot1", "slot2", "slot3")


def unpivot_bus_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every service's three slots as ranks 1-3, empty slots included."""
    return ob.unpivot_slots(ob.explode_services(polls_table(spark, tables_dir)))


def drop_empty_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usable slots only: observations."""
    return _obs(spark, tables_dir)


def load_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations with their crowding category."""
    return _obs(spark, tables_dir).withColumn("load_category", load_label(F.col("load")))


def route_stop_filter(spark: SparkSession, tables_dir: str, stops: list[str] | None = None) -> DataFrame:
    """Route rows at the given stops (by default, every stop that was polled)."""
    routes = routes_table(spark, tables_dir)
    if stops is not None:
        return routes.where(F.col("BusStopCode").isin(stops))
    polled = polls_table(spark, tables_dir).select(
        F.col("bus_stop_code").alias("BusStopCode")).distinct()
    return routes.join(polled, "BusStopCode", "left_semi").select(*routes.columns)


def service_day_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every route row and day type: the first and last bus, as text.

    The day type of a date picks its row, so no row is repeated for every date.
    """
    per_type = F.array(*[F.struct(F.lit(d).alias("day_type"), F.col(f"{d}_FirstBus").alias("first_bus"),
                                  F.col(f"{d}_LastBus").alias("last_bus")) for d in DAY_TYPES])
    return routes_table(spark, tables_dir).select(
        "page_skip", "ServiceNo", "Operator", "Direction", "StopSequence", "BusStopCode", F.inline(per_type))


def ingestion_ts_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope time of every poll as a timestamp, NULL when unreadable."""
    p = polls_table(spark, tables_dir)
    return p.select("source_file", "ingestion_timestamp",
                    envelope_time_text(F.col("ingestion_timestamp")).cast("timestamp_ntz")
                    .alias("ingestion_ts"))


def filename_ts_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll time read from every file name, NULL when it is not a time."""
    p = polls_table(spark, tables_dir)
    return p.select("source_file",
                    file_name_time_text(F.col("source_file")).cast("timestamp_ntz")
                    .alias("file_name_ts"))


def fetch_ts_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved poll time and date of every poll, and the rule that gave it."""
    timed = with_poll_time(polls_table(spark, tables_dir))
    return timed.select("source_file", "bus_stop_code", "fetch_timestamp",
                        F.col("fetch_timestamp").cast("timestamp_ntz").alias("fetch_timestamp_ts"),
                        "date", "time_source")


def eta_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation's ETA text and its local wall-clock time (NULL if unreadable)."""
    return _obs(spark, tables_dir).select(
        *ob.OBSERVATION_COLUMNS[:8], "estimated_arrival_str",
        eta_local_time(F.col("estimated_arrival_str")).alias("estimated_arrival_ts"))


def minutes_to_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from each poll to each predicted arrival, rounded to 2 decimals."""
    poll = F.col("fetch_timestamp")
    return _obs(spark, tables_dir).select(
        *ob.OBSERVATION_COLUMNS[:8], "estimated_arrival_str",
        as_value(seconds_to_hundredths(eta_seconds_after(F.col("estimated_arrival_str"), poll)))
        .alias("minutes_to_arrival"))


def hhmm_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timetable time of every route row, as minutes after midnight or NULL."""
    return sh.stack_time_fields(routes_table(spark, tables_dir)).select(
        "BusStopCode", "ServiceNo", "Operator", "field", "value",
        hhmm_minutes(F.col("value")).alias("minutes"))


def dedup_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations after the duplicate rule."""
    return dedup_observations(_obs(spark, tables_dir))


def snapshot_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One snapshot per poll and service with three ETAs and load categories."""
    return snapshot_view(snapshots_of(polls_table(spark, tables_dir)))


def _measures(spark, tables_dir, names):
    return summarise(matched_of(polls_table(spark, tables_dir)), SERIES_KEY, names)


def kpi_num_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measures(spark, tables_dir, ["num_snapshots"])


def kpi_avg_eta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measures(spark, tables_dir, ["avg_bus1_eta_minutes", "avg_bus2_eta_minutes"])


def kpi_avg_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measures(spark, tables_dir, ["avg_bus1_delay_minutes", "avg_bus2_delay_minutes",
                                         "avg_delay_minutes"])


def kpi_pct_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measures(spark, tables_dir, ["pct_on_time"])


def kpi_avg_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measures(spark, tables_dir, ["avg_bus1_eta_drift", "avg_bus2_eta_drift"])


def kpi_load_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measures(spark, tables_dir, ["pct_heavy_load", "pct_medium_load"])


def kpi_peak_crowding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measures(spark, tables_dir, ["peak_crowding_level"])


def service_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stop's unbuffered window per poll date: first bus to last bus."""
    start, end = poll_date_span(spark, tables_dir)
    return sh.service_windows(routes_table(spark, tables_dir), start, end, 0, 0)


def service_window_buffer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same windows opened 5 minutes early and closed 20 minutes late."""
    start, end = poll_date_span(spark, tables_dir)
    return sh.service_windows(routes_table(spark, tables_dir), start, end)


_MATCH_COLUMNS = {
    "previous_snapshot": ["prev_fetch_timestamp_ts", "prev_bus1_eta", "prev_bus2_eta",
                          "prev_bus3_eta"],
    "elapsed_minutes": ["elapsed_minutes_since_prev"],
    "rollover_flag": ["rollover_shift_1"],
    "rollover_match": ["matched_prev_for_bus1", "matched_prev_for_bus2"],
    "expected_eta": ["expected_bus1_eta", "expected_bus2_eta"],
    "eta_drift": ["bus1_eta_drift", "bus2_eta_drift"],
    "drift_cap": ["bus1_eta_drift_capped", "bus2_eta_drift_capped"],
    "delay_minutes": ["bus1_delay_minutes", "bus2_delay_minutes"],
    "on_time_flag": ["bus1_on_time_flag", "bus2_on_time_flag"],
}


def _matching_step(spark, tables_dir, step):
    return matched_view(matched_of(polls_table(spark, tables_dir))).select(
        *SNAP_KEY, *_MATCH_COLUMNS[step])


def previous_snapshot(spark, tables_dir):
    """Previous poll's time and ETAs in each series."""
    return _matching_step(spark, tables_dir, "previous_snapshot")


def elapsed_minutes(spark, tables_dir):
    """Minutes since the previous poll of the series."""
    return _matching_step(spark, tables_dir, "elapsed_minutes")


def rollover_flag(spark, tables_dir):
    """Whether the previous next bus was close enough to have left."""
    return _matching_step(spark, tables_dir, "rollover_flag")


def rollover_match(spark, tables_dir):
    """The previous ETA each of buses 1 and 2 is matched to."""
    return _matching_step(spark, tables_dir, "rollover_match")


def expected_eta(spark, tables_dir):
    """The ETA expected from the matched previous prediction."""
    return _matching_step(spark, tables_dir, "expected_eta")


def eta_drift(spark, tables_dir):
    """Current ETA minus expected ETA."""
    return _matching_step(spark, tables_dir, "eta_drift")


def drift_cap(spark, tables_dir):
    """Drift clamped to plus or minus ten minutes."""
    return _matching_step(spark, tables_dir, "drift_cap")


def delay_minutes(spark, tables_dir):
    """Positive part of the capped drift."""
    return _matching_step(spark, tables_dir, "delay_minutes")


def on_time_flag(spark, tables_dir):
    """Whether each bus was on time."""
    return _matching_step(spark, tables_dir, "on_time_flag")


def kpi_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs with their global place in report order."""
    kpis = stored(kpis_from_polls(polls_table(spark, tables_dir)), "sorted_kpis")
    return with_report_position(kpis, across_dates=True)


def empty_input(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """KPIs over the polls that carry no usable slot, written over earlier KPI output.

    Such polls produce no KPI rows, so the earlier output must come back unchanged.
    """
    out = out or run_folder(spark, "empty_input")
    polls = polls_table(spark, tables_dir)
    store_kpis(spark, kpis_from_polls(polls), out)
    usable = ob.observations(polls).select("source_file").distinct()
    empty = polls.join(usable, "source_file", "left_anti")
    return store_kpis(spark, kpis_from_polls(empty), out)


_OBS_COLS8 = ("date, fetch_timestamp, source_file, bus_stop_code, service_position, service_no, "
              "operator, bus_rank")

EXPLODE_SERVICES_SQL = f"""WITH {q.POLL_TIME}{q.observations_from('scan')}
SELECT date, fetch_timestamp, source_file, bus_stop_code, CAST(service_position AS BIGINT) AS service_position,
  s.ServiceNo AS service_no, s.Operator AS operator FROM svc"""

UNPIVOT_BUS_SLOTS_SQL = f"""WITH {q.POLL_TIME}{q.observations_from('scan')}
SELECT date, fetch_timestamp, source_file, bus_stop_code, service_position, service_no, operator,
  CAST(x.r AS BIGINT) AS bus_rank, x.b.EstimatedArrival AS estimated_arrival_str, x.b.Load AS load,
  x.b.Monitored AS monitored, x.b.Latitude AS latitude, x.b.Longitude AS longitude
FROM slots"""

DROP_EMPTY_SLOTS_SQL = f"WITH {q.OBSERVATIONS}\nSELECT * FROM obs"

LOAD_CATEGORY_SQL = (f"WITH {q.OBSERVATIONS}\nSELECT *, {q.load_label(q.load_code('load'))} "
                     "AS load_category FROM obs")

ROUTE_STOP_FILTER_SQL = f"""WITH {q.ROUTES}
SELECT * FROM route_flat WHERE BusStopCode IN (SELECT bus_stop_code FROM arrival_polls)"""

SERVICE_DAY_SELECT_SQL = "\nUNION ALL ".join(
    f"""(WITH {q.ROUTES} SELECT page_skip, ServiceNo, Operator, Direction, StopSequence, BusStopCode,
  '{d}' AS day_type, {d}_FirstBus AS first_bus, {d}_LastBus AS last_bus FROM route_flat)"""
    for d in ("WD", "SAT", "SUN"))

INGESTION_TS_PARSE_SQL = (f"SELECT source_file, ingestion_timestamp, "
                          f"CAST({q.iso_text('ingestion_timestamp')} AS TIMESTAMP) AS ingestion_ts "
                          "FROM arrival_polls")

FILENAME_TS_PARSE_SQL = (f"SELECT source_file, CAST({q.file_text('source_file')} AS TIMESTAMP) "
                         "AS file_name_ts FROM arrival_polls")

FETCH_TS_RESOLVE_SQL = f"""WITH {q.POLL_TIME}
SELECT source_file, bus_stop_code, fetch_timestamp, CAST(fetch_timestamp AS TIMESTAMP) AS fetch_timestamp_ts,
  date, time_source FROM scan"""

_ZONE = f"regexp_extract(estimated_arrival_str, '{q.ISO_GROUPS}', 4)"
ETA_PARSE_SQL = f"""WITH {q.OBSERVATIONS}
SELECT {_OBS_COLS8}, estimated_arrival_str,
  CAST(fetch_timestamp AS TIMESTAMP) + to_seconds({q.eta_seconds('estimated_arrival_str', 'CAST(fetch_timestamp AS TIMESTAMP)')}) AS estimated_arrival_ts
FROM obs"""

MINUTES_TO_ARRIVAL_SQL = f"""WITH {q.OBSERVATIONS}
SELECT {_OBS_COLS8}, estimated_arrival_str,
  {q.V(q.R(f"100 * {q.eta_seconds('estimated_arrival_str', 'CAST(fetch_timestamp AS TIMESTAMP)')}", '60'))} AS minutes_to_arrival
FROM obs"""

_FIELDS = ["WD_FirstBus", "WD_LastBus", "SAT_FirstBus", "SAT_LastBus", "SUN_FirstBus", "SUN_LastBus"]
HHMM_PARSE_SQL = f"""WITH {q.ROUTES},
stacked AS (
  SELECT BusStopCode, ServiceNo, Operator, x.f AS field, x.v AS value
  FROM (SELECT *, unnest([{", ".join(f"{{'f': '{f}', 'v': {f}}}" for f in _FIELDS)}]) AS x FROM route_flat))
SELECT *, {q.hhmm_minutes('value')} AS minutes FROM stacked"""

DEDUP_OBSERVATIONS_SQL = f"WITH {q.KEPT}\nSELECT * FROM kept"

SNAPSHOT_PIVOT_SQL = f"WITH {q.SNAPSHOTS}\nSELECT {q.SNAPSHOT_VIEW} FROM snaps"


def _kpi_sql(names):
    return (f"WITH {q.MATCHED}\nSELECT date, bus_stop_code, service_no, operator, "
            f"{q.kpi_select(names)}\nFROM matched GROUP BY date, bus_stop_code, service_no, operator")


KPI_NUM_SNAPSHOTS_SQL = _kpi_sql(["num_snapshots"])
KPI_AVG_ETA_SQL = _kpi_sql(["avg_bus1_eta_minutes", "avg_bus2_eta_minutes"])
KPI_AVG_DELAY_SQL = _kpi_sql(["avg_bus1_delay_minutes", "avg_bus2_delay_minutes", "avg_delay_minutes"])
KPI_PCT_ON_TIME_SQL = _kpi_sql(["pct_on_time"])
KPI_AVG_DRIFT_SQL = _kpi_sql(["avg_bus1_eta_drift", "avg_bus2_eta_drift"])
KPI_LOAD_SHARE_SQL = _kpi_sql(["pct_heavy_load", "pct_medium_load"])
KPI_PEAK_CROWDING_SQL = _kpi_sql(["peak_crowding_level"])


def _window_sql(pre: int, post: int) -> str:
    w = q.window_sql("dates.date", pre, post)
    return f"""WITH {q.POLL_TIME}, {q.POLL_SPAN}, {q.STOP_TIMETABLE}
SELECT bus_stop_code, dates.date, {w['day_type']} AS day_type,
  {w['first_bus_minutes']} AS first_bus_minutes, {w['last_bus_minutes']} AS last_bus_minutes,
  {w['window_start']} AS window_start, {w['window_end']} AS window_end, route_rows
FROM stop_tt, dates"""


SERVICE_WINDOW_SQL = _window_sql(0, 0)
SERVICE_WINDOW_BUFFER_SQL = _window_sql(5, 20)

_MATCHED_VIEW = {
    "prev_fetch_timestamp_ts": "prev_fetch_timestamp_ts",
    "prev_bus1_eta": q.V("prev_bus1_eta_h"), "prev_bus2_eta": q.V("prev_bus2_eta_h"),
    "prev_bus3_eta": q.V("prev_bus3_eta_h"), "elapsed_minutes_since_prev": q.V("elapsed_h"),
    "rollover_shift_1": "rollover_shift_1",
    "matched_prev_for_bus1": q.V("matched1_h"), "matched_prev_for_bus2": q.V("matched2_h"),
    "expected_bus1_eta": q.V("expected1_h"), "expected_bus2_eta": q.V("expected2_h"),
    "bus1_eta_drift": q.V("drift1_h"), "bus2_eta_drift": q.V("drift2_h"),
    "bus1_eta_drift_capped": q.V("capped1_h"), "bus2_eta_drift_capped": q.V("capped2_h"),
    "bus1_delay_minutes": q.V("delay1_h"), "bus2_delay_minutes": q.V("delay2_h"),
    "bus1_on_time_flag": "CAST(on_time1 AS DOUBLE)", "bus2_on_time_flag": "CAST(on_time2 AS DOUBLE)",
}


def _match_sql(step):
    cols = ", ".join(f"{_MATCHED_VIEW[c]} AS {c}" for c in _MATCH_COLUMNS[step])
    return f"WITH {q.MATCHED}\nSELECT {', '.join(SNAP_KEY)}, {cols} FROM matched"


PREVIOUS_SNAPSHOT_SQL = _match_sql("previous_snapshot")
ELAPSED_MINUTES_SQL = _match_sql("elapsed_minutes")
ROLLOVER_FLAG_SQL = _match_sql("rollover_flag")
ROLLOVER_MATCH_SQL = _match_sql("rollover_match")
EXPECTED_ETA_SQL = _match_sql("expected_eta")
ETA_DRIFT_SQL = _match_sql("eta_drift")
DRIFT_CAP_SQL = _match_sql("drift_cap")
DELAY_MINUTES_SQL = _match_sql("delay_minutes")
ON_TIME_FLAG_SQL = _match_sql("on_time_flag")

KPI_SORT_SQL = f"""WITH {q.MATCHED}{q.DAILY_KPI_CTE}
SELECT *, CAST(row_number() OVER (ORDER BY date ASC NULLS FIRST, service_no ASC NULLS FIRST,
  operator ASC NULLS FIRST, bus_stop_code ASC NULLS FIRST) AS BIGINT) AS position FROM kpis"""

EMPTY_INPUT_SQL = f"WITH {q.MATCHED}{q.DAILY_KPI_CTE}\nSELECT * FROM kpis"
