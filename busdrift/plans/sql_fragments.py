"""Shared DuckDB SQL fragments stating the observation, snapshot and matching rules.

Each constant is a list of common table expressions; a job's SQL is ``WITH`` the
fragments it needs followed by its own SELECT.  Minutes are integer hundredths
throughout and ``R(n, d)`` is round(n / d) half away from zero.
"""

from __future__ import annotations


def R(num: str, den: str) -> str:
    """SQL for round(num / den) half away from zero over integers; NULL when den = 0."""
    return (f"(CASE WHEN CAST({den} AS BIGINT) <> 0 THEN CAST(sign(CAST({num} AS BIGINT)) * "
            f"((2 * abs(CAST({num} AS BIGINT)) + CAST({den} AS BIGINT)) // "
            f"(2 * CAST({den} AS BIGINT))) AS BIGINT) END)")


def V(hundredths: str) -> str:
    """Hundredths -> reported double."""
    return f"(CAST({hundredths} AS DOUBLE) / 100)"


def PCT(part: str, whole: str) -> str:
    return V(R(f"10000 * ({part})", whole))


def MEAN(total: str, count: str) -> str:
    return V(R(total, count))


ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
ISO_GROUPS = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?"
              r"(Z|[+-][0-9]{2}:[0-9]{2})?$")
FILE_NAME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}\.json"
HHMM = r"\s*[0-9]{4}\s*"


def iso_text(col: str) -> str:
    """'YYYY-MM-DD HH:MM:SS' of a readable ISO text, else NULL."""
    t = f"substr({col}, 1, 10) || ' ' || substr({col}, 12, 8)"
    return (f"(CASE WHEN regexp_full_match({col}, '{ISO}') AND "
            f"try_strptime({t}, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN {t} END)")


def file_text(col: str) -> str:
    b = f"regexp_extract({col}, '[^/]*$')"
    t = (f"substr({b}, 1, 10) || ' ' || substr({b}, 12, 2) || ':' || substr({b}, 15, 2)"
         f" || ':' || substr({b}, 18, 2)")
    return (f"(CASE WHEN regexp_full_match({b}, '{FILE_NAME}') AND "
            f"try_strptime({t}, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN {t} END)")


def eta_seconds(eta: str, poll_ts: str) -> str:
    """Seconds from poll to ETA in local time (UTC+8); NULL if unreadable."""
    zone = f"regexp_extract({eta}, '{ISO_GROUPS}', 4)"
    hh = f"CAST(substr({zone}, 2, 2) AS INTEGER)"
    mm = f"CAST(substr({zone}, 5, 2) AS INTEGER)"
    sign = f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END)"
    offset = (f"(CASE WHEN {zone} = '' THEN 0 WHEN {zone} = 'Z' THEN 28800 "
              f"WHEN {hh} <= 23 AND {mm} <= 59 THEN (480 - {sign} * ({hh} * 60 + {mm})) * 60 END)")
    wall = f"try_strptime({iso_text(eta)}, '%Y-%m-%d %H:%M:%S')"
    return f"(CAST(epoch({wall}) - epoch({poll_ts}) AS BIGINT) + {offset})"


def hhmm_minutes(col: str) -> str:
    t = f"trim({col}, ' \t\n\r\f' || chr(11))"
    hh = f"CAST(substr({t}, 1, 2) AS INTEGER)"
    mm = f"CAST(substr({t}, 3, 2) AS INTEGER)"
    return (f"(CASE WHEN regexp_full_match({col}, '{HHMM}') AND {hh} <= 23 AND {mm} <= 59 "
            f"THEN CAST({hh} * 60 + {mm} AS BIGINT) END)")


def load_code(col: str) -> str:
    return (f"(CASE WHEN {col} = 'SEA' THEN 1 WHEN {col} = 'SDA' THEN 2 "
            f"WHEN {col} = 'LSD' THEN 3 ELSE 0 END)")


def load_label(code: str) -> str:
    return (f"(CASE {code} WHEN 3 THEN 'heavy' WHEN 2 THEN 'medium' WHEN 1 THEN 'light' "
            f"WHEN 0 THEN 'unknown' END)")


def day_type(date: str) -> str:
    return (f"(CASE isodow(CAST({date} AS DATE)) WHEN 6 THEN 'SAT' WHEN 7 THEN 'SUN' "
            f"ELSE 'WD' END)")


POLL_TIME = f"""
polls_t AS (
  SELECT *, {iso_text('ingestion_timestamp')} AS env_t, {file_text('source_file')} AS file_t
  FROM arrival_polls),
polls_r AS (
  SELECT *, coalesce(env_t, file_t, strftime(file_mtime, '%Y-%m-%d %H:%M:%S')) AS fetch_timestamp,
    CASE WHEN env_t IS NOT NULL THEN 'envelope' WHEN file_t IS NOT NULL THEN 'file_name'
         ELSE 'as_of' END AS time_source
  FROM polls_t),
scan AS (
  SELECT *, substr(fetch_timestamp, 1, 10) AS date FROM polls_r)"""

def observations_from(source: str) -> str:
    """svc, slots and obs CTEs flattening the polls of CTE ``source``."""
    return _OBS.replace("{source}", source)


_OBS = """,
svc AS (
  SELECT date, fetch_timestamp, source_file, bus_stop_code,
    unnest(data.Services) AS s,
    unnest(generate_series(0, len(data.Services) - 1)) AS service_position
  FROM {source}),
slots AS (
  SELECT date, fetch_timestamp, source_file, bus_stop_code,
    CAST(service_position AS BIGINT) AS service_position,
    s.ServiceNo AS service_no, s.Operator AS operator,
    unnest([{'r': 1, 'b': s.NextBus}, {'r': 2, 'b': s.NextBus2}, {'r': 3, 'b': s.NextBus3}]) AS x
  FROM svc),
obs AS (
  SELECT date, fetch_timestamp, source_file, bus_stop_code, service_position, service_no,
    operator, CAST(x.r AS BIGINT) AS bus_rank, x.b.EstimatedArrival AS estimated_arrival_str,
    x.b.Load AS load, x.b.Monitored AS monitored, x.b.Latitude AS latitude,
    x.b.Longitude AS longitude
  FROM slots WHERE x.b.EstimatedArrival <> '')"""

OBSERVATIONS = POLL_TIME + observations_from("scan")

KEPT_STEPS = """,
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY bus_stop_code, fetch_timestamp, service_no, operator, bus_rank
    ORDER BY source_file, service_position, estimated_arrival_str, load ASC NULLS LAST,
      monitored ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn
  FROM obs),
kept AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)"""

SNAPSHOT_STEPS = f""",
kept_e AS (
  SELECT *, {R(f"100 * {eta_seconds('estimated_arrival_str', 'CAST(fetch_timestamp AS TIMESTAMP)')}", '60')} AS eta_h,
    {load_code('load')} AS load_code
  FROM kept),
snaps AS (
  SELECT date, bus_stop_code, fetch_timestamp, source_file, service_no, operator,
    CAST(fetch_timestamp AS TIMESTAMP) AS fetch_timestamp_ts,
    max(CASE WHEN bus_rank = 1 THEN eta_h END) AS bus1_eta_h,
    max(CASE WHEN bus_rank = 2 THEN eta_h END) AS bus2_eta_h,
    max(CASE WHEN bus_rank = 3 THEN eta_h END) AS bus3_eta_h,
    max(CASE WHEN bus_rank = 1 THEN load_code END) AS bus1_load_code,
    max(CASE WHEN bus_rank = 2 THEN load_code END) AS bus2_load_code,
    max(CASE WHEN bus_rank = 3 THEN load_code END) AS bus3_load_code
  FROM kept_e
  GROUP BY date, bus_stop_code, fetch_timestamp, source_file, service_no, operator)"""

KEPT = OBSERVATIONS + KEPT_STEPS
SNAPSHOTS = KEPT + SNAPSHOT_STEPS


def _matched_tail(n: int) -> str:
    return f"""
    CASE WHEN rollover_shift_1 = 1 THEN prev_bus{n + 1}_eta_h ELSE prev_bus{n}_eta_h END AS matched{n}_h"""


MATCH_STEPS = f""",
m1 AS (
  SELECT *, lag(fetch_timestamp_ts) OVER w AS prev_fetch_timestamp_ts,
    lag(bus1_eta_h) OVER w AS prev_bus1_eta_h, lag(bus2_eta_h) OVER w AS prev_bus2_eta_h,
    lag(bus3_eta_h) OVER w AS prev_bus3_eta_h
  FROM snaps
  WINDOW w AS (PARTITION BY date, bus_stop_code, service_no, operator
               ORDER BY fetch_timestamp_ts, source_file)),
m2 AS (
  SELECT *, {R('100 * CAST(epoch(fetch_timestamp_ts) - epoch(prev_fetch_timestamp_ts) AS BIGINT)', '60')} AS elapsed_h,
    CAST(CASE WHEN prev_bus1_eta_h <= 200 THEN 1 ELSE 0 END AS BIGINT) AS rollover_shift_1
  FROM m1),
m3 AS (
  SELECT *,{_matched_tail(1)},{_matched_tail(2)}
  FROM m2),
m4 AS (
  SELECT *, matched1_h - elapsed_h AS expected1_h, matched2_h - elapsed_h AS expected2_h
  FROM m3),
m5 AS (
  SELECT *, bus1_eta_h - expected1_h AS drift1_h, bus2_eta_h - expected2_h AS drift2_h FROM m4),
m6 AS (
  SELECT *,
    CASE WHEN drift1_h > 1000 THEN 1000 WHEN drift1_h < -1000 THEN -1000 ELSE drift1_h END AS capped1_h,
    CASE WHEN drift2_h > 1000 THEN 1000 WHEN drift2_h < -1000 THEN -1000 ELSE drift2_h END AS capped2_h
  FROM m5),
matched AS (
  SELECT *,
    greatest(coalesce(capped1_h, 0), 0) AS delay1_h, greatest(coalesce(capped2_h, 0), 0) AS delay2_h,
    CASE WHEN expected1_h IS NULL THEN 1 WHEN abs(capped1_h) <= 200 THEN 1 ELSE 0 END AS on_time1,
    CASE WHEN expected2_h IS NULL THEN 1 WHEN abs(capped2_h) <= 200 THEN 1 ELSE 0 END AS on_time2
  FROM m6)"""

MATCHED = SNAPSHOTS + MATCH_STEPS


def matched_from(source: str) -> str:
    """CTEs from flattening the polls of CTE ``source`` to ``matched``."""
    return observations_from(source) + KEPT_STEPS + SNAPSHOT_STEPS + MATCH_STEPS


def kpi_measures_sql() -> dict[str, str]:
    """Reported KPI measures as SQL aggregate expressions over ``matched`` rows."""
    heavy = ("sum((CASE WHEN bus1_load_code = 3 THEN 1 ELSE 0 END) + "
             "(CASE WHEN bus2_load_code = 3 THEN 1 ELSE 0 END) + "
             "(CASE WHEN bus3_load_code = 3 THEN 1 ELSE 0 END))")
    medium = heavy.replace("= 3", "= 2")
    return {
        "num_snapshots": "CAST(count(DISTINCT source_file) AS BIGINT)",
        "avg_bus1_eta_minutes": MEAN("sum(bus1_eta_h)", "count(bus1_eta_h)"),
        "avg_bus2_eta_minutes": MEAN("sum(bus2_eta_h)", "count(bus2_eta_h)"),
        "avg_bus1_delay_minutes": MEAN("sum(delay1_h)", "count(*)"),
        "avg_bus2_delay_minutes": MEAN("sum(delay2_h)", "count(*)"),
        "avg_delay_minutes": MEAN("sum(delay1_h + delay2_h)", "2 * count(*)"),
        "pct_on_time": PCT("sum(on_time1 + on_time2)", "2 * count(*)"),
        "avg_bus1_eta_drift": MEAN("sum(capped1_h)", "count(capped1_h)"),
        "avg_bus2_eta_drift": MEAN("sum(capped2_h)", "count(capped2_h)"),
        "pct_heavy_load": PCT(heavy, "3 * count(*)"),
        "pct_medium_load": PCT(medium, "3 * count(*)"),
        "peak_crowding_level": (f"CASE WHEN {heavy} > 0 THEN 'high' WHEN {medium} > 0 "
                                f"THEN 'medium' ELSE 'low' END"),
    }


def kpi_select(measures: list[str] | None = None) -> str:
    table = kpi_measures_sql()
    names = measures or list(table)
    return ",\n  ".join(f"{table[m]} AS {m}" for m in names)


SNAPSHOT_VIEW = ("date, bus_stop_code, fetch_timestamp, source_file, service_no, operator, "
                 "fetch_timestamp_ts, " + ", ".join(f"{V(f'bus{r}_eta_h')} AS bus{r}_eta" for r in (1, 2, 3))
                 + ", " + ", ".join(f"{load_label(f'bus{r}_load_code')} AS bus{r}_load_category"
                                    for r in (1, 2, 3)))

DAILY_KPI_CTE = f""",
kpis AS (
  SELECT date, bus_stop_code, service_no, operator,
  {kpi_select()}
  FROM matched GROUP BY date, bus_stop_code, service_no, operator)"""


ROUTES = """
route_flat AS (
  SELECT page_skip, r.ServiceNo AS ServiceNo, r.Operator AS Operator, r.Direction AS Direction,
    r.StopSequence AS StopSequence, r.BusStopCode AS BusStopCode, r.Distance AS Distance,
    r.WD_FirstBus AS WD_FirstBus, r.WD_LastBus AS WD_LastBus, r.SAT_FirstBus AS SAT_FirstBus,
    r.SAT_LastBus AS SAT_LastBus, r.SUN_FirstBus AS SUN_FirstBus, r.SUN_LastBus AS SUN_LastBus
  FROM (SELECT page_skip, unnest(value) AS r FROM route_pages))"""

STOP_TIMETABLE = ROUTES + f""",
stop_tt AS (
  SELECT BusStopCode AS bus_stop_code, CAST(count(*) AS BIGINT) AS route_rows,
    min({hhmm_minutes('WD_FirstBus')}) AS WD_first, max({hhmm_minutes('WD_LastBus')}) AS WD_last,
    min({hhmm_minutes('SAT_FirstBus')}) AS SAT_first, max({hhmm_minutes('SAT_LastBus')}) AS SAT_last,
    min({hhmm_minutes('SUN_FirstBus')}) AS SUN_first, max({hhmm_minutes('SUN_LastBus')}) AS SUN_last
  FROM route_flat GROUP BY BusStopCode)"""


def pick(date: str, suffix: str) -> str:
    dt = day_type(date)
    return f"(CASE {dt} WHEN 'SAT' THEN SAT_{suffix} WHEN 'SUN' THEN SUN_{suffix} ELSE WD_{suffix} END)"


def window_sql(date: str, pre: int = 5, post: int = 20) -> dict[str, str]:
    """day_type, first/last minutes and buffered window of a stop_tt row on ``date``."""
    first, last = pick(date, "first"), pick(date, "last")
    both = f"({first} IS NOT NULL AND {last} IS NOT NULL)"
    d = f"CAST(CAST({date} AS DATE) AS TIMESTAMP)"
    return {
        "day_type": day_type(date),
        "first_bus_minutes": f"(CASE WHEN {both} THEN {first} END)",
        "last_bus_minutes": f"(CASE WHEN {both} THEN {last} END)",
        "window_start": f"(CASE WHEN {both} THEN {d} + to_minutes(CAST({first} - {pre} AS BIGINT)) END)",
        "window_end": f"(CASE WHEN {both} THEN {d} + to_minutes(CAST({last} + {post} AS BIGINT)) END)",
    }


POLL_SPAN = """
span AS (SELECT min(CAST(date AS DATE)) AS d0, max(CAST(date AS DATE)) AS d1 FROM scan
         WHERE CAST(date AS DATE) BETWEEN CAST(file_mtime AS DATE) - 366 AND CAST(file_mtime AS DATE)),
dates AS (SELECT CAST(unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP),
                                             INTERVAL 1 DAY)) AS DATE) AS date FROM span)"""

_W = window_sql("scan.date")
GATE = "," + STOP_TIMETABLE + f""",
gate AS (
  SELECT scan.*, {_W['window_start']} AS window_start, {_W['window_end']} AS window_end,
    coalesce(CAST(scan.fetch_timestamp AS TIMESTAMP) BETWEEN {_W['window_start']} AND {_W['window_end']},
             false) AS in_window
  FROM scan LEFT JOIN stop_tt USING (bus_stop_code))"""
