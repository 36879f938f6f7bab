"""Jobs that scan and audit the landed poll files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busdrift.operators import poll_audits as pa
from busdrift.operators.observations import KPI_SLOT_FIELDS, observations
from busdrift.plans import sql_fragments as q
from busdrift.plans.core import polls_table
from busdrift.session import run_folder
from busdrift.operators import quality_checks as qc
from busdrift.sources import schemas
from busdrift.sources.polls import select_day, snapshot_scan as scan_of, with_poll_time
from busdrift.sources.sinks import write_by_date


def _scan(spark, tables_dir, as_of=None):
    return scan_of(polls_table(spark, tables_dir), as_of)


def snapshot_scan(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Every landed poll with its resolved time, the rule that gave it, and its
    number of services."""
    return _scan(spark, tables_dir, as_of)


def latest_day(spark: SparkSession, tables_dir: str) -> str:
    """The latest date named by a poll file (one scalar)."""
    names = polls_table(spark, tables_dir).select(
        F.regexp_extract(F.substring_index("source_file", "/", -1),
                         r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).alias("d"))
    return names.where(F.col("d") != "").agg(F.max("d")).first()[0]


def snapshot_day_select(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """The poll files of one day by file name, as the daily run lists them (by default
    the latest day named by any file)."""
    day = day or latest_day(spark, tables_dir)
    return select_day(polls_table(spark, tables_dir), day)


def poll_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How completely each stop was polled each day."""
    return pa.poll_coverage(_scan(spark, tables_dir))


def poll_gaps(spark: SparkSession, tables_dir: str, gap_minutes: float = 5) -> DataFrame:
    """Every stretch in which a stop went unpolled for longer than gap_minutes."""
    return pa.poll_gaps(_scan(spark, tables_dir), gap_minutes)


def duplicate_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls landed more than once, and whether the copies agree."""
    return pa.duplicate_polls(with_poll_time(polls_table(spark, tables_dir)))


def late_landings(spark: SparkSession, tables_dir: str, close_hours: float = 3) -> DataFrame:
    """Poll files that landed after their day was closed."""
    return pa.late_landings(_scan(spark, tables_dir), close_hours)


def eta_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of predicted arrival times per day and stop."""
    return pa.eta_format_audit(observations(polls_table(spark, tables_dir), slot_fields=KPI_SLOT_FIELDS))


def load_code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw crowding codes per day and operator, with their categories."""
    return pa.load_code_audit(observations(polls_table(spark, tables_dir), slot_fields=KPI_SLOT_FIELDS))


SNAPSHOT_SCAN_SQL = f"""WITH {q.POLL_TIME}
SELECT source_file, bus_stop_code, file_mtime, fetch_timestamp, date, time_source,
  CAST(coalesce(len(data.Services), 0) AS BIGINT) AS service_count
FROM scan"""

SNAPSHOT_DAY_SELECT_SQL = """WITH names AS (
  SELECT *, regexp_extract(source_file, '[^/]*$') AS base FROM arrival_polls),
day AS (SELECT max(substr(base, 1, 10)) AS d FROM names
        WHERE regexp_matches(base, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT source_file, bus_stop_code, ingestion_timestamp, file_mtime
FROM names, day WHERE starts_with(base, day.d) AND ends_with(base, '.json')"""

_DP = f"""WITH {q.POLL_TIME},
dp AS (SELECT DISTINCT date, bus_stop_code, CAST(fetch_timestamp AS TIMESTAMP) AS poll FROM scan),
g AS (SELECT *, lag(poll) OVER (PARTITION BY date, bus_stop_code ORDER BY poll) AS prev_poll,
        CAST(epoch(poll) - epoch(lag(poll) OVER (PARTITION BY date, bus_stop_code ORDER BY poll)) AS BIGINT) AS gap_s
      FROM dp)
"""

POLL_COVERAGE_SQL = _DP + f""", c AS (
  SELECT date, bus_stop_code, count(*) AS landed_rows, count(DISTINCT fetch_timestamp) AS distinct_polls
  FROM scan GROUP BY ALL),
m AS (SELECT date, bus_stop_code, min(poll) AS first_poll, max(poll) AS last_poll, max(gap_s) AS mg
      FROM g GROUP BY ALL)
SELECT c.date, c.bus_stop_code, CAST(landed_rows AS BIGINT) AS landed_rows,
  CAST(distinct_polls AS BIGINT) AS distinct_polls,
  CAST(landed_rows - distinct_polls AS BIGINT) AS repeated_rows, first_poll, last_poll,
  {q.V(q.R('100 * mg', '60'))} AS max_gap_minutes
FROM c JOIN m ON c.date = m.date AND c.bus_stop_code = m.bus_stop_code"""

POLL_GAPS_SQL = _DP + f"""SELECT date, bus_stop_code, prev_poll AS gap_start, poll AS gap_end,
  {q.V(q.R('100 * gap_s', '60'))} AS gap_minutes_actual
FROM g WHERE gap_s > 300"""

DUPLICATE_POLLS_SQL = f"""WITH {q.POLL_TIME}
SELECT bus_stop_code, fetch_timestamp, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT source_file) AS BIGINT) AS distinct_files,
  (count(data) = 0 OR (count(data) = count(*) AND count(DISTINCT data) = 1)) AS same_payload
FROM scan GROUP BY bus_stop_code, fetch_timestamp HAVING count(*) > 1"""

LATE_LANDINGS_SQL = f"""WITH {q.POLL_TIME},
c AS (SELECT *, CAST(CAST(date AS DATE) + 1 AS TIMESTAMP) + INTERVAL 3 HOUR AS close FROM scan)
SELECT source_file, bus_stop_code, date, fetch_timestamp, file_mtime,
  CAST(floor((epoch(file_mtime) - epoch(close)) / 60) AS BIGINT) AS lateness_minutes
FROM c WHERE file_mtime > close"""

_FORM = f"""CASE WHEN {q.iso_text('estimated_arrival_str')} IS NULL THEN 'invalid'
  WHEN regexp_extract(estimated_arrival_str, '{q.ISO_GROUPS}', 4) = 'Z' THEN 'utc'
  WHEN regexp_extract(estimated_arrival_str, '{q.ISO_GROUPS}', 4) <> '' THEN
    CASE WHEN CAST(substr(regexp_extract(estimated_arrival_str, '{q.ISO_GROUPS}', 4), 2, 2) AS INTEGER) <= 23
          AND CAST(substr(regexp_extract(estimated_arrival_str, '{q.ISO_GROUPS}', 4), 5, 2) AS INTEGER) <= 59
         THEN 'offset' ELSE 'invalid' END
  WHEN regexp_extract(estimated_arrival_str, '{q.ISO_GROUPS}', 3) <> '' THEN 'local_fraction'
  ELSE 'local' END"""

ETA_FORMAT_AUDIT_SQL = f"""WITH {q.OBSERVATIONS}
SELECT date, bus_stop_code, {_FORM} AS eta_form, CAST(count(*) AS BIGINT) AS observations
FROM obs GROUP BY ALL"""

LOAD_CODE_AUDIT_SQL = f"""WITH {q.OBSERVATIONS}
SELECT date, operator, load, {q.load_label(q.load_code('load'))} AS load_category,
  CAST(count(*) AS BIGINT) AS observations
FROM obs GROUP BY ALL"""


def failing_polls(spark: SparkSession, path: str) -> DataFrame:
    """The poll files set aside by ``poll_quality_checks``, with the checks each one fails."""
    return spark.read.schema(schemas.FAILING_POLLS).parquet(path)


def poll_quality_checks(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Check every landed file and report each check per day; failing files are stored
    unchanged at ``out``, by date."""
    out = out or run_folder(spark, "failing_polls")
    timed = with_poll_time(polls_table(spark, tables_dir))
    failing = qc.failed_checks(timed).where(F.size("failed_checks") > 0)
    spark.createDataFrame([], schemas.FAILING_POLLS).write.mode("append").parquet(out)
    write_by_date(failing.select(*schemas.FAILING_POLLS.fieldNames()), out)
    return qc.check_report(timed, failing_polls(spark, out))


_ETA = q.eta_seconds("x.EstimatedArrival", "CAST(fetch_timestamp AS TIMESTAMP)")
POLL_QUALITY_CHECKS_SQL = f"""WITH {q.POLL_TIME},
files AS (SELECT *, row_number() OVER () AS id, count(*) OVER (PARTITION BY bus_stop_code, fetch_timestamp) AS landings FROM scan),
slots AS (
  SELECT id, fetch_timestamp, unnest([s.NextBus, s.NextBus2, s.NextBus3]) AS x
  FROM (SELECT id, fetch_timestamp, unnest(data.Services) AS s FROM files)),
bad AS (
  SELECT id, bool_or({_ETA} IS NULL) AS eta, bool_or(x.Load IS NULL OR x.Load NOT IN ('SEA', 'SDA', 'LSD')) AS load
  FROM slots WHERE x.EstimatedArrival <> '' GROUP BY id),
judged AS (
  SELECT date, unnest([
    {{'c': 'envelope_time', 'f': env_t IS NULL}}, {{'c': 'file_name', 'f': file_t IS NULL}},
    {{'c': 'times_agree', 'f': coalesce(env_t <> file_t, false)}}, {{'c': 'payload', 'f': data IS NULL OR data.Services IS NULL}},
    {{'c': 'arrival_time', 'f': coalesce(eta, false)}}, {{'c': 'load_code', 'f': coalesce(load, false)}},
    {{'c': 'single_landing', 'f': landings > 1}}]) AS k
  FROM files LEFT JOIN bad USING (id))
SELECT date, k.c AS "check", count(*) AS files, count(*) FILTER (WHERE k.f) AS failed,
  {q.PCT('count(*) FILTER (WHERE k.f)', 'count(*)')} AS pct_failed
FROM judged GROUP BY date, k.c"""
