"""Jobs over the poller's HTTP responses: validation, landing and the scheduled tick."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busdrift.functions.rounding import as_value, ratio_hundredths
from busdrift.operators import service_hours as sh
from busdrift.operators.observations import observations
from busdrift.plans import sql_fragments as q
from busdrift.plans.core import kpis_from_polls, store_kpis
from busdrift.plans.service_hours import routes_table
from busdrift.session import run_folder
from busdrift.sources import responses as rs
from busdrift.sources import schemas
from busdrift.sources.polls import read_envelopes


def responses_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.RESPONSES).parquet(f"{tables_dir}/arrival_responses.parquet")


def arrival_response_validation(spark: SparkSession, tables_dir: str,
                                out: str | None = None) -> DataFrame:
    """Verdict for every response; rejected ones are kept with their raw body."""
    out = out or run_folder(spark, "response_checks")
    rs.write_checks(rs.check_responses(responses_table(spark, tables_dir)), out)
    return rs.read_checks(spark, out).select(
        "response_id", "bus_stop_code", "requested_at", "attempt", "status_code", "verdict",
        "service_count")


def snapshot_landing(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Land every good response as an envelope in date-partitioned storage."""
    out = out or run_folder(spark, "landed_polls")
    rs.land(responses_table(spark, tables_dir), out)
    return rs.read_landed(spark, out)


def response_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good responses flattened straight into observations, as landing and then
    flattening would give."""
    return observations(rs.landed_as_polls(responses_table(spark, tables_dir)))


def gated_landing_kpis(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The scheduled tick: validate responses (quarantining failures), keep those
    requested inside their stop's service window, land them, and compute KPIs."""
    out = out or run_folder(spark, "gated_landing")
    responses = responses_table(spark, tables_dir)
    rs.write_checks(rs.check_responses(responses), f"{out}/checks")
    gated = sh.gate_polls(rs.good_responses(responses), routes_table(spark, tables_dir),
                          poll_time=F.col("requested_at")).where("in_window")
    rs.land(gated.select(*responses.columns), f"{out}/landed", attempts=responses)
    polls = read_envelopes(spark, f"{out}/landed")
    return store_kpis(spark, kpis_from_polls(polls, as_of=None), f"{out}/kpis")


_VERDICT = """CASE WHEN status_code IS NULL THEN 'no_response' WHEN status_code <> 200 THEN 'http_error'
  WHEN body IS NULL OR body = '' THEN 'no_body' WHEN NOT json_valid(body) THEN 'bad_json'
  WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) <> 'OBJECT' THEN 'bad_json'
  ELSE 'ok' END"""

ARRIVAL_RESPONSE_VALIDATION_SQL = f"""WITH v AS (SELECT *, {_VERDICT} AS verdict FROM arrival_responses)
SELECT response_id, bus_stop_code, requested_at, attempt, status_code, verdict,
  CAST(CASE WHEN verdict = 'ok' AND (CASE WHEN verdict = 'ok' THEN json_type(body, '$.Services') END) = 'ARRAY'
       THEN json_array_length(body, '$.Services') END AS BIGINT) AS service_count
FROM v"""

_OK = f"""ok AS (SELECT *, strftime(received_at, '%Y-%m-%d %H:%M:%S') AS t
       FROM arrival_responses WHERE {_VERDICT} = 'ok')"""
_ENV = """bus_stop_code || '/' || substr(t, 1, 10) || '_' || replace(substr(t, 12, 8), ':', '-') || '.json' AS source_file,
  substr(t, 1, 10) || 'T' || substr(t, 12, 8) AS ingestion_timestamp, bus_stop_code"""

SNAPSHOT_LANDING_SQL = f"""WITH {_OK}
SELECT {_ENV}, substr(t, 1, 10) AS date,
  replace(replace(body, chr(13), ' '), chr(10), ' ') AS data
FROM ok"""

_SLOT = '{"EstimatedArrival":"VARCHAR","Load":"VARCHAR","Monitored":"VARCHAR","Latitude":"VARCHAR","Longitude":"VARCHAR"}'
_PAYLOAD = ('{"Services":[{"ServiceNo":"VARCHAR","Operator":"VARCHAR","NextBus":' + _SLOT
            + ',"NextBus2":' + _SLOT + ',"NextBus3":' + _SLOT + '}]}')

_RESP_SCAN = f"""{_OK},
rscan AS (
  SELECT {_ENV}, json_transform(body, '{_PAYLOAD}') AS data,
    coalesce(t, strftime(requested_at, '%Y-%m-%d %H:%M:%S')) AS fetch_timestamp,
    substr(coalesce(t, strftime(requested_at, '%Y-%m-%d %H:%M:%S')), 1, 10) AS date,
    requested_at
  FROM ok)"""

RESPONSE_OBSERVATIONS_SQL = f"""WITH {_RESP_SCAN}{q.observations_from('rscan')}
SELECT * FROM obs"""

_G = q.window_sql("rscan.requested_at")
GATED_LANDING_KPIS_SQL = f"""WITH {_RESP_SCAN}, {q.STOP_TIMETABLE},
gated AS (
  SELECT rscan.* FROM rscan LEFT JOIN stop_tt USING (bus_stop_code)
  WHERE coalesce(rscan.requested_at BETWEEN {_G['window_start']} AND {_G['window_end']}, false))
{q.matched_from('gated')}{q.DAILY_KPI_CTE}
SELECT * FROM kpis"""


def response_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poller health per stop and day: attempts, failures, retries that succeeded and
    response times in milliseconds."""
    r = responses_table(spark, tables_dir)
    micros = ((F.col("received_at") - F.col("requested_at")).cast("decimal(20,6)")
              * 1_000_000).cast("long")
    g = r.groupBy(F.col("requested_at").cast("date").alias("date"), "bus_stop_code").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status_code").isNull() | (F.col("status_code") != 200)).alias("failures"),
        F.count_if((F.col("attempt") == 2) & (F.col("status_code") == 200)).alias("retried_ok"),
        F.sum(micros).alias("_us"), F.count(micros).alias("_n"), F.max(micros).alias("_max"))
    return g.select("date", "bus_stop_code", "attempts", "failures", "retried_ok",
                    as_value(ratio_hundredths(F.col("_us"), F.col("_n") * 10)).alias("avg_latency_ms"),
                    F.floor(F.col("_max") / 1000).cast("long").alias("max_latency_ms"))


RESPONSE_LATENCY_REPORT_SQL = f"""WITH l AS (
  SELECT *, epoch_us(received_at) - epoch_us(requested_at) AS us FROM arrival_responses)
SELECT CAST(requested_at AS DATE) AS date, bus_stop_code, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(*) FILTER (WHERE status_code IS NULL OR status_code <> 200) AS BIGINT) AS failures,
  CAST(count(*) FILTER (WHERE attempt = 2 AND status_code = 200) AS BIGINT) AS retried_ok,
  {q.V(q.R('sum(us)', '10 * count(us)'))} AS avg_latency_ms,
  CAST(floor(max(us) / 1000) AS BIGINT) AS max_latency_ms
FROM l GROUP BY ALL"""
