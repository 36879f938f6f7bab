"""KPI outputs over time: the CSV report, history merges and late-file repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busdrift.operators.kpis import daily_kpis
from busdrift.operators.matching import match_snapshots
from busdrift.operators.observations import KPI_SLOT_FIELDS, explode_services, observations
from busdrift.operators.snapshots import service_snapshots
from busdrift.plans import sql_fragments as q
from busdrift.plans.core import kpis_from_polls, polls_table, store_kpis
from busdrift.session import run_folder
from busdrift.sources import kpi_sinks as ks
from busdrift.sources import schemas
from busdrift.sources.polls import with_poll_time
from busdrift.sources.sinks import read_table, stored

KEY = ["date", "bus_stop_code", "service_no", "operator"]


def kpi_csv_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write daily KPIs as a header CSV per date and return them read back, with
    each row's place in the day's report."""
    out = out or run_folder(spark, "kpi_csv")
    ks.write_kpi_csv(kpis_from_polls(polls_table(spark, tables_dir)), out)
    return ks.with_report_position(ks.read_kpi_csv(spark, out))


def default_cutoff(spark: SparkSession, tables_dir: str) -> str:
    """Midnight starting the last day on which files landed (one scalar)."""
    last = polls_table(spark, tables_dir).agg(F.max("file_mtime")).first()[0]
    return f"{last.date().isoformat()} 00:00:00"


def kpi_history_merge(spark: SparkSession, tables_dir: str, cutoff: str | None = None,
                      out: str | None = None) -> DataFrame:
    """Build the history from files landed up to ``cutoff``, then merge the files
    landed after it, replacing every date they touch.

    Within a touched date only the series (stop, service, operator) that new files
    contribute to can change, so those are recomputed from all polls of the date and
    the date's other rows are carried over; each touched date is then rewritten whole.
    """
    cutoff = cutoff or default_cutoff(spark, tables_dir)
    out = out or run_folder(spark, "kpi_history")
    polls = with_poll_time(polls_table(spark, tables_dir))
    landed_by = F.col("file_mtime") <= F.lit(cutoff).cast("timestamp_ntz")
    store_kpis(spark, kpis_from_polls(polls.where(landed_by)), out)
    dates = [r[0] for r in polls.where(~landed_by).select("date").distinct().collect()]
    if not dates:
        return read_table(spark, out, schemas.DAILY_KPIS)
    touched = _touched(polls.where(~landed_by))
    fresh = _kpis_of_series(polls.where(F.col("date").isin(dates)), touched)
    current = read_table(spark, out, schemas.DAILY_KPIS).where(F.col("date").isin(dates))
    kept = current.join(touched, _same(current, touched), "left_anti")
    ks.merge_dates(kept.unionByName(fresh.select(*kept.columns)).checkpoint(eager=True), out)
    return read_table(spark, out, schemas.DAILY_KPIS)


def _same(left: DataFrame, right: DataFrame):
    cond = None
    for k in KEY:
        c = left[k].eqNullSafe(right[f"_{k}"])
        cond = c if cond is None else cond & c
    return cond


def _touched(polls: DataFrame) -> DataFrame:
    """The series that some polls contribute to, found once and stored."""
    keys = [F.col(k).alias(f"_{k}") for k in KEY]
    return stored(observations(polls, slot_fields=KPI_SLOT_FIELDS).select(*keys).distinct(), "touched_series")


def _kpis_of_series(polls: DataFrame, touched: DataFrame) -> DataFrame:
    """Daily KPIs of the touched series alone."""
    services = explode_services(polls, slot_fields=KPI_SLOT_FIELDS)
    return daily_kpis(match_snapshots(service_snapshots(
        services.join(touched, _same(services, touched), "left_semi"))))


def _late(close_hours: float):
    close = (F.date_add(F.col("date").cast("date"), 1).cast("timestamp_ntz")
             + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(round(close_hours * 60)))))
    return F.col("file_mtime") > close


def late_file_kpi_changes(spark: SparkSession, tables_dir: str,
                          close_hours: float = 3) -> DataFrame:
    """KPI rows that late files change: on-time figures against repaired ones.

    Only a series (date, stop, service, operator) that a late file contributes to can
    change, so both sides are computed for those series alone.
    """
    polls = with_poll_time(polls_table(spark, tables_dir))
    late = _late(close_hours)
    touched = _touched(polls.where(late))
    on_time = _kpis_of_series(polls.where(~late), touched).alias("a")
    repaired = _kpis_of_series(polls, touched).alias("b")
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in KEY]
    j = on_time.join(repaired, cond, "full")
    measures = [n for n, _ in schemas.KPI_MEASURES]
    a_present = F.col("a.num_snapshots").isNotNull()
    b_present = F.col("b.num_snapshots").isNotNull()
    same = F.lit(True)
    for m in measures:
        same = same & F.col(f"a.{m}").eqNullSafe(F.col(f"b.{m}"))
    status = (F.when(~a_present, "added").when(~b_present, "removed")
              .when(~same, "changed"))
    return j.select(
        *[F.when(a_present, F.col(f"a.{k}")).otherwise(F.col(f"b.{k}")).alias(k) for k in KEY],
        status.alias("status"),
        F.col("a.num_snapshots").alias("on_time_num_snapshots"),
        F.col("b.num_snapshots").alias("repaired_num_snapshots"),
        F.col("a.pct_on_time").alias("on_time_pct_on_time"),
        F.col("b.pct_on_time").alias("repaired_pct_on_time")).where(F.col("status").isNotNull())


_K = f"WITH {q.MATCHED}{q.DAILY_KPI_CTE}\n"

KPI_CSV_EXPORT_SQL = _K + """SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY
  service_no ASC NULLS FIRST, operator ASC NULLS FIRST, bus_stop_code ASC NULLS FIRST) AS BIGINT) AS position
FROM kpis"""

KPI_HISTORY_MERGE_SQL = _K + "SELECT * FROM kpis"

_MEASURES = [n for n, _ in schemas.KPI_MEASURES]
_SAME = " AND ".join(f"a.{m} IS NOT DISTINCT FROM b.{m}" for m in _MEASURES)
_ON = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in KEY)
_DAILY = f"WITH {q.MATCHED}{q.DAILY_KPI_CTE}\nSELECT * FROM kpis"
assert _DAILY.count("FROM arrival_polls)") == 1

LATE_FILE_KPI_CHANGES_SQL = f"""WITH
ontime_polls AS (
  WITH {q.POLL_TIME}
  SELECT source_file, ingestion_timestamp, bus_stop_code, file_mtime, data FROM scan
  WHERE NOT (file_mtime > CAST(CAST(date AS DATE) + 1 AS TIMESTAMP) + INTERVAL 3 HOUR)),
kpis_a AS ({_DAILY.replace("FROM arrival_polls)", "FROM ontime_polls)")}),
kpis_b AS ({_DAILY})
SELECT {", ".join(f"CASE WHEN a.num_snapshots IS NOT NULL THEN a.{k} ELSE b.{k} END AS {k}" for k in KEY)},
  CASE WHEN a.num_snapshots IS NULL THEN 'added' WHEN b.num_snapshots IS NULL THEN 'removed'
       ELSE 'changed' END AS status,
  a.num_snapshots AS on_time_num_snapshots, b.num_snapshots AS repaired_num_snapshots,
  a.pct_on_time AS on_time_pct_on_time, b.pct_on_time AS repaired_pct_on_time
FROM kpis_a a FULL OUTER JOIN kpis_b b ON {_ON}
WHERE a.num_snapshots IS NULL OR b.num_snapshots IS NULL OR NOT ({_SAME})"""
