"""The core chain: landed polls -> observations -> snapshots -> matched snapshots -> KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busdrift.operators.kpis import daily_kpis as kpis_of
from busdrift.operators.matching import match_snapshots, matched_view
from busdrift.operators.observations import KPI_SLOT_FIELDS, explode_services, observations
from busdrift.operators.snapshots import service_snapshots, snapshot_view
from busdrift.plans import sql_fragments as q
from busdrift.session import run_folder
from busdrift.sources import schemas
from busdrift.sources.polls import read_polls, read_raw_folder, with_poll_time
from busdrift.sources.sinks import read_table, stored, write_by_date, write_kpis


def polls_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_polls(spark, f"{tables_dir}/arrival_polls.parquet")


def snapshots_of(polls: DataFrame, as_of: str | None = None) -> DataFrame:
    """Internal snapshots of landed polls; only ETA and load of each slot are read."""
    return service_snapshots(explode_services(polls, as_of, KPI_SLOT_FIELDS))


def matched_of(polls: DataFrame, as_of: str | None = None) -> DataFrame:
    """Internal matched snapshots (hundredths) of landed polls."""
    return match_snapshots(snapshots_of(polls, as_of))


def kpis_from_polls(polls: DataFrame, as_of: str | None = None) -> DataFrame:
    """Daily KPIs of landed polls, not yet stored."""
    return kpis_of(matched_of(polls, as_of))


def store_kpis(spark: SparkSession, kpis: DataFrame, out: str) -> DataFrame:
    """Write KPIs partitioned by date (replacing only dates present) and read them back."""
    write_kpis(kpis, out)
    return read_table(spark, out, schemas.DAILY_KPIS)


def observation_store(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                      out: str | None = None) -> DataFrame:
    """Flatten landed polls into the date-partitioned observation table."""
    out = out or run_folder(spark, "observation_store")
    write_by_date(observations(polls_table(spark, tables_dir), as_of), out)
    return read_table(spark, out, schemas.OBSERVATIONS)


def service_snapshot_store(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                           out: str | None = None) -> DataFrame:
    """Deduplicate and pivot observations into the date-partitioned snapshot table."""
    out = out or run_folder(spark, "service_snapshot_store")
    snaps = snapshot_view(snapshots_of(polls_table(spark, tables_dir), as_of))
    write_by_date(snaps, out)
    return read_table(spark, out, schemas.SNAPSHOTS)


def matched_snapshot_store(spark: SparkSession, tables_dir: str,
                           as_of: str | None = None) -> DataFrame:
    """Follow each service from poll to poll: elapsed time, rollover, drift, delay."""
    return matched_view(matched_of(polls_table(spark, tables_dir), as_of))


def daily_kpis(spark: SparkSession, tables_dir: str, as_of: str | None = None,
               out: str | None = None) -> DataFrame:
    """Flagship: one row of KPIs per date, stop, service and operator, stored by date."""
    out = out or run_folder(spark, "daily_kpis")
    return store_kpis(spark, kpis_from_polls(polls_table(spark, tables_dir), as_of), out)


def raw_folder_kpis(spark: SparkSession, folder: str, day: str | None = None,
                    as_of: str | None = None) -> DataFrame:
    """Daily KPIs straight from a poller's raw folder of one JSON document per poll.

    With ``day``, only files named for it count.  Without ``as_of``, polls whose own
    time cannot be read take the latest time that can be read in the folder.
    """
    polls = read_raw_folder(spark, folder, day)
    if as_of is None:
        polls = stored(polls, "raw_polls")  # opening so many small files again would take longest
        as_of = with_poll_time(polls).where("time_source != 'as_of'").agg(F.max("fetch_timestamp")).first()[0]
    return kpis_from_polls(polls, as_of)


OBSERVATION_STORE_SQL = f"""WITH {q.OBSERVATIONS}
SELECT * FROM obs"""

SERVICE_SNAPSHOT_STORE_SQL = f"""WITH {q.SNAPSHOTS}
SELECT {q.SNAPSHOT_VIEW} FROM snaps"""

MATCHED_SNAPSHOT_STORE_SQL = f"""WITH {q.MATCHED}
SELECT {q.SNAPSHOT_VIEW}, prev_fetch_timestamp_ts,
  {q.V('prev_bus1_eta_h')} AS prev_bus1_eta, {q.V('prev_bus2_eta_h')} AS prev_bus2_eta,
  {q.V('prev_bus3_eta_h')} AS prev_bus3_eta, {q.V('elapsed_h')} AS elapsed_minutes_since_prev,
  rollover_shift_1,
  {q.V('matched1_h')} AS matched_prev_for_bus1, {q.V('expected1_h')} AS expected_bus1_eta,
  {q.V('drift1_h')} AS bus1_eta_drift, {q.V('capped1_h')} AS bus1_eta_drift_capped,
  {q.V('delay1_h')} AS bus1_delay_minutes, CAST(on_time1 AS DOUBLE) AS bus1_on_time_flag,
  {q.V('matched2_h')} AS matched_prev_for_bus2, {q.V('expected2_h')} AS expected_bus2_eta,
  {q.V('drift2_h')} AS bus2_eta_drift, {q.V('capped2_h')} AS bus2_eta_drift_capped,
  {q.V('delay2_h')} AS bus2_delay_minutes, CAST(on_time2 AS DOUBLE) AS bus2_on_time_flag
FROM matched"""

DAILY_KPIS_SQL = f"""WITH {q.MATCHED}{q.DAILY_KPI_CTE}
SELECT * FROM kpis"""
