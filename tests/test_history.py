"""KPI sinks: CSV round trips, date-scoped overwrites, history merges."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from busdrift.plans import core, history
from busdrift.sources import kpi_sinks as ks
from busdrift.sources import schemas
from busdrift.sources.sinks import read_table, write_by_date
from tests import golden
from tests.conftest import assert_same_as_sql, data_dir, rows_of


def _kpis(spark, stop="01012"):
    return core.kpis_from_polls(golden.polls_df(spark, golden.poll_rows(stop=stop)))


def test_csv_round_trip_keeps_types(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "kpis")
    kpis = _kpis(spark)
    ks.write_kpi_csv(kpis, out)
    back = ks.read_kpi_csv(spark, out)
    assert rows_of(back) == rows_of(kpis)
    assert {r.bus_stop_code for r in back.collect()} == {"01012"}
    assert os.path.isdir(os.path.join(out, "date=2026-03-30"))
    pos = {r.service_no: r.position for r in ks.with_report_position(back).collect()}
    assert pos == {"10": 1, "9": 2, "9A": 3}


def test_overwrite_replaces_only_written_dates(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="kpi-"), "kpis")
    first = _kpis(spark)
    other_day = first.withColumn("date", F.lit("2026-03-31"))
    write_by_date(first.unionByName(other_day), out)
    changed = first.withColumn("num_snapshots", F.lit(99).cast("long"))
    write_by_date(changed, out)
    got = {(r.date, r.service_no): r.num_snapshots
           for r in read_table(spark, out, schemas.DAILY_KPIS).collect()}
    assert {v for (d, _), v in got.items() if d == "2026-03-30"} == {99}
    assert {v for (d, _), v in got.items() if d == "2026-03-31"} == {5, 2, 1}
    write_by_date(first.where(F.lit(False)), out)
    assert read_table(spark, out, schemas.DAILY_KPIS).count() == 6


@pytest.mark.parametrize("cutoff", ["2029-10-01 12:00:00", "2029-10-02 00:00:00",
                                    "2029-10-03 06:00:00", "2000-01-01 00:00:00"])
def test_history_merge_equals_full_recompute(spark, cutoff):
    d = data_dir("sf0.01")
    merged = history.kpi_history_merge(spark, d, cutoff=cutoff)
    assert rows_of(merged) == rows_of(core.kpis_from_polls(core.polls_table(spark, d)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ["kpi_csv_export", "kpi_history_merge", "late_file_kpi_changes"])
def test_jobs_match_sql(spark, scale, job):
    d = data_dir(scale)
    assert_same_as_sql(getattr(history, job)(spark, d), getattr(history, f"{job.upper()}_SQL"), d)
