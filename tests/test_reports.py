"""Summaries, rankings and audits against SQL, and the approximate ones against exact
answers computed by brute force."""

import math

import pytest
from pyspark.sql import functions as F

from busdrift.plans import reports
from tests.conftest import assert_same_as_sql, data_dir

JOBS = ["service_daily_kpis", "network_daily_kpis", "stop_daily_kpis", "operator_daily_kpis",
        "weekly_service_kpis", "hourly_wait_profile", "punctuality_by_day_type",
        "crowding_by_hour", "worst_delay_services", "most_crowded_stops", "kpi_day_over_day",
        "rolling_punctuality", "kpi_preview", "rollover_counts", "drift_histogram",
        "drift_by_horizon", "bus_bunching", "headway_estimate", "slot_fill_rates",
        "monitored_share", "dedup_impact", "operator_week_over_week", "stop_headway_regularity",
        "route_delay_profile"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_jobs_match_sql(spark, scale, job):
    d = data_dir(scale)
    assert_same_as_sql(getattr(reports, job)(spark, d), getattr(reports, f"{job.upper()}_SQL"), d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_wait_quantiles_within_rank_bound(spark, scale):
    d = data_dir(scale)
    got = {(r.date, r.bus_stop_code): r for r in reports.wait_time_quantiles(spark, d).collect()}
    snaps = reports._snaps(spark, d).where(F.col("bus1_eta_h").isNotNull())
    groups = {}
    for r in snaps.select("date", "bus_stop_code", "bus1_eta_h").collect():
        groups.setdefault((r.date, r.bus_stop_code), []).append(r.bus1_eta_h / 100.0)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].rows == n
        slack = max(1, math.floor(0.01 * n))
        for p, v in ((0.5, got[key].p50_wait_minutes), (0.9, got[key].p90_wait_minutes)):
            target = math.ceil(p * n)
            lo = values[max(0, target - 1 - slack)]
            hi = values[min(n - 1, target - 1 + slack)]
            assert lo <= v <= hi, (key, p, v, lo, hi)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_series_within_five_percent(spark, scale):
    d = data_dir(scale)
    got = {r.date: r for r in reports.approx_active_series(spark, d).collect()}
    snaps = reports._snaps(spark, d).where(
        F.col("bus1_eta_h").isNotNull() | F.col("bus2_eta_h").isNotNull()
        | F.col("bus3_eta_h").isNotNull())
    exact = {r.date: r for r in snaps.groupBy("date").agg(
        F.count_distinct(F.struct("bus_stop_code", "service_no", "operator")).alias("s"),
        F.count_distinct("bus_stop_code").alias("t")).collect()}
    assert set(got) == set(exact)
    for day, r in exact.items():
        assert abs(got[day].active_series - r.s) <= 0.05 * r.s
        assert abs(got[day].active_stops - r.t) <= 0.05 * r.t


def test_delay_anomalies_match_direct_baseline(spark):
    import datetime as dt
    import statistics
    d = data_dir("sf0.1")
    got = {(r.date, r.bus_stop_code, r.service_no, r.operator): r
           for r in reports.delay_anomalies(spark, d).collect()}
    kpis = reports._kpis(spark, d).collect()
    series = {}
    for k in kpis:
        series.setdefault((k.bus_stop_code, k.service_no, k.operator), []).append(k)
    assert len(got) == len(kpis)
    flagged = 0
    for key, rows in series.items():
        for row in rows:
            day = dt.date.fromisoformat(row.date)
            base = [b for b in rows
                    if 1 <= (day - dt.date.fromisoformat(b.date)).days <= 28]
            r = got[(row.date, *key)]
            assert r.baseline_days == len(base)
            if len(base) < 3:
                assert not r.delay_anomaly and not r.punctuality_anomaly
                continue
            dm = statistics.fmean(b.avg_delay_minutes for b in base)
            ds = statistics.pstdev([b.avg_delay_minutes for b in base])
            pm = statistics.fmean(b.pct_on_time for b in base)
            ps = statistics.pstdev([b.pct_on_time for b in base])
            rise, drop = row.avg_delay_minutes - dm, pm - row.pct_on_time
            if abs(rise - 2 * ds) > 1e-9 and abs(rise - 0.5) > 1e-9:
                assert r.delay_anomaly == (rise >= 0.5 and rise > 2 * ds)
            if abs(drop - 2 * ps) > 1e-9 and abs(drop - 5) > 1e-9:
                assert r.punctuality_anomaly == (drop >= 5 and drop > 2 * ps)
            flagged += r.delay_anomaly or r.punctuality_anomaly
    assert flagged > 0
