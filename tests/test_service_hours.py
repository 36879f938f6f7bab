"""Timetable parsing, service windows and the gate, on hand-worked route rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from busdrift.functions.timeparse import hhmm_minutes
from busdrift.operators import service_hours as sh
from busdrift.plans import service_hours as jobs
from busdrift.sources import schemas
from tests import golden
from tests.conftest import assert_same_as_sql, data_dir

# (stop, WD first/last, SAT first/last, SUN first/last); made-up timetable rows
ROWS = [
    ("22009", "0530", "2330", "0600", "2345", "-", "-"),
    ("22009", "0545", "0030", "530", "2400", "0700", ""),
    ("22009", "0610", "2350", "0615", "2360", None, None),
    ("22010", "0600", "0015", "0000", "0100", "-", "-"),
]


def routes(spark):
    value = [{"ServiceNo": str(i), "Operator": "OPA", "Direction": 1, "StopSequence": i,
              "BusStopCode": r[0], "Distance": 0.0, "WD_FirstBus": r[1], "WD_LastBus": r[2],
              "SAT_FirstBus": r[3], "SAT_LastBus": r[4], "SUN_FirstBus": r[5],
              "SUN_LastBus": r[6]} for i, r in enumerate(ROWS)]
    pages = spark.createDataFrame(
        [{"page_skip": 0, "fetched_at": dt.datetime(2026, 3, 29), "value": value},
         {"page_skip": 500, "fetched_at": dt.datetime(2026, 3, 29), "value": None},
         {"page_skip": 1000, "fetched_at": dt.datetime(2026, 3, 29), "value": []}],
        schemas.ROUTE_PAGES)
    return sh.route_rows(pages)


def test_hhmm(spark):
    vals = ["0530", " 0545 ", "0000", "2359", "\t0600", None, "", "-", "530", "05:30",
            "2400", "2360"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(hhmm_minutes(F.col("v"))).collect()]
    assert got == [330, 345, 0, 1439, 360] + [None] * 7


def test_route_rows_skip_empty_pages(spark):
    assert routes(spark).count() == 4


def test_windows(spark):
    w = sh.service_windows(routes(spark), "2026-03-30", "2026-04-05")
    got = {(r.bus_stop_code, str(r.date)): r for r in w.collect()}
    assert len(got) == 14
    mon = got[("22009", "2026-03-30")]
    assert (mon.day_type, mon.first_bus_minutes, mon.last_bus_minutes, mon.route_rows) == (
        "WD", 330, 1430, 3)
    assert mon.window_start == dt.datetime(2026, 3, 30, 5, 25)
    assert mon.window_end == dt.datetime(2026, 3, 31, 0, 10)
    sat = got[("22009", "2026-04-04")]
    assert (sat.day_type, sat.first_bus_minutes, sat.last_bus_minutes) == ("SAT", 360, 1425)
    sun = got[("22009", "2026-04-05")]
    assert (sun.day_type, sun.first_bus_minutes, sun.window_start, sun.route_rows) == (
        "SUN", None, None, 3)
    inv = got[("22010", "2026-03-30")]
    assert inv.window_end < inv.window_start
    anomalies = {(r.bus_stop_code, str(r.date)): r.reason
                 for r in sh.window_anomalies(w).collect()}
    assert anomalies[("22009", "2026-04-05")] == "no_window"
    assert anomalies[("22010", "2026-03-30")] == "inverted"


@pytest.mark.parametrize("stop,ts,expected", [
    ("22009", "2026-03-30 05:25:00", True), ("22009", "2026-03-30 23:59:59", True),
    ("22009", "2026-03-30 05:24:59", False), ("22009", "2026-03-30 00:05:00", False),
    ("22009", "2026-04-04 05:55:00", True), ("22009", "2026-04-04 05:54:59", False),
    ("22009", "2026-04-05 12:00:00", False),
    ("22010", "2026-03-30 00:10:00", False), ("22010", "2026-03-30 12:00:00", False),
    ("22010", "2026-04-04 00:00:00", True), ("22010", "2026-04-04 01:20:00", True),
    ("22010", "2026-04-04 01:20:01", False),
    ("99999", "2026-03-30 12:00:00", False),
])
def test_gate(spark, stop, ts, expected):
    polls = spark.createDataFrame([(stop, ts, ts[:10])], "bus_stop_code string, "
                                  "fetch_timestamp string, date string")
    got = sh.gate_polls(polls, routes(spark)).collect()
    assert [r.in_window for r in got] == [expected]


def test_gate_respects_date_range(spark):
    polls = spark.createDataFrame([("22009", "2026-03-30 12:00:00", "2026-03-30")],
                                  "bus_stop_code string, fetch_timestamp string, date string")
    got = sh.gate_polls(polls, routes(spark), "2026-03-31", "2026-04-05").collect()
    assert [r.in_window for r in got] == [False]


def test_stop_service_counts(spark):
    got = {(r.bus_stop_code, r.day_type): (r.route_rows, r.services, r.no_service)
           for r in sh.stop_service_counts(routes(spark)).collect()}
    assert got[("22009", "WD")] == (3, 3, 0)
    assert got[("22009", "SAT")] == (3, 2, 0)
    assert got[("22009", "SUN")] == (3, 1, 1)


def test_time_audit(spark):
    got = {(r.bus_stop_code, r.field, r.status): r.rows
           for r in sh.route_time_audit(routes(spark)).collect()}
    assert got[("22009", "SAT_FirstBus", "invalid")] == 1
    assert got[("22009", "SUN_LastBus", "empty")] == 2
    assert got[("22009", "SUN_LastBus", "dash")] == 1
    assert got[("22010", "WD_LastBus", "valid")] == 1


def test_wrong_clocks_do_not_stretch_the_default_dates(spark, tmp_path):
    rows = golden.poll_rows()
    for year in ("9999", "0001"):  # made-up polls of a stop whose clock is wrong
        rows.append(dict(rows[0], source_file=f"22009/{year}-12-31_08-00-00.json", ingestion_timestamp=f"{year}-12-31T08:00:00"))
    rows.append(dict(rows[0], source_file="22009/x.json", ingestion_timestamp="2026-04-02T08:00:00",
                     file_mtime=dt.datetime(2026, 4, 3, 9)))
    golden.polls_df(spark, rows).write.parquet(f"{tmp_path}/arrival_polls.parquet")
    assert jobs.poll_date_span(spark, str(tmp_path)) == ("2026-03-30", "2026-04-02")
    golden.polls_df(spark, rows[-2:-1]).write.parquet(f"{tmp_path}/none/arrival_polls.parquet")
    route = [{"page_skip": 0, "fetched_at": dt.datetime(2026, 3, 29), "value": [
        {"ServiceNo": "10", "BusStopCode": "22009", "WD_FirstBus": "0530", "WD_LastBus": "2330"}]}]
    pages = spark.createDataFrame(route, schemas.ROUTE_PAGES)
    for folder, days in ((tmp_path, 4), (tmp_path / "none", 0)):
        pages.write.parquet(f"{folder}/route_pages.parquet")
        assert jobs.service_window_table(spark, str(folder)).count() == days


JOBS = ["route_pages_scan", "service_window_table", "service_window_anomalies",
        "route_time_audit", "stop_service_counts", "poll_service_gate", "gate_pass_rates",
        "gated_daily_kpis", "observed_service_hours", "unrouted_services", "silent_services"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_jobs_match_sql(spark, scale, job):
    d = data_dir(scale)
    assert_same_as_sql(getattr(jobs, job)(spark, d), getattr(jobs, f"{job.upper()}_SQL"), d)
