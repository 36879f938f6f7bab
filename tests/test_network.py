"""Outages, journeys, past timetables and quality checks, against SQL and direct answers."""

import datetime as dt
import heapq
import random

import pytest
from pyspark.sql import functions as F

from busdrift.functions.timeparse import hhmm_minutes
from busdrift.operators.reachability import boarding_waits
from busdrift.operators.timetable_versions import gate_by_version
from busdrift.plans import network, polls
from busdrift.plans.core import polls_table, snapshots_of
from busdrift.plans.service_hours import routes_table
from busdrift.sources import schemas
from tests import golden
from tests.conftest import assert_same_as_sql, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shared_outages_match_sql(spark, scale):
    d = data_dir(scale)
    assert assert_same_as_sql(network.shared_outages(spark, d), network.SHARED_OUTAGES_SQL, d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_checks_match_sql(spark, scale):
    d = data_dir(scale)
    assert_same_as_sql(polls.poll_quality_checks(spark, d), polls.POLL_QUALITY_CHECKS_SQL, d)


def test_failing_polls_are_set_aside_unchanged(spark, tmp_path):
    good = golden.poll_rows()[1]  # the first poll of the day has an unreadable arrival time
    bad = dict(good, source_file="22009/x.json", ingestion_timestamp="2026-03-31T08:00:00", data=None)
    late = dict(good, source_file="22009/2026-04-01_08-00-01.json", ingestion_timestamp="2026-04-01T08:00:00")
    golden.polls_df(spark, [good, bad, late, late]).write.parquet(f"{tmp_path}/arrival_polls.parquet")
    report = polls.poll_quality_checks(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert len(report) == 3 * 7 and all(r.failed == 0 for r in report if r.date == golden.DAY)
    aside = {r.source_file: r for r in polls.failing_polls(spark, f"{tmp_path}/out").collect()}
    assert set(aside) == {bad["source_file"], late["source_file"]}
    assert aside[bad["source_file"]].failed_checks == ["file_name", "payload"]
    assert aside[late["source_file"]].failed_checks == ["times_agree", "single_landing"]
    assert aside[late["source_file"]].data.asDict(True) == late["data"]


def _quickest(rows, waits, origin, limit):
    """The same journeys by a plain shortest-path search."""
    best, heap = {}, [(0, 0, origin)]
    while heap:
        cost, rides, stop = heapq.heappop(heap)
        if stop in best:
            continue
        best[stop] = (cost / 100, rides)
        for a in rows:
            if a[4] == stop and (stop, a[0], a[1]) in waits:
                for b in rows:
                    total = cost + waits[stop, a[0], a[1]] + (b[5] - a[5]) * 100
                    if b[:3] == a[:3] and b[3] > a[3] and b[5] >= a[5] and total <= limit:
                        heapq.heappush(heap, (total, rides + 1, b[4]))
    return best


def test_reachable_stops_match_a_plain_search(spark):
    d = data_dir("odd")
    r = routes_table(spark, d).select("ServiceNo", "Operator", "Direction", "StopSequence", "BusStopCode", hhmm_minutes(F.col("WD_FirstBus")))
    rows = [tuple(x) for x in r.distinct().collect() if None not in tuple(x)]
    waits = {(x.bus_stop_code, x.service_no, x.operator): x.wait for x in boarding_waits(snapshots_of(polls_table(spark, d))).collect()}
    got = {x.bus_stop_code: (x.minutes, x.rides) for x in network.reachable_stops(spark, d).collect()}
    assert got == _quickest(rows, waits, "47011", 6000) and max(n for _, n in got.values()) > 1
    assert [tuple(x) for x in network.reachable_stops(spark, d, origin="nowhere").collect()] == [("nowhere", 0.0, 0)]


def test_gate_uses_the_timetable_of_its_time(spark):
    # made-up fetches of three pages, whose times change now and then
    rng, start = random.Random(2), dt.datetime(2026, 3, 30)
    fetches = [(p, start + dt.timedelta(hours=6 * n + p), {s: rng.choice(["0600", "0700", "-"]) for s in "AB" if rng.random() < 0.8})
               for n in range(12) for p in range(3)]
    pages = spark.createDataFrame([{"page_skip": p, "fetched_at": t, "value": [
        {"BusStopCode": s, "WD_FirstBus": first, "WD_LastBus": "2000"} for s, first in times.items()]} for p, t, times in fetches], schemas.ROUTE_PAGES)
    polls_made = [(s, start + dt.timedelta(minutes=m)) for s in "ABC" for m in range(-60, 5000, 97)]
    rows = gate_by_version(spark.createDataFrame([(s, str(t)) for s, t in polls_made], "bus_stop_code string, fetch_timestamp string"), pages)
    got = {(r.bus_stop_code, r.fetch_timestamp): (r.timetable_at, r.window_start) for r in rows.collect()}
    assert len(got) == len(polls_made)
    for stop, at in polls_made:
        latest = {}
        for page, t, times in fetches:
            if t <= at:
                latest[page] = (t, times)
        firsts = [times[stop] for _, times in latest.values() if times.get(stop, "-") != "-"]
        day = dt.datetime(at.year, at.month, at.day)
        want = day + dt.timedelta(hours=int(min(firsts)[:2]), minutes=-5) if firsts else None
        assert got[stop, str(at)] == (max((t for t, _ in latest.values()), default=None), want), (stop, at)
