"""Scans and audits of landed polls: against SQL, and on made-up edge rows."""

import datetime as dt

import pytest

from busdrift.operators import poll_audits as pa
from busdrift.plans import polls
from busdrift.sources.polls import select_day, snapshot_scan, with_poll_time
from tests import golden
from tests.conftest import assert_same_as_sql, data_dir

JOBS = ["snapshot_scan", "snapshot_day_select", "poll_coverage", "poll_gaps", "duplicate_polls",
        "late_landings", "eta_format_audit", "load_code_audit"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_jobs_match_sql(spark, scale, job):
    d = data_dir(scale)
    assert_same_as_sql(getattr(polls, job)(spark, d), getattr(polls, f"{job.upper()}_SQL"), d)


def test_day_select_uses_file_names(spark):
    rows = golden.poll_rows()
    other = dict(rows[0], source_file="22009/2026-03-29_08-00-00.json")
    text = dict(rows[0], source_file="22009/2026-03-30.txt")
    upper = dict(rows[0], source_file="22009/2026-03-30_08-00-00.JSON")
    df = golden.polls_df(spark, rows + [other, text, upper])
    got = [r.source_file for r in select_day(df, "2026-03-30").collect()]
    assert len(got) == len(rows) and all(g.startswith("22009/2026-03-30_") for g in got)


def test_scan_sources_and_counts(spark):
    rows = golden.poll_rows()
    bad = dict(rows[0], ingestion_timestamp="N/A", source_file="22009/2026-03-30_x.json",
               data=None)
    got = {r.source_file: r for r in snapshot_scan(golden.polls_df(spark, rows + [bad])).collect()}
    assert got["22009/2026-03-30_x.json"].time_source == "as_of"
    assert got["22009/2026-03-30_x.json"].service_count == 0
    assert got["22009/2026-03-30_08-00-00.json"].time_source == "envelope"
    assert got["22009/2026-03-30_08-00-00.json"].service_count == 3


def test_gaps_and_coverage(spark):
    scan = snapshot_scan(golden.polls_df(spark))
    gaps = pa.poll_gaps(scan, 2.1).collect()
    assert [(g.gap_start.time(), g.gap_end.time(), g.gap_minutes_actual) for g in gaps] == [
        (dt.time(8, 4, 0), dt.time(8, 6, 20), 2.33)]
    cov = pa.poll_coverage(scan).collect()[0]
    assert (cov.landed_rows, cov.distinct_polls, cov.max_gap_minutes) == (6, 6, 2.33)


def test_duplicates_compare_payloads(spark):
    rows = golden.poll_rows()
    same = dict(rows[0], source_file="22009/2026-03-30_08-00-00_copy.json")
    changed = dict(rows[1], data={"Services": []})
    df = with_poll_time(golden.polls_df(spark, rows + [same, changed]))
    got = {r.fetch_timestamp: (r.copies, r.distinct_files, r.same_payload)
           for r in pa.duplicate_polls(df).collect()}
    assert got == {"2026-03-30 08:00:00": (2, 2, True), "2026-03-30 08:02:00": (2, 1, False)}


def test_late_landing_minutes(spark):
    rows = golden.poll_rows()
    late = dict(rows[0], file_mtime=dt.datetime(2026, 3, 31, 3, 10, 59))
    got = pa.late_landings(snapshot_scan(golden.polls_df(spark, [late]))).collect()
    assert [r.lateness_minutes for r in got] == [10]
