"""Streaming jobs equal their batch counterparts after late, repeated and
out-of-order files, and replays or restarts change nothing."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from busdrift.operators import service_hours as sh
from busdrift.operators.kpis import daily_kpis
from busdrift.operators.matching import match_snapshots
from busdrift.operators.observations import observations
from busdrift.operators.snapshots import snapshot_view, snapshots
from busdrift.sources.polls import snapshot_scan
from busdrift.sources import schemas
from busdrift.streaming import alerts, batches, jobs
from tests import golden
from tests.conftest import rows_of


def _rows():
    rows = golden.poll_rows()
    copy = dict(rows[1], source_file="22009/2026-03-30_08-02-00_copy.json",
                file_mtime=dt.datetime(2026, 3, 31, 9, 0))
    late_svc = [{"ServiceNo": "10", "Operator": "OPA",
                 "NextBus": golden.slot("08:03:50/SEA"), "NextBus2": golden.slot("08:11:00/SDA"),
                 "NextBus3": golden.slot("-")}]
    late = dict(rows[0], source_file="22009/2026-03-30_08-01-00.json",
                ingestion_timestamp="2026-03-30T08:01:00",
                file_mtime=dt.datetime(2026, 3, 31, 10, 0), data={"Services": late_svc})
    other_day = [dict(r, source_file=r["source_file"].replace("03-30", "03-31"),
                      ingestion_timestamp=r["ingestion_timestamp"].replace("03-30", "03-31"),
                      file_mtime=r["file_mtime"] + dt.timedelta(days=1)) for r in rows]
    return rows + other_day + [copy, late]


def _source(spark, rows, files=5):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    out = os.path.join(folder, "polls")
    (golden.polls_df(spark, rows).repartitionByRange(files, "file_mtime")
     .sortWithinPartitions("file_mtime").write.parquet(out))
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    for i, name in enumerate(parts):
        os.utime(os.path.join(out, name), (1_700_000_000 + i, 1_700_000_000 + i))
    return out, os.path.join(folder, "run")


def test_incremental_kpis_equal_batch_and_survive_restart(spark):
    rows = _rows()
    src, run = _source(spark, rows)
    args = (spark, src, f"{run}/obs", f"{run}/kpis", f"{run}/ck")
    jobs.start_incremental_kpis(*args, max_files_per_trigger=1).awaitTermination()
    want = rows_of(daily_kpis(match_snapshots(snapshots(observations(golden.polls_df(spark, rows))))))
    assert rows_of(jobs.read_kpi_table(spark, f"{run}/kpis")) == want
    jobs.start_incremental_kpis(*args, max_files_per_trigger=1).awaitTermination()
    assert rows_of(jobs.read_kpi_table(spark, f"{run}/kpis")) == want
    each = jobs.incremental_kpis_batch(spark, f"{run}/obs", f"{run}/kpis")
    last = golden.polls_df(spark, rows[-1:])
    each(last, 10_000)
    each(last, 10_000)
    assert rows_of(jobs.read_kpi_table(spark, f"{run}/kpis")) == rows_of(daily_kpis(
        match_snapshots(snapshots(observations(golden.polls_df(spark, rows + rows[-1:]))))))


def test_many_small_batches_leave_few_folders_to_read(spark, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_AFTER", 4)
    rows = _rows() + golden.poll_rows("22010")
    run = tempfile.mkdtemp(prefix="stream-run-")
    kpis = jobs.incremental_kpis_batch(spark, f"{run}/obs", f"{run}/kpis")
    board = jobs.arrival_board_batch(spark, f"{run}/board-obs", f"{run}/board")
    counts = jobs.poll_counts_batch(f"{run}/counts")
    for n, row in enumerate(rows):
        batch = golden.polls_df(spark, [row])
        for each in (kpis, board, counts) if n % 5 == 0 else (kpis,):
            each(batch, n)
        if n in (3, 4):  # a batch that is run again after a merge, and after none
            kpis(batch, n)
    every_fifth = golden.polls_df(spark, rows[::5])
    polls = golden.polls_df(spark, rows)
    want = rows_of(daily_kpis(match_snapshots(snapshots(observations(polls)))))
    assert rows_of(jobs.read_kpi_table(spark, f"{run}/kpis")) == want
    assert rows_of(jobs.read_poll_counts(spark, f"{run}/counts").select("landed_rows")).total() > 0
    assert jobs.read_poll_counts(spark, f"{run}/counts").agg(F.sum("landed_rows")).first()[0] == every_fifth.count()
    merged, loose = batches.folders(spark, f"{run}/obs", golden.DAY)
    assert len(merged) == 3 and len(loose) < 4
    # a merge that never finished does not count
    half = f"{run}/obs/_merged/date={golden.DAY}/upto=900"
    os.makedirs(half)
    assert batches.folders(spark, f"{run}/obs", golden.DAY) == (merged, loose)
    stored = batches.read_dates(spark, f"{run}/obs", schemas.OBSERVATIONS)
    assert rows_of(stored) == rows_of(observations(polls))


def test_observation_ingest_is_exactly_once(spark):
    rows = _rows()
    src, run = _source(spark, rows)
    args = (spark, src, f"{run}/table", f"{run}/ck")
    jobs.start_observation_ingest(*args, max_files_per_trigger=1).awaitTermination()
    jobs.start_observation_ingest(*args, max_files_per_trigger=1).awaitTermination()
    want = rows_of(observations(golden.polls_df(spark, rows)))
    assert rows_of(jobs.read_observation_table(spark, f"{run}/table")) == want


def test_board_keeps_latest_poll(spark):
    rows = _rows()
    src, run = _source(spark, rows)
    args = (spark, src, f"{run}/obs", f"{run}/board", f"{run}/ck")
    jobs.start_arrival_board(*args, max_files_per_trigger=1).awaitTermination()
    snaps = snapshot_view(snapshots(observations(golden.polls_df(spark, rows))))
    w = Window.partitionBy(*jobs.BOARD_KEY).orderBy(F.col("fetch_timestamp_ts").desc(),
                                                   F.col("source_file").desc())
    want = rows_of(snaps.withColumn("r", F.row_number().over(w)).where("r = 1")
                   .select(*[f.name for f in jobs.BOARD]))
    assert rows_of(jobs.read_board(spark, f"{run}/board")) == want
    each = jobs.arrival_board_batch(spark, f"{run}/obs", f"{run}/board")
    each(golden.polls_df(spark, rows[:1]), 10_000)
    assert rows_of(jobs.read_board(spark, f"{run}/board")) == want


def test_poll_counts_count_late_rows(spark):
    rows = _rows()
    src, run = _source(spark, rows)
    jobs.start_poll_counts(spark, src, f"{run}/parts", f"{run}/ck", max_files_per_trigger=1).awaitTermination()
    scan = snapshot_scan(golden.polls_df(spark, rows))
    got = {(r.bus_stop_code, r.window_start): (r.landed_rows, r.distinct_polls)
           for r in jobs.read_poll_counts(spark, f"{run}/parts").collect()}
    want = {}
    for r in scan.collect():
        t = dt.datetime.fromisoformat(r.fetch_timestamp)
        start = t.replace(minute=t.minute - t.minute % 10, second=0)
        n, polls = want.get((r.bus_stop_code, start), (0, set()))
        want[(r.bus_stop_code, start)] = (n + 1, polls | {r.fetch_timestamp})
    assert got == {k: (n, len(p)) for k, (n, p) in want.items()}


def test_incremental_kpis_over_landed_envelopes(spark):
    from busdrift.plans.core import kpis_from_polls
    from busdrift.plans.responses import responses_table
    from busdrift.sources import responses as rs
    from busdrift.sources.polls import read_envelopes
    from tests.conftest import data_dir
    folder = tempfile.mkdtemp(prefix="landed-stream-")
    landing = os.path.join(folder, "landed")
    rs.land(responses_table(spark, data_dir("sf0.001")), landing)
    run = os.path.join(folder, "run")
    jobs.start_incremental_kpis(spark, landing, f"{run}/obs", f"{run}/kpis", f"{run}/ck",
                                fmt="json", max_files_per_trigger=1).awaitTermination()
    want = rows_of(kpis_from_polls(read_envelopes(spark, landing)))
    assert want
    assert rows_of(jobs.read_kpi_table(spark, f"{run}/kpis")) == want


def test_silence_alerts_appear_and_are_closed(spark):
    # made-up polls of two stops: 22010 falls silent and is heard again the next day
    def poll(stop, at, landed=2):
        t = dt.datetime.fromisoformat(at)
        return dict(golden.poll_rows(stop)[0], source_file=f"{stop}/{at.replace(' ', '_').replace(':', '-')}.json",
                    ingestion_timestamp=at.replace(" ", "T"), file_mtime=t + dt.timedelta(seconds=landed))

    route = [{"page_skip": 0, "fetched_at": dt.datetime(2026, 3, 29), "value": [
        {"ServiceNo": "10", "BusStopCode": s, "WD_FirstBus": "0800", "WD_LastBus": "2355"} for s in ("22009", "22010")]}]
    routes = sh.route_rows(spark.createDataFrame(route, schemas.ROUTE_PAGES))
    run = tempfile.mkdtemp(prefix="alerts-")
    each = alerts.silence_batch(routes, f"{run}/store", f"{run}/alerts")
    n = 0
    at = lambda text: dt.datetime.fromisoformat(text)

    def after(*rows):
        nonlocal n
        n += 1
        for _ in range(2):  # a batch that is run again changes nothing
            each(golden.polls_df(spark, list(rows)), n)
        return {(r.bus_stop_code, r.silent_from): (r.alert_at, r.back_at) for r in alerts.read_alerts(spark, f"{run}/alerts").collect()}

    after(poll("22009", "2026-03-30 08:00:00"), poll("22010", "2026-03-30 08:00:00"))
    assert after(poll("22009", "2026-03-30 08:09:00")) == {}
    silence = {("22010", at("2026-03-30 08:00:02")): (at("2026-03-30 08:10:02"), None)}
    assert after(poll("22009", "2026-03-30 08:15:00"), poll("22010", "2026-03-30 08:01:00", landed=9000)) == silence
    found = after(poll("22010", "2026-03-30 08:20:00"))
    assert found == {("22010", at("2026-03-30 08:00:02")): (at("2026-03-30 08:10:02"), at("2026-03-30 08:20:02"))}
    later = after(poll("22010", "2026-03-31 07:56:00"))
    assert len(later) == 3 and later["22009", at("2026-03-30 08:15:02")] == (at("2026-03-30 08:25:02"), None)


JOBS = {
    "kpis": (jobs.start_incremental_kpis, ("obs", "out"), jobs.read_kpi_table),
    "ingest": (jobs.start_observation_ingest, ("out",), jobs.read_observation_table),
    "board": (jobs.start_arrival_board, ("obs", "out"), jobs.read_board),
    "counts": (jobs.start_poll_counts, ("out",), jobs.read_poll_counts),
}


@pytest.mark.parametrize("name", JOBS)
def test_a_file_ten_days_older_still_counts_after_a_restart(spark, name):
    start, tables, read = JOBS[name]
    rows = _rows()
    newest = max(r["ingestion_timestamp"] for r in rows)
    whole = _source(spark, rows, 1)
    parts = _source(spark, [r for r in rows if r["ingestion_timestamp"] != newest], 1)
    late, _ = _source(spark, [r for r in rows if r["ingestion_timestamp"] == newest], 1)

    def result(source, run):
        start(spark, source, *[f"{run}/{t}" for t in tables], f"{run}/ck").awaitTermination()
        return rows_of(read(spark, f"{run}/out"))

    want = result(*whole)
    assert result(*parts) != want
    for part in os.listdir(late):
        if part.startswith("part-"):
            os.utime(os.path.join(late, part), (1_700_000_000 - 864_000,) * 2)
            os.rename(os.path.join(late, part), os.path.join(parts[0], f"late-{part}"))
    assert result(*parts) == want
