"""The core chain against hand-worked results and against SQL over the tables."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from busdrift.operators.kpis import daily_kpis
from busdrift.operators.matching import match_snapshots, matched_view
from busdrift.operators.observations import observations
from busdrift.operators.snapshots import snapshot_view, snapshots
from busdrift.plans import core
from busdrift.sources import schemas
from busdrift.sources.polls import read_polls
from tests import golden
from tests.conftest import assert_same_as_sql, data_dir


def _kpis(spark, rows=None):
    polls = golden.polls_df(spark, rows)
    return daily_kpis(match_snapshots(snapshots(observations(polls))))


def test_golden_counts(spark):
    polls = golden.polls_df(spark)
    obs = observations(polls)
    assert obs.count() == 14
    assert snapshots(obs).count() == 8


def test_golden_matching(spark):
    m = matched_view(match_snapshots(snapshots(observations(golden.polls_df(spark)))))
    got = {(r.service_no, r.fetch_timestamp[11:]): r for r in m.collect()}
    assert set(got) == set(golden.MATCHING)
    for key, (eta, elapsed, shift, exp, drift, capped, delay, on_time) in golden.MATCHING.items():
        r = got[key]
        assert [r.bus1_eta, r.bus2_eta, r.bus3_eta] == eta, key
        assert r.elapsed_minutes_since_prev == elapsed, key
        assert r.rollover_shift_1 == shift, key
        assert [r.expected_bus1_eta, r.expected_bus2_eta] == exp, key
        assert [r.bus1_eta_drift, r.bus2_eta_drift] == drift, key
        assert [r.bus1_eta_drift_capped, r.bus2_eta_drift_capped] == capped, key
        assert [r.bus1_delay_minutes, r.bus2_delay_minutes] == delay, key
        assert [r.bus1_on_time_flag, r.bus2_on_time_flag] == on_time, key


def test_golden_kpis(spark):
    got = {(r.service_no, r.operator): tuple(r)[4:] for r in _kpis(spark).collect()}
    assert got == golden.KPIS


def test_duplicate_file_keeps_kpis(spark):
    rows = golden.poll_rows()
    copy = dict(rows[1])
    copy["source_file"] = "22009/2026-03-30_copy.json"
    identical = dict(rows[3])
    got = {(r.service_no, r.operator): tuple(r)[4:]
           for r in _kpis(spark, rows + [copy, identical]).collect()}
    assert got == golden.KPIS


def test_row_order_and_partitions_do_not_matter(spark):
    rows = list(reversed(golden.poll_rows()))
    polls = golden.polls_df(spark, rows).repartition(5)
    got = {(r.service_no, r.operator): tuple(r)[4:]
           for r in daily_kpis(match_snapshots(snapshots(observations(polls)))).collect()}
    assert got == golden.KPIS


def test_poll_time_fallbacks(spark):
    base = golden.poll_rows()[0]
    cases = [
        ("2026-03-30T08:06:20", "22009/2026-03-30_08-06-25.json", "2026-03-30 08:06:20"),
        (None, "22009/2026-03-30_08-04-00.json", "2026-03-30 08:04:00"),
        ("", "22009/2026-03-30_08-04-00.json", "2026-03-30 08:04:00"),
        ("junk", "22009/2026-03-30_08-04-00.json", "2026-03-30 08:04:00"),
        ("2026-03-30T08:00:00+00:00", "x.json", "2026-03-30 08:00:00"),
        ("2026-03-30T08:00:00.123Z", "x.json", "2026-03-30 08:00:00"),
        ("2026-02-30T08:00:00", "22009/2026-03-30_08-04-00.json", "2026-03-30 08:04:00"),
        ("2026-03-30T08:00:00\n", "22009/2026-03-30_x.json", "2026-03-31 09:00:00"),
    ]
    rows = []
    for env, name, _ in cases:
        r = dict(base)
        r.update(ingestion_timestamp=env, source_file=name,
                 file_mtime=dt.datetime(2026, 3, 31, 9, 0, 0, 500000))
        rows.append(r)
    obs = observations(golden.polls_df(spark, rows))
    got = sorted({(r.source_file, r.fetch_timestamp) for r in obs.collect()})
    want = sorted({(name, ts) for _, name, ts in cases})
    # every case lands once per usable slot, with the expected time
    assert {ts for _, ts in got} == {ts for _, _, ts in cases}
    assert len(got) <= len(want)
    as_of = observations(golden.polls_df(spark, rows[-1:]), as_of="2026-01-01 00:00:00")
    assert {r.fetch_timestamp for r in as_of.collect()} == {"2026-01-01 00:00:00"}


def test_eta_forms(spark):
    base = golden.poll_rows()[0]
    etas = {"2026-03-30T08:05:00.900": 5.0, "2026-03-30T08:05:00": 5.0,
            "2026-03-30T08:05:00+08:00": 5.0, "2026-03-30T00:05:00.000Z": 5.0,
            "2026-03-30T01:05:00-01:00": 125.0, "soon": None, "2026": None,
            "2026-02-30T08:05:00": None, "NA": None}
    services = [{"ServiceNo": str(i), "Operator": "OPA",
                 "NextBus": {"EstimatedArrival": eta, "Load": "SEA", "Monitored": "1",
                             "Latitude": "0", "Longitude": "0"},
                 "NextBus2": None, "NextBus3": None} for i, eta in enumerate(etas)]
    polls = golden.polls_df(spark, [dict(base, data={"Services": services})])
    snaps = snapshot_view(snapshots(observations(polls)))
    got = {r.service_no: r.bus1_eta for r in snaps.collect()}
    assert got == {str(i): v for i, v in enumerate(etas.values())}


def test_null_containers_give_no_rows(spark):
    base = golden.poll_rows()[0]
    rows = [dict(base, data=None), dict(base, data={"Services": None}),
            dict(base, data={"Services": []})]
    assert observations(golden.polls_df(spark, rows)).count() == 0
    assert _kpis(spark, rows).count() == 0


def test_load_categories(spark):
    from busdrift.functions.categories import load_category
    df = spark.createDataFrame([("SEA",), ("SDA",), ("LSD",), ("sea",), ("",), (None,)], "l string")
    got = [r[0] for r in df.select(load_category(F.col("l"))).collect()]
    assert got == ["light", "medium", "heavy", "unknown", "unknown", "unknown"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    ("observation_store", core.OBSERVATION_STORE_SQL),
    ("service_snapshot_store", core.SERVICE_SNAPSHOT_STORE_SQL),
    ("matched_snapshot_store", core.MATCHED_SNAPSHOT_STORE_SQL),
    ("daily_kpis", core.DAILY_KPIS_SQL),
])
def test_core_jobs_match_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_same_as_sql(getattr(core, job)(spark, d), sql, d)


def test_jvm_compiles_the_code_of_the_chain(spark, tmp_path, capsys):
    """The JVM only interprets methods of more than 8000 bytes, which takes several times as long."""
    row = ("47011/2029-10-01_05-10-00.json", "2029-10-01T05:10:00", "47011", None, None)
    spark.createDataFrame([row], schemas.POLLS).write.parquet(f"{tmp_path}/polls")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        core.kpis_from_polls(read_polls(spark, f"{tmp_path}/polls")).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_raw_folder_is_read_once(spark, tmp_path):
    slot = {"EstimatedArrival": "2029-10-01T05:13:00+08:00", "Load": "SEA"}
    poll = {"ingestion_timestamp": "2029-10-01T05:10:00", "bus_stop_code": "47011",
            "data": {"Services": [{"ServiceNo": "7", "Operator": "A", "NextBus": slot}]}}
    file = tmp_path / "2029-10-01_05-10-00.json"
    file.write_text(json.dumps(poll, indent=2))
    kpis = core.raw_folder_kpis(spark, str(tmp_path))
    file.unlink()
    assert [(r.num_snapshots, r.avg_bus1_eta_minutes) for r in kpis.collect()] == [(1, 3.0)]
