"""Properties of the KPI chain: independent of row order, partitioning, repeated
files and the session time zone; measures stay within their bounds."""

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from busdrift.operators.kpis import daily_kpis
from busdrift.operators.matching import match_snapshots
from busdrift.operators.observations import observations
from busdrift.operators.snapshots import snapshots
from busdrift.plans import core
from busdrift.sources import schemas
from tests.conftest import data_dir, rows_of

LOADS = ["SEA", "SDA", "LSD", "sea", "", None]


def _kpis(df):
    return daily_kpis(match_snapshots(snapshots(observations(df))))


def _polls(spark, seed, day="2026-03-08", start_hour=1, polls=12):
    """Made-up polls of two stops on one day, with random ETAs, loads and gaps."""
    rng = random.Random(seed)
    rows = []
    t = dt.datetime.fromisoformat(f"{day} {start_hour:02d}:00:00")
    for i in range(polls):
        t += dt.timedelta(seconds=rng.choice([60, 120, 125, 180, 400]))
        for stop in ("01012", "47011"):
            services = []
            for svc in ("10", "9", "9A"):
                slots = []
                for r in range(3):
                    if rng.random() < 0.2:
                        slots.append(None)
                        continue
                    eta = t + dt.timedelta(seconds=rng.randint(-60, 1500) + 600 * r)
                    zone = rng.choice(["+08:00", "", ".000", "Z"])
                    text = (eta - dt.timedelta(hours=8) if zone == "Z" else eta).isoformat()
                    text = text + (".000Z" if zone == "Z" else zone)
                    slots.append({"EstimatedArrival": text, "Load": rng.choice(LOADS),
                                  "Monitored": "1", "Latitude": "1.3", "Longitude": "103.8"})
                services.append({"ServiceNo": svc, "Operator": "OPA", "NextBus": slots[0],
                                 "NextBus2": slots[1], "NextBus3": slots[2]})
            name = f"{stop}/{t.strftime('%Y-%m-%d_%H-%M-%S')}.json"
            rows.append({"source_file": name, "ingestion_timestamp": t.isoformat(),
                         "bus_stop_code": stop, "file_mtime": t, "data": {"Services": services}})
    return rows


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 7))
def test_order_partitions_and_copies_do_not_matter(spark, seed, parts):
    rows = _polls(spark, seed)
    base = rows_of(_kpis(spark.createDataFrame(rows, schemas.POLLS)))
    shuffled = list(rows)
    random.Random(seed + 1).shuffle(shuffled)
    copies = [dict(r, source_file=r["source_file"].replace(".json", "_copy.json"))
              for r in shuffled[: len(shuffled) // 3]]
    again = spark.createDataFrame(shuffled + copies + shuffled[:2], schemas.POLLS).repartition(parts)
    assert rows_of(_kpis(again)) == base


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Singapore", "Europe/London"])
def test_session_time_zone_does_not_matter(spark, zone):
    # the polls span 01:00-03:00 on 2026-03-08, across New York's daylight-saving gap
    rows = _polls(spark, 7)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        want = rows_of(_kpis(spark.createDataFrame(rows, schemas.POLLS)))
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = rows_of(_kpis(spark.createDataFrame(rows, schemas.POLLS)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == want


def test_measures_stay_in_bounds(spark):
    kpis = core.kpis_from_polls(core.polls_table(spark, data_dir("sf0.01"))).collect()
    assert kpis
    for k in kpis:
        assert 0 <= k.avg_delay_minutes <= 10
        assert 0 <= k.avg_bus1_delay_minutes <= 10 and 0 <= k.avg_bus2_delay_minutes <= 10
        assert 0 <= k.pct_on_time <= 100
        assert k.pct_heavy_load + k.pct_medium_load <= 100.01
        for drift in (k.avg_bus1_eta_drift, k.avg_bus2_eta_drift):
            assert drift is None or -10 <= drift <= 10
        assert k.num_snapshots >= 1
