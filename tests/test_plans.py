"""Physical plans: no Python in the hot path, the exchanges the design intends, and
scans that read only the columns a job uses."""

import pytest

from busdrift.operators import poll_audits
from busdrift.plans import core, polls, reports, service_hours
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["kpis", "gated", "chains", "network"])
def test_no_python_udfs(spark, job):
    d = data_dir("sf0.001")
    df = {"kpis": lambda: core.kpis_from_polls(core.polls_table(spark, d)),
          "gated": lambda: service_hours.gated_polls(spark, d),
          "chains": lambda: reports.bus_trip_chains(spark, d),
          "network": lambda: reports.network_daily_kpis(spark, d)}[job]()
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan


def test_kpi_chain_exchanges_and_pruning(spark):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(core.kpis_from_polls(core.polls_table(spark, data_dir("sf0.001"))))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    # one shuffle for the duplicate rule (after map-side partial aggregation) and one
    # clustering by series that the pivot, the window and the KPI aggregation share
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_min" in plan
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "EstimatedArrival" in read and "Load" in read
    assert "Latitude" not in read and "Longitude" not in read and "Monitored" not in read


def test_chains_reuse_series_partitioning(spark):
    plan = _plan(reports.bus_trip_chains(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 2


def test_slots_of_followed_buses_are_sorted_once(spark):
    plan = _plan(reports.prediction_error_by_horizon(spark, data_dir("sf0.001")))
    assert sum("Sort [" in line and "lane#" in line for line in plan.split("\n")) == 1


def test_repeated_polls_are_found_without_payloads(spark, monkeypatch):
    stored, seen = poll_audits.stored, []
    monkeypatch.setattr(poll_audits, "stored", lambda df, name: (seen.append(_plan(df)), stored(df, name))[1])
    polls.duplicate_polls(spark, data_dir("sf0.001"))
    assert seen and all("Services" not in plan for plan in seen)


def test_gate_broadcasts_a_small_timetable(spark):
    plan = _plan(service_hours.gated_polls(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
