"""Shifts in delay against SQL, and the crowding forecast by its score."""

import pytest
from pyspark.sql import functions as F

from busdrift.operators import trends as ops
from busdrift.plans import trends
from busdrift.plans.core import polls_table, snapshots_of
from tests.conftest import assert_same_as_sql, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delay_shifts_match_sql(spark, scale):
    d = data_dir(scale)
    assert assert_same_as_sql(trends.delay_shifts(spark, d), trends.DELAY_SHIFTS_SQL, d)


def test_a_clear_shift_is_found(spark):
    # made-up delays of three series: one with a step, one without change, one too short
    days = [("A", "1", None, f"2029-10-{i:02d}", 1.0 if i < 12 else 3.0) for i in range(1, 21)]
    days += [("B", "1", "X", f"2029-10-{i:02d}", 2.0) for i in range(1, 21)] + [("C", "1", "X", f"2029-10-{i:02d}", i / 2) for i in range(1, 14)]
    kpis = spark.createDataFrame(days, "bus_stop_code string, service_no string, operator string, date string, avg_delay_minutes double")
    assert [tuple(r) for r in ops.delay_shifts(kpis).collect()] == [("A", "1", None, "2029-10-12", 11, 9, 1.0, 3.0, 2.0, 1.0)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecast_beats_the_overall_share(spark, scale):
    d = data_dir(scale)
    found = trends.crowding_forecast(spark, d)
    past = ops.loaded_slots(snapshots_of(polls_table(spark, d))).where("load_code > 0")
    share = past.agg(F.avg((F.col("load_code") == 3).cast("int"))).first()[0]
    heavy = (F.col("load_category") == "heavy").cast("int")
    known = found.where("load_category != 'unknown'").agg(
        F.avg((F.col("heavy_probability") - heavy) ** 2).alias("ours"), F.avg((F.lit(share) - heavy) ** 2).alias("constant")).first()
    assert known.ours <= 0.95 * known.constant
    assert found.where("NOT coalesce(heavy_probability BETWEEN 0 AND 1, false)").isEmpty()


def test_forecast_ignores_the_loads_it_forecasts(spark):
    columns = "bus_stop_code string, fetch_timestamp string, source_file string, service_no string, operator string, hour string, day_type string, bus_rank long, load_code int"
    row = lambda stop, operator, load: (stop, "t", "f", "1", operator, "07", "WD", 1, load)  # made-up slots
    past = spark.createDataFrame([row("A", None, 3)] * 5 + [row("A", "X", 1)] * 15, columns)
    chances = []
    for load in (1, 3):
        coming = spark.createDataFrame([row("A", None, load), row("new", "Y", load)], columns)
        chances.append({r.bus_stop_code: r.heavy_probability for r in ops.crowding_forecast(past, coming).collect()})
    assert chances[0] == chances[1] and chances[0]["A"] > chances[0]["new"] == 0.25
    assert ops.crowding_forecast(past.limit(0), past).select("heavy_probability").distinct().collect() == [(0.0,)]
