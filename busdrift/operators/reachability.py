"""Stops that can be reached by bus, by waits that polls observed and timetabled rides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdrift.functions.rounding import as_value, mean_hundredths
from busdrift.functions.timeparse import hhmm_minutes
from busdrift.sources.sinks import stored

LINE = ["service_no", "operator", "direction"]


def boarding_waits(snaps: DataFrame) -> DataFrame:
    """Mean wait for the next bus of each service at each stop, in hundredths of a minute."""
    waits = snaps.groupBy("bus_stop_code", "service_no", "operator").agg(
        F.sum("bus1_eta_h").alias("total"), F.count("bus1_eta_h").alias("n")).where("n > 0")
    return waits.select("bus_stop_code", "service_no", "operator",
                        F.greatest(mean_hundredths(F.col("total"), F.col("n")), F.lit(0)).alias("wait"))


def reachable(routes: DataFrame, snaps: DataFrame, origin: str, max_minutes: float) -> DataFrame:
    """Every stop within ``max_minutes`` of ``origin``: the duration of the quickest journey
    and the fewest rides among equally quick ones.

    The search goes ride by ride.  Each step boards buses only where the last one found a
    quicker way, so rides between all pairs of a route's stops are never listed, and it
    ends when no stop improves.
    """
    calls = stored(routes.select(
        F.col("ServiceNo").alias("service_no"), F.col("Operator").alias("operator"), F.col("Direction").alias("direction"),
        F.col("StopSequence").alias("place"), F.col("BusStopCode").alias("bus_stop_code"),
        (hhmm_minutes(F.col("WD_FirstBus")) * 100).alias("passes")).where("passes IS NOT NULL AND bus_stop_code IS NOT NULL").distinct(), "route_calls")
    boards = stored(calls.join(boarding_waits(snaps), ["bus_stop_code", "service_no", "operator"]), "boardings")
    spark, limit = routes.sparkSession, round(max_minutes * 100)
    best = spark.createDataFrame([(origin, 0, 0)], "bus_stop_code string, cost long, rides long")
    fresh = best
    while True:
        aboard = fresh.join(boards, "bus_stop_code").select(
            *LINE, F.col("place").alias("boarded"), F.col("passes").alias("left"), (F.col("cost") + F.col("wait")).alias("cost"), "rides")
        arrived = aboard.join(calls, LINE).where("place > boarded AND passes >= left").select(
            "bus_stop_code", F.struct((F.col("cost") + F.col("passes") - F.col("left")).alias("cost"),
                                      (F.col("rides") + 1).alias("rides")).alias("way"))
        quickest = arrived.where(F.col("way.cost") <= limit).groupBy("bus_stop_code").agg(F.min("way").alias("way"))
        known = best.select("bus_stop_code", F.struct("cost", "rides").alias("known"))
        merged = stored(known.join(quickest, "bus_stop_code", "full").select(
            "bus_stop_code", F.least("known", "way").alias("way"),
            F.coalesce(F.col("way") < F.col("known"), F.col("known").isNull()).alias("better")), "reached")
        best = merged.select("bus_stop_code", "way.cost", "way.rides")
        fresh = merged.where("better").select("bus_stop_code", "way.cost", "way.rides")
        if fresh.isEmpty():
            return best.select("bus_stop_code", as_value(F.col("cost")).alias("minutes"), "rides")
