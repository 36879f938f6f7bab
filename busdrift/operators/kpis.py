"""Daily KPI measures over matched snapshots.

Every measure is built from exact integer sums of hundredths and rounded once, half
away from zero.  ``kpi_sums`` are the aggregate columns; ``kpi_measures`` turns them
into the reported figures.  Any grouping (per series, per stop, per day, per week)
uses the same pair, so every summary applies the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busdrift.functions.categories import HEAVY, MEDIUM
from busdrift.functions.rounding import as_value, mean_hundredths, pct_hundredths
from busdrift.sources.schemas import KPI_MEASURES, SERIES_KEY

REPORT_ORDER = ["date", "service_no", "operator", "bus_stop_code"]
SHORT_MEASURES = ["num_snapshots", "avg_bus1_eta_minutes", "avg_delay_minutes",
                  "pct_on_time", "pct_heavy_load", "pct_medium_load"]


def _count_code(code: int) -> Column:
    return sum((F.when(F.col(f"bus{r}_load_code") == code, 1).otherwise(0) for r in (1, 2, 3)),
               F.lit(0))


def kpi_sums() -> list[Column]:
    """Aggregate columns holding the exact sums behind every KPI."""
    return [
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("source_file").alias("_files"),
        F.sum("bus1_eta_h").alias("_eta1"), F.count("bus1_eta_h").alias("_eta1_n"),
        F.sum("bus2_eta_h").alias("_eta2"), F.count("bus2_eta_h").alias("_eta2_n"),
        F.sum("delay1_h").alias("_delay1"), F.sum("delay2_h").alias("_delay2"),
        F.sum(F.col("on_time1") + F.col("on_time2")).alias("_on_time"),
        F.sum("capped1_h").alias("_drift1"), F.count("capped1_h").alias("_drift1_n"),
        F.sum("capped2_h").alias("_drift2"), F.count("capped2_h").alias("_drift2_n"),
        F.sum(_count_code(HEAVY)).alias("_heavy"),
        F.sum(_count_code(MEDIUM)).alias("_medium"),
    ]


def kpi_measures() -> dict[str, Column]:
    """Reported KPI columns computed from ``kpi_sums``, by name."""
    n = F.col("_n")
    return {
        "num_snapshots": F.col("_files").cast("long"),
        "avg_bus1_eta_minutes": as_value(mean_hundredths(F.col("_eta1"), F.col("_eta1_n"))),
        "avg_bus2_eta_minutes": as_value(mean_hundredths(F.col("_eta2"), F.col("_eta2_n"))),
        "avg_bus1_delay_minutes": as_value(mean_hundredths(F.col("_delay1"), n)),
        "avg_bus2_delay_minutes": as_value(mean_hundredths(F.col("_delay2"), n)),
        "avg_delay_minutes": as_value(mean_hundredths(F.col("_delay1") + F.col("_delay2"),
                                                      n * 2)),
        "pct_on_time": as_value(pct_hundredths(F.col("_on_time"), n * 2)),
        "avg_bus1_eta_drift": as_value(mean_hundredths(F.col("_drift1"), F.col("_drift1_n"))),
        "avg_bus2_eta_drift": as_value(mean_hundredths(F.col("_drift2"), F.col("_drift2_n"))),
        "pct_heavy_load": as_value(pct_hundredths(F.col("_heavy"), n * 3)),
        "pct_medium_load": as_value(pct_hundredths(F.col("_medium"), n * 3)),
        "peak_crowding_level": F.when(F.col("_heavy") > 0, "high")
        .when(F.col("_medium") > 0, "medium").otherwise("low"),
    }


def summarise(matched: DataFrame, keys: list[str], measures: list[str] | None = None,
              extra: list[Column] | None = None) -> DataFrame:
    """Group matched snapshots by ``keys`` and report ``measures`` (all by default).

    ``extra`` aggregate columns (such as distinct counts of stops) come between the
    keys and the measures.
    """
    measures = measures or [name for name, _ in KPI_MEASURES]
    extra = extra or []
    table = kpi_measures()
    grouped = matched.groupBy(*keys).agg(*extra, *kpi_sums())
    extra_names = [c for c in grouped.columns if c not in keys and not c.startswith("_")]
    return grouped.select(*keys, *extra_names, *[table[m].alias(m) for m in measures])


def daily_kpis(matched: DataFrame) -> DataFrame:
    """One row per (date, stop, service, operator) with the twelve KPI measures."""
    return summarise(matched, SERIES_KEY)


def report_order() -> list[Column]:
    """Report order: date, then service number as text, operator, stop; NULLs first."""
    return [F.col(c).asc_nulls_first() for c in REPORT_ORDER]
