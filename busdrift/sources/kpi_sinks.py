"""KPI outputs: the CSV report and the date-partitioned KPI history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busdrift.sources import schemas
from busdrift.sources.sinks import read_table, write_by_date, write_kpis

# NULL is an empty field and empty text a quoted one; spaces, quotes and line breaks stay.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
CSV_WRITE = CSV_OPTIONS | {"nullValue": "", "emptyValue": '""'}
CSV_READ = CSV_OPTIONS | {"nullValue": "\u0001", "emptyValue": "", "multiLine": "true"}


def write_kpi_csv(kpis: DataFrame, path: str) -> None:
    """Header CSV files, one folder per date; only the dates written are replaced.

    Rows are written in report order: a date's files, read by name, are the daily report.
    """
    order = ["date", "service_no", "operator", "bus_stop_code"]
    ordered = kpis.repartitionByRange(*order).sortWithinPartitions(*order)
    write_by_date(ordered, path, fmt="csv", **CSV_WRITE)


def read_kpi_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV report back with the KPI types; stop codes keep leading zeros."""
    return read_table(spark, path, schemas.DAILY_KPIS, fmt="csv", **CSV_READ)


def with_report_position(kpis: DataFrame, across_dates: bool = False) -> DataFrame:
    """1-based place of each row within its date, or in the whole report if
    ``across_dates``: date, service number as text, then operator, then stop.

    Rows are ordered within one service of a date; the rows before it are counted, so no
    task orders a whole day.  ``kpis`` is read twice and should be a stored table.
    """
    earlier = (Window.unboundedPreceding, -1)
    sizes = kpis.groupBy("date", "service_no").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("date").orderBy(F.col("service_no").asc_nulls_first())
                                        .rowsBetween(*earlier)), F.lit(0))
    starts = sizes.select(F.col("date").alias("_date"), F.col("service_no").alias("_service"), before.alias("_before"))
    if across_dates:
        days = sizes.groupBy(F.col("date").alias("_day")).agg(F.sum("n").alias("n")).select(
            "_day", F.coalesce(F.sum("n").over(Window.orderBy(F.col("_day").asc_nulls_first()).rowsBetween(*earlier)),
                               F.lit(0)).alias("_earlier"))
        starts = starts.join(days, F.col("_date").eqNullSafe(F.col("_day"))).select(
            "_date", "_service", (F.col("_before") + F.col("_earlier")).alias("_before"))
    w = Window.partitionBy("date", "service_no").orderBy(
        F.col("operator").asc_nulls_first(), F.col("bus_stop_code").asc_nulls_first())
    same = F.col("date").eqNullSafe(F.col("_date")) & F.col("service_no").eqNullSafe(F.col("_service"))
    return kpis.withColumn("_place", F.row_number().over(w)).join(starts, same).select(
        *kpis.columns, (F.col("_before") + F.col("_place")).cast("long").alias("position"))


def merge_dates(new_kpis: DataFrame, history_path: str) -> None:
    """Replace, in the KPI history, every date present in ``new_kpis``.

    Each touched date's partition is rewritten whole, so keys gone from that date are
    deleted, new keys inserted and the rest updated; other dates are untouched.
    """
    write_kpis(new_kpis, history_path)
