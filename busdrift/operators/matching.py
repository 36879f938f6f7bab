"""Poll-to-poll matching: follow each service from one poll to the next.

A series is (date, stop, service, operator) ordered by poll time, then file name, so
history restarts each day.  Each row depends only on the previous row's ETAs, so a
single ``lag`` over one window is enough.  All values are integer hundredths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busdrift.config import DRIFT_CAP_MINUTES, ON_TIME_MINUTES, ROLLOVER_MINUTES
from busdrift.functions.rounding import as_value, seconds_between, seconds_to_hundredths
from busdrift.operators.snapshots import snapshot_columns
from busdrift.sources.schemas import SERIES_KEY


def series_window():
    return Window.partitionBy(*SERIES_KEY).orderBy("fetch_timestamp_ts", "source_file")


def match_snapshots(snaps: DataFrame, rollover_minutes: float = ROLLOVER_MINUTES,
                    drift_cap_minutes: float = DRIFT_CAP_MINUTES,
                    on_time_minutes: float = ON_TIME_MINUTES) -> DataFrame:
    """Add previous-poll values, elapsed time, rollover, expected ETA, drift, capped
    drift, delay and on-time flag for buses 1 and 2 (internal hundredths)."""
    w = series_window()
    rollover = int(round(rollover_minutes * 100))
    cap = int(round(drift_cap_minutes * 100))
    tolerance = int(round(on_time_minutes * 100))
    df = snaps.select(
        "*",
        F.lag("fetch_timestamp_ts").over(w).alias("prev_fetch_timestamp_ts"),
        *[F.lag(f"bus{r}_eta_h").over(w).alias(f"prev_bus{r}_eta_h") for r in (1, 2, 3)])
    df = df.withColumn(
        "elapsed_h",
        seconds_to_hundredths(seconds_between(F.col("fetch_timestamp_ts"),
                                              F.col("prev_fetch_timestamp_ts"))))
    df = df.withColumn(
        "rollover_shift_1",
        F.when(F.col("prev_bus1_eta_h") <= rollover, 1).otherwise(0).cast("long"))
    shifted = F.col("rollover_shift_1") == 1
    # One projection for each step: nested in one another they are too long for the JVM to compile.
    df = df.select("*", *[F.when(shifted, F.col(f"prev_bus{n + 1}_eta_h")).otherwise(F.col(f"prev_bus{n}_eta_h"))
                          .alias(f"matched{n}_h") for n in (1, 2)])
    df = df.select("*", *[(F.col(f"matched{n}_h") - F.col("elapsed_h")).alias(f"expected{n}_h") for n in (1, 2)])
    df = df.select("*", *[(F.col(f"bus{n}_eta_h") - F.col(f"expected{n}_h")).alias(f"drift{n}_h") for n in (1, 2)])
    drifts = [(n, F.col(f"drift{n}_h")) for n in (1, 2)]
    df = df.select("*", *[F.when(drift > cap, cap).when(drift < -cap, -cap).otherwise(drift).alias(f"capped{n}_h")
                          for n, drift in drifts])
    flags = []
    for n in (1, 2):
        capped = F.col(f"capped{n}_h")
        flags += [
            F.greatest(F.coalesce(capped, F.lit(0)), F.lit(0)).alias(f"delay{n}_h"),
            F.when(F.col(f"expected{n}_h").isNull(), 1)
            .when(F.abs(capped) <= tolerance, 1).otherwise(0).alias(f"on_time{n}")]
    return df.select("*", *flags)


def matched_view(matched: DataFrame) -> DataFrame:
    """Reported matched-snapshot columns (doubles in minutes, flags 1.0/0.0)."""
    tail = []
    for n in (1, 2):
        tail += [as_value(F.col(f"matched{n}_h")).alias(f"matched_prev_for_bus{n}"),
                 as_value(F.col(f"expected{n}_h")).alias(f"expected_bus{n}_eta"),
                 as_value(F.col(f"drift{n}_h")).alias(f"bus{n}_eta_drift"),
                 as_value(F.col(f"capped{n}_h")).alias(f"bus{n}_eta_drift_capped"),
                 as_value(F.col(f"delay{n}_h")).alias(f"bus{n}_delay_minutes"),
                 F.col(f"on_time{n}").cast("double").alias(f"bus{n}_on_time_flag")]
    return matched.select(
        *snapshot_columns(), "prev_fetch_timestamp_ts",
        *[as_value(F.col(f"prev_bus{r}_eta_h")).alias(f"prev_bus{r}_eta") for r in (1, 2, 3)],
        as_value(F.col("elapsed_h")).alias("elapsed_minutes_since_prev"),
        "rollover_shift_1", *tail)
