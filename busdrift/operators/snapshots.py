"""Deduplication of observations and the pivot into one snapshot per poll and service.

Internally ETAs are carried as integer hundredths of a minute (``busN_eta_h``) and
crowding as integer codes (``busN_load_code``); ``snapshot_view`` gives the reported
doubles and labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busdrift.functions.categories import code_to_category, load_code
from busdrift.functions.rounding import as_value, seconds_to_hundredths
from busdrift.functions.timeparse import eta_seconds_after
from busdrift.sources.schemas import SERIES_KEY

# A poll's slot is identified by these; the date is implied by the poll time and is
# kept in the key so that every later key contains the series key.
DEDUP_KEY = ["date", "bus_stop_code", "fetch_timestamp", "service_no", "operator", "bus_rank"]
SNAPSHOT_KEY = ["date", "bus_stop_code", "fetch_timestamp", "source_file", "service_no",
                "operator"]
POLL_KEY = [c for c in DEDUP_KEY if c != "bus_rank"]


def _copy(eta: Column, load: Column, *tail: Column) -> Column:
    """One landed copy of a slot; of several copies the smallest survives."""
    return F.struct(F.col("source_file").alias("k1"), F.col("service_position").alias("k2"),
                    eta.alias("k3"), load.isNull().alias("k4"), load.alias("k5"), *tail)


def dedup_observations(obs: DataFrame, full: bool = True) -> DataFrame:
    """Keep one observation per (stop, poll time, service, operator, rank).

    The survivor has the lowest source_file, then the lowest service_position, then
    the lowest estimated_arrival_str, then the lowest load with NULL last; the
    remaining fields only break exact ties.  NULL keys group as one value.  This is
    an aggregation, so identical copies collapse map-side before the shuffle even
    when one poll was landed very many times.

    With ``full=False`` monitored and the coordinates come back NULL, which lets the
    scan skip those nested columns.
    """
    tail = ([F.col("monitored").alias("k6"), F.col("latitude").alias("k7"),
             F.col("longitude").alias("k8")] if full else
            [F.lit(None).cast("string").alias(k) for k in ("k6", "k7", "k8")])
    copy = _copy(F.col("estimated_arrival_str"), F.col("load"), *tail)
    best = obs.groupBy(*DEDUP_KEY).agg(F.min(copy).alias("best"))
    return best.select(
        "date", "fetch_timestamp", F.col("best.k1").alias("source_file"),
        "bus_stop_code", F.col("best.k2").alias("service_position"), "service_no",
        "operator", "bus_rank", F.col("best.k3").alias("estimated_arrival_str"),
        F.col("best.k5").alias("load"), F.col("best.k6").alias("monitored"),
        F.col("best.k7").alias("latitude"), F.col("best.k8").alias("longitude"))


def cluster_by_series(df: DataFrame) -> DataFrame:
    """Hash-partition by the series key once, so that the poll-to-poll window and the
    per-series aggregation reuse one partitioning."""
    return df.repartition(*SERIES_KEY)


def _pivoted(rows: DataFrame, copies: list[Column]) -> DataFrame:
    """Keep the smallest copy of each of the three slots per poll and service, and give one
    row per file that a kept slot comes from.

    An absent rank gives NULL ETA and NULL load; an unreadable ETA gives a NULL ETA.
    """
    kept = cluster_by_series(rows.groupBy(*POLL_KEY).agg(
        *[F.min(c).alias(f"slot{r}") for r, c in enumerate(copies, start=1)]))
    files = F.array_distinct(F.array_compact(F.array(*[
        F.when(F.col(f"slot{r}").isNotNull(), F.struct(F.col(f"slot{r}.k1").alias("source_file")))
        for r in (1, 2, 3)])))
    per_file = kept.select(*POLL_KEY, "slot1", "slot2", "slot3", F.inline(files))
    # Texts first, times after: one projection of both is too long for the JVM to compile.
    texts, loads = [], []
    for r in (1, 2, 3):
        here = F.col(f"slot{r}").isNotNull() & F.col(f"slot{r}.k1").eqNullSafe(F.col("source_file"))
        texts.append(F.when(here, F.col(f"slot{r}.k3")).alias(f"eta{r}"))
        loads.append(F.when(here, load_code(F.col(f"slot{r}.k5"))).alias(f"bus{r}_load_code"))
    poll = F.col("fetch_timestamp").cast("timestamp_ntz").alias("fetch_timestamp_ts")
    return per_file.select(*SNAPSHOT_KEY, *texts, *loads, poll).select(
        *SNAPSHOT_KEY, *[seconds_to_hundredths(eta_seconds_after(F.col(f"eta{r}"), F.col("fetch_timestamp_ts"))).alias(f"bus{r}_eta_h")
                         for r in (1, 2, 3)],
        *[f"bus{r}_load_code" for r in (1, 2, 3)], "fetch_timestamp_ts")


def snapshots(obs: DataFrame) -> DataFrame:
    """Observations -> internal snapshot rows, clustered by series."""
    copy = _copy(F.col("estimated_arrival_str"), F.col("load"))
    return _pivoted(obs, [F.when(F.col("bus_rank") == r, copy) for r in (1, 2, 3)])


def service_snapshots(services: DataFrame) -> DataFrame:
    """Services with their three slots -> internal snapshot rows, clustered by series.

    Gives what ``snapshots`` gives for the services' observations, but shuffles one row
    per service in place of three.
    """
    etas = [F.col(f"slot{r}.estimated_arrival_str") for r in (1, 2, 3)]
    usable = services.where((F.greatest(*etas) != ""))
    return _pivoted(usable, [F.when(eta != "", _copy(eta, F.col(f"slot{r}.load")))
                             for r, eta in enumerate(etas, start=1)])


def snapshot_columns() -> list:
    """Column expressions of the reported snapshot, in order."""
    return [*SNAPSHOT_KEY, "fetch_timestamp_ts",
            *[as_value(F.col(f"bus{r}_eta_h")).alias(f"bus{r}_eta") for r in (1, 2, 3)],
            *[code_to_category(F.col(f"bus{r}_load_code")).alias(f"bus{r}_load_category")
              for r in (1, 2, 3)]]


def snapshot_view(snaps: DataFrame) -> DataFrame:
    """Reported snapshot columns: ETAs in minutes and load categories."""
    return snaps.select(*snapshot_columns())
