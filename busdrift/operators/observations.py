"""Flattening landed polls into observations: one row per usable bus slot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busdrift.functions.timeparse import resolve_poll_time
from busdrift.sources.polls import fallback_time

OBSERVATION_COLUMNS = [
    "date", "fetch_timestamp", "source_file", "bus_stop_code", "service_position",
    "service_no", "operator", "bus_rank", "estimated_arrival_str", "load",
    "monitored", "latitude", "longitude"]


SLOT_FIELDS = ("EstimatedArrival", "Load", "Monitored", "Latitude", "Longitude")
SLOT_NAMES = ("NextBus", "NextBus2", "NextBus3")
KPI_SLOT_FIELDS = ("EstimatedArrival", "Load")
_OUT = {"EstimatedArrival": "estimated_arrival_str", "Load": "load", "Monitored": "monitored",
        "Latitude": "latitude", "Longitude": "longitude"}


def explode_services(polls: DataFrame, as_of: str | None = None,
                     slot_fields: tuple[str, ...] = SLOT_FIELDS) -> DataFrame:
    """One row per element of ``data.Services`` with its 0-based position.

    A missing or NULL payload or list gives no rows.  Polls that already carry a
    resolved ``fetch_timestamp`` and ``date`` keep them.  Only the slot fields named
    in ``slot_fields`` are read: each is taken as its own array of the list and the
    arrays are zipped, so the Parquet scan reads just those nested columns.
    """
    if tuple(slot_fields) == SLOT_FIELDS:
        return _explode_whole_slots(polls, as_of)
    svc = "data.Services"
    names = ["service_no", "operator"]
    fields = [F.col(f"{svc}.ServiceNo").alias("service_no"),
              F.col(f"{svc}.Operator").alias("operator")]
    for r, name in enumerate(SLOT_NAMES, start=1):
        for f in slot_fields:
            names.append(f"s{r}_{f}")
            fields.append(F.col(f"{svc}.{name}.{f}").alias(names[-1]))
    # Poll time and the leaf arrays are computed in one projection right above the
    # scan, where nested column pruning sees exactly which fields are used.
    leaves = _timed(polls, as_of, fields)
    return leaves.select(
        *KEYS, F.posexplode(F.arrays_zip(*names)).alias("service_position", "svc")
    ).select(
        *KEYS, F.col("service_position").cast("long").alias("service_position"),
        "svc.service_no", "svc.operator",
        *[F.struct(*[F.col(f"svc.s{r}_{f}").alias(_OUT[f]) for f in slot_fields]).alias(f"slot{r}")
          for r in (1, 2, 3)])


KEYS = ["date", "fetch_timestamp", "source_file", "bus_stop_code"]


def _timed(polls: DataFrame, as_of: str | None, extra: list) -> DataFrame:
    """Keys with the resolved poll time, plus ``extra`` columns, in one projection."""
    if "fetch_timestamp" in polls.columns:
        return polls.select(*KEYS, *extra)
    fetch_timestamp, _ = resolve_poll_time(
        F.col("ingestion_timestamp"), F.col("source_file"), fallback_time(as_of))
    return polls.select(fetch_timestamp.alias("fetch_timestamp"), "source_file",
                        "bus_stop_code", *extra).withColumn(
        "date", F.substring("fetch_timestamp", 1, 10))


def _explode_whole_slots(polls: DataFrame, as_of: str | None) -> DataFrame:
    """All slot fields are wanted: explode the service structs as they are."""
    timed = _timed(polls, as_of, [F.col("data.Services").alias("_services")])
    return timed.select(
        *KEYS, F.posexplode("_services").alias("service_position", "svc")
    ).select(
        *KEYS, F.col("service_position").cast("long").alias("service_position"),
        F.col("svc.ServiceNo").alias("service_no"), F.col("svc.Operator").alias("operator"),
        *[F.struct(*[F.col(f"svc.{name}.{f}").alias(_OUT[f]) for f in SLOT_FIELDS])
          .alias(f"slot{r}") for r, name in enumerate(SLOT_NAMES, start=1)])


def unpivot_slots(services: DataFrame) -> DataFrame:
    """Turn the three slots of each service into ranks 1, 2, 3 (all slots kept)."""
    keys = [c for c in services.columns if c not in ("slot1", "slot2", "slot3")]
    present = services.schema["slot1"].dataType.fieldNames()
    slots = F.array(*[F.struct(F.lit(r).cast("long").alias("bus_rank"),
                               F.col(f"slot{r}").alias("slot")) for r in (1, 2, 3)])
    return services.select(*keys, F.inline(slots)).select(
        *keys, "bus_rank",
        *[(F.col(f"slot.{c}") if c in present else F.lit(None).cast("string")).alias(c)
          for c in _OUT.values()])


def drop_empty_slots(slots: DataFrame) -> DataFrame:
    """Keep slots whose EstimatedArrival is neither NULL nor empty; ranks keep their number."""
    return slots.where(F.col("estimated_arrival_str") != "")


def observations(polls: DataFrame, as_of: str | None = None,
                 slot_fields: tuple[str, ...] = SLOT_FIELDS) -> DataFrame:
    """Landed polls -> one row per usable slot with resolved poll time and date.

    Repeated input rows give repeated output rows; text fields are copied unchanged.
    Slot fields left out of ``slot_fields`` come back NULL and are never read.
    """
    return drop_empty_slots(unpivot_slots(explode_services(polls, as_of, slot_fields))).select(
        *OBSERVATION_COLUMNS)
