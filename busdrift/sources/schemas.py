"""Explicit schemas for every input and stored table.

Nothing is inferred: stop codes stay text (leading zeros kept) and fields that are
NULL everywhere still have a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
NTZ = T.TimestampNTZType()

SLOT = T.StructType([T.StructField(n, S) for n in
                     ("EstimatedArrival", "Load", "Monitored", "Latitude", "Longitude")])

SERVICE = T.StructType([
    T.StructField("ServiceNo", S), T.StructField("Operator", S),
    T.StructField("NextBus", SLOT), T.StructField("NextBus2", SLOT),
    T.StructField("NextBus3", SLOT)])

PAYLOAD = T.StructType([T.StructField("Services", T.ArrayType(SERVICE))])

# One landed poll file.
POLLS = T.StructType([
    T.StructField("source_file", S), T.StructField("ingestion_timestamp", S),
    T.StructField("bus_stop_code", S), T.StructField("file_mtime", NTZ),
    T.StructField("data", PAYLOAD)])

# A poll file set aside, with the names of the checks it fails.
FAILING_POLLS = T.StructType([*POLLS.fields, T.StructField("failed_checks", T.ArrayType(S)), T.StructField("date", S)])

# One landed envelope as stored by the landing job (JSON Lines, partitioned by date).
ENVELOPE = T.StructType([
    T.StructField("source_file", S), T.StructField("ingestion_timestamp", S),
    T.StructField("bus_stop_code", S), T.StructField("requested_at", S),
    T.StructField("data", PAYLOAD), T.StructField("date", S)])

# One document of a poller's raw folder.
RAW_POLL = T.StructType([
    T.StructField("ingestion_timestamp", S), T.StructField("bus_stop_code", S),
    T.StructField("data", PAYLOAD)])

# One HTTP attempt of the poller.
RESPONSES = T.StructType([
    T.StructField("response_id", L), T.StructField("bus_stop_code", S),
    T.StructField("requested_at", NTZ), T.StructField("received_at", NTZ),
    T.StructField("attempt", L), T.StructField("status_code", L),
    T.StructField("body", S)])

ROUTE_ROW = T.StructType([
    T.StructField("ServiceNo", S), T.StructField("Operator", S),
    T.StructField("Direction", L), T.StructField("StopSequence", L),
    T.StructField("BusStopCode", S), T.StructField("Distance", D),
    T.StructField("WD_FirstBus", S), T.StructField("WD_LastBus", S),
    T.StructField("SAT_FirstBus", S), T.StructField("SAT_LastBus", S),
    T.StructField("SUN_FirstBus", S), T.StructField("SUN_LastBus", S)])

ROUTE_PAGES = T.StructType([
    T.StructField("page_skip", L), T.StructField("fetched_at", NTZ),
    T.StructField("value", T.ArrayType(ROUTE_ROW))])

OBSERVATIONS = T.StructType([
    T.StructField("date", S), T.StructField("fetch_timestamp", S),
    T.StructField("source_file", S), T.StructField("bus_stop_code", S),
    T.StructField("service_position", L), T.StructField("service_no", S),
    T.StructField("operator", S), T.StructField("bus_rank", L),
    T.StructField("estimated_arrival_str", S), T.StructField("load", S),
    T.StructField("monitored", S), T.StructField("latitude", S),
    T.StructField("longitude", S)])

SNAPSHOTS = T.StructType(
    [T.StructField(n, S) for n in
     ("date", "bus_stop_code", "fetch_timestamp", "source_file", "service_no", "operator")]
    + [T.StructField("fetch_timestamp_ts", NTZ)]
    + [T.StructField(f"bus{i}_eta", D) for i in (1, 2, 3)]
    + [T.StructField(f"bus{i}_load_category", S) for i in (1, 2, 3)])

_MATCH_TAIL = []
for _i in (1, 2):
    _MATCH_TAIL += [T.StructField(f"matched_prev_for_bus{_i}", D),
                    T.StructField(f"expected_bus{_i}_eta", D),
                    T.StructField(f"bus{_i}_eta_drift", D),
                    T.StructField(f"bus{_i}_eta_drift_capped", D),
                    T.StructField(f"bus{_i}_delay_minutes", D),
                    T.StructField(f"bus{_i}_on_time_flag", D)]

MATCHED = T.StructType(
    list(SNAPSHOTS.fields)
    + [T.StructField("prev_fetch_timestamp_ts", NTZ)]
    + [T.StructField(f"prev_bus{i}_eta", D) for i in (1, 2, 3)]
    + [T.StructField("elapsed_minutes_since_prev", D),
       T.StructField("rollover_shift_1", L)]
    + _MATCH_TAIL)

KPI_MEASURES = [
    ("num_snapshots", L), ("avg_bus1_eta_minutes", D), ("avg_bus2_eta_minutes", D),
    ("avg_bus1_delay_minutes", D), ("avg_bus2_delay_minutes", D),
    ("avg_delay_minutes", D), ("pct_on_time", D), ("avg_bus1_eta_drift", D),
    ("avg_bus2_eta_drift", D), ("pct_heavy_load", D), ("pct_medium_load", D),
    ("peak_crowding_level", S)]

SERIES_KEY = ["date", "bus_stop_code", "service_no", "operator"]

DAILY_KPIS = T.StructType(
    [T.StructField(n, S) for n in SERIES_KEY]
    + [T.StructField(n, t) for n, t in KPI_MEASURES])
