"""Data-quality checks of landed poll files.

Each file is judged by itself, on the arrays of its payload, without splitting it into
rows; only the check for repeated landings looks at other files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busdrift.config import LOAD_LABELS
from busdrift.functions.rounding import as_value, pct_hundredths
from busdrift.functions.timeparse import (envelope_time_text, eta_local_offset_seconds, file_name_time_text,
                                          wall_seconds)
from busdrift.operators.observations import SLOT_NAMES
from busdrift.sources.sinks import stored

CHECKS = ["envelope_time", "file_name", "times_agree", "payload", "arrival_time", "load_code", "single_landing"]
POLL = ["bus_stop_code", "fetch_timestamp"]


def _any_slot(fails) -> Column:
    """Whether any usable slot of the payload fails, given its ETA text and load code."""
    found = F.lit(False)
    for name in SLOT_NAMES:
        slots = F.arrays_zip(F.col(f"data.Services.{name}.EstimatedArrival").alias("eta"),
                             F.col(f"data.Services.{name}.Load").alias("load"))
        found = found | F.coalesce(F.exists(slots, lambda s: F.coalesce(
            (s["eta"] != "") & fails(s["eta"], s["load"]), F.lit(False))), F.lit(False))
    return found


def failed_checks(timed: DataFrame) -> DataFrame:
    """Polls with resolved times, unchanged, and ``failed_checks``: the names of the checks
    that each file fails."""
    repeated = stored(timed.groupBy(*POLL).agg(F.count("*").alias("_landings")).where("_landings > 1"), "repeated_polls")
    envelope, name = envelope_time_text(F.col("ingestion_timestamp")), file_name_time_text(F.col("source_file"))
    fails = {
        "envelope_time": envelope.isNull(),
        "file_name": name.isNull(),
        "times_agree": envelope != name,
        "payload": F.col("data.Services").isNull(),
        "arrival_time": _any_slot(lambda eta, _: (wall_seconds(eta) + eta_local_offset_seconds(eta)).isNull()),
        "load_code": _any_slot(lambda _, load: ~F.coalesce(load.isin(*LOAD_LABELS), F.lit(False))),
        "single_landing": F.col("_landings").isNotNull(),
    }
    names = F.array_compact(F.array(*[F.when(fails[c], c) for c in CHECKS]))
    return timed.join(repeated, POLL, "left").select(*timed.columns, names.alias("failed_checks"))


def check_report(timed: DataFrame, failing: DataFrame) -> DataFrame:
    """Per date and check: files, how many fail and their share, also when none does."""
    files = timed.groupBy("date").agg(F.count("*").alias("files")).select(
        "date", F.explode(F.array(*map(F.lit, CHECKS))).alias("check"), "files")
    failed = failing.select("date", F.explode("failed_checks").alias("check")).groupBy("date", "check").agg(
        F.count("*").alias("failed"))
    n = F.coalesce("failed", F.lit(0).cast("long"))
    return files.join(failed, ["date", "check"], "left").select(
        "date", "check", "files", n.alias("failed"), as_value(pct_hundredths(n, F.col("files"))).alias("pct_failed"))
