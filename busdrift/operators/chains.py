"""Following each predicted bus from poll to poll.

Slot N (1 or 2) of a poll links back to slot N + rollover_shift_1 of the previous
poll of its series when both ETAs are readable; slot 3 never links back.  Writing
S_i for the running sum of rollover flags up to poll i, linked slots share the lane
N + S_i, so a chain is a run of consecutive polls within one lane of one series.
That turns chain following into a gaps-and-islands computation over windows: no
iteration, no self-join, and each series stays in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busdrift.functions.rounding import as_value, mean_hundredths
from busdrift.sources.schemas import SERIES_KEY


def lane_slots(matched: DataFrame) -> DataFrame:
    """Every slot with a readable ETA: series key, ``poll`` (timestamp), ``poll_index``,
    ``bus_rank``, ``eta_h`` and ``lane``."""
    order = Window.partitionBy(*SERIES_KEY).orderBy("fetch_timestamp_ts", "source_file")
    rows = matched.select(
        *SERIES_KEY, F.col("fetch_timestamp_ts").alias("poll"),
        F.row_number().over(order).alias("poll_index"),
        F.sum("rollover_shift_1").over(order.rowsBetween(Window.unboundedPreceding, 0))
        .alias("shifts"),
        "bus1_eta_h", "bus2_eta_h", "bus3_eta_h")
    slots = F.array(*[F.struct(F.lit(r).cast("long").alias("bus_rank"),
                               F.col(f"bus{r}_eta_h").alias("eta_h")) for r in (1, 2, 3)])
    return (rows.select(*SERIES_KEY, "poll", "poll_index", "shifts", F.inline(slots))
            .where(F.col("eta_h").isNotNull())
            .withColumn("lane", F.col("bus_rank") + F.col("shifts")).drop("shifts"))


def chain_slots(matched: DataFrame) -> DataFrame:
    """``lane_slots`` with the number of their chain within the lane, ``chain_no``."""
    lane = Window.partitionBy(*SERIES_KEY, "lane").orderBy("poll_index")
    linked = ((F.lag("poll_index").over(lane) == F.col("poll_index") - 1)
              & (F.col("bus_rank") <= 2))
    starts = lane_slots(matched).withColumn("_start", F.when(linked, 0).otherwise(1))
    return starts.withColumn(
        "chain_no", F.sum("_start").over(lane.rowsBetween(Window.unboundedPreceding, 0))
    ).drop("_start")


def trip_chains(matched: DataFrame) -> DataFrame:
    """One row per followed bus."""
    slots = chain_slots(matched)
    g = slots.groupBy(*SERIES_KEY, "lane", "chain_no").agg(
        F.min_by(F.struct("poll", "bus_rank", "eta_h"), "poll_index").alias("f"),
        F.max_by(F.struct("poll", "bus_rank", "eta_h"), "poll_index").alias("l"),
        F.count(F.lit(1)).alias("polls"))
    seconds = F.floor(F.col("l.eta_h") * 6 / 10).cast("int")
    return g.select(
        *SERIES_KEY, F.col("f.poll").alias("first_poll"), F.col("f.bus_rank").alias("first_rank"),
        F.col("l.poll").alias("last_poll"), F.col("l.bus_rank").alias("last_rank"), "polls",
        as_value(F.col("f.eta_h")).alias("first_eta"), as_value(F.col("l.eta_h")).alias("last_eta"),
        (F.col("l.poll") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds))
        .alias("predicted_arrival"))


def prediction_errors(matched: DataFrame) -> DataFrame:
    """Error of every earlier prediction of a followed bus against its final one.

    For chains of at least two slots: horizon = floor(ETA / 5) * 5 minutes and
    error = (poll + ETA) - (last poll + last ETA).  Errors are summed exactly in
    units of 0.2 s (1/300 minute) and rounded once.

    Each lane is read from its end, so that the last slot of a chain comes before the
    others and the slots, the most rows of this job, are sorted only once.
    """
    back = Window.partitionBy(*SERIES_KEY, "lane").orderBy(F.col("poll_index").desc())
    goes_on = (F.lag("poll_index").over(back) == F.col("poll_index") + 1) & (F.lag("bus_rank").over(back) <= 2)
    links_back = (F.lead("poll_index").over(back) == F.col("poll_index") - 1) & (F.col("bus_rank") <= 2)
    slots = lane_slots(matched).select("*", F.coalesce(goes_on, F.lit(False)).alias("_goes_on"),
                                       F.coalesce(links_back, F.lit(False)).alias("_links_back"))
    last = F.last(F.when(~F.col("_goes_on"), F.struct("poll", "eta_h")), ignorenulls=True).over(
        back.rowsBetween(Window.unboundedPreceding, 0))
    with_last = slots.select("*", last.alias("_last"))
    err_u = (F.col("eta_h") - F.col("_last.eta_h")) * 3 + (
        (F.col("poll") - F.col("_last.poll")).cast("long") * 5)
    scored = with_last.where("_goes_on OR _links_back").select(
        "operator", (F.floor(F.col("eta_h") / 500) * 5).cast("long").alias("horizon"),
        err_u.alias("err_u"))
    g = scored.groupBy("operator", "horizon").agg(
        F.count(F.lit(1)).alias("slots"), F.sum(F.abs("err_u")).alias("_a"),
        F.sum("err_u").alias("_s"))
    return g.select("operator", "horizon", "slots",
                    as_value(mean_hundredths(F.col("_a"), F.col("slots") * 3)).alias("mean_abs_error"),
                    as_value(mean_hundredths(F.col("_s"), F.col("slots") * 3)).alias("mean_error"))
