"""What changes over weeks: lasting shifts in delay, and how crowded buses will be."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busdrift.functions.categories import HEAVY, UNKNOWN, code_to_category, day_type
from busdrift.functions.rounding import as_value, idiv, ratio_hundredths
from busdrift.sources.sinks import stored

SERIES = ["bus_stop_code", "service_no", "operator"]

#: A group's own share of heavy loads counts as much as its parent's from this many slots on.
#: One bus is seen in many polls, so it takes a good many slots to know anything.
PRIOR_SLOTS = 200

#: From coarse to fine; each level refines the one before.
CROWDING_LEVELS = [["hour"], ["hour", "day_type"], ["hour", "day_type", "bus_stop_code"],
                   ["hour", "day_type", "bus_stop_code", "service_no", "operator"]]


def delay_shifts(kpis: DataFrame, min_days: int = 7) -> DataFrame:
    """For each series, the day from which its delay lastingly differs from before.

    Of all splits with ``min_days`` rows on each side, the one is taken whose two means
    explain most of the variance; among equals, the earliest.  Splits are compared exactly,
    as fractions of integers, for series of up to 1,500 days.
    """
    x = F.round(F.col("avg_delay_minutes") * 100).cast("long")
    whole, so_far = Window.partitionBy(*SERIES), Window.partitionBy(*SERIES).orderBy("date")
    splits = kpis.select(*SERIES, "date", x.alias("x")).select(
        *SERIES, F.lead("date").over(so_far).alias("shift_date"),
        F.row_number().over(so_far).cast("long").alias("n1"), F.sum("x").over(so_far).alias("s1"),
        F.count("*").over(whole).alias("n"), F.sum("x").over(whole).alias("s"), F.sum(F.col("x") * F.col("x")).over(whole).alias("q"))
    # n times the explained part of the squares is gap^2 / (n1 * n2).  Two such fractions
    # that differ do so by over 1 / n^4, which the scaled remainder shows.
    n, n1, n2, s1, s2 = F.col("n"), F.col("n1"), F.col("n") - F.col("n1"), F.col("s1"), F.col("s") - F.col("s1")
    gap, sides, spread = s2 * n1 - s1 * n2, n1 * n2, n * F.col("q") - F.col("s") * F.col("s")
    rest = F.pmod(gap * gap, sides)
    split = F.struct(idiv(gap * gap, sides).alias("whole"), idiv(rest * (idiv(n * n * n * n, F.lit(16)) + 1), sides).alias("part"),
                     (-n1).alias("early"), "shift_date", n1.alias("n1"), n2.alias("n2"), s1.alias("s1"), s2.alias("s2"),
                     spread.alias("spread"), gap.alias("gap"))
    best = splits.where((n1 >= min_days) & (n2 >= min_days) & (spread > 0)).groupBy(*SERIES).agg(F.max(split).alias("b")).select(*SERIES, "b.*")
    gap, sides = F.col("gap"), F.col("n1") * F.col("n2")
    share = gap.cast("double") * gap / (sides.cast("double") * F.col("spread"))
    return best.select(
        *SERIES, "shift_date", F.col("n1").alias("days_before"), F.col("n2").alias("days_after"),
        as_value(ratio_hundredths(F.col("s1"), F.col("n1"))).alias("delay_before"),
        as_value(ratio_hundredths(F.col("s2"), F.col("n2"))).alias("delay_after"),
        as_value(ratio_hundredths(gap, sides)).alias("delta_delay"), F.round(share, 4).alias("explained_share"))


def loaded_slots(snaps: DataFrame) -> DataFrame:
    """One row per bus slot with a load, and what a forecast may know of it."""
    slots = F.array(*[F.struct(F.lit(r).cast("long").alias("bus_rank"), F.col(f"bus{r}_load_code").alias("load_code")) for r in (1, 2, 3)])
    return snaps.select("bus_stop_code", "fetch_timestamp", "source_file", "service_no", "operator",
                        F.substring("fetch_timestamp", 12, 2).alias("hour"), day_type(F.col("date").cast("date")).alias("day_type"),
                        F.inline(slots)).where("load_code IS NOT NULL")


def crowding_rates(slots: DataFrame) -> tuple[float, list[DataFrame]]:
    """The chance of a heavy load overall and in each group of each level, learned from
    slots of known load (0 if there are none).

    A group's share is drawn towards that of its parent group, the more so the fewer
    slots it has.
    """
    heavy = (F.col("load_code") == HEAVY).cast("long")
    cells = slots.where(F.col("load_code") != UNKNOWN).groupBy(*CROWDING_LEVELS[-1]).agg(F.count("*").alias("n"), F.sum(heavy).alias("heavy"))
    cells = stored(cells, "crowding_cells")
    overall = cells.agg(F.coalesce(F.sum("heavy") / F.sum("n"), F.lit(0.0))).first()[0]
    tables: list[DataFrame] = []
    for level, keys in enumerate(CROWDING_LEVELS):
        counts = cells.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("heavy").alias("heavy"))
        parent = F.lit(overall)
        if level:
            counts, parent = _looked_up(counts, tables[-1], CROWDING_LEVELS[level - 1]), F.col(f"rate{level - 1}")
        tables.append(counts.select(*keys, ((F.col("heavy") + parent * PRIOR_SLOTS) / (F.col("n") + PRIOR_SLOTS)).alias(f"rate{level}")))
    return overall, tables


def _looked_up(rows: DataFrame, rates: DataFrame, keys: list[str]) -> DataFrame:
    """Add the rate of each row's group; NULL keys are values like any other."""
    named = rates.select(*[F.col(k).alias(f"_{k}") for k in keys], rates.columns[-1])
    same = F.lit(True)
    for k in keys:
        same = same & rows[k].eqNullSafe(named[f"_{k}"])
    return rows.join(named, same, "left").drop(*[f"_{k}" for k in keys])


def crowding_forecast(past: DataFrame, coming: DataFrame) -> DataFrame:
    """The chance that each slot of ``coming`` is heavily loaded, learned from ``past``.

    A slot gets the rate of the finest group that past slots know: hour, day type, stop,
    service.  Its own load plays no part.
    """
    overall, tables = crowding_rates(past)
    for keys, rates in zip(CROWDING_LEVELS, tables):
        coming = _looked_up(coming, rates, keys)
    known = [F.col(f"rate{level}") for level in reversed(range(len(tables)))]
    return coming.select("bus_stop_code", "fetch_timestamp", "source_file", "service_no", "operator", "bus_rank",
                         code_to_category(F.col("load_code")).alias("load_category"),
                         F.coalesce(*known, F.lit(overall)).alias("heavy_probability"))
