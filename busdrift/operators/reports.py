"""Summaries and rankings built on matched snapshots and daily KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busdrift.functions.categories import HEAVY, LIGHT, MEDIUM, day_type
from busdrift.functions.rounding import as_value, mean_hundredths, pct_hundredths
from busdrift.operators.kpis import SHORT_MEASURES, summarise

SERIES = ["bus_stop_code", "service_no", "operator"]


def hour_of(ts_text: str = "fetch_timestamp") -> Column:
    """Hour 0-23 of a 'YYYY-MM-DD HH:MM:SS' poll time."""
    return F.substring(F.col(ts_text), 12, 2).cast("long")


def service_daily(matched: DataFrame) -> DataFrame:
    return summarise(matched, ["date", "service_no", "operator"], SHORT_MEASURES,
                     [F.count_distinct("bus_stop_code").alias("stops")])


def network_daily(matched: DataFrame) -> DataFrame:
    return summarise(matched, ["date"], SHORT_MEASURES,
                     [F.count_distinct("bus_stop_code").alias("stops"),
                      F.count_distinct(F.struct(*SERIES)).alias("series")])


def stop_daily(matched: DataFrame) -> DataFrame:
    return summarise(matched, ["date", "bus_stop_code"], SHORT_MEASURES,
                     [F.count_distinct(F.struct("service_no", "operator")).alias("services")])


def operator_daily(matched: DataFrame) -> DataFrame:
    return summarise(matched, ["date", "operator"], SHORT_MEASURES,
                     [F.count_distinct("service_no").alias("services"),
                      F.count_distinct("bus_stop_code").alias("stops")])


def weekly_service(matched: DataFrame) -> DataFrame:
    d = F.col("date").cast("date")
    with_week = matched.withColumn("week_start", F.date_sub(d, F.weekday(d)))
    return summarise(with_week, ["week_start", *SERIES], SHORT_MEASURES,
                     [F.count_distinct("date").alias("days")])


def hourly_profile(matched: DataFrame) -> DataFrame:
    return summarise(matched.withColumn("hour", hour_of()),
                     ["date", *SERIES, "hour"], SHORT_MEASURES)


def by_day_type(matched: DataFrame) -> DataFrame:
    typed = matched.withColumn("day_type", day_type(F.col("date").cast("date")))
    return summarise(typed, [*SERIES, "day_type"], SHORT_MEASURES,
                     [F.count_distinct("date").alias("days")])


def crowding_by_hour(snaps: DataFrame) -> DataFrame:
    """Share of slots by crowding category per stop, day type and hour."""
    def count(code):
        return F.sum(sum((F.when(F.col(f"bus{r}_load_code") == code, 1).otherwise(0)
                          for r in (1, 2, 3)), F.lit(0)))
    g = (snaps.withColumn("day_type", day_type(F.col("date").cast("date")))
         .withColumn("hour", hour_of())
         .groupBy("bus_stop_code", "day_type", "hour")
         .agg((F.count(F.lit(1)) * 3).alias("slots"), count(HEAVY).alias("_h"),
              count(MEDIUM).alias("_m"), count(LIGHT).alias("_l")))
    slots = F.col("slots")
    unknown = slots - F.col("_h") - F.col("_m") - F.col("_l")
    return g.select("bus_stop_code", "day_type", "hour", "slots",
                    as_value(pct_hundredths(F.col("_h"), slots)).alias("pct_heavy_load"),
                    as_value(pct_hundredths(F.col("_m"), slots)).alias("pct_medium_load"),
                    as_value(pct_hundredths(F.col("_l"), slots)).alias("pct_light_load"),
                    as_value(pct_hundredths(unknown, slots)).alias("pct_unknown_load"))


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows per partition in ``order`` with a 1-based ``rank``.

    Spark pushes the row_number limit below the shuffle, so each task keeps at most
    ``k`` rows per partition value before rows are exchanged.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)


def worst_delay(kpis: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("avg_delay_minutes").desc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in SERIES]]
    return top_k(kpis, ["date"], order, k).select(
        "date", "rank", *SERIES, "avg_delay_minutes", "pct_on_time", "num_snapshots")


def most_crowded(stop_kpis: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("pct_heavy_load").desc_nulls_last(), F.col("pct_medium_load").desc_nulls_last(),
             F.col("bus_stop_code").asc_nulls_last()]
    return top_k(stop_kpis, ["date"], order, k).select(
        "date", "rank", "bus_stop_code", "pct_heavy_load", "pct_medium_load", "num_snapshots")


def _h(col: str) -> Column:
    """A reported 2-decimal value back to exact hundredths."""
    return F.round(F.col(col) * 100).cast("long")


def day_over_day(kpis: DataFrame) -> DataFrame:
    w = Window.partitionBy(*SERIES).orderBy("date")
    prev = kpis.select(
        "date", *SERIES, F.lag("date").over(w).alias("prev_date"),
        (_h("avg_delay_minutes") - F.lag(_h("avg_delay_minutes")).over(w)).alias("_dd"),
        (_h("pct_on_time") - F.lag(_h("pct_on_time")).over(w)).alias("_dp"))
    return prev.select("date", *SERIES, "prev_date",
                       as_value(F.col("_dd")).alias("delta_avg_delay_minutes"),
                       as_value(F.col("_dp")).alias("delta_pct_on_time"))


def rolling(kpis: DataFrame, days: int = 7) -> DataFrame:
    day_no = F.unix_date(F.col("date").cast("date"))
    w = (Window.partitionBy(*SERIES).orderBy(day_no)
         .rangeBetween(-(days - 1), 0))
    n = F.col("num_snapshots")
    agg = kpis.select(
        "date", *SERIES,
        F.count(F.lit(1)).over(w).alias("window_days"),
        F.sum(n).over(w).alias("window_snapshots"),
        F.sum(_h("pct_on_time") * n).over(w).alias("_p"),
        F.sum(_h("avg_delay_minutes") * n).over(w).alias("_d"))
    return agg.select(
        "date", *SERIES, "window_days", "window_snapshots",
        as_value(mean_hundredths(F.col("_p"), F.col("window_snapshots"))).alias("rolling_pct_on_time"),
        as_value(mean_hundredths(F.col("_d"), F.col("window_snapshots")))
        .alias("rolling_avg_delay_minutes"))


def rollover_counts(matched: DataFrame) -> DataFrame:
    return matched.groupBy("date", *SERIES).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("rollover_shift_1").alias("rollovers"),
        F.count_if(F.col("expected1_h").isNotNull() & F.col("bus1_eta_h").isNull()).alias("vanished"),
        F.count_if(F.col("drift1_h") > 1000).alias("capped_high"),
        F.count_if(F.col("drift1_h") < -1000).alias("capped_low"),
        F.count_if(F.col("capped1_h") < -200).alias("early"))


def drift_histogram(matched: DataFrame) -> DataFrame:
    rows = (matched.where(F.col("capped1_h").isNotNull())
            .groupBy("date", "operator", F.floor(F.col("capped1_h") / 100).alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(Window.partitionBy("date", "operator"))
    return rows.select("date", "operator", F.col("bin").cast("long").alias("bin"), "rows",
                       as_value(pct_hundredths(F.col("rows"), total)).alias("share"))


def drift_by_horizon(matched: DataFrame) -> DataFrame:
    valid = matched.where(F.col("expected1_h").isNotNull() & F.col("drift1_h").isNotNull())
    g = valid.groupBy("operator",
                      (F.floor(F.col("expected1_h") / 500) * 5).cast("long").alias("horizon")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.abs("drift1_h")).alias("_a"),
        F.sum("drift1_h").alias("_s"))
    return g.select("operator", "horizon", "rows",
                    as_value(mean_hundredths(F.col("_a"), F.col("rows"))).alias("mean_abs_drift"),
                    as_value(mean_hundredths(F.col("_s"), F.col("rows"))).alias("mean_drift"))


def bunching(snaps: DataFrame, gap_minutes: float = 1.0) -> DataFrame:
    pair = F.col("bus1_eta_h").isNotNull() & F.col("bus2_eta_h").isNotNull()
    gap = int(round(gap_minutes * 100))
    g = snaps.groupBy("date", *SERIES).agg(
        F.count_if(pair).alias("pairs"),
        F.count_if(pair & (F.col("bus2_eta_h") - F.col("bus1_eta_h") <= gap)).alias("bunched"))
    return g.withColumn("pct_bunched", as_value(pct_hundredths(F.col("bunched"), F.col("pairs"))))


def headways(snaps: DataFrame) -> DataFrame:
    pairs = snaps.where(F.col("bus1_eta_h").isNotNull() & F.col("bus2_eta_h").isNotNull())
    gap = F.col("bus2_eta_h") - F.col("bus1_eta_h")
    g = pairs.groupBy("date", *SERIES).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(gap).alias("_s"), F.min(gap).alias("_min"),
        F.max(gap).alias("_max"))
    return g.select("date", *SERIES, "pairs",
                    as_value(mean_hundredths(F.col("_s"), F.col("pairs"))).alias("avg_headway_minutes"),
                    as_value(F.col("_min")).alias("min_headway_minutes"),
                    as_value(F.col("_max")).alias("max_headway_minutes"))


def slot_fill(snaps: DataFrame) -> DataFrame:
    g = snaps.groupBy("date", "bus_stop_code").agg(
        F.count(F.lit(1)).alias("snapshots"),
        *[F.count(f"bus{r}_eta_h").alias(f"_f{r}") for r in (1, 2, 3)])
    ranks = F.array(*[F.struct(F.lit(r).cast("long").alias("bus_rank"),
                               F.col(f"_f{r}").alias("filled")) for r in (1, 2, 3)])
    return g.select("date", "bus_stop_code", "snapshots", F.inline(ranks)).select(
        "date", "bus_stop_code", "bus_rank", "snapshots", "filled",
        as_value(pct_hundredths(F.col("filled"), F.col("snapshots"))).alias("pct_filled"))


def monitored_share(kept: DataFrame) -> DataFrame:
    g = kept.groupBy("date", "operator").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(F.col("monitored") == "1").alias("monitored"))
    return g.withColumn("pct_monitored",
                        as_value(pct_hundredths(F.col("monitored"), F.col("observations"))))


def dedup_impact(obs: DataFrame, kept: DataFrame) -> DataFrame:
    all_rows = obs.groupBy("date", "bus_stop_code").agg(
        F.count(F.lit(1)).alias("observations"), F.count_distinct("source_file").alias("files"))
    kept_rows = kept.groupBy("date", "bus_stop_code").agg(
        F.count(F.lit(1)).alias("kept"), F.count_distinct("source_file").alias("kept_files"))
    j = all_rows.join(kept_rows, ["date", "bus_stop_code"], "left")
    return j.select("date", "bus_stop_code", "observations", "kept",
                    (F.col("observations") - F.col("kept")).alias("removed"), "files",
                    "kept_files")


def wait_quantiles(snaps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the next-bus ETA per stop and day.

    ``percentile_approx`` keeps a bounded sketch per group, so a stop polled far more
    than the others never has to be sorted in one task.
    """
    g = (snaps.where(F.col("bus1_eta_h").isNotNull()).groupBy("date", "bus_stop_code")
         .agg(F.count(F.lit(1)).alias("rows"),
              F.percentile_approx("bus1_eta_h", [0.5, 0.9], accuracy).alias("_q")))
    return g.select("date", "bus_stop_code", "rows",
                    as_value(F.col("_q")[0]).alias("p50_wait_minutes"),
                    as_value(F.col("_q")[1]).alias("p90_wait_minutes"))


def active_series(snaps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct series and stops showing a bus per day (HyperLogLog++)."""
    any_eta = (F.col("bus1_eta_h").isNotNull() | F.col("bus2_eta_h").isNotNull()
               | F.col("bus3_eta_h").isNotNull())
    return snaps.where(any_eta).groupBy("date").agg(
        F.approx_count_distinct(F.struct(*SERIES), rsd).alias("active_series"),
        F.approx_count_distinct("bus_stop_code", rsd).alias("active_stops"))


def delay_anomalies(kpis: DataFrame, baseline_days: int = 28, min_days: int = 3,
                    z: float = 2.0, min_delay_rise: float = 0.5,
                    min_on_time_drop: float = 5.0) -> DataFrame:
    """Flag days on which a series' delay or punctuality broke from its own recent past.

    For every daily KPI row, the baseline is the same (stop, service, operator) over
    the ``baseline_days`` calendar days before it (the day itself excluded).  With at
    least ``min_days`` baseline days, the day is a delay anomaly when its average delay
    exceeds the baseline mean by more than ``z`` standard deviations and by at least
    ``min_delay_rise`` minutes, and a punctuality anomaly when its on-time share falls
    below the baseline mean by more than ``z`` standard deviations and by at least
    ``min_on_time_drop`` points.  The window holds one row per day of one series, so it
    stays small however much is polled.
    """
    day_no = F.unix_date(F.col("date").cast("date"))
    w = (Window.partitionBy(*SERIES).orderBy(day_no).rangeBetween(-baseline_days, -1))
    d, p = F.col("avg_delay_minutes"), F.col("pct_on_time")
    base = kpis.select(
        "date", *SERIES, "num_snapshots", "avg_delay_minutes", "pct_on_time",
        F.count(F.lit(1)).over(w).alias("baseline_days"),
        F.avg(d).over(w).alias("_dm"), F.stddev_pop(d).over(w).alias("_ds"),
        F.avg(p).over(w).alias("_pm"), F.stddev_pop(p).over(w).alias("_ps"))
    enough = F.col("baseline_days") >= min_days
    delay_high = enough & (d - F.col("_dm") >= min_delay_rise) & (
        d - F.col("_dm") > z * F.col("_ds"))
    on_time_low = enough & (F.col("_pm") - p >= min_on_time_drop) & (
        F.col("_pm") - p > z * F.col("_ps"))
    return base.select(
        "date", *SERIES, "num_snapshots", "avg_delay_minutes", "pct_on_time", "baseline_days",
        F.round("_dm", 2).alias("baseline_avg_delay_minutes"),
        F.round("_ds", 2).alias("baseline_delay_stddev"),
        F.round("_pm", 2).alias("baseline_pct_on_time"),
        F.round("_ps", 2).alias("baseline_on_time_stddev"),
        F.coalesce(delay_high, F.lit(False)).alias("delay_anomaly"),
        F.coalesce(on_time_low, F.lit(False)).alias("punctuality_anomaly"))


def operator_weeks(matched: DataFrame) -> DataFrame:
    """Each operator per calendar week, and the change from the week just before.

    A week without the one seven days earlier has no previous figures.
    """
    d = F.col("date").cast("date")
    shown = ["avg_delay_minutes", "pct_on_time"]
    weeks = summarise(matched.withColumn("week_start", F.date_sub(d, F.weekday(d))), ["week_start", "operator"],
                      ["num_snapshots", *shown], [F.count_distinct("date").alias("days")])
    w = Window.partitionBy("operator").orderBy("week_start")
    follows = F.lag("week_start").over(w) == F.date_sub("week_start", 7)
    weeks = weeks.select("*", *[F.when(follows, F.lag(c).over(w)).alias(f"prev_{c}") for c in shown])
    return weeks.select("*", *[as_value(_h(c) - _h(f"prev_{c}")).alias(f"delta_{c}") for c in shown])


def headway_regularity(snaps: DataFrame) -> DataFrame:
    """Mean and spread of the minutes between the next two buses, per stop and hour.

    The spread is taken around each service's own mean, so services of different
    frequency alone give none.
    """
    headway = F.col("bus2_eta_h") - F.col("bus1_eta_h")
    services = (snaps.where(headway.isNotNull()).groupBy("bus_stop_code", hour_of().alias("hour"), "service_no", "operator")
                .agg(F.count("*").alias("n"), F.sum(headway).alias("total"), F.sum(headway * headway).alias("squares")))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    around_mean = (exact("n") * exact("squares") - exact("total") * exact("total")).cast("double") / F.col("n")
    stops = services.groupBy("bus_stop_code", "hour").agg(
        F.sum("n").alias("pairs"), F.sum("total").alias("total"), F.sum(around_mean).alias("squares"))
    spread = F.sqrt(F.col("squares") / F.col("pairs")) / 100
    mean = F.col("total") / F.col("pairs") / 100
    return stops.select("bus_stop_code", "hour", "pairs", as_value(mean_hundredths(F.col("total"), F.col("pairs"))).alias("mean_headway_minutes"),
                        F.round(spread, 4).alias("spread_minutes"), F.when(mean > 0, F.round(spread / mean, 4)).alias("variation"))


def delays_along_routes(matched: DataFrame, routes: DataFrame) -> DataFrame:
    """Delay and punctuality at every stop of every route, and the change of delay from
    the route's preceding stop that was polled."""
    stops = routes.select(F.col("ServiceNo").alias("service_no"), F.col("Operator").alias("operator"), F.col("Direction").alias("direction"),
                          F.col("StopSequence").alias("stop_sequence"), F.col("BusStopCode").alias("bus_stop_code")).distinct()
    delays = summarise(matched, SERIES, ["avg_delay_minutes", "pct_on_time"], [F.count(F.lit(1)).alias("snapshots")])
    w = Window.partitionBy("service_no", "operator", "direction").orderBy("stop_sequence", "bus_stop_code")
    return stops.join(delays, SERIES).select(
        "service_no", "operator", "direction", "stop_sequence", "bus_stop_code", "snapshots", "avg_delay_minutes", "pct_on_time",
        F.lag("bus_stop_code").over(w).alias("prev_stop_code"),
        as_value(_h("avg_delay_minutes") - F.lag(_h("avg_delay_minutes")).over(w)).alias("delta_avg_delay_minutes"))
