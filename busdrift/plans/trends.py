"""Jobs over several weeks of polls: shifts in delay and a forecast of crowding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from busdrift.operators import trends
from busdrift.plans import sql_fragments as q
from busdrift.plans.core import kpis_from_polls, polls_table, snapshots_of
from busdrift.sources.polls import read_polls


def later_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_polls(spark, f"{tables_dir}/later_polls.parquet")


def delay_shifts(spark: SparkSession, tables_dir: str, min_days: int = 7) -> DataFrame:
    """The day from which each service's delay at a stop lastingly rose or fell, and how
    clear the change is.  The later polls cover the same hours every day."""
    return trends.delay_shifts(kpis_from_polls(later_polls(spark, tables_dir)), min_days)


def crowding_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each bus predicted in the later weeks is heavily loaded, learned from the
    polls before them."""
    past, coming = (trends.loaded_slots(snapshots_of(polls)) for polls in (polls_table(spark, tables_dir), later_polls(spark, tables_dir)))
    return trends.crowding_forecast(past, coming)


_S = "bus_stop_code, service_no, operator"
_LATER = q.MATCHED.replace("FROM arrival_polls", "FROM later_polls")
DELAY_SHIFTS_SQL = f"""WITH {_LATER}{q.DAILY_KPI_CTE},
d AS (SELECT {_S}, date, CAST(round(avg_delay_minutes * 100) AS HUGEINT) AS x FROM kpis),
p AS (
  SELECT {_S}, lead(date) OVER o AS shift_date, row_number() OVER o AS n1, count(*) OVER a AS n,
    CAST(sum(x) OVER o AS HUGEINT) AS s1, CAST(sum(x) OVER a AS HUGEINT) AS s, CAST(sum(x * x) OVER a AS HUGEINT) AS q
  FROM d WINDOW o AS (PARTITION BY {_S} ORDER BY date ROWS UNBOUNDED PRECEDING), a AS (PARTITION BY {_S})),
e AS (
  SELECT *, n - n1 AS n2, s - s1 AS s2, (s - s1) * n1 - s1 * (n - n1) AS gap FROM p
  WHERE n1 >= 7 AND n - n1 >= 7 AND n * q > s * s),
best AS (
  SELECT a.* FROM e a WHERE NOT EXISTS (
    SELECT 1 FROM e b WHERE a.bus_stop_code = b.bus_stop_code AND a.service_no IS NOT DISTINCT FROM b.service_no
      AND a.operator IS NOT DISTINCT FROM b.operator
      AND (b.gap * b.gap * a.n1 * a.n2 > a.gap * a.gap * b.n1 * b.n2
           OR (b.gap * b.gap * a.n1 * a.n2 = a.gap * a.gap * b.n1 * b.n2 AND b.n1 < a.n1))))
SELECT {_S}, shift_date, n1 AS days_before, n2 AS days_after, {q.MEAN('s1', 'n1')} AS delay_before,
  {q.MEAN('s2', 'n2')} AS delay_after, {q.MEAN('gap', 'n1 * n2')} AS delta_delay,
  CAST({q.R('10000 * gap * gap', 'n1 * n2 * (n * q - s * s)')} AS DOUBLE) / 10000 AS explained_share
FROM best"""
