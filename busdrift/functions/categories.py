"""Code mappings: crowding codes and day types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from busdrift.config import LOAD_LABELS

# Integer codes used inside aggregations (fixed width keeps them in hash aggregation).
UNKNOWN, LIGHT, MEDIUM, HEAVY = 0, 1, 2, 3
CODE_BY_LABEL = {"light": LIGHT, "medium": MEDIUM, "heavy": HEAVY}


def load_category(load: Column) -> Column:
    """SEA -> light, SDA -> medium, LSD -> heavy; anything else, NULL included, -> unknown.

    The match is exact and case-sensitive.
    """
    expr = None
    for code, label in LOAD_LABELS.items():
        expr = (F.when(load == code, label) if expr is None
                else expr.when(load == code, label))
    return expr.otherwise("unknown")


def load_code(load: Column) -> Column:
    """Integer form of ``load_category``: 0 unknown, 1 light, 2 medium, 3 heavy."""
    expr = None
    for code, label in LOAD_LABELS.items():
        value = CODE_BY_LABEL[label]
        expr = (F.when(load == code, value) if expr is None
                else expr.when(load == code, value))
    return expr.otherwise(UNKNOWN)


def code_to_category(code: Column) -> Column:
    """Integer load code back to its label; NULL stays NULL."""
    return (F.when(code == HEAVY, "heavy").when(code == MEDIUM, "medium")
            .when(code == LIGHT, "light").when(code == UNKNOWN, "unknown"))


def day_type(date: Column) -> Column:
    """SAT on Saturday, SUN on Sunday, else WD.  No holiday calendar.

    ``weekday`` is 0 on Monday, independent of locale and session settings.
    """
    wd = F.weekday(date)
    return F.when(wd == 5, "SAT").when(wd == 6, "SUN").otherwise("WD")
