"""Population measures shared by the mart, roll-ups and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def effective_population(total: str = "population_total", maximum: str = "max_population") -> Column:
    """The total count, else the maximum, else 0.  A total of 0 is a value and wins."""
    return F.coalesce(F.col(total), F.col(maximum), F.lit(0).cast("bigint"))


def ratio_index(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100``, divided first; NULL for a zero denominator."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0))) * F.lit(100.0)


def english_weekday(d: Column) -> Column:
    """Full English weekday name of a date, e.g. ``Monday``."""
    return F.date_format(d, "EEEE")
