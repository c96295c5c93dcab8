"""Consecutive-row logic that stays parallel when one series is huge.

A ``lag`` over ``Window.partitionBy(series)`` sends a whole series to one task,
so a target that holds a third of all polls would serialise the job.  Here each
series is cut into time buckets (an hour, a day):

1. inside a bucket, ``lag`` runs over ``partitionBy(series, bucket)``;
2. across buckets, each bucket is summarised to one row (first and last value)
   by a partial aggregate, and ``lag`` runs over those summaries, one row per
   series and bucket, which grows with the calendar, not with the data.

Together they give exactly the consecutive pairs a single ordered pass would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(df: DataFrame, series: list[str], order: str, bucket: Column,
                      value: str | None = None, carry: list[str] | None = None) -> DataFrame:
    """Each row paired with the previous row of its series by ``order``.

    ``df`` must hold one row per (series, order).  Returns ``series..., order,
    prev_order`` and, when ``value`` is given, ``value`` and ``prev_value``;
    the first row of a series has NULL ``prev_*``.  ``bucket`` must be
    non-decreasing in ``order`` (e.g. ``date_trunc('hour', ts)``).  ``carry``
    columns are passed through unchanged.
    """
    vcols = [value] if value else []
    carry = list(carry or [])
    d = df.select(*series, order, *vcols, *carry).withColumn("_bucket", bucket)
    w_in = Window.partitionBy(*series, "_bucket").orderBy(order)
    inner = d.select(*series, "_bucket", order, *vcols, *carry,
                     F.lag(order).over(w_in).alias("prev_order"),
                     *([F.lag(value).over(w_in).alias("prev_value")] if value else []))

    ends = [F.max(order).alias("_last")]
    if value:
        ends.append(F.max_by(value, order).alias("_last_value"))
    summary = d.groupBy(*series, "_bucket").agg(*ends)
    w_b = Window.partitionBy(*series).orderBy("_bucket")
    carried = summary.select(*series, "_bucket",
                             F.lag("_last").over(w_b).alias("_carry_order"),
                             *([F.lag("_last_value").over(w_b).alias("_carry_value")] if value else []))

    joined = inner.join(carried, [*series, "_bucket"], "left")
    first_in_bucket = F.col("prev_order").isNull()
    out = [*series, order, *carry,
           F.when(first_in_bucket, F.col("_carry_order")).otherwise(F.col("prev_order")).alias("prev_order")]
    if value:
        out += [value, F.when(first_in_bucket, F.col("_carry_value")).otherwise(F.col("prev_value"))
                .alias("prev_value")]
    return joined.select(*out)
