"""As-of lookups: the value in force at a point in time, without a range join.

Two forms, both equi-joins plus windows over bounded spines:

* :func:`monthly_in_force` collapses observations to one per month and
  forward-fills over a month spine per key (the spine is bounded by the time
  span, not by data volume).
* :func:`daily_calendar` expands each observation's validity range to days,
  producing a small calendar that large fact tables equi-join on their date
  after being aggregated to one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_in_force(obs: DataFrame, key: str, date_col: str, value_col: str,
                     first_month, last_month) -> DataFrame:
    """Per key and month in [first_month, last_month]: the latest observation dated on or before month end.

    Columns: month, <key>, value, obs_date (null when nothing is in force).
    """
    o = obs.select(key, F.col(date_col).alias("obs_date"), F.col(value_col).alias("value"),
                   F.trunc(date_col, "month").alias("month"))
    last_in_month = (o.groupBy(key, "month")
                     .agg(F.max_by(F.struct("obs_date", "value"), "obs_date").alias("w")))
    first = F.to_date(F.lit(str(first_month)))
    last = F.to_date(F.lit(str(last_month)))
    starts = obs.groupBy(key).agg(F.trunc(F.min(date_col), "month").alias("m0"))
    spine = starts.select(key, F.explode(F.sequence(F.least("m0", first), last,
                                                    F.expr("interval 1 month"))).alias("month"))
    j = spine.join(last_in_month, [key, "month"], "left")
    w = Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = j.select(key, "month", F.last("w", ignorenulls=True).over(w).alias("w"))
    return (filled.filter(F.col("month").between(first, last))
            .select("month", key, F.col("w.value").alias("value"), F.col("w.obs_date").alias("obs_date")))


def daily_calendar(obs: DataFrame, key: str, date_col: str, until) -> DataFrame:
    """Expand each observation to the days it is in force: from its date to the day before the next.

    The last observation stays in force through ``until`` (a date column or
    literal). Columns: <key>, day, plus every other column of ``obs``.
    """
    w = Window.partitionBy(key).orderBy(date_col)
    nxt = F.lead(date_col).over(w)
    ranged = obs.withColumn("_to", F.coalesce(F.date_sub(nxt, 1), F.to_date(F.lit(str(until)))))
    ranged = ranged.filter(F.col("_to") >= F.col(date_col))
    return (ranged.withColumn("day", F.explode(F.sequence(F.col(date_col), F.col("_to"))))
            .drop("_to"))
