"""Incremental series table, series marts and economic regimes of lending.

The current series table holds one row per (series_id, obs_date): the value of
the newest pull that carries the pair. Merging is a union and one aggregation
(newest run_date wins), so loading the same pulls again, in any order or batch
split, gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.asof import daily_calendar, monthly_in_force
from creditlens.session import sized_broadcast

SERIES_COLUMNS = ["series_id", "obs_date", "value", "run_date"]


def last_entry_per_date(stage: DataFrame) -> DataFrame:
    """Within each document a repeated date keeps its last entry in document order."""
    return (stage.groupBy("source", "series_id", "run_date", "obs_date")
            .agg(F.max_by("value", "entry_no").alias("value")))


def passing_observations(stage: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Staged observations of documents whose audit passed on their run date."""
    ok = verdicts.filter("passed").select(F.col("dataset").alias("series_id"), "run_date")
    return last_entry_per_date(stage).join(ok, ["series_id", "run_date"], "left_semi")


def merge_series(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Current table merged with new rows: the newest run_date wins per series and date."""
    rows = incoming.select(*SERIES_COLUMNS)
    if current is not None:
        rows = current.select(*SERIES_COLUMNS).unionByName(rows)
    return (rows.groupBy("series_id", "obs_date")
            .agg(F.max_by(F.struct("value", "run_date"), "run_date").alias("w"))
            .select("series_id", "obs_date", F.col("w.value").alias("value"), F.col("w.run_date").alias("run_date")))


def series_latest_values(current: DataFrame) -> DataFrame:
    """Per series: the latest valued observation, the one before it and the change."""
    rows = current.filter(F.col("value").isNotNull())
    latest = rows.groupBy("series_id").agg(F.max_by(F.struct("obs_date", "value", "run_date"), "obs_date").alias("l"))
    prev = (rows.join(latest, "series_id").filter(F.col("obs_date") < F.col("l.obs_date"))
            .groupBy("series_id").agg(F.max_by("value", "obs_date").alias("prev_value")))
    return (latest.join(prev, "series_id", "left")
            .select("series_id", F.col("l.obs_date").alias("obs_date"), F.col("l.value").alias("value"),
                    "prev_value", (F.col("l.value") - F.col("prev_value")).alias("change"),
                    F.col("l.run_date").alias("run_date")))


def macro_monthly_panel(current: DataFrame, first_month, last_month) -> DataFrame:
    """Per month and series: the value in force at month end and the date of that observation."""
    rows = current.filter(F.col("value").isNotNull())
    month_end_panel = monthly_in_force(rows, "series_id", "obs_date", "value", first_month, last_month)
    return month_end_panel.select("month", "series_id", "value", "obs_date")


def series_revisions(stage: DataFrame) -> DataFrame:
    """Observation values that changed between consecutive pulls of the same series."""
    obs = last_entry_per_date(stage).drop("source")
    pulls = obs.select("series_id", "run_date").distinct()
    prev_pull = pulls.withColumn("prev_run_date", F.lag("run_date").over(
        Window.partitionBy("series_id").orderBy("run_date")))
    cur = obs.join(prev_pull, ["series_id", "run_date"]).filter(F.col("prev_run_date").isNotNull())
    old = obs.select("series_id", F.col("run_date").alias("prev_run_date"), "obs_date",
                     F.col("value").alias("old_value"))
    j = cur.join(old, ["series_id", "prev_run_date", "obs_date"], "inner")
    return (j.filter(~F.col("value").eqNullSafe(F.col("old_value")))
            .select("series_id", "obs_date", "run_date", "prev_run_date", "old_value",
                    F.col("value").alias("new_value")))


def series_observation_gaps(stage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Expected periods with no observation (or only null values) inside each series' latest pull."""
    freq = sized_broadcast(catalog.select(F.col("dataset").alias("series_id"), "frequency"))
    latest_run = stage.groupBy("series_id").agg(F.max("run_date").alias("run_date"))
    obs = stage.join(latest_run, ["series_id", "run_date"], "left_semi")
    per_date = obs.groupBy("series_id", "run_date", "obs_date").agg(F.count("value").alias("n_valued"))
    bounds = (per_date.groupBy("series_id", "run_date")
              .agg(F.min("obs_date").alias("d0"), F.max("obs_date").alias("d1"))
              .join(freq, "series_id", "inner"))
    q0 = F.make_date(F.year("d0"), ((F.month("d0") - 1) / 3).cast("int") * 3 + 1, F.lit(1))
    d1 = F.col("d1")
    periods = (F.when(F.col("frequency") == "monthly",
                      F.sequence(F.trunc("d0", "month"), d1, F.expr("interval 1 month")))
               .when(F.col("frequency") == "quarterly", F.sequence(q0, d1, F.expr("interval 3 month")))
               .otherwise(F.sequence(F.col("d0"), d1, F.expr("interval 1 day"))))
    expected = (bounds.filter(F.col("frequency").isin("daily", "monthly", "quarterly"))
                .select("series_id", "run_date", "frequency", "d0",
                        F.explode(periods).alias("missing_date"))
                .filter(F.col("missing_date") >= F.col("d0"))
                .filter((F.col("frequency") != "daily") | (F.dayofweek("missing_date").between(2, 6))))
    j = expected.join(per_date.withColumnRenamed("obs_date", "missing_date"),
                      ["series_id", "run_date", "missing_date"], "left")
    return (j.filter(F.col("n_valued").isNull() | (F.col("n_valued") == 0))
            .select("series_id", "run_date", "missing_date",
                    F.when(F.col("n_valued").isNull(), "absent").otherwise("null_value").alias("kind")))


# ---------------------------------------------------------------- rates, regimes and lending

def _direction(value, prev):
    return (F.when(prev.isNull() | value.isNull(), "UNKNOWN")
            .when(value > prev, "rising").when(value < prev, "falling").otherwise("flat"))


def lending_by_regime(staged: DataFrame, current: DataFrame, threshold: float = 50.0,
                      rate_series: str = "FEDFUNDS", unemployment_series: str = "UNRATE",
                      recession_series: str = "RECPROUSM156N") -> DataFrame:
    """Loan count, amount and mean amount by the economic regime in force on the approval date.

    Loans are first reduced to one row per approval date; the regimes come from
    a day calendar of the three series (bounded by the time span) joined on
    that date, so the as-of lookup never touches individual loans.
    """
    days = (staged.filter(F.col("approvaldate").isNotNull())
            .groupBy(F.col("approvaldate").alias("day"))
            .agg(F.count("*").alias("n"), F.sum("grossapproval").alias("amt"),
                 F.count("grossapproval").alias("n_amt")))
    obs = current.filter(F.col("value").isNotNull() & F.col("series_id").isin(
        rate_series, unemployment_series, recession_series))
    w = Window.partitionBy("series_id").orderBy("obs_date")
    obs = obs.withColumn("prev", F.lag("value").over(w))
    until = days.agg(F.max("day")).first()[0] or obs.agg(F.max("obs_date")).first()[0] or dt.date(1970, 1, 1)
    cal = daily_calendar(obs, "series_id", "obs_date", until)
    regime = (F.when(F.col("series_id") == recession_series,
                     F.when(F.col("value") >= threshold, "yes").otherwise("no"))
              .otherwise(_direction(F.col("value"), F.col("prev"))))
    wide = (cal.groupBy("day").pivot("series_id", [rate_series, unemployment_series, recession_series])
            .agg(F.first(regime)))
    j = days.join(sized_broadcast(wide, 1_000_000), "day", "left")
    out = j.select(F.coalesce(F.col(rate_series), F.lit("UNKNOWN")).alias("rate_regime"),
                   F.coalesce(F.col(unemployment_series), F.lit("UNKNOWN")).alias("unemployment_regime"),
                   F.coalesce(F.col(recession_series), F.lit("UNKNOWN")).alias("recession"),
                   "n", "amt", "n_amt")
    return (out.groupBy("rate_regime", "unemployment_regime", "recession")
            .agg(F.sum("n").cast("bigint").alias("n_loans"), F.sum("amt").cast("decimal(38,2)").alias("amount"),
                 (F.sum("amt").cast("double") / F.sum("n_amt")).alias("mean_amount")))


def rate_volume_correlation(current: DataFrame, staged: DataFrame, asof, series_id: str = "FEDFUNDS",
                            lags=(0, 1, 3, 6)) -> DataFrame:
    """Pearson correlation of the monthly change in mean rate with loan count and amount k months later."""
    rates = (current.filter((F.col("series_id") == series_id) & F.col("value").isNotNull())
             .groupBy(F.trunc("obs_date", "month").alias("month")).agg(F.avg("value").alias("mean")))
    prev = rates.select(F.add_months("month", 1).alias("month"), F.col("mean").alias("prev_mean"))
    change = rates.join(prev, "month").select("month", (F.col("mean") - F.col("prev_mean")).alias("change"))
    loans = (staged.filter(F.col("approvaldate").isNotNull())
             .groupBy(F.trunc("approvaldate", "month").alias("month"))
             .agg(F.count("*").alias("cnt"), F.sum("grossapproval").alias("amt")))
    first = loans.agg(F.min("month")).first()[0]
    asof_month = F.trunc(F.to_date(F.lit(str(asof))), "month")
    spine = (loans.sparkSession.range(1)
             .select(F.explode(F.sequence(F.lit(first), asof_month, F.expr("interval 1 month"))).alias("month"))
             if first is not None else loans.select("month").limit(0))
    volume = (spine.join(loans, "month", "left")
              .select("month", F.coalesce("cnt", F.lit(0)).cast("double").alias("count"),
                      F.coalesce("amt", F.lit(0)).cast("double").alias("amount")))
    pairs = change.select("month", "change", F.explode(F.array(*[F.lit(int(k)) for k in lags])).alias("lag_months"))
    pairs = pairs.withColumn("target", F.add_months("month", F.col("lag_months")))
    j = pairs.join(volume.withColumnRenamed("month", "target"), "target", "inner")
    long = j.select("lag_months", "change", F.explode(F.array(
        F.struct(F.lit("count").alias("measure"), F.col("count").alias("y")),
        F.struct(F.lit("amount").alias("measure"), F.col("amount").alias("y")))).alias("m"))
    agg = (long.groupBy("lag_months", F.col("m.measure").alias("measure"))
           .agg(F.count("*").alias("n_months"), F.covar_samp("change", "m.y").alias("cov"),
                F.stddev_samp("change").alias("sx"), F.stddev_samp("m.y").alias("sy")))
    corr = F.when((F.col("n_months") >= 3) & (F.col("sx") > 0) & (F.col("sy") > 0),
                  F.col("cov") / (F.col("sx") * F.col("sy")))
    return agg.select(F.col("lag_months").cast("int"), "measure", F.col("n_months").cast("bigint"),
                      corr.alias("correlation"))
