"""Model jobs over a landing zone: ``job(spark, root) -> DataFrame``.

Fitted pipelines, their feature lists and held-out metrics are saved in a
fresh folder under the shared checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.jobs import params as P
from creditlens.jobs.loads import current_series
from creditlens.operators.asof import monthly_in_force
from creditlens.plans import features as A
from creditlens.plans import marts as M
from creditlens.plans import models as ML
from creditlens.plans import staging as G
from creditlens.session import landing_dir, work_dir
from creditlens.sources.tables import Landing


def _release_loans(t: Landing, extra=()) -> DataFrame:
    r = P.latest_release(t)
    return G.stage_loans(G.loan_snapshot(t.loan_records, r.asof, r.run_date), extra=extra)


def charge_off_risk_model(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    staged = _release_loans(t, extra=("terminmonths", "initialinterestrate", "businesstype", "businessage"))
    return ML.charge_off_risk_model(staged, work_dir(spark, "charge_off_risk_model"), cutoff=dt.date(2018, 10, 1))


def sector_imputation_model(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return ML.sector_imputation_model(_release_loans(t), work_dir(spark, "sector_imputation_model"))


def loan_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    release = P.latest_release(t)
    monthly = M.monthly_lending_volume(_release_loans(t)).select("program", "month", "n_loans")
    first = monthly.agg(F.min("month")).first()[0]
    current = current_series(t).filter((F.col("series_id") == "FEDFUNDS") & F.col("value").isNotNull())
    rates = monthly_in_force(current, "series_id", "obs_date", "value", first, release.asof.replace(day=1))
    return ML.loan_volume_forecast(monthly, rates.select("month", "value"), release.asof,
                                   work_dir(spark, "loan_volume_forecast"))


def seasonally_adjusted_formation(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    weekly = G.stage_formation_weekly(t.formation_records, t.formation_weeks)
    state = (M.latest_state_formation(weekly)
             .groupBy("state", "week_start").agg(F.sum("applications").alias("applications")))
    return ML.seasonally_adjusted_formation(state)


def loan_features_at_approval(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the training table of every dataset's newest snapshot, with what was known when each loan was approved."""
    out = landing_dir(spark, "loan_features_at_approval", target)
    A.loan_features_at_approval(G.newest_records(Landing(spark, root).loan_records)).write.parquet(out)
    return spark.read.parquet(out)
