"""Audit jobs over a landing zone: ``job(spark, root) -> DataFrame``.

Parameters (run dates, as-of date, date range) default to what the landing
zone holds; see :mod:`creditlens.jobs.params`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.jobs import params as P
from creditlens.plans import quality as Q
from creditlens.plans import series as S
from creditlens.session import cut_lineage, work_dir
from creditlens.sources.tables import Landing

_AUDIT = ["dataset", "run_date", "passed", "reason", "n_obs", "latest_date", "age_days", "max_age_days"]


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return Q.landing_inventory(t.landed_objects, t.series_docs)


def snapshot_for_date(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    release = P.latest_release(t)
    return Q.snapshot_for_date(Q.landing_inventory(t.landed_objects, t.series_docs),
                               P.audit_run_dates(t), release.asof)


def expected_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return Q.expected_keys(t.catalog, P.audit_run_dates(t), P.latest_release(t).asof)


def missing_snapshots(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    expected = Q.expected_keys(t.catalog, P.audit_run_dates(t), P.latest_release(t).asof)
    return Q.missing_snapshots(expected, Q.landing_inventory(t.landed_objects, t.series_docs))


def catalog_landing_drift(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    first, last = P.audit_date_range(t)
    return Q.catalog_landing_drift(Q.landing_inventory(t.landed_objects, t.series_docs), t.catalog, first, last)


def fred_observations(spark: SparkSession, root: str) -> DataFrame:
    return S.fred_observations(Landing(spark, root).series_docs)


def bls_monthly_observations(spark: SparkSession, root: str) -> DataFrame:
    return S.bls_monthly_observations(Landing(spark, root).series_docs)


def bls_year_window(spark: SparkSession, root: str) -> DataFrame:
    return S.bls_year_window(Landing(spark, root).series_docs)


def payload_checks(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return S.payload_checks(t.series_docs, t.catalog)


def series_freshness(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return S.series_freshness(t.series_docs, t.catalog)


def series_value_quality(spark: SparkSession, root: str) -> DataFrame:
    return S.series_value_quality(Landing(spark, root).series_docs)


def _reported(audit: DataFrame, source: str) -> DataFrame:
    """Save the audit and beside it the run report: datasets passed and exit code for each run date."""
    out = work_dir(audit.sparkSession, f"{source}_dq_audit")
    audit.select(*_AUDIT).write.parquet(f"{out}/audit")
    saved = audit.sparkSession.read.parquet(f"{out}/audit")
    Q.dq_run_summary(saved.withColumn("source", F.lit(source))).write.parquet(f"{out}/run_report")
    return saved


def fred_dq_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return _reported(Q.fred_dq_audit(t.series_docs, t.catalog, P.series_run_dates(t)), "fred")


def bls_dq_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return _reported(Q.bls_dq_audit(t.series_docs, t.catalog, P.series_run_dates(t)), "bls")


def csv_headers(spark: SparkSession, root: str) -> DataFrame:
    return Q.csv_headers(Landing(spark, root).landed_objects)


def missing_columns(spark: SparkSession, root: str) -> DataFrame:
    return Q.missing_columns(Q.csv_headers(Landing(spark, root).landed_objects))


def size_checks(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return Q.size_checks(Q.landing_inventory(t.landed_objects, t.series_docs), t.landed_objects,
                         t.formation_records, t.formation_weeks, t.catalog)


def newline_row_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return Q.newline_row_counts(t.loan_records, t.landed_objects, t.catalog)


def csv_record_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return Q.csv_record_counts(t.formation_records, t.formation_weeks, t.catalog)


def census_dq_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return Q.census_dq_audit(t.landed_objects, t.formation_records, t.formation_weeks, t.catalog,
                             P.census_run_dates(t)).drop("position")


def _loan_checks(t: Landing, run_dates=None, release=None) -> DataFrame:
    release = release or P.latest_release(t)
    return Q.loan_file_audit(t.landed_objects, t.loan_records, t.catalog,
                             run_dates if run_dates is not None else release.run_dates, release.asof)


def loan_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return _loan_checks(Landing(spark, root)).drop("position", "asof")


def check_rollup(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_rollup(_loan_checks(Landing(spark, root))).drop("position", "asof")


def _verdicts(t: Landing, run_dates) -> DataFrame:
    return Q.all_verdicts(Q.fred_dq_audit(t.series_docs, t.catalog, run_dates),
                          Q.bls_dq_audit(t.series_docs, t.catalog, run_dates),
                          Q.census_dq_audit(t.landed_objects, t.formation_records, t.formation_weeks,
                                            t.catalog, run_dates),
                          _loan_checks(t, run_dates))


def dq_run_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return Q.dq_run_summary(_verdicts(t, P.audit_run_dates(t)))


def _range_dates(t: Landing):
    first, last = P.audit_date_range(t)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def dq_all_sources(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return _verdicts(t, _range_dates(t)).select("source", "dataset", "position", "run_date", "passed", "reason")


def dq_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return Q.dq_failure_streaks(cut_lineage(_verdicts(t, _range_dates(t))))
