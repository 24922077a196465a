"""Incremental loads, series marts and the daily / weekly / quarterly entry points.

``job(spark, root) -> DataFrame`` over a landing zone. Jobs that maintain a table keep it and its
ledger in ``target``, so that later runs load only what is new; without a target they start
afresh in a folder under the shared checkpoint root.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.jobs import params as P
from creditlens.plans import incremental as I
from creditlens.plans import marts as M
from creditlens.plans import quality as Q
from creditlens.plans import staging as G
from creditlens.plans.history import LoanHistory
from creditlens.plans.loads import LoanTable, SeriesTable
from creditlens.session import cut_lineage, landing_dir, unsorted_partitions, work_dir
from creditlens.sources.tables import Landing


# ---------------------------------------------------------------- series

def _series_verdicts(t: Landing, run_dates) -> DataFrame:
    cols = ["dataset", "run_date", "passed"]
    return (Q.fred_dq_audit(t.series_docs, t.catalog, run_dates).select(*cols)
            .unionByName(Q.bls_dq_audit(t.series_docs, t.catalog, run_dates).select(*cols)))


def _passing(t: Landing, run_dates=None) -> DataFrame:
    dates = run_dates if run_dates is not None else P.series_run_dates(t)
    return I.passing_observations(G.stage_series(t.series_docs, t.catalog), _series_verdicts(t, dates))


def current_series(t: Landing) -> DataFrame:
    return I.merge_series(None, _passing(t))


def incremental_series_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load passing pulls in two batches (the second replays the first) into a ledgered table."""
    t = Landing(spark, root)
    dates = P.series_run_dates(t)
    table = SeriesTable(spark, target or work_dir(spark, "incremental_series_load"))
    passing = _passing(t, dates)
    half = dates[: max(1, len(dates) // 2)]
    table.load(passing.filter(F.col("run_date").isin(half)))
    table.load(passing)
    return table.current()


def series_latest_values(spark: SparkSession, root: str) -> DataFrame:
    return I.series_latest_values(current_series(Landing(spark, root)))


def macro_monthly_panel(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    current = current_series(t)
    last = P.latest_release(t).asof.replace(day=1)
    first = current.filter("value is not null").agg(F.min("obs_date")).first()[0] or last
    return I.macro_monthly_panel(current, first.replace(day=1), last)


def series_revisions(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return I.series_revisions(G.stage_series(t.series_docs, t.catalog))


def series_observation_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return I.series_observation_gaps(G.stage_series(t.series_docs, t.catalog), t.catalog)


def _release_loans(t: Landing) -> DataFrame:
    r = P.latest_release(t)
    return G.stage_loans(G.loan_snapshot(t.loan_records, r.asof, r.run_date))


def lending_by_regime(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return I.lending_by_regime(_release_loans(t), current_series(t), threshold=50.0)


def rate_volume_correlation(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return I.rate_volume_correlation(current_series(t), _release_loans(t), P.latest_release(t).asof)


# ---------------------------------------------------------------- loans

def _all_loan_verdicts(t: Landing, until=None) -> DataFrame:
    """Verdict of every landed loan snapshot up to ``until`` (asof, run_date), in one pass."""
    pulls = [p for p in P.loan_snapshots(t) if until is None or p <= until]
    checks = Q.loan_snapshot_checks(t.landed_objects, t.loan_records, t.catalog, pulls)
    return Q.loan_verdicts(checks)


def _newest_passing(verdicts: DataFrame) -> DataFrame:
    return (verdicts.filter("passed").groupBy("dataset")
            .agg(F.max(F.struct("asof", "run_date")).alias("s"))
            .select("dataset", F.col("s.asof").alias("asof"), F.col("s.run_date").alias("run_date")))


def _staged_snapshots(t: Landing, chosen: list) -> DataFrame:
    """Staged loans of the chosen (asof, run_date) pulls; the key filter reaches the scan."""
    recs = t.loan_records
    return G.stage_loans(recs.filter(G.pulls_condition(recs, [(r.asof, r.run_date) for r in chosen])))


def _load_current(spark: SparkSession, t: Landing, verdicts: DataFrame, path: str) -> LoanTable:
    # one small row per dataset: evaluate the audit once and reuse the result
    chosen = _newest_passing(verdicts).collect()
    newest = spark.createDataFrame([(r.dataset, r.asof, r.run_date) for r in chosen],
                                   "dataset string, asof date, run_date date")
    table = LoanTable(spark, path)
    table.load(_staged_snapshots(t, chosen), newest)
    return table


def _current_counts(table: LoanTable) -> DataFrame:
    current = table.current()
    if current is None:
        return None
    return current.groupBy("dataset", "asof", "run_date").agg(F.count("*").alias("n_records"))


def incremental_loan_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    t = Landing(spark, root)
    table = _load_current(spark, t, _all_loan_verdicts(t), target or work_dir(spark, "incremental_loan_load"))
    counts = _current_counts(table)
    if counts is None:
        return spark.createDataFrame([], "dataset string, asof date, run_date date, n_records bigint")
    return counts.select("dataset", "asof", "run_date", F.col("n_records").cast("bigint"))


def quarterly_loan_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Audit the newest release, stage and quarantine it, load passing datasets, rebuild the lending marts.

    ``target`` holds the loan table of all runs. The run's folder also gets ``run_report``, with an
    exit code of 1 if any dataset failed.
    """
    t = Landing(spark, root)
    release = P.latest_release(t)
    out = landing_dir(spark, "quarterly_loan_refresh", target)
    # every pull up to this release is checked once; the release's own rows give its roll-up
    pulls = [p for p in P.loan_snapshots(t) if p <= (release.asof, release.run_date)]
    checks = cut_lineage(Q.loan_snapshot_checks(t.landed_objects, t.loan_records, t.catalog, pulls))
    release_checks = checks.filter((F.col("asof") == F.lit(release.asof)) & (F.col("run_date") == F.lit(release.run_date)))
    rollup = Q.check_rollup(release_checks).select("dataset", F.col("status").alias("audit_status"))
    staged = G.loan_quarantine_reasons(G.stage_loans(G.loan_snapshot(t.loan_records, release.asof,
                                                                     release.run_date)))
    with unsorted_partitions(spark):
        staged.withColumn("quarantined", F.size("reasons") > 0).write.partitionBy("quarantined", "dataset").parquet(f"{out}/staged")
    table = _load_current(spark, t, Q.loan_verdicts(checks), f"{target.rstrip('/') if target else out}/loans")
    current = table.current()
    if current is not None:
        for mart in (M.industry_region_funding, M.dominant_lenders, M.county_funding_by_metro):
            mart(current, t.geo_areas).write.parquet(f"{out}/marts/{mart.__name__}")
        for mart in (M.monthly_lending_volume, M.sector_funding_trend, M.lender_concentration_index):
            mart(current).write.parquet(f"{out}/marts/{mart.__name__}")
    counts = _current_counts(table)
    cat = t.catalog.filter((F.col("source") == "sba") & Q.is_loan_dataset()).select("dataset", "position")
    j = cat.join(rollup, "dataset", "left")
    if counts is not None:
        j = j.join(counts, "dataset", "left")
    else:
        j = j.select("*", F.lit(None).cast("date").alias("asof"), F.lit(None).cast("date").alias("run_date"),
                     F.lit(None).cast("bigint").alias("n_records"))
    loaded = ((F.col("audit_status") == "PASS") & (F.col("asof") == F.lit(release.asof))
              & (F.col("run_date") == F.lit(release.run_date)))
    passed = F.coalesce(F.col("audit_status") == "PASS", F.lit(False))
    Q.dq_run_summary(cat.join(rollup, "dataset", "left").select(
        F.lit("sba").alias("source"), F.lit(release.run_date).alias("run_date"), passed.alias("passed"))) \
        .write.parquet(f"{out}/run_report")
    return j.select("dataset", "audit_status", F.coalesce(loaded, F.lit(False)).alias("loaded"),
                    F.col("asof").alias("current_asof"), F.col("run_date").alias("current_run_date"),
                    F.col("n_records").cast("bigint"))


def weekly_formation_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Audit the newest formation pull, stage the files that passed, report unmatched weeks."""
    t = Landing(spark, root)
    day = P.census_run_dates(t)[-1]
    out = work_dir(spark, "weekly_formation_refresh")
    audit = Q.census_dq_audit(t.landed_objects, t.formation_records, t.formation_weeks, t.catalog, [day])
    audit.write.mode("overwrite").parquet(f"{out}/audit")
    audit = spark.read.parquet(f"{out}/audit")
    # three rows: one per formation file with weekly applications
    levels = spark.createDataFrame(list(G.FORMATION_LEVELS.items()), "dataset string, geo_level string")
    passing = audit.filter("passed").join(F.broadcast(levels), "dataset").select("geo_level")
    weekly = (G.stage_formation_weekly(t.formation_records, t.formation_weeks)
              .filter(F.col("run_date") == F.lit(day))
              .join(F.broadcast(passing), "geo_level", "left_semi"))
    weekly.write.mode("overwrite").partitionBy("run_date").parquet(f"{out}/weekly")
    staged = spark.read.parquet(f"{out}/weekly").join(F.broadcast(levels), "geo_level")
    per = (staged.groupBy("dataset")
           .agg(F.count("*").alias("n_staged"),
                F.count_distinct(F.when(F.col("week_start").isNull(), F.col("week_id"))).alias("n_unmatched_weeks")))
    return (audit.join(per, "dataset", "left")
            .select("dataset", "passed", "reason",
                    F.coalesce("n_staged", F.lit(0)).cast("bigint").alias("n_staged"),
                    F.coalesce("n_unmatched_weeks", F.lit(0)).cast("bigint").alias("n_unmatched_weeks")))


def loan_status_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Take newly landed loan snapshots into the status history and return all its versions."""
    history = LoanHistory(spark, target or work_dir(spark, "loan_status_history"))
    history.load(Landing(spark, root).loan_records)
    return history.versions()
