"""Staging and lending-mart jobs over a landing zone: ``job(spark, root) -> DataFrame``.

Analyses read one release pull: by default the first pull of the newest
as-of date in the store (:func:`creditlens.jobs.params.latest_release`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.jobs import params as P
from creditlens.plans import corrections as C
from creditlens.plans import formation as B
from creditlens.plans import marts as M
from creditlens.plans import releases as R
from creditlens.plans import staging as G
from creditlens.session import cut_lineage, unsorted_partitions, work_dir
from creditlens.sources.tables import Landing

_STAGED = ["object_key", "record_no", "dataset", "asof", "run_date", "program", "borrname", "borrstate",
           "borrzip", "projectstate", "projectcounty", "naicscode", "sector", "lender", "grossapproval",
           "approvaldate", "firstdisbursementdate", "jobssupported", "loanstatus", "cast_errors"]


def _release_records(t: Landing) -> DataFrame:
    r = P.latest_release(t)
    return G.loan_snapshot(t.loan_records, r.asof, r.run_date)


def _release_loans(t: Landing) -> DataFrame:
    return G.stage_loans(_release_records(t))


def stage_loans(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage every landed loan record and write the typed table partitioned by dataset, to the new folder ``out`` if given."""
    out = out or work_dir(spark, "stage_loans")
    with unsorted_partitions(spark):
        G.stage_loans(Landing(spark, root).loan_records).select(*_STAGED) \
            .write.partitionBy("dataset").parquet(out)
    return spark.read.parquet(out).select(*_STAGED)


def loan_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    return G.loan_csv_scan(Landing(spark, root).loan_records)


def formation_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return G.formation_csv_scan(t.formation_records, t.formation_weeks)


def stage_formation_weekly(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return G.stage_formation_weekly(t.formation_records, t.formation_weeks)


def stage_series(spark: SparkSession, root: str) -> DataFrame:
    """Stage every valid landed series document and write it partitioned by source and run date."""
    t = Landing(spark, root)
    out = work_dir(spark, "stage_series")
    cols = ["source", "series_id", "obs_date", "value", "run_date"]
    G.stage_series(t.series_docs, t.catalog).select(*cols) \
        .write.mode("overwrite").partitionBy("source", "run_date").parquet(out)
    return spark.read.parquet(out).select(*cols)


def loan_column_constraints(spark: SparkSession, root: str) -> DataFrame:
    return G.loan_column_constraints(_release_loans(Landing(spark, root)))


def loan_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split the release's staged loans into a clean table and a quarantine with reasons."""
    out = work_dir(spark, "loan_quarantine")
    staged = cut_lineage(G.loan_quarantine_reasons(_release_loans(Landing(spark, root))))
    with unsorted_partitions(spark):
        staged.filter(F.size("reasons") == 0).drop("reasons").write.mode("overwrite") \
            .partitionBy("dataset").parquet(f"{out}/clean")
        staged.filter(F.size("reasons") > 0).write.mode("overwrite").partitionBy("dataset").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("object_key", "record_no", "reasons")


def industry_region_funding(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return M.industry_region_funding(_release_loans(t), t.geo_areas)


def dominant_lenders(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return M.dominant_lenders(_release_loans(t), t.geo_areas)


def monthly_lending_volume(spark: SparkSession, root: str) -> DataFrame:
    return M.monthly_lending_volume(_release_loans(Landing(spark, root)))


def loan_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    return M.loan_size_histogram(_release_loans(Landing(spark, root)))


def lender_state_footprint(spark: SparkSession, root: str) -> DataFrame:
    return M.lender_state_footprint(_release_loans(Landing(spark, root)))


def lender_concentration_index(spark: SparkSession, root: str) -> DataFrame:
    return M.lender_concentration_index(_release_loans(Landing(spark, root)))


def charge_off_rates_by_vintage(spark: SparkSession, root: str) -> DataFrame:
    return M.charge_off_rates_by_vintage(_release_records(Landing(spark, root)))


def disbursement_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    return M.disbursement_lag_profile(_release_loans(Landing(spark, root)))


def sector_funding_trend(spark: SparkSession, root: str) -> DataFrame:
    return M.sector_funding_trend(_release_loans(Landing(spark, root)))


def jobs_supported_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return M.jobs_supported_by_sector(_release_loans(Landing(spark, root)))


def county_funding_by_metro(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return M.county_funding_by_metro(_release_loans(t), t.geo_areas)


def geography_match_quality(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return M.geography_match_quality(_release_loans(t), t.geo_areas)


def _weekly(t: Landing) -> DataFrame:
    return G.stage_formation_weekly(t.formation_records, t.formation_weeks)


def completed_formation_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return B.completed_formation_counts(t.formation_records, t.geo_areas)


def formation_vs_lending(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return M.formation_vs_lending(_weekly(t), _release_loans(t))


def underserved_markets(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    fvl = M.formation_vs_lending(_weekly(t), _release_loans(t))
    years = fvl.agg(F.min("year"), F.max("year")).first()
    return M.underserved_markets(fvl, years[0], years[1])


def formation_growth_yoy(spark: SparkSession, root: str) -> DataFrame:
    return M.formation_growth_yoy(_weekly(Landing(spark, root)))


def loan_status_mix(spark: SparkSession, root: str) -> DataFrame:
    return R.loan_status_mix(Landing(spark, root).loan_records)


def duplicate_loan_records(spark: SparkSession, root: str) -> DataFrame:
    return R.duplicate_loan_records(Landing(spark, root).loan_records)


def loan_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    new = P.latest_release(t)
    old = P.previous_release(t) or new
    return R.loan_snapshot_changes(t.loan_records, (old.asof, old.run_date), (new.asof, new.run_date))


def corrected_loan_records(spark: SparkSession, root: str) -> DataFrame:
    """Corrections between the newest release and the one before; none if there is only one."""
    t = Landing(spark, root)
    new = P.latest_release(t)
    old = P.previous_release(t) or new
    return C.corrected_loan_records(t.loan_records, (old.asof, old.run_date), (new.asof, new.run_date))


def late_reported_loans(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    new = P.latest_release(t)
    old = P.previous_release(t) or new
    return R.late_reported_loans(t.loan_records, (old.asof, old.run_date), (new.asof, new.run_date))


def lender_cluster_market_share(spark: SparkSession, root: str) -> DataFrame:
    from creditlens.plans.entities import lender_name_clusters
    t = Landing(spark, root)
    return M.lender_cluster_market_share(_release_loans(t), t.geo_areas, lender_name_clusters(t.loan_records))


def loan_payoff_curves(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    return M.loan_payoff_curves(_release_records(t), P.latest_release(t).asof)


def lender_charge_off_rates(spark: SparkSession, root: str) -> DataFrame:
    from creditlens.plans.entities import lender_name_clusters
    t = Landing(spark, root)
    staged = G.stage_loans(_release_records(t), extra=("grosschargeoffamount",))
    return M.lender_charge_off_rates(staged, lender_name_clusters(t.loan_records))
