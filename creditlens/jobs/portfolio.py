"""Portfolio and market-overview jobs over a landing zone: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.jobs import loads
from creditlens.jobs import params as P
from creditlens.plans import breaks as B
from creditlens.plans import cube as U
from creditlens.plans import entities as E
from creditlens.plans import outcomes as O
from creditlens.plans import peers as N
from creditlens.plans import portfolio as V
from creditlens.plans import quality as Q
from creditlens.plans import sketches as Z
from creditlens.plans import staging as G
from creditlens.session import cut_lineage, landing_dir, newest_version, work_dir
from creditlens.sources.tables import Landing


def borrower_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Loans, amounts and lenders of each borrower, in every dataset's newest snapshot."""
    records = Landing(spark, root).loan_records
    newest = G.in_newest_snapshots(records)  # entities are linked over all snapshots, but only these records are summed
    return V.borrower_exposure(G.stage_loans(records.filter(newest)), E.borrower_entity_resolution(records).filter(newest))


def loan_macro_context(spark: SparkSession, root: str) -> DataFrame:
    """Every loan record with the economic indicators in force on its approval date."""
    t = Landing(spark, root)
    return V.loan_macro_context(t.loan_records, loads.current_series(t))


def portfolio_performance_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Open, charged-off and paid-off loans per program and month."""
    staged = G.stage_loans(G.newest_records(Landing(spark, root).loan_records), extra=("paidinfulldate", "chargeoffdate"))
    return V.portfolio_performance_monthly(staged, loads.macro_monthly_panel(spark, root))


def stage_program_columns(spark: SparkSession, root: str) -> DataFrame:
    """Write the typed program columns and their violation counts; returns the table."""
    out = work_dir(spark, "stage_program_columns")
    V.stage_program_columns(Landing(spark, root).loan_records).write.parquet(f"{out}/loans")
    typed = spark.read.parquet(f"{out}/loans")
    V.violation_counts(typed).write.parquet(f"{out}/violations")
    return typed


def state_market_overview(spark: SparkSession, root: str) -> DataFrame:
    """Lending and business formation of the last year per state."""
    t = Landing(spark, root)
    release = P.latest_release(t)
    staged = G.stage_loans(G.loan_snapshot(t.loan_records, release.asof, release.run_date))
    return V.state_market_overview(staged, G.stage_formation_weekly(t.formation_records, t.formation_weeks),
                                   t.geo_areas, release.asof)


def _last_quarter_end(day: dt.date) -> dt.date:
    """The last day of the latest calendar quarter that ended before ``day``."""
    return dt.date(day.year, 3 * ((day.month - 1) // 3) + 1, 1) - dt.timedelta(days=1)


def failed_pull_causes(spark: SparkSession, root: str) -> DataFrame:
    """Failed datasets of every pull day, with what to repeat: extraction, landing or neither."""
    t = Landing(spark, root)
    catalog = t.catalog.select("dataset", "source").distinct()
    attempts = t.pull_attempts.drop("source").join(catalog, "dataset")
    days: dict[str, list[dt.date]] = {}
    for row in attempts.filter("run_date is not null").select("source", "run_date").distinct().collect():
        days.setdefault(row.source, []).append(row.run_date)
    loans = [(_last_quarter_end(d), d) for d in days.get("sba", [])]
    verdicts = Q.all_verdicts(
        Q.fred_dq_audit(t.series_docs, t.catalog, days.get("fred", [])),
        Q.bls_dq_audit(t.series_docs, t.catalog, days.get("bls", [])),
        Q.census_dq_audit(t.landed_objects, t.formation_records, t.formation_weeks, t.catalog, days.get("census", [])),
        Q.loan_snapshot_checks(t.landed_objects, t.loan_records, t.catalog, loans))
    return V.failed_pull_causes(verdicts, attempts)


def loan_outcome_incidence(spark: SparkSession, root: str) -> DataFrame:
    """How likely loans are charged off or paid off by each age, in every dataset's newest snapshot."""
    return O.loan_outcome_incidence(G.newest_records(Landing(spark, root).loan_records))


def _release_loans(t: Landing) -> DataFrame:
    release = P.latest_release(t)
    return G.stage_loans(G.loan_snapshot(t.loan_records, release.asof, release.run_date))


def funding_cube(spark: SparkSession, root: str) -> DataFrame:
    """Lending of the newest release on every level of place, industry, program and year."""
    t = Landing(spark, root)
    return U.funding_cube(_release_loans(t), t.geo_areas)


def lending_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a state's or sector's lending moved to a new level, in the newest release."""
    return B.lending_breaks(_release_loans(Landing(spark, root)))


def peer_counties(spark: SparkSession, root: str) -> DataFrame:
    """Write every county's most similar counties, then compare its lending with theirs."""
    t, out = Landing(spark, root), work_dir(spark, "peer_counties")
    staged = cut_lineage(_release_loans(t).select("projectstate", "projectcounty", "sector", "grossapproval"))
    N.county_peers(staged, t.geo_areas).write.parquet(out)
    funding, counties = N.county_funding(staged, t.geo_areas)
    return N.peer_gaps(funding, spark.read.parquet(out), counties)


def lending_estimates(spark: SparkSession, folder: str, periods: list | None = None) -> DataFrame:
    """Borrowers and median amount for ``periods`` (default: calendar years), from the summaries written last."""
    summaries = newest_version(spark.read.parquet(folder), [])
    return Z.period_estimates(summaries, periods or Z.calendar_years(summaries))


def stored_lending_sketches(spark: SparkSession, root: str, periods: list | None = None, target: str | None = None) -> DataFrame:
    """Write the newest release's monthly summaries, which take the place of older ones, and answer ``periods`` from them."""
    folder = target or work_dir(spark, "stored_lending_sketches")
    Z.monthly_lending_summaries(_release_loans(Landing(spark, root))).write.parquet(landing_dir(spark, "", folder))
    return lending_estimates(spark, folder, periods)
