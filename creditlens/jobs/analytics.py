"""Entity resolution and approximate-summary jobs: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.jobs import params as P
from creditlens.plans import entities as E
from creditlens.plans import sketches as Z
from creditlens.plans import staging as G
from creditlens.sources.tables import Landing


def lender_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    return E.lender_name_clusters(Landing(spark, root).loan_records)


def borrower_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    return E.borrower_entity_resolution(Landing(spark, root).loan_records)


def approx_distinct_borrowers(spark: SparkSession, root: str) -> DataFrame:
    return Z.approx_distinct_borrowers(Landing(spark, root).loan_records)


def approx_heavy_lenders(spark: SparkSession, root: str) -> DataFrame:
    return Z.approx_heavy_lenders(Landing(spark, root).loan_records)


def approx_loan_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = Landing(spark, root)
    r = P.latest_release(t)
    return Z.approx_loan_amount_quantiles(G.stage_loans(G.loan_snapshot(t.loan_records, r.asof, r.run_date)))
