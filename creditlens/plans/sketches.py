"""Approximate summaries with bounded state: distinct borrowers, heavy lenders, amount quantiles.

* Distinct borrowers use HyperLogLog++ (``approx_count_distinct``), whose
  partial sketches merge across tasks in fixed memory per group.
* Heavy lenders are found with exact partial counts: lender names are few
  compared with records, so a map-side-combined count per name is both exact
  and cheap, and the 1% threshold is applied to the merged counts.
* Quantiles use the Greenwald-Khanna sketch of ``percentile_approx`` with a
  relative rank error of 1/accuracy.
* Monthly summaries keep sketches that merge: any period is answered from its months' sketches, and
  a borrower with loans in several months still counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions import text as T
from creditlens.session import cut_lineage


def borrower_identity(loan_records: DataFrame):
    """Borrower name (trimmed, upper-cased, inner white space collapsed) with the first five ZIP characters."""
    name = F.upper(T.collapse_ws("borrname"))
    z = F.coalesce(F.substring(F.trim("borrzip"), 1, 5), F.lit(""))
    return F.when(F.col("borrname").isNotNull(), F.concat_ws("|", name, z))


def approx_distinct_borrowers(loan_records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct borrowers per borrower state (null state kept as its own group)."""
    state = F.upper(F.trim("borrstate"))
    return (loan_records.filter(F.col("borrname").isNotNull())
            .groupBy(state.alias("state"))
            .agg(F.approx_count_distinct(borrower_identity(loan_records), rsd).cast("bigint").alias("est_borrowers")))


def approx_heavy_lenders(loan_records: DataFrame, share: float = 0.01) -> DataFrame:
    """Lenders holding at least ``share`` of all records that name a lender, with their counts."""
    lender = F.coalesce(T.upper_trim("bank_name"), T.upper_trim("cdc_name"))
    counts = cut_lineage(loan_records.select(lender.alias("lender")).filter(F.col("lender").isNotNull())
                         .groupBy("lender").agg(F.count("*").alias("est_records")))
    # the merged counts are saved once; their total is one number, then a plain filter
    n = counts.agg(F.sum("est_records")).first()[0] or 0
    return counts.filter(F.col("est_records") >= F.lit(float(n) * share)).select("lender", "est_records")


def approx_loan_amount_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of approved amount per program and dataset."""
    q = F.percentile_approx("grossapproval", [0.1, 0.5, 0.9], accuracy)
    return (staged.filter(F.col("grossapproval").isNotNull())
            .groupBy("program", "dataset")
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("program", "dataset", "n",
                    F.col("q")[0].cast("decimal(18,2)").alias("p10"),
                    F.col("q")[1].cast("decimal(18,2)").alias("p50"),
                    F.col("q")[2].cast("decimal(18,2)").alias("p90")))


#: 2 ** 13 registers estimate distinct borrowers to about 1.2 %; the amounts' sketch finds ranks to about 0.3 %.
DISTINCT_LG, QUANTILE_K = 13, 1000


def monthly_lending_summaries(staged: DataFrame) -> DataFrame:
    """One small row for each approval month and borrower state: loans, and sketches of borrowers and amounts."""
    cents = (F.col("grossapproval") * 100).cast("long")
    return (staged.filter(F.col("approvaldate").isNotNull())
            .groupBy(F.trunc("approvaldate", "month").alias("month"), F.col("borrstate").alias("state"))
            .agg(F.count("*").alias("n_loans"), F.count("grossapproval").alias("n_amounts"),
                 F.hll_sketch_agg(borrower_identity(staged), DISTINCT_LG).alias("borrowers"),
                 F.kll_sketch_agg_bigint(cents, QUANTILE_K).alias("amounts")))


def calendar_years(summaries: DataFrame) -> list[tuple[dt.date, dt.date]]:
    """The first and last month of every year with loans."""
    years = summaries.select(F.year("month").alias("y")).distinct().collect()
    return [(dt.date(r.y, 1, 1), dt.date(r.y, 12, 1)) for r in sorted(years)]


def period_estimates(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Loans, estimated borrowers and estimated median amount for each period and state, from monthly summaries alone.

    A period is its first and last month, inclusive. Periods may overlap.
    """
    inside = [F.when(F.col("month").between(F.trunc(F.lit(a), "month"), F.lit(b)),
                     F.struct(F.trunc(F.lit(a), "month").alias("first_month"), F.trunc(F.lit(b), "month").alias("last_month")))
              for a, b in periods]
    merged = (summaries.select("*", F.inline(F.array_compact(F.array(*inside)))).groupBy("first_month", "last_month", "state")
              .agg(F.sum("n_loans").alias("n_loans"), F.sum("n_amounts").alias("n_amounts"),
                   F.hll_sketch_estimate(F.hll_union_agg("borrowers")).alias("est_borrowers"),
                   F.kll_merge_agg_bigint(F.when(F.col("n_amounts") > 0, F.col("amounts"))).alias("amounts")))
    median = F.when(F.col("n_amounts") > 0, F.kll_sketch_get_quantile_bigint("amounts", F.lit(0.5)))
    return merged.select("first_month", "last_month", "state", "n_loans", "est_borrowers",
                         (median / F.lit(100)).cast("decimal(18,2)").alias("est_median_amount"))
