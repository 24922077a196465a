"""How loans end: charged off or paid off, by age, with loans still open counted for as long as they were seen.

The share of ended loans alone would overstate both ways of ending, and the newest loans would hardly count. Here each
age compares the loans that end with those that reached it. A loan that is still open counts up to the snapshot's date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.plans.staging import loan_dates, stage_loans

GROUP = ["program", "sector"]


def loan_ages(loan_records: DataFrame) -> DataFrame:
    """Loans counted by program, sector, age in months when last seen, and outcome.

    Left out are loans without an approval date or a known outcome, and those that end before approval.
    """
    staged = stage_loans(loan_records, extra=(loan_dates("chargeoffdate").alias("charged"), loan_dates("paidinfulldate").alias("paid")))
    status = F.upper("loanstatus")
    last = (F.when(status == "CHGOFF", F.col("charged")).when(status == "PIF", F.col("paid"))
            .when(status.isin("EXEMPT", "COMMIT"), F.col("asof")))
    months = (F.year("last") - F.year("approvaldate")) * 12 + F.month("last") - F.month("approvaldate")
    return (staged.withColumn("last", last).filter(F.col("last") >= F.col("approvaldate"))
            .groupBy(*GROUP, months.alias("age_months"))
            .agg(F.count("*").alias("n"), F.count_if(status == "CHGOFF").alias("n_charged_off"),
                 F.count_if(status == "PIF").alias("n_paid_off")))


def loan_outcome_incidence(loan_records: DataFrame) -> DataFrame:
    """Cumulative incidence of charge-off and of payoff for every age, per program and sector.

    At each age, the share of loans that no event has ended so far is multiplied by the part that ends there.
    Windows run over one row for each age, not over loans.
    """
    counts = loan_ages(loan_records)
    ages = counts.groupBy(GROUP).agg(F.max("age_months").alias("oldest")).select(
        *GROUP, F.explode(F.sequence(F.lit(0), "oldest")).alias("age_months"))
    on = [ages[c].eqNullSafe(counts[c]) for c in GROUP] + [ages.age_months == counts.age_months]
    rows = ages.join(counts, on, "left").select(
        *[ages[c] for c in [*GROUP, "age_months"]], *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "n_charged_off", "n_paid_off")])
    by_age = Window.partitionBy(GROUP).orderBy("age_months")
    rows = rows.withColumn("n_at_risk", F.sum("n").over(by_age.rowsBetween(0, Window.unboundedFollowing)))
    goes_on = 1 - (F.col("n_charged_off") + F.col("n_paid_off")) / F.col("n_at_risk")
    rows = rows.withColumn("goes_on", goes_on)
    before = by_age.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("left", F.coalesce(F.product("goes_on").over(before), F.lit(1.0)))

    def incidence(events: str):
        return F.sum(F.col("left") * F.col(events) / F.col("n_at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, 0))

    return rows.select(*GROUP, "age_months", "n_at_risk", "n_charged_off", "n_paid_off",
                       incidence("n_charged_off").alias("charge_off_incidence"), incidence("n_paid_off").alias("pay_off_incidence"))
