"""Loan features that were known on the day of approval.

A model that learns from a lender's whole record also learns from loans that came later, and from charge-offs that nobody
could know of yet. Here every count stops the day before the loan was approved.

Counts run over one row for each day of a lender, borrower or market, so a lender with a large part of all loans
has no more rows to go through than there are days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import text as T
from creditlens.plans.staging import loan_dates, stage_loans
from creditlens.session import cut_lineage


def _subjects() -> dict[str, Column]:
    """Whose earlier loans are counted; null if any part of the name is."""
    def named(*parts: Column) -> Column:
        known = parts[0].isNotNull()
        for p in parts[1:]:
            known = known & p.isNotNull()
        return F.when(known, F.struct(*(p.alias(f"p{i}") for i, p in enumerate(parts))))

    return {"lender": named(T.lender_key("lender")),
            "borrower": named(T.lender_key("borrname"), F.substring("borrzip", 1, 5)),
            "market": named(F.col("borrstate"), F.col("sector"))}


def _counts_before(loans: DataFrame, subject: str) -> DataFrame:
    """For each approval day of each subject, its loans approved and charged off before that day."""
    def event(day: Column, approved: int, charged: int) -> Column:
        return F.struct(day.alias("day"), F.lit(approved).alias("approved"), F.lit(charged).alias("charged"))

    # a charge-off dated before the approval counts from the approval on
    ended = F.when(F.col("charged_off").isNotNull(), event(F.greatest("charged_off", "approvaldate"), 0, 1))
    events = (loans.filter(F.col(subject).isNotNull() & F.col("approvaldate").isNotNull())
              .select(F.col(subject).alias("_subject"), F.explode(F.array_compact(F.array(event(F.col("approvaldate"), 1, 0), ended))).alias("e")))
    days = events.groupBy("_subject", F.col("e.day").alias("_day")).agg(
        F.sum("e.approved").alias("approved"), F.sum("e.charged").alias("charged"))
    before = Window.partitionBy("_subject").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        "_subject", "_day", F.coalesce(F.sum("approved").over(before), F.lit(0)).alias(f"{subject}_loans"),
        F.coalesce(F.sum("charged").over(before), F.lit(0)).alias(f"{subject}_charge_offs"))


def loan_features_at_approval(loan_records: DataFrame) -> DataFrame:
    """One row per record: its outcome, and the earlier loans and charge-offs of its lender, borrower and market.

    ``label`` is 1 for a loan charged off, 0 for one paid in full and null for others. Loans approved on
    the same day don't count as earlier. Without an approval date, or a name for the lender, borrower or
    market, its counts are null. Repeated records stay, and count.
    """
    status = F.upper("loanstatus")
    staged = stage_loans(loan_records, extra=(loan_dates("chargeoffdate").alias("chargeoffdate"),))
    loans = cut_lineage(staged.select(
        "object_key", "record_no", "approvaldate", F.when(status == "CHGOFF", 1).when(status == "PIF", 0).alias("label"),
        F.when(status == "CHGOFF", F.col("chargeoffdate")).alias("charged_off"),
        *(key.alias(name) for name, key in _subjects().items())))
    found = loans
    for subject in _subjects():
        counts = _counts_before(loans, subject)
        found = found.join(counts, (found[subject] == counts["_subject"]) & (found["approvaldate"] == counts["_day"]),
                           "left").drop("_subject", "_day")
    return found.select("object_key", "record_no", "label", *(f"{s}_{n}" for s in _subjects() for n in ("loans", "charge_offs")))
