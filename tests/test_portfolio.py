"""Portfolio views on small hand-built loans (made up for these tests), with expected rows written by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from creditlens.plans import portfolio as V
from creditlens.sources.tables import LOAN_CELLS

D = dt.date
OLD, NEW = (D(2024, 9, 30), D(2024, 10, 5)), (D(2024, 12, 31), D(2025, 1, 5))
KEY_7A, KEY_504 = "sba-7a-raw/dataset=a/x.csv", "sba-504-raw/dataset=b/x.csv"
STAGED = ("object_key string, record_no long, dataset string, asof date, run_date date, program string, borrstate string, "
          "sector string, lender string, grossapproval decimal(18,2), approvaldate date, loanstatus string, "
          "paidinfulldate string, chargeoffdate string")


def _loan(no, status="EXEMPT", approved=D(2024, 1, 15), amount=100, lender="A Bank", snapshot=NEW, paid=None, charged=None,
          program="7A", state="TX", sector="72"):
    amount = None if amount is None else Decimal(amount)
    return (KEY_7A, no, "a", *snapshot, program, state, sector, lender, amount, approved, status, paid, charged)


def _records(spark, *rows):
    """Raw records with the given cells; the others are null."""
    schema = "object_key string, record_no long, " + ", ".join(f"{c} string" for c in LOAN_CELLS)
    return spark.createDataFrame([(key, no, *[cells.get(c) for c in LOAN_CELLS]) for key, no, cells in rows], schema)


def test_borrower_exposure_counts_newest_snapshots_once(spark):
    staged = spark.createDataFrame([
        _loan(1, snapshot=OLD), _loan(2), _loan(2), _loan(3, "chgoff", None, None, "a  bank"), _loan(4, "PIF", lender=None)], STAGED)
    entities = spark.createDataFrame([(KEY_7A, 1, "e"), (KEY_7A, 2, "e"), (KEY_7A, 2, "e"), (KEY_7A, 3, "e"), (KEY_7A, 4, "f")],
                                     "object_key string, record_no long, entity string")
    e, f = V.borrower_exposure(staged, entities).orderBy("entity").collect()
    assert tuple(e) == ("e", 3, 200, 2, 200, 1, 1, D(2024, 1, 15), D(2024, 1, 15))
    assert tuple(f)[:7] == ("f", 1, 100, 0, 0, 0, 0)


def test_macro_context_takes_the_latest_earlier_observation(spark):
    dates = ["01/09/2024", "01/10/2024", "06/01/2024", None]
    loans = _records(spark, *[(KEY_7A, i, {"approvaldate": d}) for i, d in enumerate(dates)])
    current = spark.createDataFrame([("GDP", D(2024, 1, 10), 1.0), ("GDP", D(2024, 4, 1), 2.0), ("GDP", D(2024, 5, 1), None),
                                     ("UNRATE", D(2024, 6, 2), 9.0)], "series_id string, obs_date date, value double")
    rows = V.loan_macro_context(loans, current).orderBy("record_no").collect()
    assert [r.gdp for r in rows] == [None, 1.0, 2.0, None]
    assert all(r.unrate is None for r in rows)


def test_open_loans_by_month(spark):
    staged = spark.createDataFrame([
        _loan(1, approved=D(2024, 9, 3)),
        _loan(2, "CHGOFF", D(2024, 9, 30), charged="11/02/2024"),
        _loan(3, "PIF", D(2024, 10, 1), paid="10/20/2024"),  # over in its first month: never open
        _loan(4, "PIF", D(2024, 10, 1), paid=None), _loan(5, "CANCLD", D(2020, 1, 1)),
        _loan(6, approved=D(2024, 12, 1), program=None)], STAGED)
    panel = spark.createDataFrame([(D(2024, 11, 1), "UNRATE", 4.2)], "month date, series_id string, value double")
    rows = V.portfolio_performance_monthly(staged, panel).orderBy("program", "month").collect()
    assert [(r.program, r.month.month, r.n_open, r.n_charged_off, r.n_paid_off) for r in rows] == [
        (None, 12, 0, 0, 0), ("7A", 9, 0, 0, 0), ("7A", 10, 2, 0, 0), ("7A", 11, 2, 1, 0), ("7A", 12, 1, 0, 0)]
    assert (rows[3].charge_off_rate, rows[3].unrate, rows[1].charge_off_rate) == (0.5, 4.2, None)


def test_program_columns_and_violations(spark):
    loans = _records(spark, (KEY_7A, 1, {"bank_name": "A", "terminmonths": "12", "initialinterestrate": "x", "cdc_name": "C"}),
                     (KEY_504, 2, {"cdc_name": " ", "thirdpartydollars": "$1,000", "bankstate": "TX", "paidinfulldate": "2024-01-02"}))
    a, b = V.stage_program_columns(loans).orderBy("record_no").collect()
    assert (a.term_months, a.interest_rate, a.violations) == (12, None, ["cast_initialinterestrate", "foreign_cdc_name"])
    assert (b.third_party, b.paid_date, b.violations) == (1000, D(2024, 1, 2), ["foreign_bankstate", "missing_lender"])


def test_state_overview_years_and_leaders(spark):
    staged = spark.createDataFrame([
        _loan(1, approved=D(2024, 1, 1), lender="b"), _loan(2, approved=D(2024, 12, 31), lender="a", sector="11"),
        _loan(3, approved=D(2023, 12, 31), amount=900), _loan(4, approved=D(2025, 1, 1), amount=900)], STAGED)
    weekly = spark.createDataFrame([("state", "TX", "w1", D(2024, 1, 6), 30, D(2025, 1, 5)), ("state", "TX", "w1", D(2024, 1, 6), 30, D(2025, 1, 5)),
                                    ("state", "TX", "w0", D(2023, 6, 3), 20, D(2025, 1, 5))],
                                   "geo_level string, geo string, week_id string, week_start date, applications long, run_date date")
    geo = spark.createDataFrame([("TX",), ("TX",), ("AK",)], "state string")
    ak, tx = V.state_market_overview(staged, weekly, geo, D(2024, 12, 31)).orderBy("state").collect()
    assert tuple(ak) == ("AK", 0, 0, None, 0, None, None, None)
    assert tuple(tx) == ("TX", 2, 200, 1.0, 30, 0.5, "11", "A")


def test_failed_pull_causes(spark):
    day, other = D(2025, 1, 5), D(2025, 1, 6)
    verdicts = spark.createDataFrame([("s", n, day, r == "ok", r) for n, r in zip("abcde", ["missing"] * 3 + ["stale", "ok"], strict=True)]
                                     + [("s", "a", other, False, "missing")],
                                     "source string, dataset string, run_date date, passed boolean, reason string")
    at = dt.datetime(2025, 1, 5, 8)
    attempts = spark.createDataFrame([("s", "a", day, at, 1, "timeout"), ("s", "b", day, at, 2, "timeout"), ("s", "b", day, at, 3, None)],
                                     "source string, dataset string, run_date date, started_at timestamp, attempt_id long, error string")
    rows = V.failed_pull_causes(verdicts, attempts).orderBy("dataset").collect()
    assert [(r.dataset, r.n_attempts, r.last_error, r.cause) for r in rows] == [
        ("a", 1, "timeout", "extraction"), ("b", 2, None, "landing"), ("c", 0, None, "not_attempted"), ("d", 0, None, "content")]
    assert V.failed_pull_causes(verdicts, attempts.filter(F.lit(False))).count() == 0
