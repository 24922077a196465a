"""Typing of staged loans, column rules and exact-percentile marts, against hand-computed answers.

Loan rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from creditlens.plans import marts as M
from creditlens.plans import staging as G
from creditlens.sources.tables import LOAN_CELLS

K7 = "sba-7a-raw/dataset=foia_7a_x/asof=2025-12-31/run_date=2026-01-12/part-00000.csv"
K5 = "sba-504-raw/dataset=foia_504_x/asof=2025-12-31/run_date=2026-01-12/part-00000.csv"


def _records(spark, rows):
    schema = ", ".join(["object_key string", "record_no bigint", "eol string"] + [f"{c} string" for c in LOAN_CELLS])
    full = []
    for i, (key, cells) in enumerate(rows, start=1):
        full.append((key, i, "\n", *[cells.get(c) for c in LOAN_CELLS]))
    return spark.createDataFrame(full, schema)


def test_stage_loans_typing(spark):
    recs = _records(spark, [
        (K7, {"program": " 7a ", "grossapproval": "$1,250,000.00", "approvaldate": "07/21/1999",
              "firstdisbursementdate": "1999-08-21", "jobssupported": "12", "naicscode": "722511",
              "bank_name": " HARBOR BANK ", "cdc_name": "IGNORED", "borrstate": " ca ", "borrzip": " 02134 "}),
        (K5, {"program": "504", "grossapproval": "150000", "approvaldate": "2016-03-02",
              "jobssupported": "abc", "naicscode": "72251", "cdc_name": "CDC ONE", "borrstate": ""}),
        (K7, {"grossapproval": "12a", "approvaldate": "7/21/1999", "naicscode": " "}),
    ])
    rows = {r.record_no: r for r in G.stage_loans(recs).collect()}
    a, b, c = rows[1], rows[2], rows[3]
    assert a.program == "7A" and a.borrstate == "CA" and a.borrzip == "02134" and a.lender == "HARBOR BANK"
    assert a.grossapproval == Decimal("1250000.00") and a.approvaldate == dt.date(1999, 7, 21)
    assert a.firstdisbursementdate is None and a.cast_errors == ["firstdisbursementdate"]
    assert a.sector == "72" and a.jobssupported == 12
    assert b.grossapproval == Decimal("150000.00") and b.lender == "CDC ONE" and b.borrstate is None
    assert b.sector is None and b.cast_errors == ["jobssupported"]
    assert c.cast_errors == ["grossapproval", "approvaldate"] and c.naicscode is None
    assert (a.dataset, a.asof, a.run_date) == ("foia_7a_x", dt.date(2025, 12, 31), dt.date(2026, 1, 12))


def test_column_rules_and_quarantine(spark):
    recs = _records(spark, [
        (K7, {"program": "7A", "grossapproval": "100", "approvaldate": "01/02/2020", "borrstate": "CA",
              "loanstatus": "PIF", "jobssupported": "5", "borrzip": "12345-6789", "naicscode": "123456",
              "firstdisbursementdate": "01/03/2020"}),
        (K7, {"program": "7A", "grossapproval": "0", "approvaldate": "01/02/2020", "borrstate": "CA",
              "loanstatus": "pif", "jobssupported": "-1", "borrzip": "1234", "naicscode": "12345",
              "firstdisbursementdate": "01/01/2020"}),
        (K7, {"program": "7A", "grossapproval": "x"}),
    ])
    staged = G.stage_loans(recs)
    out = {r.rule: (r.n_checked, r.n_violations) for r in G.loan_column_constraints(staged).collect()}
    assert out["not_null_approvaldate"] == (3, 1)
    assert out["not_null_grossapproval"] == (3, 1)
    assert out["accepted_loanstatus"] == (2, 1)
    assert out["range_grossapproval"] == (2, 1)
    assert out["range_jobssupported"] == (2, 1)
    assert out["pattern_borrzip"] == (2, 1)
    assert out["pattern_naicscode"] == (2, 1)
    assert out["disbursed_after_approval"] == (2, 1)
    reasons = {r.record_no: r.reasons for r in G.loan_quarantine_reasons(staged).collect()}
    assert reasons[1] == []
    assert reasons[2] == ["accepted_loanstatus", "range_grossapproval", "range_jobssupported", "pattern_borrzip",
                          "pattern_naicscode", "disbursed_after_approval"]
    assert reasons[3] == ["cast_grossapproval", "not_null_approvaldate", "not_null_grossapproval",
                          "not_null_borrstate"]


def _brute_percentile(values, q):
    s = sorted(values)
    for v in s:
        if sum(1 for x in s if x <= v) * 100 >= q * len(s):
            return v


def test_disbursement_lag_percentiles_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        appr = dt.date(2019 + rnd.randint(0, 2), rnd.randint(1, 12), rnd.randint(1, 28))
        lag = rnd.choice([-5, 0, 0, 3, 10, 30, 30, 90, 200, rnd.randint(-20, 400)])
        rows.append((f"k{i}", "7A" if i % 3 else "504", appr, appr + dt.timedelta(days=lag)))
    staged = spark.createDataFrame(rows, "object_key string, program string, approvaldate date, "
                                         "firstdisbursementdate date")
    out = {(r.program, r.year): r for r in M.disbursement_lag_profile(staged).collect()}
    groups = {}
    for _, p, a, d in rows:
        groups.setdefault((p, a.year), []).append((d - a).days)
    assert set(out) == set(groups)
    for g, lags in groups.items():
        r = out[g]
        assert r.n_loans == len(lags)
        assert r.p50_lag == _brute_percentile(lags, 50)
        assert r.p90_lag == _brute_percentile(lags, 90)
        assert abs(r.share_negative - sum(1 for x in lags if x < 0) / len(lags)) < 1e-12


def test_dominant_lenders_ranks_and_ties(spark):
    staged = spark.createDataFrame([
        ("72", "B BANK", Decimal("100")), ("72", "A BANK", Decimal("100")), ("72", "c  bank", Decimal("50")),
        ("72", "C BANK", Decimal("10")), ("72", None, Decimal("1000")), (None, "A BANK", Decimal("5")),
    ], "sector string, lender string, grossapproval decimal(18,2)")
    rows = M.dominant_lenders(staged.withColumn("projectstate", F.lit(None).cast("string"))
                              .withColumn("projectcounty", F.lit(None).cast("string")),
                              spark.createDataFrame([], "state string, county string, metro string"), k=2)
    got = [(r.rank, r.lender, r.n_loans, float(r.amount)) for r in rows.orderBy("rank").collect()]
    assert got == [(1, "A BANK", 1, 100.0), (2, "B BANK", 1, 100.0)]
    share = rows.filter("rank = 1").first().share
    assert abs(share - 100 / 260) < 1e-12
