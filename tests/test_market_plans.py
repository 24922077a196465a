"""Outcome incidence, peer counties, the funding cube and stored sketches on loans made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal
from itertools import combinations

import pytest

from creditlens.plans import features, outcomes, peers, sketches
from creditlens.plans.cube import DIMENSIONS, LEVELS, funding_cube
from creditlens.sources.tables import LOAN_CELLS

D = dt.date
STAGED = ("program string, borrname string, borrzip string, borrstate string, projectstate string, projectcounty string, "
          "sector string, lender string, grossapproval decimal(18,2), approvaldate date")


def _records(spark, loans):
    """Raw 7(a) records of one snapshot as of 2025-12-31."""
    key = "sba-7a-raw/dataset=a/asof=2025-12-31/run_date=2026-01-12/part-0.csv"
    schema = "object_key string, record_no long, " + ", ".join(f"{c} string" for c in LOAN_CELLS)
    return spark.createDataFrame([(key, i, *[loan.get(c) for c in LOAN_CELLS]) for i, loan in enumerate(loans)], schema)


def _loan(status, approved, ended=None, **cells):
    column = {"CHGOFF": "chargeoffdate", "PIF": "paidinfulldate"}.get(status.upper(), "asofdate")
    return {"program": "7A", "loanstatus": status, "approvaldate": approved, column: ended, **cells}


def test_incidence_counts_open_loans_until_they_were_last_seen(spark):
    loans = [_loan("CHGOFF", "10/05/2025", "11/30/2025"), _loan("PIF", "09/05/2025", "11/01/2025"),
             _loan("EXEMPT", "11/20/2025"), _loan("commit", "09/02/2025"),
             # left out: no such outcome, no end, ended before approval, no approval
             _loan("CANCLD", "09/02/2025"), _loan("PIF", "09/02/2025"), _loan("PIF", "09/02/2025", "09/01/2025"), _loan("PIF", None, "09/01/2025")]
    rows = outcomes.loan_outcome_incidence(_records(spark, loans)).orderBy("age_months").collect()
    assert [tuple(r)[2:6] for r in rows] == [(0, 4, 0, 0), (1, 4, 1, 0), (2, 2, 0, 1), (3, 1, 0, 0)]
    # a quarter is charged off at one month; of the three quarters left, half is paid off at two
    assert [(r.charge_off_incidence, r.pay_off_incidence) for r in rows] == [(0, 0), (0.25, 0), (0.25, 0.375), (0.25, 0.375)]


def test_incidence_is_the_plain_share_when_all_loans_have_ended(spark):
    rng = random.Random(1)
    loans = [_loan(rng.choice(["CHGOFF", "PIF"]), "01/10/2020", f"{rng.randrange(2, 13):02}/15/202{rng.randrange(5)}") for _ in range(200)]
    last = outcomes.loan_outcome_incidence(_records(spark, loans)).orderBy("age_months").collect()[-1]
    assert last.charge_off_incidence == pytest.approx(sum(x["loanstatus"] == "CHGOFF" for x in loans) / 200)
    assert last.charge_off_incidence + last.pay_off_incidence == pytest.approx(1)


@pytest.fixture(scope="module")
def market(spark):
    """Loans over 30 counties and two years, with nulls, name variants and one very frequent borrower."""
    rng, rows = random.Random(8), []
    for _ in range(4000):
        county = min(rng.randrange(31), rng.randrange(31))
        borrower = "SAME  Inc" if rng.random() < 0.3 else f"b{rng.randrange(900)}"
        rows.append((rng.choice(["7A", "504"]), rng.choice([borrower, borrower.upper()]), rng.choice(["10001-22", "10001", None]),
                     rng.choice(["S0", "S1", "S2", None]), f"S{county % 3}", f"c{county} county", rng.choice(["11", "23", "72", None][: 2 + county % 3]),
                     rng.choice(["Bank A", "bank  a", "Bank B", None]), rng.choice([Decimal(rng.randrange(10 ** 6)), None]),
                     rng.choice([D(2023, 1, 1) + dt.timedelta(days=rng.randrange(700)), None])))
    geo = [(f"{k:05}", f"S{k % 3}", f"C{k}", None, "West" if k % 3 else "South", 100 + k) for k in range(30)]
    return (rows, spark.createDataFrame(rows, STAGED).repartition(4).cache(),
            spark.createDataFrame(geo, "county_fips string, state string, county string, metro string, region string, population long"))


def test_peers_equal_comparing_all_counties(spark, market):
    rows, staged, geo = market
    mixes = {}
    for r in rows:
        county = int(r[5].split()[0][1:])
        if county < 30 and r[6]:
            mixes.setdefault(f"{county:05}", dict.fromkeys(("11", "23", "72"), 0))[r[6]] += 1

    def likeness(a, b):
        dot = sum(x * y for x, y in zip(mixes[a].values(), mixes[b].values(), strict=True))
        return round(dot / (sum(x * x for x in mixes[a].values()) * sum(x * x for x in mixes[b].values())) ** 0.5, 9)

    want = {a: sorted((b for b in mixes if b != a), key=lambda b: (-likeness(a, b), b))[:10] for a in mixes}
    found = {}
    for r in sorted(peers.county_peers(staged, geo).collect(), key=lambda r: (-r.likeness, r.peer_fips)):
        found.setdefault(r.county_fips, []).append(r.peer_fips)
    assert found == want
    funding, counties = peers.county_funding(staged, geo)
    amounts = {r.county_fips: r.amount_per_resident for r in funding.collect()}
    gaps = {r.county_fips: r for r in peers.peer_gaps(funding, peers.county_peers(staged, geo), counties).collect()}
    for fips, row in gaps.items():
        assert row.peer_amount == pytest.approx(statistics.median(amounts[p] for p in want[fips]))
    assert min(gaps.values(), key=lambda r: r.gap).shortfall_rank == 1
    assert peers.county_peers(staged.limit(0), geo).count() == 0


def test_every_cube_level_equals_its_own_grouping(spark, market):
    rows, staged, geo = market
    assert len(LEVELS) == 24 and len({tuple(sorted(level)) for level in LEVELS}) == 24
    region, want = {"S0": "South", "S1": "West", "S2": "West"}, {}
    for program, name, zip_code, state, _, _, sector, lender, amount, approved in rows:
        year = approved and str(approved.year + (approved.month >= 10))
        values = [v or "UNKNOWN" for v in (region.get(state), state, sector, program, year)]
        for n in range(6):
            for level in combinations(range(5), n):
                if 1 in level and 0 not in level:
                    continue
                cell = want.setdefault(tuple(v if i in level else "ALL" for i, v in enumerate(values)), [0, 0, set(), set()])
                cell[0] += 1
                cell[1] += amount or 0
                cell[2] |= {" ".join(lender.upper().split())} if lender else set()
                cell[3].add((" ".join(name.upper().split()), (zip_code or "")[:5]))
    found = {tuple(r[d] for d in DIMENSIONS): tuple(r)[5:] for r in funding_cube(staged, geo).collect()}
    assert found == {k: (n, a, len(lenders), len(names)) for k, (n, a, lenders, names) in want.items()}


def test_estimates_from_stored_months(spark, market):
    rows, staged, _ = market
    summaries = sketches.monthly_lending_summaries(staged)
    periods = [(D(2023, 1, 1), D(2023, 12, 1)), (D(2023, 6, 1), D(2024, 6, 1))]
    found = {(r.first_month, r.state): r for r in sketches.period_estimates(summaries, periods).collect()}
    assert len(found) == 8
    for (first, state), r in found.items():
        of = [x for x in rows if x[3] == state and x[9] and r.first_month <= x[9].replace(day=1) <= r.last_month]
        names = {(" ".join(x[1].upper().split()), (x[2] or "")[:5]) for x in of}
        amounts = sorted(x[8] for x in of if x[8] is not None)
        assert r.n_loans == len(of) and abs(r.est_borrowers - len(names)) <= 50
        assert r.est_median_amount == amounts[-(-len(amounts) // 2) - 1], (first, state)
    assert sketches.calendar_years(summaries) == [(D(y, 1, 1), D(y, 12, 1)) for y in (2023, 2024)]
    nothing = staged.filter("grossapproval is null and borrstate = 'S1'")
    only = sketches.period_estimates(sketches.monthly_lending_summaries(nothing), periods[:1]).first()
    assert only.n_loans > 0 and only.est_median_amount is None


def test_features_know_nothing_of_later_days(spark):
    rng = random.Random(9)

    def day():
        return D(2020, 1, 1) + dt.timedelta(days=rng.randrange(40))  # few days, so that many loans share one

    loans = []
    for _ in range(300):
        status = rng.choice(["CHGOFF", "chgoff ", "PIF", "EXEMPT", None])
        loans.append({"bank_name": rng.choice(["First  Bank", "FIRST BANK ", "Other", " ", None]), "borrname": rng.choice(["A", "a", "B", None]),
                      "borrzip": rng.choice(["12345", "12345-6789", "54321", None]), "borrstate": rng.choice(["NY", "ny", None]),
                      "naicscode": rng.choice(["111111", "112222", "5"]), "loanstatus": status,
                      "approvaldate": rng.choice([f"{day():%m/%d/%Y}"] * 9 + [None]),
                      "chargeoffdate": rng.choice([f"{day():%m/%d/%Y}"] * 4 + [None])})
    found = {r.record_no: r for r in features.loan_features_at_approval(_records(spark, loans)).collect()}
    assert len(found) == len(loans)

    def date(text):
        return dt.datetime.strptime(text, "%m/%d/%Y") if text else None

    def clean(text):
        return " ".join((text or "").upper().split()) or None

    def subjects(x):
        sector = x["naicscode"][:2] if len(x["naicscode"]) == 6 else None
        return {"lender": (clean(x["bank_name"]),), "borrower": (clean(x["borrname"]), (x["borrzip"] or "")[:5] or None),
                "market": (clean(x["borrstate"]), sector)}

    for i, loan in enumerate(loans):
        own, approved = found[i], date(loan["approvaldate"])
        assert own.label == {"CHGOFF": 1, "PIF": 0}.get(clean(loan["loanstatus"]))
        for kind, name in subjects(loan).items():
            want = (None, None)
            if approved and None not in name:
                before = [x for x in loans if subjects(x)[kind] == name and date(x["approvaldate"]) and date(x["approvaldate"]) < approved]
                lost = [x for x in before if clean(x["loanstatus"]) == "CHGOFF" and x["chargeoffdate"] and date(x["chargeoffdate"]) < approved]
                want = (len(before), len(lost))
            assert (own[f"{kind}_loans"], own[f"{kind}_charge_offs"]) == want
