"""Market shares of lenders whose name has several spellings. Loan rows are made up for the test."""

from __future__ import annotations

from creditlens.plans import marts as M
from creditlens.plans import staging as G
from tests.test_staging_and_marts import K7, _records


def test_spellings_of_a_lender_share_one_market_row(spark):
    loans = [("First Bank", "300"), ("FIRST BNK", "200"), ("Other Bank", "400"), (None, "900"), ("Small Bank", "100")]
    recs = _records(spark, [(K7, {"bank_name": n, "grossapproval": a, "projectstate": "CA", "projectcounty": "Alpha"})
                            for n, a in loans])
    geo = spark.createDataFrame([("06001", "CA", "ALPHA", "Alpha Metro", "West", 10), ("06003", "CA", "BETA", None, "West", 10)],
                                "county_fips string, state string, county string, metro string, region string, population bigint")
    clusters = spark.createDataFrame([("First Bank", "FIRST BANK", 2), ("FIRST BNK ", "FIRST BANK", 2)],
                                     "raw_name string, cluster string, cluster_size int")
    rows = M.lender_cluster_market_share(G.stage_loans(recs), geo, clusters, k=2).collect()
    assert sorted((r.market, r["rank"], r.lender, r.n_loans, float(r.amount), r.share) for r in rows) == [
        ("Alpha Metro", 1, "FIRST BANK", 2, 500.0, 0.5), ("Alpha Metro", 2, "OTHER BANK", 1, 400.0, 0.4)]
