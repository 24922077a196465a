"""Invariants of the marts and plan properties of the jobs, on the sf0.01 landing zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from creditlens.jobs import audits, lending, params
from creditlens.plans import marts as M
from creditlens.plans import staging as G
from creditlens.sources.tables import Landing


def _release_loans(spark, root):
    t = Landing(spark, root)
    r = params.latest_release(t)
    return G.stage_loans(G.loan_snapshot(t.loan_records, r.asof, r.run_date))


def test_shares_sum_to_one(spark, sf001):
    irf = lending.industry_region_funding(spark, sf001)
    for r in irf.groupBy("region").agg(F.sum("share_of_region").alias("s")).collect():
        assert abs(r.s - 1.0) < 1e-9
    mix = lending.loan_status_mix(spark, sf001)
    for r in mix.groupBy("dataset", "asof", "run_date").agg(F.sum("share").alias("s")).collect():
        assert abs(r.s - 1.0) < 1e-9
    hist = lending.loan_size_histogram(spark, sf001)
    for r in hist.groupBy("program").agg(F.sum("share_of_program").alias("s")).collect():
        assert abs(r.s - 1.0) < 1e-9


def test_marts_reconcile_with_staged_totals(spark, sf001):
    staged = _release_loans(spark, sf001)
    n_all = staged.count()
    n_dated = staged.filter(F.col("approvaldate").isNotNull()).count()
    total_amount = staged.agg(F.sum("grossapproval")).first()[0]
    irf = lending.industry_region_funding(spark, sf001).agg(F.sum("n_loans"), F.sum("amount")).first()
    assert irf[0] == n_all and irf[1] == total_amount
    assert lending.monthly_lending_volume(spark, sf001).agg(F.sum("n_loans")).first()[0] == n_dated
    assert lending.jobs_supported_by_sector(spark, sf001).agg(F.sum("n_loans")).first()[0] == n_all
    lc = lending.loan_column_constraints(spark, sf001)
    assert {r.n_checked for r in lc.filter(F.col("rule").startswith("not_null")).collect()} <= {
        r[0] for r in staged.groupBy("program").count().select("count").collect()}


def test_staged_rows_equal_raw_records(spark, sf001):
    t = Landing(spark, sf001)
    assert G.stage_loans(t.loan_records).count() == t.loan_records.count()


def test_results_do_not_depend_on_partition_count(spark, sf001):
    staged = _release_loans(spark, sf001)
    geo = Landing(spark, sf001).geo_areas
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = M.industry_region_funding(staged, geo).collect()
            results.append(sorted(tuple(r) for r in rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_broadcast_and_no_python_udfs(spark, sf001):
    plan = _plan(lending.industry_region_funding(spark, sf001))
    assert "BroadcastHashJoin" in plan
    for name in ("industry_region_funding", "fred_dq_audit", "stage_loans", "loan_file_audit"):
        job = getattr(lending, name, None) or getattr(audits, name)
        p = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name


def test_release_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(lending.monthly_lending_volume(spark, sf001))
    assert "StringContains(object_key,/asof=" in plan
    assert "bank_name" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_inventory_does_not_read_object_contents(spark, sf001):
    t = Landing(spark, sf001)
    plan = _plan(audits.landing_inventory(spark, sf001))
    schemas = [line for line in plan.split("\n") if "landed_objects" in line or "ReadSchema" in line]
    assert all("head:binary" not in s for s in schemas)
    assert t.landed_objects.count() > 0


def test_lender_charge_off_rates_cover_every_dated_named_loan(spark, sf001):
    staged = _release_loans(spark, sf001)
    n = staged.filter(F.col("lender").isNotNull() & F.col("approvaldate").isNotNull()).count()
    rates = lending.lender_charge_off_rates(spark, sf001)
    assert rates.agg(F.sum("n_loans")).first()[0] == n
    assert rates.filter((F.col("chargeoff_rate") < 0) | (F.col("chargeoff_rate") > 1)).count() == 0
    # name variants of one lender count together: one row per fiscal year for the merged name
    harbor = rates.filter(F.col("lender").contains("HARBORLINE"))
    assert harbor.count() == harbor.select("fiscal_year").distinct().count()


def test_approximate_queries_within_stated_error(spark, sf001):
    from creditlens.jobs import analytics
    from creditlens.plans.sketches import borrower_identity
    t = Landing(spark, sf001)
    recs = t.loan_records.filter(F.col("borrname").isNotNull())
    exact = {r.state: r.n for r in recs.groupBy(F.upper(F.trim("borrstate")).alias("state"))
             .agg(F.countDistinct(borrower_identity(recs)).alias("n")).collect()}
    est = {r.state: r.est_borrowers for r in analytics.approx_distinct_borrowers(spark, sf001).collect()}
    assert set(est) == set(exact)
    for state, n in exact.items():
        tolerance = 0.05 * n if n >= 1000 else 50
        assert abs(est[state] - n) <= tolerance, state
    staged = _release_loans(spark, sf001).filter(F.col("grossapproval").isNotNull())
    amounts = {}
    for r in staged.select("program", "dataset", "grossapproval").collect():
        amounts.setdefault((r.program, r.dataset), []).append(r.grossapproval)
    for r in analytics.approx_loan_amount_quantiles(spark, sf001).collect():
        values = sorted(amounts[(r.program, r.dataset)])
        n = len(values)
        assert r.n == n
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = max(1, -(-int(q * n * 1000) // 1000))  # ceil(q * n) without float drift
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
