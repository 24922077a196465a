"""Lending marts over the staged loan table (one release pull at a time).

Pattern throughout: aggregate loans first (partial aggregation on the map
side keeps a hot lender or state from landing in one task), join the small
aggregates to bounded lookups (geography, formation), and run windows only
over aggregated rows, never over raw loans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import text as T
from creditlens.plans.staging import loan_dates
from creditlens.session import sized_broadcast

MONEY = "decimal(38,2)"
SIZE_BANDS = [("<50k", None, 50_000), ("50k-150k", 50_000, 150_000), ("150k-350k", 150_000, 350_000),
              ("350k-1m", 350_000, 1_000_000), ("1m-2m", 1_000_000, 2_000_000), (">=2m", 2_000_000, None)]


def _money_sum(c: str = "grossapproval") -> Column:
    return F.sum(c).cast(MONEY)


def _ratio(num, den) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def state_regions(geo: DataFrame) -> DataFrame:
    """State to region, one row per state."""
    return geo.groupBy("state").agg(F.min("region").alias("region"))


def county_matches(staged: DataFrame, geo: DataFrame) -> DataFrame:
    """Adds ``county_fips`` (and ``metro``) of the geography county the loan's project county names.

    A name matches exactly (trimmed, upper-cased) or after removing a trailing
    ' COUNTY'; the exact match wins.
    """
    counties = sized_broadcast(geo.select("county_fips", "state", "county", "metro"))
    name = F.upper(F.trim("projectcounty"))
    stripped = F.regexp_replace(name, " COUNTY$", "")
    loans = staged.withColumn("_c1", name).withColumn("_c2", stripped)
    exact = counties.select(F.col("state").alias("_s1"), F.col("county").alias("_c1"),
                            F.col("county_fips").alias("_f1"), F.col("metro").alias("_m1"))
    loose = counties.select(F.col("state").alias("_s2"), F.col("county").alias("_c2"),
                            F.col("county_fips").alias("_f2"), F.col("metro").alias("_m2"))
    j = (loans.join(exact, (loans.projectstate == exact._s1) & (loans._c1 == exact._c1), "left").drop(exact._c1)
         .join(loose, (F.col("projectstate") == loose._s2) & (loans._c2 == loose._c2), "left").drop(loose._c2))
    return (j.withColumn("county_fips", F.coalesce("_f1", "_f2"))
            .withColumn("metro", F.when(F.col("_f1").isNotNull(), F.col("_m1")).otherwise(F.col("_m2")))
            .drop("_c1", "_c2", "_s1", "_s2", "_f1", "_f2", "_m1", "_m2"))


def industry_region_funding(staged: DataFrame, geo: DataFrame) -> DataFrame:
    """Loans, amount and jobs per region and sector, with share of region and rank by amount."""
    regions = sized_broadcast(state_regions(geo))
    loans = staged.join(regions, staged.borrstate == regions.state, "left")
    agg = (loans.groupBy(F.coalesce("region", F.lit("UNKNOWN")).alias("region"),
                         F.coalesce("sector", F.lit("UNKNOWN")).alias("sector"))
           .agg(F.count("*").alias("n_loans"),
                F.coalesce(_money_sum(), F.lit(0).cast(MONEY)).alias("amount"),
                F.sum("jobssupported").alias("jobs")))
    region = Window.partitionBy("region")
    total = F.sum("amount").over(region)
    return agg.select("region", "sector", "n_loans", "amount", F.col("jobs").cast("bigint"),
                      _ratio(F.col("amount"), total).alias("share_of_region"),
                      F.rank().over(region.orderBy(F.desc("amount"))).cast("int").alias("rank_in_region"))


def dominant_lenders(staged: DataFrame, geo: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` named lenders by amount in each metro and in each sector, with market share.

    Each loan counts in the metro of its project county and in its sector, if it has one.
    """
    metros = sized_broadcast(geo.filter(F.col("metro").isNotNull())
                             .groupBy(F.col("state").alias("_st"), F.upper("county").alias("_cty"))
                             .agg(F.min("metro").alias("metro")))
    loans = staged.join(metros, (staged.projectstate == metros._st)
                        & (F.upper(F.trim(staged.projectcounty)) == metros._cty), "left")
    markets = F.array(*[F.struct(F.lit(kind).alias("market_type"), F.col(kind).alias("market")) for kind in ("metro", "sector")])
    agg = (loans.select(T.lender_key("lender").alias("lender"), "grossapproval", F.inline(markets))
           .filter("market is not null and lender is not null").groupBy("market_type", "market", "lender")
           .agg(F.count("*").alias("n_loans"), F.coalesce(_money_sum(), F.lit(0).cast(MONEY)).alias("amount")))
    w = Window.partitionBy("market_type", "market")
    ranked = agg.select("*", _ratio(F.col("amount"), F.sum("amount").over(w)).alias("share"),
                        F.row_number().over(w.orderBy(F.desc("amount"), F.asc("lender"))).alias("rank"))
    return ranked.filter(F.col("rank") <= k).select("market_type", "market", F.col("rank").cast("int"), "lender",
                                                    "n_loans", "amount", "share")


def lender_cluster_market_share(staged: DataFrame, geo: DataFrame, clusters: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` lenders per metro with name variants merged into their lender cluster.

    ``clusters`` maps raw lender names to a cluster name (see
    :func:`creditlens.plans.entities.lender_name_clusters`); loans whose lender
    has no cluster keep their own name.
    """
    names = clusters.groupBy(F.trim("raw_name").alias("_raw")).agg(F.min("cluster").alias("cluster"))
    merged = (staged.join(names, staged.lender == names._raw, "left")
              .withColumn("lender", F.coalesce("cluster", "lender")).drop("_raw", "cluster"))
    return dominant_lenders(merged, geo, k).filter("market_type = 'metro'").drop("market_type")


def monthly_lending_volume(staged: DataFrame) -> DataFrame:
    """Loan count, amount and mean amount per program and approval month."""
    return (staged.filter(F.col("approvaldate").isNotNull())
            .groupBy("program", F.trunc("approvaldate", "month").alias("month"))
            .agg(F.count("*").alias("n_loans"), _money_sum().alias("amount"),
                 F.avg(F.col("grossapproval").cast("double")).alias("mean_amount")))


def size_band(c: str = "grossapproval") -> Column:
    expr = None
    for name, lo, hi in SIZE_BANDS:
        if lo is None:
            cond = F.col(c) < hi
        elif hi is None:
            cond = F.col(c) >= lo
        else:
            cond = (F.col(c) >= lo) & (F.col(c) < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def loan_size_histogram(staged: DataFrame) -> DataFrame:
    """Loans and amount per program in fixed size bands, with share of the program's loans."""
    agg = (staged.filter(F.col("grossapproval").isNotNull())
           .groupBy("program", size_band().alias("band"))
           .agg(F.count("*").alias("n_loans"), _money_sum().alias("amount")))
    total = F.sum("n_loans").over(Window.partitionBy("program"))
    return agg.filter(F.col("band").isNotNull()).select(
        "program", "band", "n_loans", "amount", _ratio(F.col("n_loans"), total).alias("share_of_program"))


def lender_state_footprint(staged: DataFrame) -> DataFrame:
    """Per lender: loans, amount, project states reached and its largest state by loans."""
    lender = T.lender_key("lender")
    per_state = (staged.filter(lender.isNotNull())
                 .groupBy(lender.alias("lender"), "projectstate")
                 .agg(F.count("*").alias("k"), F.sum("grossapproval").alias("amt")))
    top = F.min(F.when(F.col("projectstate").isNotNull(), F.struct((-F.col("k")).alias("nk"), F.col("projectstate"))))
    agg = (per_state.groupBy("lender")
           .agg(F.sum("k").alias("n_loans"), F.sum("amt").cast(MONEY).alias("amount"),
                F.count("projectstate").alias("n_states"), top.alias("top")))
    return agg.select("lender", "n_loans", "amount", "n_states",
                      F.col("top.projectstate").alias("top_state"),
                      _ratio(-F.col("top.nk"), F.col("n_loans")).alias("top_state_share"))


def lender_concentration_index(staged: DataFrame) -> DataFrame:
    """Herfindahl index of lender amount shares per project state and approval year."""
    lender = T.lender_key("lender")
    rows = staged.filter(lender.isNotNull() & F.col("projectstate").isNotNull()
                         & F.col("approvaldate").isNotNull() & (F.col("grossapproval") > 0))
    per = (rows.groupBy(F.col("projectstate").alias("state"), F.year("approvaldate").alias("year"),
                        lender.alias("lender"))
           .agg(F.sum(F.col("grossapproval").cast("double")).alias("a")))
    agg = per.groupBy("state", "year").agg(F.count("*").alias("n_lenders"), F.sum("a").alias("t"),
                                           F.sum(F.col("a") * F.col("a")).alias("a2"), F.max("a").alias("amax"))
    return agg.select("state", F.col("year").cast("int"), "n_lenders",
                      (F.lit(10000.0) * F.col("a2") / (F.col("t") * F.col("t"))).alias("hhi"),
                      (F.col("amax") / F.col("t")).alias("top_share"))


def charge_off_rates_by_vintage(snapshot_records: DataFrame) -> DataFrame:
    """Share of loans and of amount charged off per program and approval fiscal year."""
    fy = T.fiscal_year(loan_dates("approvaldate"))
    status = T.upper_trim("loanstatus")
    rows = snapshot_records.select(T.upper_trim("program").alias("program"), fy.alias("fiscal_year"),
                                   (status == "CHGOFF").alias("co"),
                                   T.parse_amount("grosschargeoffamount").alias("gco"),
                                   T.parse_amount("grossapproval").alias("ga"))
    agg = (rows.filter(F.col("fiscal_year").isNotNull()).groupBy("program", "fiscal_year")
           .agg(F.count("*").alias("n_loans"), F.count_if(F.coalesce("co", F.lit(False))).alias("n_chargeoff"),
                F.sum("gco").alias("gco"), F.sum("ga").alias("ga")))
    return agg.select("program", F.col("fiscal_year").cast("int"), "n_loans", "n_chargeoff",
                      (F.col("n_chargeoff") / F.col("n_loans")).alias("chargeoff_rate"),
                      _ratio(F.coalesce("gco", F.lit(0)), F.col("ga")).alias("amount_rate"))


def disbursement_lag_profile(staged: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of approval-to-disbursement days per program and year.

    Lags are whole days, so each group is reduced to a histogram of distinct
    lags (map-side combined) and the percentiles are read off its running
    count; no group's raw values are ever gathered in one place.
    """
    rows = staged.filter(F.col("approvaldate").isNotNull() & F.col("firstdisbursementdate").isNotNull())
    hist = (rows.groupBy("program", F.year("approvaldate").alias("year"),
                         F.datediff("firstdisbursementdate", "approvaldate").alias("lag"))
            .agg(F.count("*").alias("k")))
    w = Window.partitionBy("program", "year")
    cum = F.sum("k").over(w.orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    h = hist.select("*", cum.alias("cum"), F.sum("k").over(w).alias("n"))
    return (h.groupBy("program", "year")
            .agg(F.first("n").alias("n_loans"),
                 F.min(F.when(F.col("cum") * 2 >= F.col("n"), F.col("lag"))).alias("p50_lag"),
                 F.min(F.when(F.col("cum") * 10 >= F.col("n") * 9, F.col("lag"))).alias("p90_lag"),
                 F.sum(F.when(F.col("lag") < 0, F.col("k")).otherwise(0)).alias("neg"))
            .select("program", F.col("year").cast("int"), F.col("n_loans").cast("bigint"),
                    F.col("p50_lag").cast("int"), F.col("p90_lag").cast("int"),
                    (F.col("neg") / F.col("n_loans")).alias("share_negative")))


def sector_funding_trend(staged: DataFrame) -> DataFrame:
    """Amount and loans per sector and fiscal year, with growth over the previous fiscal year."""
    agg = (staged.filter(F.col("approvaldate").isNotNull())
           .groupBy(F.coalesce("sector", F.lit("UNKNOWN")).alias("sector"),
                    T.fiscal_year("approvaldate").alias("fiscal_year"))
           .agg(F.count("*").alias("n_loans"), _money_sum().alias("amount")))
    prev = agg.select("sector", (F.col("fiscal_year") + 1).alias("fiscal_year"), F.col("amount").alias("prev"))
    return (agg.join(prev, ["sector", "fiscal_year"], "left")
            .select("sector", F.col("fiscal_year").cast("int"), "n_loans", "amount",
                    (F.when(F.col("prev") != 0, F.col("amount").cast("double") / F.col("prev").cast("double"))
                     - 1).alias("amount_growth")))


def jobs_supported_by_sector(staged: DataFrame) -> DataFrame:
    """Jobs supported and approved amount per job by sector and program."""
    valid_jobs = F.when(F.col("jobssupported") >= 0, F.col("jobssupported"))
    both = valid_jobs.isNotNull() & F.col("grossapproval").isNotNull()
    agg = (staged.groupBy("program", F.coalesce("sector", F.lit("UNKNOWN")).alias("sector"))
           .agg(F.count("*").alias("n_loans"), F.sum(valid_jobs).alias("jobs"), _money_sum().alias("amount"),
                F.sum(F.when(both, F.col("grossapproval"))).alias("amt_b"),
                F.sum(F.when(both, valid_jobs)).alias("jobs_b")))
    return agg.select("program", "sector", "n_loans", F.col("jobs").cast("bigint"), "amount",
                      _ratio(F.col("amt_b"), F.col("jobs_b")).alias("amount_per_job"))


def county_funding_by_metro(staged: DataFrame, geo: DataFrame) -> DataFrame:
    """Lending per geography county with its metro and amount per resident."""
    matched = county_matches(staged, geo).filter(F.col("county_fips").isNotNull())
    per = matched.groupBy("county_fips").agg(F.count("*").alias("n_loans"), _money_sum().alias("amount"))
    return (geo.join(per, "county_fips", "left")
            .select("county_fips", "state", "county", "metro",
                    F.coalesce("n_loans", F.lit(0)).cast("bigint").alias("n_loans"),
                    F.coalesce("amount", F.lit(0).cast(MONEY)).alias("amount"),
                    (F.coalesce("amount", F.lit(0)).cast("double") / F.col("population")).alias("amount_per_resident")))


def geography_match_quality(staged: DataFrame, geo: DataFrame) -> DataFrame:
    """Per loan dataset: records with a known state, a valid ZIP, a matching county and one state."""
    states = sized_broadcast(geo.select(F.col("state").alias("_geo_state")).distinct())
    j = county_matches(staged, geo).join(states, F.col("borrstate") == F.col("_geo_state"), "left")
    return (j.groupBy("dataset")
            .agg(F.count("*").alias("n_records"),
                 F.count_if(F.col("_geo_state").isNotNull()).alias("n_state_ok"),
                 F.count_if(F.coalesce(F.col("borrzip").rlike(T.ZIP_PATTERN), F.lit(False))).alias("n_zip_ok"),
                 F.count_if(F.col("county_fips").isNotNull()).alias("n_county_ok"),
                 F.count_if(F.coalesce(F.col("projectstate") == F.col("borrstate"), F.lit(False))).alias("n_same_state")))


# ---------------------------------------------------------------- formation against lending

def latest_state_formation(weekly: DataFrame) -> DataFrame:
    """State rows of the latest pull with a week date; exact repeats counted once."""
    latest = weekly.agg(F.max("run_date").alias("_latest"))  # a global aggregate: exactly one row
    rows = (weekly.filter((F.col("geo_level") == "state") & F.col("week_start").isNotNull())
            .join(F.broadcast(latest), F.col("run_date") == F.col("_latest"), "inner"))
    return (rows.groupBy("geo", "week_id", "applications")
            .agg(F.min("week_start").alias("week_start"))
            .select(F.col("geo").alias("state"), "week_id", "week_start", "applications"))


def formation_vs_lending(weekly: DataFrame, staged: DataFrame) -> DataFrame:
    """Per state and year: applications against loans, loans per 1,000 applications, share ratio."""
    apps = (latest_state_formation(weekly)
            .groupBy("state", F.year("week_start").alias("year"))
            .agg(F.sum("applications").alias("applications")))
    loans = (staged.filter(F.col("borrstate").isNotNull() & F.col("approvaldate").isNotNull())
             .groupBy(F.col("borrstate").alias("state"), F.year("approvaldate").alias("year"))
             .agg(F.count("*").alias("n_loans"), _money_sum().alias("amount")))
    j = apps.join(loans, ["state", "year"], "full").select(
        "state", F.col("year").cast("int"),
        F.coalesce("applications", F.lit(0)).cast("bigint").alias("applications"),
        F.coalesce("n_loans", F.lit(0)).cast("bigint").alias("n_loans"),
        F.coalesce("amount", F.lit(0).cast(MONEY)).alias("amount"))
    yr = Window.partitionBy("year")
    loan_share = _ratio(F.col("n_loans"), F.sum("n_loans").over(yr))
    app_share = _ratio(F.col("applications"), F.sum("applications").over(yr))
    return j.select("state", "year", "applications", "n_loans", "amount",
                    _ratio(F.col("n_loans") * 1000, F.col("applications")).alias("loans_per_1000_apps"),
                    F.when(app_share != 0, loan_share / app_share).alias("share_ratio"))


def underserved_markets(fvl: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Growth in applications minus growth in loans per state and year, flagged and ranked."""
    prev = fvl.select("state", (F.col("year") + 1).alias("year"),
                      F.col("applications").alias("p_apps"), F.col("n_loans").alias("p_loans"))
    j = fvl.join(prev, ["state", "year"], "left").filter(F.col("year").between(first_year, last_year))
    app_growth = _ratio(F.col("applications"), F.col("p_apps")) - 1
    loan_growth = _ratio(F.col("n_loans"), F.col("p_loans")) - 1
    g = j.select("state", "year", app_growth.alias("app_growth"), loan_growth.alias("loan_growth"))
    g = g.withColumn("gap", F.col("app_growth") - F.col("loan_growth"))
    rank = F.rank().over(Window.partitionBy("year", F.col("gap").isNull()).orderBy(F.desc("gap")))
    return g.select("state", F.col("year").cast("int"), "app_growth", "loan_growth", "gap",
                    F.coalesce(F.col("gap") > 0, F.lit(False)).alias("underserved"),
                    F.when(F.col("gap").isNotNull(), rank).cast("int").alias("rank_in_year"))


def formation_growth_yoy(weekly: DataFrame) -> DataFrame:
    """Weekly state applications with a four-week moving average and change on 52 weeks earlier."""
    rows = (latest_state_formation(weekly)
            .groupBy("state", "week_start").agg(F.sum("applications").alias("applications")))
    w = Window.partitionBy("state").orderBy("week_start").rowsBetween(-3, Window.currentRow)
    prev = rows.select("state", F.date_add("week_start", 364).alias("week_start"),
                       F.col("applications").alias("prev"))
    return (rows.join(prev, ["state", "week_start"], "left")
            .select("state", "week_start", F.col("applications").cast("bigint"),
                    F.avg("applications").over(w).alias("ma4"),
                    (_ratio(F.col("applications"), F.col("prev")) - 1).alias("yoy")))


def loan_payoff_curves(snapshot_records: DataFrame, asof) -> DataFrame:
    """Cumulative share of each vintage paid in full or charged off by whole years since approval.

    A vintage is a program and approval fiscal year. For each year k from 0
    to the years between the vintage and the release, the share of its loans
    with a payoff (or charge-off) date less than k + 1 years after approval.
    Loans are reduced to a histogram per vintage and year before the running
    sums, so no vintage's loans are gathered in one task.
    """
    d = snapshot_records.select(
        T.upper_trim("program").alias("program"),
        loan_dates("approvaldate").alias("appr"),
        loan_dates("paidinfulldate").alias("pif"),
        loan_dates("chargeoffdate").alias("co"))
    d = d.filter(F.col("appr").isNotNull()).withColumn("fiscal_year", T.fiscal_year("appr"))

    def years_to(c):
        # whole years: the year difference, less one before the anniversary is reached
        before = (F.month(c) < F.month("appr")) | ((F.month(c) == F.month("appr")) & (F.dayofmonth(c) < F.dayofmonth("appr")))
        years = F.year(c) - F.year("appr") - F.when(before, 1).otherwise(0)
        return F.when(F.col(c) >= F.col("appr"), years.cast("int"))

    hist = (d.select("program", "fiscal_year", years_to("pif").alias("k_pif"), years_to("co").alias("k_co"))
            .groupBy("program", "fiscal_year", "k_pif", "k_co").agg(F.count("*").alias("n")))
    totals = hist.groupBy("program", "fiscal_year").agg(F.sum("n").alias("n_loans"))
    asof_year = F.year(F.lit(asof).cast("date"))
    grid = totals.select("program", "fiscal_year", "n_loans",
                         F.explode(F.sequence(F.lit(0), F.greatest(asof_year - F.col("fiscal_year") + 1, F.lit(0))))
                         .alias("years_since_approval"))
    # only years that the vintage's last loan, of 30 September, has completed
    complete = F.make_date(F.col("fiscal_year") + F.col("years_since_approval") + 1, F.lit(9), F.lit(30))
    grid = grid.filter(complete <= F.lit(asof).cast("date"))
    pif = hist.filter(F.col("k_pif").isNotNull()).groupBy("program", "fiscal_year", F.col("k_pif").alias("k")) \
        .agg(F.sum("n").alias("n_pif"))
    co = hist.filter(F.col("k_co").isNotNull()).groupBy("program", "fiscal_year", F.col("k_co").alias("k")) \
        .agg(F.sum("n").alias("n_co"))
    def attach(left: DataFrame, right: DataFrame, value: str) -> DataFrame:
        # a missing program is a vintage of its own: match it null-safely
        r = right.select(F.col("program").alias("_p"), F.col("fiscal_year").alias("_y"), F.col("k").alias("_k"), value)
        cond = (left.program.eqNullSafe(r._p) & (left.fiscal_year == r._y) & (left.years_since_approval == r._k))
        return left.join(r, cond, "left").drop("_p", "_y", "_k")

    j = attach(attach(grid, pif, "n_pif"), co, "n_co")
    w = (Window.partitionBy("program", "fiscal_year").orderBy("years_since_approval")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return j.select("program", F.col("fiscal_year").cast("int"), F.col("years_since_approval").cast("int"),
                    F.col("n_loans").cast("bigint"),
                    (F.sum(F.coalesce("n_pif", F.lit(0))).over(w) / F.col("n_loans")).alias("share_paid_in_full"),
                    (F.sum(F.coalesce("n_co", F.lit(0))).over(w) / F.col("n_loans")).alias("share_charged_off"))


def lender_charge_off_rates(staged: DataFrame, clusters: DataFrame) -> DataFrame:
    """Charge-off rate per lender (name variants merged into clusters) and approval fiscal year.

    ``staged`` needs the raw ``grosschargeoffamount`` cell (``stage_loans(extra=...)``).
    One row per lender and fiscal year with loans: n_loans, n_chargeoff, chargeoff_rate and
    amount_rate (charged-off amount over approved amount; null when nothing was approved).
    """
    names = clusters.groupBy(F.trim("raw_name").alias("_raw")).agg(F.min("cluster").alias("cluster"))
    loans = (staged.filter(F.col("lender").isNotNull() & F.col("approvaldate").isNotNull())
             .join(names, F.col("lender") == F.col("_raw"), "left")
             .select(F.coalesce("cluster", T.lender_key("lender")).alias("lender"),
                     T.fiscal_year("approvaldate").alias("fiscal_year"),
                     (F.upper("loanstatus") == "CHGOFF").alias("co"),
                     T.parse_amount("grosschargeoffamount").alias("gco"), F.col("grossapproval").alias("ga")))
    agg = (loans.groupBy("lender", "fiscal_year")
           .agg(F.count("*").alias("n_loans"), F.count_if(F.coalesce("co", F.lit(False))).alias("n_chargeoff"),
                F.sum("gco").alias("gco"), F.sum("ga").alias("ga")))
    return agg.select("lender", F.col("fiscal_year").cast("int"), "n_loans", "n_chargeoff",
                      (F.col("n_chargeoff") / F.col("n_loans")).alias("chargeoff_rate"),
                      _ratio(F.coalesce("gco", F.lit(0)), F.col("ga")).alias("amount_rate"))
