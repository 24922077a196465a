"""Typed staging of raw landing records: loans, series observations and weekly formation.

All staging is row-local projection (no shuffle) except where a small lookup
is joined: the week-date table of the same pull, broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions import keys as K
from creditlens.functions import text as T
from creditlens.plans import series as S
from creditlens.session import sized_broadcast

SEVEN_A_DATE = "MM/dd/yyyy"
FIVE_O_FOUR_DATE = "yyyy-MM-dd"
ACCEPTED_STATUS = ["PIF", "CHGOFF", "EXEMPT", "COMMIT", "CANCLD"]
# Column rules of the staged loan table, in reporting order.
LOAN_RULES = [
    "not_null_approvaldate", "not_null_grossapproval", "not_null_borrstate",
    "accepted_loanstatus", "range_grossapproval", "range_jobssupported",
    "pattern_borrzip", "pattern_naicscode", "disbursed_after_approval",
]


def _iso(d) -> str:
    return d.isoformat() if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)).isoformat()


def pulls_condition(loan_records: DataFrame, pulls) -> Column:
    """Rows of the given (asof, run_date) pulls.

    The key text test is pushed into the Parquet scan; when the raw table is
    stored partitioned by ``asof`` and ``run_date`` the same pulls also prune
    partitions, so only their files are listed and read.
    """
    partitioned = {"asof", "run_date"} <= set(loan_records.columns)
    cond = None
    for asof, run_date in sorted({(_iso(a), _iso(r)) for a, r in pulls}):
        c = F.col("object_key").contains(f"/asof={asof}/run_date={run_date}/")
        if partitioned:
            c = c & (F.col("asof") == F.lit(asof).cast("date")) & (F.col("run_date") == F.lit(run_date).cast("date"))
        cond = c if cond is None else cond | c
    return cond if cond is not None else F.lit(False)


def loan_snapshot(loan_records: DataFrame, asof, run_date) -> DataFrame:
    """Records of one release pull (see :func:`pulls_condition`)."""
    return loan_records.filter(pulls_condition(loan_records, [(asof, run_date)]))


def in_newest_snapshots(loan_records: DataFrame) -> Column:
    """Whether an object_key belongs to its dataset's newest snapshot (greatest as-of date, then pull date).

    Which snapshots those are is read from the keys alone; the condition then filters in the scan.
    """
    keys = loan_records.groupBy(K.loan_dataset().alias("dataset")).agg(F.max(F.struct(K.loan_asof(), K.loan_run_date())).alias("s"))
    newest = [F.col("object_key").contains(f"/dataset={r.dataset}/asof={r.s[0]}/run_date={r.s[1]}/")
              for r in keys.filter("dataset is not null").collect()]  # one for each dataset
    return reduce(Column.__or__, newest, F.lit(False))


def newest_records(loan_records: DataFrame) -> DataFrame:
    """Raw records of each dataset's newest snapshot."""
    return loan_records.filter(in_newest_snapshots(loan_records))


def loan_dates(c, key="object_key") -> Column:
    """Loan dates: MM/dd/yyyy in 7(a) files, yyyy-MM-dd in 504 files."""
    is7a = F.col(key).startswith("sba-7a-raw/")
    return F.when(is7a, T.parse_date(c, SEVEN_A_DATE)).otherwise(T.parse_date(c, FIVE_O_FOUR_DATE))


def stage_loans(loan_records: DataFrame, extra=()) -> DataFrame:
    """One typed row per loan record over both programs.

    Text columns are trimmed (state and program upper-cased), blanks become
    null, lender is the bank (7(a)) or CDC (504) name, sector is the two-digit
    prefix of a six-digit industry code, and ``cast_errors`` names the typed
    columns whose non-blank text failed to parse. Raw cells named in ``extra``
    are carried along unchanged (for model features).
    """
    is7a = F.col("object_key").startswith("sba-7a-raw/")
    typed = ["grossapproval", "approvaldate", "firstdisbursementdate", "jobssupported"]
    # what several columns use is a column of its own first, so that it is parsed once for each record
    texts = loan_records.select("*", K.loan_folder().alias("_folder"), T.amount_text("grossapproval").alias("_amount"))
    parsed = texts.select("*", T.parse_decimal_text("_amount").alias("_grossapproval"),
                          loan_dates("approvaldate").alias("_approvaldate"),
                          loan_dates("firstdisbursementdate").alias("_firstdisbursementdate"),
                          T.parse_integer("jobssupported").alias("_jobssupported"))
    naics = T.blank_to_null("naicscode")
    errors = F.array_compact(F.array(*[
        F.when(T.blank_to_null(name).isNotNull() & F.col(f"_{name}").isNull(), F.lit(name)) for name in typed]))
    return parsed.select(
        "object_key", "record_no",
        K.loan_folder_value("_folder", "dataset").alias("dataset"),
        K.loan_folder_value("_folder", "asof").cast("date").alias("asof"),
        K.loan_folder_value("_folder", "run_date").cast("date").alias("run_date"),
        T.upper_trim("program").alias("program"),
        T.blank_to_null("borrname").alias("borrname"),
        T.upper_trim("borrstate").alias("borrstate"),
        T.blank_to_null("borrzip").alias("borrzip"),
        T.upper_trim("projectstate").alias("projectstate"),
        T.blank_to_null("projectcounty").alias("projectcounty"),
        naics.alias("naicscode"),
        T.sector_of(naics).alias("sector"),
        T.blank_to_null(F.when(is7a, F.col("bank_name")).otherwise(F.col("cdc_name"))).alias("lender"),
        *[F.col(f"_{name}").alias(name) for name in typed],
        T.blank_to_null("loanstatus").alias("loanstatus"),
        errors.alias("cast_errors"),
        *extra,
    )


def loan_csv_scan(loan_records: DataFrame) -> DataFrame:
    """Loan records with program, fiscal range, as-of and pull date taken from the key."""
    ds = K.loan_dataset()
    fy = F.regexp_extract(ds, r"fy([0-9]{4})_(fy([0-9]{4})|present)$", 1)
    fy_last = F.regexp_extract(ds, r"fy([0-9]{4})_(fy([0-9]{4})|present)$", 3)
    prefix = K.loan_prefix()
    return loan_records.select(
        "object_key", "record_no", ds.alias("dataset"),
        F.when(prefix == "sba-7a-raw", "7A").when(prefix == "sba-504-raw", "504").alias("program_group"),
        F.when(fy != "", fy.cast("int")).alias("fy_first"),
        F.when(fy_last != "", fy_last.cast("int")).alias("fy_last"),
        K.loan_asof().alias("asof"), K.loan_run_date().alias("run_date"),
        "borrname", "grossapproval")


# ---------------------------------------------------------------- column rules

def _rule_columns(staged: DataFrame) -> list[tuple[str, Column, Column]]:
    """(rule, applies, violated) per rule; nulls only count under the not-null rules."""
    g, j = F.col("grossapproval"), F.col("jobssupported")
    a, d = F.col("approvaldate"), F.col("firstdisbursementdate")
    return [
        ("not_null_approvaldate", F.lit(True), a.isNull()),
        ("not_null_grossapproval", F.lit(True), g.isNull()),
        ("not_null_borrstate", F.lit(True), F.col("borrstate").isNull()),
        ("accepted_loanstatus", F.col("loanstatus").isNotNull(), ~F.col("loanstatus").isin(*ACCEPTED_STATUS)),
        ("range_grossapproval", g.isNotNull(), g <= 0),
        ("range_jobssupported", j.isNotNull(), ~j.between(0, 5000)),
        ("pattern_borrzip", F.col("borrzip").isNotNull(), ~F.col("borrzip").rlike(T.ZIP_PATTERN)),
        ("pattern_naicscode", F.col("naicscode").isNotNull(), ~F.col("naicscode").rlike(T.NAICS_PATTERN)),
        ("disbursed_after_approval", a.isNotNull() & d.isNotNull(), d < a),
    ]


def loan_column_constraints(staged: DataFrame) -> DataFrame:
    """Rows checked and violations per program and rule, in one pass and one small shuffle."""
    aggs = []
    for name, applies, violated in _rule_columns(staged):
        aggs.append(F.count_if(applies).alias(f"{name}__checked"))
        aggs.append(F.count_if(applies & F.coalesce(violated, F.lit(False))).alias(f"{name}__violations"))
    wide = staged.groupBy("program").agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__checked`, `{n}__violations`" for n in LOAN_RULES)
    return wide.selectExpr("program", f"stack({len(LOAN_RULES)}, {stack}) as (rule, n_checked, n_violations)") \
        .select("program", "rule", F.col("n_checked").cast("bigint"), F.col("n_violations").cast("bigint"))


def loan_quarantine_reasons(staged: DataFrame) -> DataFrame:
    """Staged loans with ``reasons``: cast errors (``cast_<column>``) then failed rules in order."""
    failed = [F.when(applies & F.coalesce(violated, F.lit(False)), F.lit(name))
              for name, applies, violated in _rule_columns(staged)]
    casts = F.transform("cast_errors", lambda c: F.concat(F.lit("cast_"), c))
    return staged.withColumn("reasons", F.concat(casts, F.array_compact(F.array(*failed))))


# ---------------------------------------------------------------- series

def stage_series(series_docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One long table of dated FRED and BLS observations of catalog series.

    Columns: source, series_id (catalog id), obs_date, value (finite decimals
    only), run_date, plus object_key and position (document order) for lineage.
    """
    fred = S.fred_observations(series_docs).select("object_key", F.col("obs_no").alias("entry_no"),
                                                   "obs_date", "value")
    bls = S.bls_monthly_observations(series_docs).select("object_key", "entry_no", "obs_date", "value")
    cat = sized_broadcast(S.catalog_ids(catalog).select("key_id", "dataset", "cat_source"))
    obs = fred.unionByName(bls).filter(F.col("obs_date").isNotNull())
    obs = obs.select("*", K.key_source().alias("source"), K.series_key_id().alias("key_id"),
                     K.series_run_date().alias("run_date"))
    return (obs.join(cat, (obs.key_id == cat.key_id) & (obs.source == cat.cat_source), "inner")
            .select("source", F.col("dataset").alias("series_id"), "obs_date",
                    T.parse_double("value").alias("value"), "run_date", "object_key", "entry_no"))


# ---------------------------------------------------------------- formation

FORMATION_LEVELS = {
    "bfs_us_apps_weekly_nsa": "us",
    "bfs_region_apps_weekly_nsa": "region",
    "bfs_state_apps_weekly_nsa": "state",
}


def formation_csv_scan(formation_records: DataFrame, formation_weeks: DataFrame) -> DataFrame:
    """Non-blank records of every formation file with dataset and pull date from the key."""
    facts = formation_records.select(
        "object_key", "record_no", "week_id", "geo", "applications",
        F.lit(None).cast("string").alias("week_start"), F.lit(None).cast("string").alias("week_end"))
    weeks = formation_weeks.select(
        "object_key", "record_no", "week_id", F.lit(None).cast("string").alias("geo"),
        F.lit(None).cast("string").alias("applications"), "week_start", "week_end")
    recs = facts.unionByName(weeks)
    blank = (F.col("week_id").isNull() & F.col("geo").isNull() & F.col("applications").isNull()
             & F.col("week_start").isNull() & F.col("week_end").isNull())
    return recs.filter(~blank).select(
        K.census_stem().alias("dataset"), K.census_run_date().alias("run_date"), "record_no",
        "week_id", "geo", "applications", "week_start", "week_end")


def formation_week_dates(formation_weeks: DataFrame) -> DataFrame:
    """Week id to start date per pull (one row per pull and week id)."""
    start = F.coalesce(T.parse_date("week_start", "MM/dd/yyyy"), T.parse_date("week_start", "yyyy-MM-dd"))
    return (formation_weeks
            .select(K.census_run_date().alias("run_date"), F.trim("week_id").alias("week_id"),
                    start.alias("week_start"))
            .filter(F.col("week_id").isNotNull())
            .groupBy("run_date", "week_id").agg(F.min("week_start").alias("week_start")))


def stage_formation_weekly(formation_records: DataFrame, formation_weeks: DataFrame) -> DataFrame:
    """National, region and state weekly applications stacked with a level column.

    Week ids resolve to dates through the date table of the same pull (null
    when unmatched); counts lose grouping commas and suppressed or non-numeric
    text becomes null. Repeated records are kept.
    """
    stem = K.census_stem()
    level = F.create_map(*[x for kv in FORMATION_LEVELS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])[stem]
    blank = F.col("week_id").isNull() & F.col("geo").isNull() & F.col("applications").isNull()
    recs = (formation_records.filter(~blank)
            .select(K.census_run_date().alias("run_date"), level.alias("geo_level"),
                    "geo", F.trim("week_id").alias("week_id"), "applications")
            .filter(F.col("geo_level").isNotNull()))
    geo = (F.when(F.col("geo_level") == "state", T.upper_trim("geo"))
           .when(F.col("geo_level") == "region", T.blank_to_null("geo")))
    apps = F.regexp_replace(F.trim("applications"), ",", "")
    apps = F.when(apps.rlike(r"^[0-9]+$"), apps.try_cast("bigint"))
    weeks = sized_broadcast(formation_week_dates(formation_weeks))
    return (recs.join(weeks, ["run_date", "week_id"], "left")
            .select("run_date", "geo_level", geo.alias("geo"), "week_id", "week_start",
                    apps.alias("applications")))
