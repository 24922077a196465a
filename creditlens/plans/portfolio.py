"""Loan portfolio views: exposure per borrower, macro context, open loans by month, market overview.

Views that want the current portfolio read the newest snapshot of each dataset. Loans are
aggregated before any window or join, so windows only span months, dates or bounded groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import keys as K
from creditlens.functions import text as T
from creditlens.plans.marts import MONEY, latest_state_formation
from creditlens.plans.staging import loan_dates

# Columns of staged indicators, each named after its series in lower case.
MACRO_SERIES = ["FEDFUNDS", "DGS10", "UNRATE", "GDP", "CPIAUCSL", "BUSLOANS", "DRTSCILM", "RECPROUSM156N"]
# Loan columns that only files of the other program may fill, in file order.
FOREIGN_TO_504 = ["bank_name", "bankstate", "sbaguaranteedapproval", "initialinterestrate"]
FOREIGN_TO_7A = ["cdc_name", "cdc_state", "thirdpartylender_name", "thirdpartydollars"]


def newest_snapshots(staged: DataFrame) -> DataFrame:
    """Staged loans of each dataset's newest snapshot (greatest as-of date, then pull date)."""
    newest = staged.groupBy("dataset").agg(F.max(F.struct("asof", "run_date")).alias("s"))
    newest = newest.select("dataset", F.col("s.asof").alias("asof"), F.col("s.run_date").alias("run_date"))
    return staged.join(F.broadcast(newest), ["dataset", "asof", "run_date"], "left_semi")


def _amount(condition: Column | None = None) -> Column:
    value = F.col("grossapproval") if condition is None else F.when(condition, F.col("grossapproval"))
    return F.coalesce(F.sum(value).cast(MONEY), F.lit(0).cast(MONEY))


def _total(c: str) -> Column:
    return F.sum(c).cast(MONEY).alias(c)


def borrower_exposure(staged: DataFrame, entities: DataFrame) -> DataFrame:
    """What each borrower holds over all programs and lenders, in the newest snapshots.

    ``entities`` names the entity of each (object_key, record_no). Loans are summed per entity and
    lender first, so that distinct lenders need no second copy of the rows.
    """
    status = F.upper(F.trim("loanstatus"))
    active = status.isin("EXEMPT", "COMMIT")
    # repeated rows share their key: each is counted once for itself
    entities = entities.groupBy("object_key", "record_no").agg(F.min("entity").alias("entity"))
    per_lender = (newest_snapshots(staged).join(entities, ["object_key", "record_no"])
                  .groupBy("entity", T.lender_key("lender").alias("lender"))
                  .agg(F.count("*").alias("n_loans"), _amount().alias("amount"),
                       F.count_if(active).alias("n_active"), _amount(active).alias("active_amount"),
                       F.count_if(status == "CHGOFF").alias("n_charged_off"),
                       F.min("approvaldate").alias("first_approval"), F.max("approvaldate").alias("last_approval")))
    return per_lender.groupBy("entity").agg(
        F.sum("n_loans").alias("n_loans"), _total("amount"), F.sum("n_active").alias("n_active"),
        _total("active_amount"), F.sum("n_charged_off").alias("n_charged_off"), F.count("lender").alias("n_lenders"),
        F.min("first_approval").alias("first_approval"), F.max("last_approval").alias("last_approval"))


def loan_macro_context(loan_records: DataFrame, current: DataFrame) -> DataFrame:
    """Every loan record with the indicators in force on its approval date.

    The latest observation on or before a date is found once for each distinct approval date;
    loans then join that table of dates by equality.
    """
    loans = loan_records.select("object_key", "record_no", loan_dates("approvaldate").alias("approvaldate"))
    series = F.explode(F.array(*[F.lit(s) for s in MACRO_SERIES])).alias("series_id")
    days = loans.filter("approvaldate is not null").select(F.col("approvaldate").alias("day")).distinct()
    wanted = days.select(series, "day", F.lit(None).cast("double").alias("value"), F.lit(True).alias("wanted"))
    seen = (current.filter(F.col("value").isNotNull() & F.col("series_id").isin(MACRO_SERIES))
            .select("series_id", F.col("obs_date").alias("day"), F.col("value").cast("double"), F.lit(False).alias("wanted")))
    merged = wanted.unionByName(seen).groupBy("series_id", "day").agg(
        F.max("value").alias("value"), F.bool_or("wanted").alias("wanted"))
    until = Window.partitionBy("series_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = merged.select("series_id", "day", "wanted", F.last("value", ignorenulls=True).over(until).alias("value"))
    context = in_force.filter("wanted").groupBy(F.col("day").alias("approvaldate")).agg(
        *[F.max(F.when(F.col("series_id") == s, F.col("value"))).alias(s.lower()) for s in MACRO_SERIES])
    return loans.join(context, "approvaldate", "left").select(
        "object_key", "record_no", "approvaldate", *[s.lower() for s in MACRO_SERIES])


def portfolio_performance_monthly(staged: DataFrame, panel: DataFrame) -> DataFrame:
    """Open, charged-off and paid-off loans per program and month, with that month's rates.

    ``staged`` carries the raw cells paidinfulldate and chargeoffdate; ``panel`` has month, series_id
    and value. A loan is open from the month after its approval to the month in which it ends, so
    running sums over monthly changes give the open loans.
    """
    newest = newest_snapshots(staged)
    last = newest.agg(F.trunc(F.max("asof"), "month").alias("last"))  # one row
    status = F.upper(F.trim("loanstatus"))
    ended = (F.when(status == "CHGOFF", loan_dates("chargeoffdate"))
             .when(status == "PIF", loan_dates("paidinfulldate")))
    loans = (newest.filter(F.col("approvaldate").isNotNull() & status.isin("EXEMPT", "CHGOFF", "PIF"))
             .select("program", status.alias("status"), F.trunc("approvaldate", "month").alias("start"),
                     F.trunc(ended, "month").alias("end"))
             .filter((F.col("status") == "EXEMPT") | F.col("end").isNotNull())
             .groupBy("program", "status", "start", "end").agg(F.count("*").alias("n")))
    was_open = F.col("end").isNull() | (F.col("end") > F.col("start"))
    none = F.lit(0).cast("long")

    def change(month: Column, opened=none, charged=none, paid=none) -> Column:
        return F.struct(month.alias("month"), opened.alias("opened"), charged.alias("charged"), paid.alias("paid"))

    n = F.col("n")
    changes = loans.filter(was_open).select("program", F.inline(F.array_compact(F.array(
        change(F.add_months("start", 1), opened=n),
        F.when(F.col("end").isNotNull(), change(F.col("end"), charged=F.when(F.col("status") == "CHGOFF", n).otherwise(0),
                                                paid=F.when(F.col("status") == "PIF", n).otherwise(0))),
        F.when(F.col("end").isNotNull(), change(F.add_months("end", 1), opened=-n))))))
    months = (loans.groupBy("program").agg(F.min("start").alias("first")).join(F.broadcast(last), F.col("first") <= F.col("last"))
              .select("program", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"),
                      none.alias("opened"), none.alias("charged"), none.alias("paid"), F.lit(True).alias("shown")))
    by_month = (months.unionByName(changes.withColumn("shown", F.lit(False))).groupBy("program", "month")
                .agg(F.sum("opened").alias("opened"), F.sum("charged").alias("n_charged_off"),
                     F.sum("paid").alias("n_paid_off"), F.bool_or("shown").alias("shown")))
    until = Window.partitionBy("program").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rates = panel.groupBy("month").agg(*[F.max(F.when(F.col("series_id") == s, F.col("value"))).alias(s.lower())
                                         for s in ("FEDFUNDS", "UNRATE")])
    return (by_month.withColumn("n_open", F.sum("opened").over(until)).filter("shown").join(rates, "month", "left")
            .select("program", "month", "n_open", "n_charged_off", "n_paid_off",
                    F.try_divide("n_charged_off", "n_open").alias("charge_off_rate"), "fedfunds", "unrate"))


def stage_program_columns(loan_records: DataFrame) -> DataFrame:
    """Typed guarantee, rate, term, third-party and outcome columns, with the rules each record breaks.

    ``violations`` lists failed casts, then cells that only the other program may fill, then a
    missing lender.
    """
    is7a = F.col("object_key").startswith("sba-7a-raw/")
    typed = [  # (column, source cell, value)
        ("guaranteed", "sbaguaranteedapproval", T.parse_amount("sbaguaranteedapproval")),
        ("third_party", "thirdpartydollars", T.parse_amount("thirdpartydollars")),
        ("charged_off", "grosschargeoffamount", T.parse_amount("grosschargeoffamount")),
        ("interest_rate", "initialinterestrate", T.parse_double("initialinterestrate")),
        ("term_months", "terminmonths", T.parse_integer("terminmonths").try_cast("int")),
        ("paid_date", "paidinfulldate", loan_dates("paidinfulldate")),
        ("charge_off_date", "chargeoffdate", loan_dates("chargeoffdate"))]

    def filled(c: str) -> Column:
        return T.blank_to_null(c).isNotNull()

    found = [F.when(filled(source) & value.isNull(), F.lit(f"cast_{source}")) for _, source, value in typed]
    found += [F.when(~is7a & filled(c), F.lit(f"foreign_{c}")) for c in FOREIGN_TO_504]
    found += [F.when(is7a & filled(c), F.lit(f"foreign_{c}")) for c in FOREIGN_TO_7A]
    found.append(F.when(~F.when(is7a, filled("bank_name")).otherwise(filled("cdc_name")), F.lit("missing_lender")))
    return loan_records.select("object_key", "record_no", *[value.alias(name) for name, _, value in typed],
                               F.array_compact(F.array(*found)).alias("violations"))


def violation_counts(typed: DataFrame) -> DataFrame:
    """Number of violations per program prefix and kind."""
    return (typed.select(K.loan_prefix().alias("prefix"), F.explode("violations").alias("violation"))
            .groupBy("prefix", "violation").agg(F.count("*").alias("n_violations")))


def _growth(current: str, prior: str) -> Column:
    return F.try_divide(F.col(current), F.col(prior)) - 1


def state_market_overview(staged: DataFrame, weekly: DataFrame, geo: DataFrame, asof: dt.date) -> DataFrame:
    """One row per state: lending and business formation in the 12 months up to ``asof``, and their growth.

    ``staged`` holds one snapshot. Loans are summed once per state, sector and lender.
    """
    end = F.date_add(F.lit(asof), 1)
    start, before = F.add_months(end, -12), F.add_months(end, -24)

    def current(c: str) -> Column:
        return (F.col(c) >= start) & (F.col(c) < end)

    def prior(c: str) -> Column:
        return (F.col(c) >= before) & (F.col(c) < start)

    sums = (staged.filter((F.col("approvaldate") >= before) & (F.col("approvaldate") < end))
            .groupBy(F.col("borrstate").alias("state"), "sector", T.lender_key("lender").alias("lender"))
            .agg(F.count_if(current("approvaldate")).alias("n"), F.count_if(prior("approvaldate")).alias("n_prior"),
                 _amount(current("approvaldate")).alias("amount")))
    loans = sums.groupBy("state").agg(F.sum("n").alias("n_loans"), F.sum("n_prior").alias("n_prior"), _total("amount"))

    def leader(c: str) -> DataFrame:
        totals = sums.filter((F.col("n") > 0) & F.col(c).isNotNull()).groupBy("state", c).agg(_total("amount"))
        return totals.groupBy("state").agg(F.min(F.struct(-F.col("amount"), F.col(c)))[c].alias(f"top_{c}"))

    apps = latest_state_formation(weekly).groupBy("state").agg(
        F.sum(F.when(current("week_start"), F.col("applications"))).alias("applications"),
        F.sum(F.when(prior("week_start"), F.col("applications"))).alias("apps_prior"))
    zero = F.lit(0).cast("long")
    return (geo.filter("state is not null").select("state").distinct()
            .join(loans, "state", "left").join(apps, "state", "left")
            .join(leader("sector"), "state", "left").join(leader("lender"), "state", "left")
            .withColumn("n_loans", F.coalesce("n_loans", zero)).withColumn("applications", F.coalesce("applications", zero))
            .select("state", "n_loans", F.coalesce("amount", F.lit(0).cast(MONEY)).alias("amount"),
                    _growth("n_loans", "n_prior").alias("loan_growth"), F.col("applications").cast("long"),
                    _growth("applications", "apps_prior").alias("app_growth"), "top_sector", "top_lender"))


def failed_pull_causes(verdicts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Whether extraction, landing or content is to blame for each dataset that failed on a pull day.

    ``verdicts`` has source, dataset, run_date, passed and reason of every audited dataset and day;
    only days with an attempt on any dataset of the source are pull days. ``attempts`` holds
    attempts on catalog datasets, with the catalog's source.
    """
    days = attempts.select("source", "run_date").distinct()
    tried = attempts.groupBy("dataset", "run_date").agg(
        F.count("*").alias("n_attempts"),
        F.max(F.struct("started_at", "attempt_id", "error"))["error"].alias("last_error"))
    cause = (F.when(~F.col("reason").isin("missing", "file_exists"), "content")
             .when(F.col("n_attempts") == 0, "not_attempted")
             .when(F.col("last_error").isNotNull(), "extraction").otherwise("landing"))
    return (verdicts.filter(~F.col("passed")).join(days, ["source", "run_date"], "left_semi")
            .join(tried, ["dataset", "run_date"], "left")
            .withColumn("n_attempts", F.coalesce("n_attempts", F.lit(0).cast("long")))
            .select("source", "dataset", "run_date", "reason", "n_attempts", "last_error", cause.alias("cause")))
