"""Landing audits: inventory, expected keys and the four data-quality suites.

The audits treat the catalog, the store listing and the check results as
tables, so one job audits any number of datasets over any number of run
dates. Expected keys come from the (small) catalog exploded over the run dates;
everything landed is joined to them by key, and every expected key yields a
verdict row, present or not.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import keys as K
from creditlens.functions.csvtext import csv_cells, decoded_text, has_line_feed, header_line_text
from creditlens.plans import series as S
from creditlens.plans.staging import pulls_condition
from creditlens.session import sized_broadcast
from creditlens.sources.tables import LOAN_CELLS, REQUIRED_LOAN_COLUMNS

MIB = 1048576.0
MIN_FORMATION_CHARS = 100


def dates_column(run_dates: Iterable) -> Column:
    """An array<date> literal of the given run dates."""
    values = [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in run_dates]
    if not values:
        return F.array().cast("array<date>")
    return F.array(*[F.lit(v) for v in values])


def _explode_dates(df: DataFrame, run_dates: Iterable) -> DataFrame:
    return df.withColumn("run_date", F.explode(dates_column(run_dates)))


def is_loan_dataset(catalog_prefix="prefix") -> Column:
    return F.col(catalog_prefix).isin(*K.LOAN_PREFIXES)


def audited_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows the audits cover: every dataset except the loan data dictionary."""
    return catalog.filter((F.col("source") != "sba") | is_loan_dataset())


# ---------------------------------------------------------------- inventory

def landing_inventory(landed_objects: DataFrame, series_docs: DataFrame) -> DataFrame:
    """Every landed object with source, dataset, dates and byte length; contents are not read.

    Series documents are sized by the UTF-8 length of their text.
    """
    files = landed_objects.select("object_key", F.col("size_bytes").alias("length"))
    docs = series_docs.select("object_key", F.octet_length("body").cast("bigint").alias("length"))
    return (files.unionByName(docs)
            .select("object_key",
                    K.key_source().alias("source"),
                    K.key_dataset().alias("dataset"),
                    K.key_asof().alias("asof"),
                    K.key_run_date().alias("run_date"),
                    F.coalesce(F.col("length"), F.lit(0)).cast("bigint").alias("length")))


def snapshot_for_date(inventory: DataFrame, run_dates: Iterable, asof) -> DataFrame:
    """Exactly the objects of the given run dates (and, for loans, as-of date); no fallback."""
    asof_lit = F.lit(asof).cast("date")
    loan = K.is_loan_key()
    keep = (F.array_contains(dates_column(run_dates), F.col("run_date"))
            & (~loan | (F.col("asof") == asof_lit)))
    return inventory.filter(keep).select("object_key", "source", "dataset", "run_date", "length")


def expected_keys(catalog: DataFrame, run_dates: Iterable, asof) -> DataFrame:
    """The object key (or, for loans, the snapshot folder) each dataset should have per run date."""
    cat = _explode_dates(audited_catalog(catalog).select("source", "dataset", "prefix"), run_dates)
    key = (F.when(F.col("source").isin("fred", "bls"), K.series_key("prefix", "dataset", "run_date"))
           .when(F.col("source") == "census", K.census_key("prefix", "dataset", "run_date"))
           .otherwise(K.loan_snapshot_folder("prefix", "dataset", F.lit(asof).cast("date"), "run_date")))
    return cat.select("source", "dataset", "run_date", key.alias("expected_key"))


def _listing_keys(inventory: DataFrame) -> DataFrame:
    """Match keys of the listing: the key itself, or the snapshot folder for loan parts."""
    folder = F.regexp_extract("object_key", r"^(.*/run_date=[^/]+/)", 1)
    return (inventory.select(F.when(K.is_loan_key() & (folder != ""), folder)
                             .otherwise(F.col("object_key")).alias("expected_key"))
            .distinct())


def missing_snapshots(expected: DataFrame, inventory: DataFrame) -> DataFrame:
    """Expected snapshots with no landed object (zero-byte objects count as present)."""
    return expected.join(_listing_keys(inventory), "expected_key", "left_anti") \
        .select("source", "dataset", "run_date", "expected_key")


def catalog_landing_drift(inventory: DataFrame, catalog: DataFrame, first_date, last_date) -> DataFrame:
    """Landed datasets missing from the catalog and catalog datasets never landed in the range.

    Series ids compare case-insensitively, file stems exactly.
    """
    in_range = inventory.filter(F.col("run_date").between(F.lit(first_date).cast("date"),
                                                          F.lit(last_date).cast("date")))
    series = F.col("source").isin("fred", "bls")
    landed = (in_range.withColumn("match", F.when(series, F.lower("dataset")).otherwise(F.col("dataset")))
              .groupBy("source", "match")
              .agg(F.min("dataset").alias("landed_dataset"), F.count("*").alias("n_objects")))
    cat = catalog.select("source", "dataset",
                         F.when(series, F.lower("dataset")).otherwise(F.col("dataset")).alias("match"))
    joined = landed.join(cat, ["source", "match"], "full")
    return (joined.filter(F.col("dataset").isNull() | F.col("landed_dataset").isNull())
            .select("source",
                    F.coalesce("dataset", "landed_dataset").alias("dataset"),
                    F.when(F.col("dataset").isNull(), F.lit("uncatalogued"))
                    .otherwise(F.lit("never_landed")).alias("kind"),
                    F.coalesce("n_objects", F.lit(0)).cast("bigint").alias("n_objects")))


# ---------------------------------------------------------------- series audits

def _series_expected(catalog: DataFrame, source: str, run_dates: Iterable) -> DataFrame:
    cat = catalog.filter(F.col("source") == source).select("dataset", "prefix", "max_age_days", "position")
    return (_explode_dates(cat, run_dates)
            .withColumn("object_key", K.series_key("prefix", "dataset", "run_date")))


def _matched_documents(series_docs: DataFrame, expected: DataFrame, source: str) -> DataFrame:
    keys = sized_broadcast(expected.select("object_key", "dataset"))
    docs = series_docs.filter(F.col("object_key").startswith(f"{source}-data-raw/"))
    return S.series_documents(docs.join(keys.select("object_key"), "object_key", "left_semi"), source)


def fred_dq_audit(series_docs: DataFrame, catalog: DataFrame, run_dates: Iterable) -> DataFrame:
    """Per FRED catalog series and run date: the first failing check of the landed snapshot.

    Order: missing, invalid_json, malformed (not an object), no_observations,
    id_mismatch, malformed (bad observation date), stale, ok.
    """
    expected = _series_expected(catalog, "fred", run_dates)
    docs = S.fred_document_metrics(_matched_documents(series_docs, expected, "fred"))
    j = expected.join(docs.drop("run_date"), "object_key", "left")
    age = F.datediff("run_date", "latest_date")
    reason = (F.when(F.col("valid_json").isNull(), "missing")
              .when(~F.col("valid_json"), "invalid_json")
              .when(~F.col("is_object"), "malformed")
              .when(~F.col("obs_present"), "no_observations")
              .when(~F.coalesce(F.col("embedded_id") == F.col("dataset"), F.lit(False)), "id_mismatch")
              .when(F.col("bad_date"), "malformed")
              .when(age > F.col("max_age_days"), "stale")
              .otherwise("ok"))
    j = j.withColumn("reason", reason)
    counted = ~F.col("reason").isin("missing", "invalid_json") & F.col("is_object")
    dated = F.col("reason").isin("stale", "ok")
    return j.select(
        "dataset", "run_date", (F.col("reason") == "ok").alias("passed"), "reason",
        F.when(counted, F.col("n_obs")).cast("bigint").alias("n_obs"),
        F.when(dated, F.col("latest_date")).alias("latest_date"),
        F.when(dated, age).cast("int").alias("age_days"),
        F.col("max_age_days").cast("int"), "position")


def bls_dq_audit(series_docs: DataFrame, catalog: DataFrame, run_dates: Iterable) -> DataFrame:
    """Per BLS catalog series and run date: the first failing check of the landed snapshot.

    Order: missing, invalid_json, malformed (not an object), id_mismatch,
    no_observations, malformed (bad period or year), no_monthly, stale, ok.
    """
    expected = _series_expected(catalog, "bls", run_dates)
    docs = S.bls_document_metrics(_matched_documents(series_docs, expected, "bls"))
    j = expected.join(docs.drop("run_date"), "object_key", "left")
    age = F.datediff("run_date", "latest_date")
    reason = (F.when(F.col("valid_json").isNull(), "missing")
              .when(~F.col("valid_json"), "invalid_json")
              .when(~F.col("is_object"), "malformed")
              .when(~F.coalesce(F.col("embedded_id") == F.col("dataset"), F.lit(False)), "id_mismatch")
              .when(~F.col("obs_present"), "no_observations")
              .when(F.col("malformed_entry"), "malformed")
              .when(~F.col("has_monthly"), "no_monthly")
              .when(age > F.col("max_age_days"), "stale")
              .otherwise("ok"))
    j = j.withColumn("reason", reason)
    counted = ~F.col("reason").isin("missing", "invalid_json", "id_mismatch") & F.col("is_object")
    dated = F.col("reason").isin("stale", "ok")
    return j.select(
        "dataset", "run_date", (F.col("reason") == "ok").alias("passed"), "reason",
        F.when(counted, F.col("n_obs")).cast("bigint").alias("n_obs"),
        F.when(dated, F.col("latest_date")).alias("latest_date"),
        F.when(dated, age).cast("int").alias("age_days"),
        F.col("max_age_days").cast("int"), "position")


# ---------------------------------------------------------------- file checks

def csv_headers(landed_objects: DataFrame) -> DataFrame:
    """Header of every landed CSV object: readable, header cells and column count.

    No line feed at all: readable with an empty header. A blank first line
    (after removing a byte-order mark and surrounding white space) is unreadable.
    """
    objs = landed_objects.filter(F.col("object_key").endswith(".csv"))
    lf = has_line_feed("head")
    line = header_line_text("head")
    readable = ~lf | (line != "")
    header = (F.when(~lf, F.array().cast("array<string>"))
              .when(line != "", csv_cells(line)))
    return objs.select("object_key", readable.alias("readable"), header.alias("header"),
                       F.size(header).cast("int").alias("n_columns")) \
        .withColumn("n_columns", F.when(F.col("header").isNotNull(), F.col("n_columns")))


def _required_array() -> Column:
    return F.array(*[F.lit(c) for c in REQUIRED_LOAN_COLUMNS])


def missing_columns(headers: DataFrame) -> DataFrame:
    """Required shared loan columns absent from each readable loan file header, in required order."""
    loans = headers.filter(K.is_loan_key() & F.col("readable"))
    missing = F.filter(_required_array(), lambda r: ~F.array_contains(F.col("header"), r))
    return loans.select("object_key", missing.alias("missing"),
                        (F.size(missing) == 0).alias("schema_ok"))


def _cells_text(cols) -> Column:
    return F.concat_ws("\u0001", *[F.col(c) for c in cols])


def loan_object_line_feeds(loan_records: DataFrame) -> DataFrame:
    """Line feeds after the header line per loan object, counted from its records.

    A record adds one when its line ending holds a line feed, plus one per line
    feed inside its cells.
    """
    cells = _cells_text(LOAN_CELLS)
    in_cells = F.length(cells) - F.length(F.replace(cells, F.lit("\n"), F.lit("")))
    ending = F.when(F.instr("eol", "\n") > 0, 1).otherwise(0)
    return (loan_records.select("object_key", (ending + in_cells).alias("lf"))
            .groupBy("object_key").agg(F.sum("lf").cast("bigint").alias("n_lf")))


def _loan_parts(landed_objects: DataFrame) -> DataFrame:
    lf = has_line_feed("head")
    line = header_line_text("head")
    header = F.when(~lf, F.array().cast("array<string>")).when(line != "", csv_cells(line))
    return (landed_objects.filter(K.is_loan_key())
            .select("object_key", "size_bytes",
                    K.loan_dataset().alias("dataset"), K.loan_asof().alias("asof"),
                    K.loan_run_date().alias("run_date"),
                    (F.col("size_bytes") == 0).alias("empty"),
                    lf.alias("has_lf"),
                    (lf & (line == "")).alias("blank_first"),
                    header.alias("header")))


def newline_row_counts(loan_records: DataFrame, landed_objects: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per loan object: line feeds after its first line feed, and whether its snapshot has enough rows."""
    parts = _loan_parts(landed_objects)
    counts = loan_object_line_feeds(loan_records.join(parts.select("object_key"), "object_key", "left_semi"))
    n = F.when(F.col("empty") | ~F.col("has_lf"), F.lit(0)).otherwise(F.coalesce("n_lf", F.lit(0)))
    per = parts.join(counts, "object_key", "left").withColumn("n_lf_rows", n.cast("bigint"))
    snap = Window.partitionBy("dataset", "asof", "run_date")
    cat = sized_broadcast(catalog.select("dataset", "min_rows"))
    return (per.join(cat, "dataset", "left")
            .select("object_key", "n_lf_rows",
                    (F.sum("n_lf_rows").over(snap) >= F.col("min_rows")).alias("enough")))


def loan_file_audit(landed_objects: DataFrame, loan_records: DataFrame, catalog: DataFrame,
                    run_dates: Iterable, asof) -> DataFrame:
    """Ordered file checks per loan dataset and run date: every check reached is a row.

    1 file_exists, 2 file_size, 3 readable, 4 row_count, 5 schema. An absent
    snapshot stops after 1, an unreadable one after 3; a bad size stops nothing.
    """
    asof = asof if isinstance(asof, dt.date) else dt.date.fromisoformat(str(asof))
    return loan_snapshot_checks(landed_objects, loan_records, catalog, [(asof, d) for d in run_dates])


def loan_snapshot_checks(landed_objects: DataFrame, loan_records: DataFrame, catalog: DataFrame,
                         snapshots: Iterable) -> DataFrame:
    """The checks of :func:`loan_file_audit` for any set of (asof, run_date) pulls in one pass.

    Records are scanned once for all pulls (the key filter reaches the Parquet
    scan); only per-object line-feed counts cross the shuffle.
    """
    pairs = sorted({(a if isinstance(a, dt.date) else dt.date.fromisoformat(str(a)),
                     r if isinstance(r, dt.date) else dt.date.fromisoformat(str(r))) for a, r in snapshots})
    cat = (catalog.filter((F.col("source") == "sba") & is_loan_dataset())
           .select("dataset", "position", "min_rows", "min_mib", "max_mib"))
    pair_col = F.array(*[F.struct(F.lit(a).alias("asof"), F.lit(r).alias("run_date")) for a, r in pairs]) \
        if pairs else F.array().cast("array<struct<asof:date,run_date:date>>")
    expected = cat.select("*", F.inline(pair_col))
    parts = (_loan_parts(landed_objects)
             .filter(F.array_contains(pair_col, F.struct(F.col("asof"), F.col("run_date")))))
    # only pulls that have listed objects can have records: keep the pushed filter short
    listed = {(r.asof, r.run_date) for r in parts.select("asof", "run_date").distinct().collect()}
    records = loan_records.filter(pulls_condition(loan_records, [p for p in pairs if p in listed]))
    counts = loan_object_line_feeds(records)
    parts = (parts.join(counts, "object_key", "left")
             .withColumn("n_lf", F.when(F.col("empty") | ~F.col("has_lf"), 0)
                         .otherwise(F.coalesce("n_lf", F.lit(0))))
             .withColumn("missing", F.filter(_required_array(),
                                             lambda r: ~F.coalesce(F.array_contains(F.col("header"), r), F.lit(False))))
             .withColumn("n_cols", F.size("header")))
    all_empty = F.min(F.col("empty").cast("int")) == 1
    snap = (parts.groupBy("dataset", "asof", "run_date")
            .agg(F.count("*").alias("n_parts"),
                 F.sum("size_bytes").alias("size_bytes"),
                 F.max((~F.col("empty") & F.col("blank_first")).cast("int")).alias("any_blank"),
                 F.sum("n_lf").alias("n_rows"),
                 F.min(F.when(~F.col("empty"), F.col("n_cols"))).alias("n_cols_nonempty"),
                 all_empty.alias("all_empty"),
                 F.flatten(F.collect_list(F.when(~F.col("empty"), F.col("missing")))).alias("missing_any")))
    j = expected.join(snap, ["dataset", "asof", "run_date"], "left")
    exists = F.coalesce(F.col("n_parts"), F.lit(0)) > 0
    size_mib = F.when(exists, F.col("size_bytes") / MIB)
    readable = exists & (F.col("any_blank") == 0)
    missing = (F.when(F.col("all_empty"), _required_array())
               .otherwise(F.filter(_required_array(), lambda r: F.array_contains(F.col("missing_any"), r))))
    n_columns = F.when(F.col("all_empty"), F.lit(0)).otherwise(F.col("n_cols_nonempty"))
    j = j.select("dataset", "asof", "run_date", "position", "min_rows", "min_mib", "max_mib",
                 exists.alias("exists"), size_mib.alias("size_mib"), readable.alias("readable"),
                 F.when(readable, F.col("n_rows")).cast("bigint").alias("n_rows"),
                 F.when(readable, n_columns).cast("int").alias("n_columns"),
                 F.when(readable, missing).alias("missing_columns"))
    def check(order: int, name: str, passed) -> Column:
        return F.struct(F.lit(order).alias("check_order"), F.lit(name).alias("check_name"),
                        F.coalesce(passed, F.lit(False)).alias("passed"))

    checks = F.array(
        check(1, "file_exists", F.col("exists")),
        check(2, "file_size", F.col("size_mib").between(F.col("min_mib"), F.col("max_mib"))),
        check(3, "readable", F.col("readable")),
        check(4, "row_count", F.col("n_rows") >= F.col("min_rows")),
        check(5, "schema", F.size("missing_columns") == 0),
    )
    reached = F.when(~F.col("exists"), 1).when(~F.col("readable"), 3).otherwise(5)
    return (j.select("*", F.inline(F.slice(checks, 1, reached)))
            .select("dataset", "run_date", F.col("check_order").cast("int"), "check_name", "passed",
                    "size_mib", "n_rows", "n_columns", "missing_columns", "position", "asof"))


def check_rollup(checks: DataFrame) -> DataFrame:
    """Per loan snapshot: checks passed, checks run, PASS only if all passed."""
    return (checks.groupBy("dataset", "asof", "run_date")
            .agg(F.count_if("passed").cast("int").alias("n_passed"),
                 F.count("*").cast("int").alias("n_run"),
                 F.first("position").alias("position"))
            .withColumn("status", F.when(F.col("n_passed") == F.col("n_run"), "PASS").otherwise("FAIL"))
            .select("dataset", "run_date", "n_passed", "n_run", "status", "position", "asof"))


# ---------------------------------------------------------------- formation files

def formation_object_records(formation_records: DataFrame, formation_weeks: DataFrame) -> DataFrame:
    """Per formation object (facts and date table): non-blank records and multibyte excess."""
    facts = formation_records.select("object_key", "record_no",
                                     F.array("week_id", "geo", "applications").alias("cells"))
    weeks = formation_weeks.select("object_key", "record_no",
                                   F.array("week_id", "week_start", "week_end").alias("cells"))
    recs = facts.unionByName(weeks)
    text = F.concat_ws("", "cells")
    blank = F.forall("cells", lambda c: c.isNull())
    return (recs.groupBy("object_key")
            .agg(F.count_if(~blank).cast("bigint").alias("n_rows"),
                 F.sum(F.octet_length(text) - F.length(text)).cast("bigint").alias("excess")))


def csv_record_counts(formation_records: DataFrame, formation_weeks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per formation object: non-blank data records, compared with the catalog minimum."""
    per = formation_object_records(formation_records, formation_weeks)
    cat = sized_broadcast(catalog.filter(F.col("source") == "census").select("dataset", "min_rows"))
    return (per.withColumn("dataset", K.census_stem())
            .join(cat, "dataset", "left")
            .select("object_key", "dataset", "n_rows", (F.col("n_rows") >= F.col("min_rows")).alias("enough")))


def _formation_chars(objs: DataFrame, per_object: DataFrame) -> DataFrame:
    """Characters of each formation file: bytes less the multibyte excess of head and cells."""
    head_excess = F.octet_length("head") - F.length(decoded_text("head"))
    return (objs.join(per_object, "object_key", "left")
            .withColumn("n_chars", (F.col("size_bytes") - head_excess
                                    - F.coalesce("excess", F.lit(0))).cast("bigint")))


def size_checks(inventory: DataFrame, landed_objects: DataFrame, formation_records: DataFrame,
                formation_weeks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Loan snapshots by MiB range (parts summed); formation objects by a 100-character minimum."""
    cat = sized_broadcast(catalog.select("dataset", "min_mib", "max_mib"))
    loans = (inventory.filter(K.is_loan_key())
             .groupBy("dataset", "asof", "run_date").agg(F.sum("length").alias("bytes"))
             .join(cat, "dataset", "inner")
             .select("dataset", "run_date", (F.col("bytes") / MIB).alias("size_mib"),
                     F.lit(None).cast("bigint").alias("n_chars"),
                     F.col("min_mib"), F.col("max_mib")))
    loans = loans.withColumn("size_ok", F.coalesce(F.col("size_mib").between(F.col("min_mib"), F.col("max_mib")),
                                                   F.lit(False))).drop("min_mib", "max_mib")
    census_objs = landed_objects.filter(F.col("object_key").startswith("census-data-raw/")) \
        .select("object_key", "size_bytes", "head")
    per = formation_object_records(formation_records, formation_weeks)
    form = (_formation_chars(census_objs, per)
            .select(K.census_stem().alias("dataset"), K.census_run_date().alias("run_date"),
                    (F.col("size_bytes") / MIB).alias("size_mib"), "n_chars")
            .join(cat.select("dataset"), "dataset", "inner")
            .withColumn("size_ok", F.col("n_chars") >= MIN_FORMATION_CHARS))
    return loans.unionByName(form)


def census_dq_audit(landed_objects: DataFrame, formation_records: DataFrame, formation_weeks: DataFrame,
                    catalog: DataFrame, run_dates: Iterable) -> DataFrame:
    """Per formation dataset and run date: landed, large enough, parses, enough data records.

    Order: missing, too_small (<100 characters), parse_error (no header record
    can be read), no_data_rows, too_few_rows, ok.
    """
    cat = catalog.filter(F.col("source") == "census").select("dataset", "prefix", "min_rows", "position")
    expected = (_explode_dates(cat, run_dates)
                .withColumn("object_key", K.census_key("prefix", "dataset", "run_date")))
    keys = sized_broadcast(expected.select("object_key"))
    objs = landed_objects.join(keys, "object_key", "left_semi").select("object_key", "size_bytes", "head")
    recs_f = formation_records.join(keys, "object_key", "left_semi")
    recs_w = formation_weeks.join(keys, "object_key", "left_semi")
    per = formation_object_records(recs_f, recs_w)
    line = header_line_text("head")
    files = (_formation_chars(objs, per)
             .select("object_key", "n_chars", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                     (line != "").alias("parsable"),
                     F.when(line != "", F.size(csv_cells(line))).alias("n_columns")))
    j = expected.join(files, "object_key", "left")
    reason = (F.when(F.col("n_chars").isNull(), "missing")
              .when(F.col("n_chars") < MIN_FORMATION_CHARS, "too_small")
              .when(~F.col("parsable"), "parse_error")
              .when(F.col("n_rows") == 0, "no_data_rows")
              .when(F.col("n_rows") < F.col("min_rows"), "too_few_rows")
              .otherwise("ok"))
    j = j.withColumn("reason", reason)
    parsed = F.col("reason").isin("no_data_rows", "too_few_rows", "ok")
    return j.select("dataset", "run_date", (F.col("reason") == "ok").alias("passed"), "reason",
                    "n_chars",
                    F.when(parsed, F.col("n_rows")).cast("bigint").alias("n_rows"),
                    F.when(parsed, F.col("n_columns")).cast("int").alias("n_columns"),
                    F.col("min_rows").cast("bigint"), "position")


# ---------------------------------------------------------------- roll-ups

def loan_verdicts(checks: DataFrame) -> DataFrame:
    """One verdict per loan snapshot: passed if every check reached passed; reason = first failing check."""
    first_fail = F.min(F.when(~F.col("passed"), F.struct("check_order", "check_name")))
    return (checks.groupBy("dataset", "asof", "run_date")
            .agg(F.bool_and("passed").alias("passed"), first_fail.alias("ff"), F.first("position").alias("position"))
            .select("dataset", "asof", "run_date", "passed",
                    F.coalesce(F.col("ff.check_name"), F.lit("ok")).alias("reason"), "position"))


def all_verdicts(fred: DataFrame, bls: DataFrame, census: DataFrame, loan_checks: DataFrame) -> DataFrame:
    """One (source, dataset, position, run_date, passed, reason) row per audited dataset and date."""
    cols = ["dataset", "position", "run_date", "passed", "reason"]
    return (fred.select(F.lit("fred").alias("source"), *cols)
            .unionByName(bls.select(F.lit("bls").alias("source"), *cols))
            .unionByName(census.select(F.lit("census").alias("source"), *cols))
            .unionByName(loan_verdicts(loan_checks).select(F.lit("sba").alias("source"), *cols)))


def dq_run_summary(verdicts: DataFrame) -> DataFrame:
    """Per source and run date: datasets passed, total and the run's exit code."""
    return (verdicts.groupBy("source", "run_date")
            .agg(F.count_if("passed").cast("bigint").alias("n_passed"),
                 F.count("*").cast("bigint").alias("n_total"),
                 F.bool_and("passed").alias("all_passed"))
            .withColumn("exit_code", F.when(F.col("all_passed"), 0).otherwise(1).cast("int")))


def dq_failure_streaks(verdicts: DataFrame) -> DataFrame:
    """Per dataset: passing and failing days, longest run of consecutive failing days, top reason.

    Runs are found with the gaps-and-islands difference of day numbers; the
    window spans one dataset's days only.
    """
    by_ds = Window.partitionBy("dataset").orderBy("run_date")
    fails = verdicts.filter(~F.col("passed"))
    island = F.datediff("run_date", F.lit("1970-01-01")) - F.row_number().over(by_ds)
    streaks = (fails.withColumn("island", island)
               .groupBy("dataset", "island").agg(F.count("*").alias("len"))
               .groupBy("dataset").agg(F.max("len").alias("longest_fail_streak")))
    reasons = (fails.groupBy("dataset", "reason").agg(F.count("*").alias("k"))
               .groupBy("dataset")
               .agg(F.min(F.struct((-F.col("k")).alias("nk"), F.col("reason"))).alias("top")))
    days = (verdicts.groupBy("dataset")
            .agg(F.countDistinct("run_date").cast("int").alias("n_days"),
                 F.count_if("passed").cast("int").alias("n_passed"),
                 F.count_if(~F.col("passed")).cast("int").alias("n_failed"),
                 F.max(F.when(~F.col("passed"), F.col("run_date"))).alias("last_failed_date")))
    return (days.join(streaks, "dataset", "left").join(reasons, "dataset", "left")
            .select("dataset", "n_days", "n_passed", "n_failed",
                    F.coalesce("longest_fail_streak", F.lit(0)).cast("int").alias("longest_fail_streak"),
                    "last_failed_date", F.col("top.reason").alias("top_reason")))
