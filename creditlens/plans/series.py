"""Landed FRED and BLS series documents: parsing, observations and per-document checks.

Every document is one row. Checks that need the whole observation list (count,
latest date, malformed entries) run on the array inside the row with
higher-order functions, so they need no shuffle however many documents land.
Exploding to one row per observation happens only where the output is per
observation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions import jsontext as J
from creditlens.functions import keys as K
from creditlens.functions.text import parse_double
from creditlens.session import sized_broadcast

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MONTHLY_PERIOD = r"^M(0[1-9]|1[0-2])$"
M_NUMBER = r"^M[0-9]+$"
YEAR_TEXT = r"^[0-9]+$"


def series_documents(series_docs: DataFrame, source: str | None = None) -> DataFrame:
    """One row per landed document with key fields, validity flags and the parsed body.

    Columns: object_key, source, key_id (lower-case id in the key), run_date,
    valid_json, is_object, v (variant; null unless a valid object), last_modified.
    """
    docs = series_docs
    if source is not None:
        docs = docs.filter(F.col("object_key").startswith(f"{source}-data-raw/"))
    valid = J.strict_json("body")
    is_object = valid & J.json_object_text("body")
    return docs.select(
        "object_key",
        K.key_source().alias("source"),
        K.series_key_id().alias("key_id"),
        K.series_run_date().alias("run_date"),
        valid.alias("valid_json"),
        is_object.alias("is_object"),
        F.when(is_object, F.try_parse_json("body")).alias("v"),
    )


def _fred_date_texts(obs: Column) -> Column:
    return F.transform(obs, lambda o: J.field_string(o, "$.date"))


def _parse_iso(d: Column) -> Column:
    return F.when(d.rlike(ISO_DATE), F.try_to_date(d, "yyyy-MM-dd"))


def fred_document_metrics(docs: DataFrame) -> DataFrame:
    """Adds per-document FRED figures to :func:`series_documents` rows.

    embedded_id, obs_present (observations non-null and not an empty array),
    n_obs, bad_date (an observation date absent or not yyyy-MM-dd), latest_date.
    """
    obs = J.field_array("v", "$.observations")
    raw_null = J.field_is_null("v", "$.observations")
    parsed = F.transform(_fred_date_texts(obs), _parse_iso)
    return docs.select(
        "*",
        J.field_string("v", "$.series_id").alias("embedded_id"),
        (~raw_null & (obs.isNull() | (F.size(obs) > 0))).alias("obs_present"),
        F.coalesce(F.size(obs), F.lit(0)).cast("bigint").alias("n_obs"),
        (obs.isNull() | F.exists(parsed, lambda p: p.isNull())).alias("bad_date"),
        F.array_max(parsed).alias("latest_date"),
    )


def _bls_month_date(e: Column) -> Column:
    year = J.field_string(e, "$.year")
    period = J.field_string(e, "$.period")
    ok = period.rlike(MONTHLY_PERIOD) & year.rlike(r"^[0-9]{1,4}$") & (year.try_cast("int") >= 1)
    return F.when(ok, F.make_date(year.try_cast("int"), F.substring(period, 2, 2).try_cast("int"), F.lit(1)))


def _bls_malformed(e: Column) -> Column:
    year = J.field_string(e, "$.year")
    period = J.field_string(e, "$.period")
    month = F.when(period.rlike(M_NUMBER), period.substr(F.lit(2), F.length(period)).try_cast("int"))
    bad_period = period.startswith("M") & ~F.coalesce(month.between(1, 13), F.lit(False))
    bad_year = F.coalesce(~year.rlike(YEAR_TEXT), F.lit(True))
    return F.coalesce(bad_period, F.lit(False)) | bad_year


def bls_document_metrics(docs: DataFrame) -> DataFrame:
    """Adds per-document BLS figures to :func:`series_documents` rows.

    embedded_id, obs_present, n_obs (every entry), malformed_entry, has_monthly,
    latest_date (first day of the latest M01-M12 period).
    """
    data = J.field_array("v", "$.data")
    raw_null = J.field_is_null("v", "$.data")
    months = F.transform(data, _bls_month_date)
    return docs.select(
        "*",
        J.field_string("v", "$.series_id").alias("embedded_id"),
        (~raw_null & (data.isNull() | (F.size(data) > 0))).alias("obs_present"),
        F.coalesce(F.size(data), F.lit(0)).cast("bigint").alias("n_obs"),
        (data.isNull() | F.exists(data, _bls_malformed)).alias("malformed_entry"),
        F.coalesce(F.exists(months, lambda m: m.isNotNull()), F.lit(False)).alias("has_monthly"),
        F.array_max(months).alias("latest_date"),
    )


def fred_observations(series_docs: DataFrame) -> DataFrame:
    """One row per observation of valid FRED documents.

    Columns: object_key, obs_no (1-based), obs_date (null when absent or not
    yyyy-MM-dd), value (text unchanged, '.' kept).
    """
    docs = series_documents(series_docs, "fred").filter("is_object")
    obs = J.field_array("v", "$.observations")
    return (docs.select("object_key", F.posexplode(obs).alias("pos", "o"))
            .select("object_key",
                    (F.col("pos") + 1).cast("int").alias("obs_no"),
                    _parse_iso(J.field_string("o", "$.date")).alias("obs_date"),
                    J.field_string("o", "$.value").alias("value")))


def _bls_entries(series_docs: DataFrame) -> DataFrame:
    docs = series_documents(series_docs, "bls").filter("is_object")
    data = J.field_array("v", "$.data")
    return (docs.select("object_key", "run_date", F.posexplode(data).alias("pos", "e"))
            .select("object_key", "run_date",
                    (F.col("pos") + 1).cast("int").alias("entry_no"),
                    J.field_string("e", "$.year").alias("year_text"),
                    J.field_string("e", "$.period").alias("period"),
                    J.field_string("e", "$.value").alias("value"),
                    _bls_month_date(F.col("e")).alias("obs_date")))


def bls_monthly_observations(series_docs: DataFrame) -> DataFrame:
    """BLS entries with period M01-M12 mapped to the first of that month.

    Annual (M13), quarterly and other periods, and entries with a bad year,
    give no row. Columns: object_key, entry_no, obs_date, value.
    """
    return (_bls_entries(series_docs).filter(F.col("obs_date").isNotNull())
            .select("object_key", "entry_no", "obs_date", "value"))


def bls_year_window(series_docs: DataFrame, years: int = 20) -> DataFrame:
    """BLS entries whose year lies in the ``years`` calendar years ending in the run year.

    The run date is the one in the key. Every period kind is kept.
    Columns: object_key, entry_no, year, period, value.
    """
    e = _bls_entries(series_docs)
    year = F.when(F.col("year_text").rlike(r"^[0-9]{1,9}$"), F.col("year_text").try_cast("int"))
    run_year = F.year("run_date")
    return (e.withColumn("year", year)
            .filter(F.col("year").between(run_year - (years - 1), run_year))
            .select("object_key", "entry_no", "year", "period", "value"))


def catalog_ids(catalog: DataFrame, sources=("fred", "bls")) -> DataFrame:
    """Catalog series with their lower-case key form: dataset, source, key_id, max_age_days."""
    return (catalog.filter(F.col("source").isin(*sources))
            .select("dataset", F.col("source").alias("cat_source"),
                    F.lower("dataset").alias("key_id"), "max_age_days", "position", "frequency"))


def payload_checks(series_docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Three flags per landed document: valid_json, has_observations, id_matches.

    The expected id is the catalog id whose lower-case form is the id in the
    key, or the key's own id upper-cased when no catalog id matches.
    """
    docs = series_documents(series_docs)
    fred = J.field_array("v", "$.observations")
    bls = J.field_array("v", "$.data")
    arr = F.when(F.col("source") == "fred", fred).otherwise(bls)
    cat = sized_broadcast(catalog_ids(catalog).select("key_id", F.col("dataset").alias("cat_id")))
    expected = F.coalesce(F.col("cat_id"), F.upper("key_id"))
    embedded = J.field_string("v", "$.series_id")
    return (docs.join(cat, "key_id", "left")
            .select("object_key",
                    F.col("valid_json"),
                    F.coalesce(F.col("is_object") & (F.size(arr) > 0), F.lit(False)).alias("has_observations"),
                    F.coalesce(F.col("is_object") & (embedded == expected), F.lit(False)).alias("id_matches")))


def series_freshness(series_docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per document with a dated observation and a catalog match: count, latest date, age, staleness.

    FRED counts every observation and takes the maximum parsed date; BLS counts
    every entry and takes the latest M01-M12 month start.
    """
    cat = sized_broadcast(catalog_ids(catalog))
    fred = fred_document_metrics(series_documents(series_docs, "fred").filter("is_object"))
    bls = bls_document_metrics(series_documents(series_docs, "bls").filter("is_object"))
    cols = ["object_key", "key_id", "source", "run_date", "n_obs", "latest_date"]
    docs = fred.select(*cols).unionByName(bls.select(*cols))
    age = F.datediff("run_date", "latest_date")
    return (docs.filter(F.col("latest_date").isNotNull())
            .join(cat, (docs.key_id == cat.key_id) & (docs.source == cat.cat_source), "inner")
            .select("object_key", "dataset", "run_date", "n_obs", "latest_date",
                    age.cast("int").alias("age_days"),
                    (age > F.col("max_age_days")).alias("stale")))


def series_value_quality(series_docs: DataFrame) -> DataFrame:
    """Per document with entries: missing markers, non-numeric values and repeated dates.

    FRED entries come from all observations, BLS entries from the 20-year window;
    a BLS date is its year and period.
    """
    fred = (fred_observations(series_docs)
            .select("object_key", F.col("obs_no").alias("n"), "value",
                    F.coalesce(F.col("obs_date").cast("string"), F.lit("\u0000null")).alias("date_key")))
    bls = (bls_year_window(series_docs)
           .select("object_key", F.col("entry_no").alias("n"), "value",
                   F.concat_ws("|", F.col("year").cast("string"), F.coalesce("period", F.lit("\u0000null"))).alias("date_key")))
    entries = fred.unionByName(bls)
    marker = F.coalesce(F.col("value").isin(".", "-"), F.lit(False))
    non_numeric = ~marker & parse_double("value").isNull() | (~marker & F.col("value").isNull())
    # a date repeats when it occurred earlier in the document: all but one entry per (doc, date)
    per_date = (entries.groupBy("object_key", "date_key")
                .agg(F.count("*").alias("k"),
                     F.sum(marker.cast("long")).alias("m"),
                     F.sum(non_numeric.cast("long")).alias("nn")))
    return (per_date.groupBy("object_key")
            .agg(F.sum("k").alias("n_entries"),
                 F.sum("m").alias("n_missing_marker"),
                 F.sum("nn").alias("n_non_numeric"),
                 F.sum(F.col("k") - 1).alias("n_repeated_dates")))
