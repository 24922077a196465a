"""The whole analytics warehouse in one run: staged tables, current series and market marts.

Each table is written once, and later ones read it. Every table is tested for repeated keys, and the
staged loans for completeness, before the run report says that the version may be used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.jobs import lending, loads
from creditlens.jobs import params as P
from creditlens.plans import incremental as I
from creditlens.plans import marts as M
from creditlens.session import landing_dir
from creditlens.sources.tables import Landing

# The columns that name one row of each table; tables of raw repeats have none.
TABLE_KEYS = {
    "stage_loans": ["object_key", "record_no"],
    "stage_series": [],
    "stage_formation_weekly": [],
    "incremental_series_load": ["series_id", "obs_date"],
    "industry_region_funding": ["region", "sector"],
    "rate_volume_correlation": ["lag_months", "measure"],
    "formation_vs_lending": ["state", "year"],
    "underserved_markets": ["state", "year"],
    "dominant_lenders": ["market_type", "market", "rank"],
    "lending_by_regime": ["rate_regime", "unemployment_regime", "recession"],
}


def _size(table: DataFrame, keys: list[str]) -> tuple[int, int]:
    """Rows of a table, and how many keys repeat."""
    if not keys:
        return table.count(), 0
    found = table.groupBy(*keys).agg(F.count("*").alias("k")).agg(F.sum("k"), F.count_if(F.col("k") > 1)).first()
    return found[0] or 0, found[1]


def warehouse_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build every table and return its layer, name and number of rows.

    A run writes a new version below ``target``, so a rerun replaces tables for readers of the newest
    version and never appends. Its ``run_report`` has one row per test and an exit code of 1 for
    each that failed.
    """
    t = Landing(spark, root)
    release = P.latest_release(t)
    out = landing_dir(spark, "warehouse_build", target)
    sizes, tests = [], []

    def build(layer: str, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        make().write.parquet(f"{out}/{layer}/{name}")
        return tested(layer, name, spark.read.parquet(f"{out}/{layer}/{name}"))

    def tested(layer: str, name: str, table: DataFrame) -> DataFrame:
        rows, repeated = _size(table, TABLE_KEYS[name])
        sizes.append((layer, name, rows))
        tests.append((f"{name}: keys are unique", repeated, int(repeated > 0)))
        return table

    # by far the largest table: the job writes it in its place
    staged = tested("staging", "stage_loans", lending.stage_loans(spark, root, f"{out}/staging/stage_loans"))
    missing = t.loan_records.count() - sizes[0][2]
    tests.append(("stage_loans: every raw record is staged", missing, int(missing != 0)))
    build("staging", "stage_series", lambda: lending.stage_series(spark, root))
    weekly = build("staging", "stage_formation_weekly", lambda: lending.stage_formation_weekly(spark, root))
    current = build("current", "incremental_series_load", lambda: loads.incremental_series_load(spark, root))

    loans = staged.filter((F.col("asof") == F.lit(release.asof)) & (F.col("run_date") == F.lit(release.run_date)))
    build("mart", "industry_region_funding", lambda: M.industry_region_funding(loans, t.geo_areas))
    build("mart", "rate_volume_correlation", lambda: I.rate_volume_correlation(current, loans, release.asof))
    formation = build("mart", "formation_vs_lending", lambda: M.formation_vs_lending(weekly, loans))
    first, last = formation.agg(F.min("year"), F.max("year")).first()
    build("mart", "underserved_markets", lambda: M.underserved_markets(formation, first, last))
    build("mart", "dominant_lenders", lambda: M.dominant_lenders(loans, t.geo_areas))
    build("mart", "lending_by_regime", lambda: I.lending_by_regime(loans, current))

    spark.createDataFrame(tests, "test string, n_failures long, exit_code int").write.parquet(f"{out}/run_report")
    return spark.createDataFrame(sizes, "layer string, table_name string, n_rows long")
