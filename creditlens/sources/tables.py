"""Readers for the raw landing-zone tables.

Every table is a Parquet data set named ``<root>/<name>.parquet``. Readers only
declare the scan; projections and filters applied later are pushed into it
by the optimizer (column pruning and ``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOAN_RECORDS = "loan_records"
LANDED_OBJECTS = "landed_objects"
SERIES_DOCS = "series_docs"
API_RESPONSES = "api_responses"
FORMATION_RECORDS = "formation_records"
FORMATION_WEEKS = "formation_weeks"
GEO_AREAS = "geo_areas"
DATASET_CATALOG = "dataset_catalog"
PULL_ATTEMPTS = "pull_attempts"

# Cells of a loan CSV record as published, in file order. 7(a) files carry the
# bank columns, 504 files the CDC and third-party columns.
LOAN_CELLS = [
    "asofdate", "program", "borrname", "borrstreet", "borrcity", "borrstate",
    "borrzip", "bank_name", "bankstate", "cdc_name", "cdc_state",
    "thirdpartylender_name", "thirdpartydollars", "grossapproval",
    "sbaguaranteedapproval", "approvaldate", "approvalfiscalyear",
    "firstdisbursementdate", "initialinterestrate", "terminmonths", "naicscode",
    "naicsdescription", "projectcounty", "projectstate", "businesstype",
    "businessage", "loanstatus", "paidinfulldate", "chargeoffdate",
    "grosschargeoffamount", "jobssupported",
]

# The shared loan columns every loan file header must name, in this order.
REQUIRED_LOAN_COLUMNS = [
    "asofdate", "program", "borrname", "borrstate", "borrzip", "grossapproval",
    "approvaldate", "firstdisbursementdate", "naicscode", "naicsdescription",
    "projectstate", "projectcounty", "businesstype", "loanstatus",
    "jobssupported",
]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landing-zone table."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Landing:
    """Lazy handles on every table of one landing zone."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def loan_records(self) -> DataFrame:
        return self._read(LOAN_RECORDS)

    @property
    def landed_objects(self) -> DataFrame:
        return self._read(LANDED_OBJECTS)

    @property
    def series_docs(self) -> DataFrame:
        return self._read(SERIES_DOCS)

    @property
    def api_responses(self) -> DataFrame:
        return self._read(API_RESPONSES)

    @property
    def formation_records(self) -> DataFrame:
        return self._read(FORMATION_RECORDS)

    @property
    def formation_weeks(self) -> DataFrame:
        return self._read(FORMATION_WEEKS)

    @property
    def geo_areas(self) -> DataFrame:
        return self._read(GEO_AREAS)

    @property
    def catalog(self) -> DataFrame:
        return self._read(DATASET_CATALOG)

    @property
    def pull_attempts(self) -> DataFrame:
        return self._read(PULL_ATTEMPTS)
