"""Streaming jobs over a landing zone: ``job(spark, root) -> DataFrame``.

Each job runs its stream more than once against the same checkpoint, as a
scheduler would, and returns the table the stream maintains. With a ``target`` folder the
table and checkpoint stay there, and the next call goes on from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.session import work_dir
from creditlens.sources.tables import LANDED_OBJECTS, LOAN_RECORDS, SERIES_DOCS, Landing
from creditlens.streaming import ingest, overdue


def auto_ingest_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the landed loan records into the raw table; a second run finds nothing new."""
    out = target or work_dir(spark, "auto_ingest_stream")
    records = f"{root.rstrip('/')}/{LOAN_RECORDS}.parquet"
    ingest.loan_record_stream(spark, records, f"{out}/raw", f"{out}/_checkpoint")
    return ingest.loan_record_stream(spark, records, f"{out}/raw", f"{out}/_checkpoint")


def streaming_file_audit(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    out = target or work_dir(spark, "streaming_file_audit")
    listing = f"{root.rstrip('/')}/{LANDED_OBJECTS}.parquet"
    ingest.streaming_file_audit(spark, listing, f"{out}/audit", f"{out}/_checkpoint")
    return ingest.streaming_file_audit(spark, listing, f"{out}/audit", f"{out}/_checkpoint")


def streaming_series_latest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    t = Landing(spark, root)
    out = target or work_dir(spark, "streaming_series_latest")
    docs = f"{root.rstrip('/')}/{SERIES_DOCS}.parquet"
    ingest.streaming_series_latest(spark, docs, t.catalog, f"{out}/latest", f"{out}/_checkpoint")
    return ingest.streaming_series_latest(spark, docs, t.catalog, f"{out}/latest", f"{out}/_checkpoint")


def overdue_snapshots(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Watch all landed objects for datasets that didn't land again in time."""
    folder = target or work_dir(spark, "overdue_snapshots")
    docs, objects = (f"{root.rstrip('/')}/{name}.parquet" for name in (SERIES_DOCS, LANDED_OBJECTS))
    return overdue.overdue_snapshots(spark, docs, objects, Landing(spark, root).catalog, folder)
