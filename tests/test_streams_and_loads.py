"""Round trips and replays: landing, streaming ingestion and incremental tables."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from creditlens.functions import keys as K
from creditlens.sources.tables import read_table
from creditlens.streaming import ingest


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="creditlens-test-")


def _keyed(recs):
    return (recs.withColumn("dataset", K.loan_dataset()).withColumn("asof", K.loan_asof())
            .withColumn("run_date", K.loan_run_date()).withColumn("prefix", K.loan_prefix()))


def test_file_audit_stream_restart_audits_once(spark, sf0001):
    out = _scratch()
    listing = f"{sf0001}/landed_objects.parquet"
    first = ingest.streaming_file_audit(spark, listing, f"{out}/t", f"{out}/c").count()
    again = ingest.streaming_file_audit(spark, listing, f"{out}/t", f"{out}/c")
    n_csv = read_table(spark, sf0001, "landed_objects").filter(F.col("object_key").endswith(".csv")).count()
    assert first == again.count() == n_csv


def test_partitioned_raw_table_prunes_pulls(spark, sf0001):
    from creditlens.plans.staging import loan_snapshot
    flat = read_table(spark, sf0001, "loan_records")
    out = _scratch()
    (flat.withColumn("asof", K.loan_asof()).withColumn("run_date", K.loan_run_date())
     .write.partitionBy("asof", "run_date").parquet(f"{out}/loan_records.parquet"))
    part = read_table(spark, out, "loan_records")
    pull = (dt.date(2025, 12, 31), dt.date(2026, 1, 12))
    a, b = loan_snapshot(flat, *pull), loan_snapshot(part, *pull)
    assert a.count() == b.count() > 0
    plan = b._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "asof" in plan.split("PartitionFilters: [")[1].split("]")[0]
