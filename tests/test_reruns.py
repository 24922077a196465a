"""Jobs that keep their output in a given folder: a second run replaces or adds nothing."""

from __future__ import annotations

import glob
import tempfile

import pytest

from creditlens.jobs import lending, loads, streams, warehouse


@pytest.fixture
def target():
    return tempfile.mkdtemp(prefix="creditlens-test-")


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", [loads.incremental_series_load, loads.incremental_loan_load, streams.auto_ingest_stream,
                                 streams.streaming_series_latest])
def test_second_run_adds_nothing(spark, sf0001, target, job):
    first = _rows(job(spark, sf0001, target))
    files = set(glob.glob(f"{target}/**/part-*.parquet", recursive=True))
    assert first and files
    assert _rows(job(spark, sf0001, target)) == first
    assert set(glob.glob(f"{target}/**/part-*.parquet", recursive=True)) == files


def test_quarterly_refresh_reports_its_exit_code(spark, sf0001, target):
    rows = loads.quarterly_loan_refresh(spark, sf0001, target).collect()
    report = spark.read.parquet(*glob.glob(f"{target}/version=*/run_report")).first()
    assert report.n_total == len(rows)
    assert report.exit_code == (0 if all(r.audit_status == "PASS" for r in rows) else 1)


def test_warehouse_passes_its_tests(spark, sf0001, target):
    sizes = {r.table_name: r.n_rows for r in warehouse.warehouse_build(spark, sf0001, target).collect()}
    report = spark.read.parquet(*glob.glob(f"{target}/version=*/run_report")).collect()
    assert set(sizes) == set(warehouse.TABLE_KEYS) and all(sizes.values())
    assert [r.test for r in report if r.exit_code] == []


def test_warehouse_writes_staged_loans_once(spark, sf0001, target, monkeypatch):
    scratch = []
    monkeypatch.setattr(lending, "work_dir", lambda spark, job: scratch.append(job) or f"{target}/scratch/{job}")
    sizes = {r.table_name: r.n_rows for r in warehouse.warehouse_build(spark, sf0001, f"{target}/built").collect()}
    assert "stage_loans" not in scratch
    assert spark.read.parquet(*glob.glob(f"{target}/built/version=*/staging/stage_loans")).count() == sizes["stage_loans"]
