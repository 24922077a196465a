"""Alerts for late snapshots: any order of arrival gives the batch answer. Landed objects are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from creditlens.streaming import overdue

START = dt.datetime(2026, 3, 2, 7)
OBJECTS = "object_key string, last_modified timestamp"


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [("AB", "fred"), ("NEVER", "fred"), ("bfs_x", "census"), ("foia_7a", "sba")]
    return spark.createDataFrame(rows, "dataset string, source string")


def _landed(days: dict[str, list[int]]) -> list[tuple]:
    name = {"AB": "fred-data-raw/series_ab_20260302.json", "bfs_x": "census-data-raw/bfs_x_20260302.csv",
            "foia_7a": "sba-7a-raw/dataset=foia_7a/asof=2025-12-31/run_date=2026-03-02/part-0.csv",
            "other": "sba-data-dictionary/foia_7a_asof_251231_pulled_20260302.xlsx"}
    return [(name[d], START + dt.timedelta(days=n, hours=h)) for d, of in days.items() for n in of for h in (0, 5)]


def _cases(df) -> set[tuple]:
    day = START.date()
    return {(r.dataset, (r.last_landed - day).days, (r.due_date - day).days, r.landed_again and (r.landed_again - day).days)
            for r in df.collect()}


def _watch(spark, folder, catalog, batches, **settings):
    """Land each batch as a file, then run the stream over them."""
    for k, rows in enumerate(batches):
        target = f"{folder}/landed" if k % 2 else f"{folder}/docs"
        spark.createDataFrame(rows, OBJECTS).coalesce(1).write.mode("append").parquet(target)
    return _cases(overdue.overdue_snapshots(spark, f"{folder}/docs", f"{folder}/landed", catalog, f"{folder}/state", **settings))


def test_any_order_of_arrival_gives_the_same_alerts(spark, catalog):
    # AB is in time, then late, then out; bfs_x lands again only with the last objects; the dictionary shows time
    rows = _landed({"AB": [0, 7, 14, 24], "bfs_x": [2, 28], "foia_7a": [1], "other": [0, 32]})
    want = {("AB", 14, 21, 24), ("AB", 24, 31, None), ("bfs_x", 2, 9, 28)}
    for seed in (1, 2):
        random.Random(seed).shuffle(rows)
        found = _watch(spark, tempfile.mkdtemp(prefix="creditlens-test-"), catalog, [rows[k::4] for k in range(4)], files_per_batch=1)
        assert found == want


def test_waiting_datasets_outlive_the_run(spark, catalog):
    folder = tempfile.mkdtemp(prefix="creditlens-test-")
    assert _watch(spark, folder, catalog, [_landed({"AB": [0]}), _landed({"bfs_x": [7]})]) == set()
    assert _watch(spark, folder, catalog, [_landed({"other": [8]})]) == {("AB", 0, 7, None)}
    assert _watch(spark, folder, catalog, []) == {("AB", 0, 7, None)}
    found = _watch(spark, folder, catalog, [_landed({"AB": [9]}), _landed({"other": [20]})])
    assert found == {("AB", 0, 7, 9), ("AB", 9, 16, None), ("bfs_x", 7, 14, None)}
    # told once when due, and once more when it landed again
    told = overdue.read_table(spark, f"{folder}/state/alerts").filter("dataset = 'AB' and due_date = date'2026-03-09'")
    assert told.count() == 2


def test_gaps_by_source(spark, catalog):
    found = _watch(spark, tempfile.mkdtemp(prefix="creditlens-test-"), catalog,
                   [_landed({"AB": [0]}), _landed({"foia_7a": [0], "other": [20]})], max_gap_days={"fred": 30, "sba": 19})
    assert found == {("foia_7a", 0, 19, None)}
