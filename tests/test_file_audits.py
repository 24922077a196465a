"""Branch tests of the CSV header, loan-file and formation-file audits on hand-built objects.

All object keys, headers and records below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from creditlens.plans import quality as Q
from creditlens.sources.tables import LOAN_CELLS, REQUIRED_LOAN_COLUMNS

ASOF = dt.date(2025, 12, 31)
RUN = dt.date(2026, 1, 12)
HEADER = ",".join(REQUIRED_LOAN_COLUMNS + ["bank_name"])
OBJ_SCHEMA = "object_key string, size_bytes bigint, last_modified timestamp, etag string, head binary"
CAT_SCHEMA = ("dataset string, source string, position bigint, prefix string, label string, frequency string, "
              "max_age_days int, min_rows bigint, min_mib double, max_mib double")
MIB = 1048576


def _key(dataset, run=RUN, part=0, asof=ASOF):
    return f"sba-7a-raw/dataset={dataset}/asof={asof}/run_date={run}/part-{part:05d}.csv"


def _obj(key, size, head: bytes):
    return (key, size, dt.datetime(2026, 1, 12), "e", bytearray(head))


def _records(spark, rows):
    """rows: (object_key, record_no, eol, borrstreet)"""
    cols = ["object_key", "record_no", "eol"] + LOAN_CELLS
    full = []
    for key, no, eol, street in rows:
        cells = {c: None for c in LOAN_CELLS}
        cells["borrstreet"] = street
        full.append((key, no, eol, *[cells[c] for c in LOAN_CELLS]))
    schema = ", ".join(["object_key string", "record_no bigint", "eol string"] + [f"{c} string" for c in LOAN_CELLS])
    return spark.createDataFrame(full, schema).select(*cols)


def test_csv_headers_cases(spark):
    objs = spark.createDataFrame([
        _obj("a/plain.csv", 10, b"x,y,z\n"),
        _obj("a/crlf_bom.csv", 10, b"\xef\xbb\xbf x,\"y,1\",\"q\"\"t\" \r\n"),
        _obj("a/blank.csv", 10, b"   \r\n"),
        _obj("a/nolf.csv", 10, b"x,y"),
        _obj("a/empty.csv", 0, b""),
        _obj("a/bad_utf8.csv", 10, b"x,\xff\n"),
        _obj("a/not_csv.xlsx", 10, b"PK\x03"),
    ], OBJ_SCHEMA)
    out = {r.object_key: r for r in Q.csv_headers(objs).collect()}
    assert "a/not_csv.xlsx" not in out
    assert out["a/plain.csv"].header == ["x", "y", "z"] and out["a/plain.csv"].n_columns == 3
    assert out["a/crlf_bom.csv"].header == ["x", "y,1", 'q"t']
    assert (out["a/blank.csv"].readable, out["a/blank.csv"].header, out["a/blank.csv"].n_columns) == (False, None, None)
    assert (out["a/nolf.csv"].readable, out["a/nolf.csv"].header, out["a/nolf.csv"].n_columns) == (True, [], 0)
    assert (out["a/empty.csv"].readable, out["a/empty.csv"].n_columns) == (True, 0)
    assert out["a/bad_utf8.csv"].header == ["x", "�"]


def test_missing_columns_exact_case(spark):
    header = HEADER.replace("borrname", "BorrName").replace(",borrzip", ", borrzip")
    objs = spark.createDataFrame([_obj(_key("d1"), 10, (header + "\n").encode()),
                                  _obj(_key("d2"), 10, (HEADER + "\r\n").encode())], OBJ_SCHEMA)
    out = {r.object_key: r for r in Q.missing_columns(Q.csv_headers(objs)).collect()}
    assert out[_key("d1")].missing == ["borrname", "borrzip"]
    assert out[_key("d2")].schema_ok is True


def _catalog(spark, datasets, min_rows=1, min_mib=0.0, max_mib=1.0):
    rows = [(d, "sba", i, "sba-7a-raw", d, "quarterly", None, min_rows, min_mib, max_mib)
            for i, d in enumerate(datasets)]
    return spark.createDataFrame(rows, CAT_SCHEMA)


def test_loan_file_audit_branches(spark):
    datasets = ["absent", "blankfirst", "nolf", "unterminated", "quoted_nl", "bad_size", "two_parts", "bom"]
    cat = _catalog(spark, datasets, min_rows=1, min_mib=0.0, max_mib=1.0)
    objs = spark.createDataFrame([
        _obj(_key("blankfirst"), 100, b"\r\n"),
        _obj(_key("nolf"), 100, b"asofdate,program"),
        _obj(_key("unterminated"), 100, (HEADER + "\n").encode()),
        _obj(_key("quoted_nl"), 100, (HEADER + "\n").encode()),
        _obj(_key("bad_size"), 2 * MIB, (HEADER + "\n").encode()),
        _obj(_key("two_parts", part=0), MIB // 2, (HEADER + "\n").encode()),
        _obj(_key("two_parts", part=1), 0, b""),
        _obj(_key("bom"), 100, b"\xef\xbb\xbf" + (HEADER + "\r\n").encode()),
        _obj(_key("absent", run=dt.date(2026, 1, 11)), 100, (HEADER + "\n").encode()),
        _obj(_key("absent", asof=dt.date(2025, 9, 30)), 100, (HEADER + "\n").encode()),
    ], OBJ_SCHEMA)
    recs = _records(spark, [
        (_key("unterminated"), 1, "\n", "1 A ST"), (_key("unterminated"), 2, "", "2 B ST"),
        (_key("quoted_nl"), 1, "\n", "1 A ST\nUNIT 4"), (_key("quoted_nl"), 2, "\r\n", "2 B ST"),
        (_key("bad_size"), 1, "\n", "x"),
        (_key("two_parts"), 1, "\n", "x"), (_key("two_parts"), 2, "\n", "y"),
        (_key("bom"), 1, "\r\n", "x"),
    ])
    rows = Q.loan_file_audit(objs, recs, cat, [RUN], ASOF).collect()
    by = {}
    for r in rows:
        by.setdefault(r.dataset, []).append(r)
    checks = {d: [(r.check_name, r.passed) for r in sorted(v, key=lambda r: r.check_order)] for d, v in by.items()}
    assert checks["absent"] == [("file_exists", False)]
    assert checks["blankfirst"] == [("file_exists", True), ("file_size", True), ("readable", False)]
    nolf = {r.check_name: r for r in by["nolf"]}
    assert len(by["nolf"]) == 5 and nolf["readable"].passed and nolf["row_count"].n_rows == 0
    assert nolf["schema"].missing_columns == REQUIRED_LOAN_COLUMNS and nolf["schema"].n_columns == 0
    assert {r.check_name: r.passed for r in by["unterminated"]}["row_count"] is True
    assert by["unterminated"][0].n_rows == 1
    assert by["quoted_nl"][0].n_rows == 3
    assert dict(checks["bad_size"]) == {"file_exists": True, "file_size": False, "readable": True,
                                         "row_count": True, "schema": True}
    assert by["two_parts"][0].n_rows == 2 and by["two_parts"][0].size_mib == 0.5
    assert dict(checks["two_parts"])["schema"] is True
    assert dict(checks["bom"])["schema"] is True


def test_size_bounds_inclusive(spark):
    cat = _catalog(spark, ["lo", "hi"], min_rows=0, min_mib=1.0, max_mib=2.0)
    objs = spark.createDataFrame([_obj(_key("lo"), MIB, (HEADER + "\n").encode()),
                                  _obj(_key("hi"), 2 * MIB, (HEADER + "\n").encode())], OBJ_SCHEMA)
    recs = _records(spark, [])
    rows = Q.loan_file_audit(objs, recs, cat, [RUN], ASOF).filter(F.col("check_name") == "file_size").collect()
    assert all(r.passed for r in rows) and len(rows) == 2


def test_census_audit_branches(spark):
    cat = spark.createDataFrame([(d, "census", i, "census-data-raw", d, "weekly", None, 3, None, None)
                                 for i, d in enumerate(["gone", "tiny", "header_only", "few", "enough"])], CAT_SCHEMA)

    def key(d):
        return f"census-data-raw/{d}_20260406.csv"

    head = b"week_id,state,applications\n"
    objs = spark.createDataFrame([
        _obj(key("tiny"), 99, head), _obj(key("header_only"), 120, head),
        _obj(key("few"), 300, head), _obj(key("enough"), 300, head),
    ], OBJ_SCHEMA)
    recs = spark.createDataFrame([
        (key("few"), 1, "1", "AL", "5"), (key("few"), 2, None, None, None), (key("few"), 3, "2", "AK", "(S)"),
        (key("enough"), 1, "1", "AL", "5"), (key("enough"), 2, "1", "AL", "5"), (key("enough"), 3, "2", "x", "1,234"),
    ], "object_key string, record_no bigint, week_id string, geo string, applications string")
    weeks = spark.createDataFrame([], "object_key string, record_no bigint, week_id string, week_start string, "
                                      "week_end string")
    out = {r.dataset: r for r in Q.census_dq_audit(objs, recs, weeks, cat, [dt.date(2026, 4, 6)]).collect()}
    assert out["gone"].reason == "missing"
    assert out["tiny"].reason == "too_small" and out["tiny"].n_chars == 99
    assert out["header_only"].reason == "no_data_rows"
    assert out["few"].reason == "too_few_rows" and out["few"].n_rows == 2
    assert out["enough"].reason == "ok" and out["enough"].passed and out["enough"].n_columns == 3
