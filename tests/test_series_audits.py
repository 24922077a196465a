"""Branch tests of the FRED and BLS snapshot audits on small hand-built documents.

Every document below is made up for the test; ids and values carry no meaning.
"""

from __future__ import annotations

import datetime as dt

import pytest

from creditlens.plans import quality as Q
from creditlens.plans import series as S

RUN = dt.date(2026, 5, 15)


def _obs(*dates):
    return ",".join('{"date":"%s","value":"1.0"}' % d for d in dates)


FRED_CASES = {
    # series id: (body or None when not landed, expected reason, expected age)
    "MISS": (None, "missing", None),
    "EMPTY": ("", "invalid_json", None),
    "TRUNC": ('{"series_id":"TRUNC","observations":[', "invalid_json", None),
    "SQUOTE": ("{'series_id':'SQUOTE','observations':[]}", "invalid_json", None),
    "TRAIL": ('{"series_id":"TRAIL","observations":[]} x', "invalid_json", None),
    "BRACKET": ('{"series_id":"BRACKET","observations":[]}]', "invalid_json", None),
    "NANVAL": ('{"series_id":"NANVAL","observations":[{"date":"2026-03-01","value":NaN}]}', "invalid_json", None),
    "DUPKEY": ('{"series_id":"DUPKEY","series_id":"DUPKEY","observations":[]}', "invalid_json", None),
    "ARRAY": ("[1]", "malformed", None),
    "NULLDOC": ("null", "malformed", None),
    "NOOBS": ('{"series_id":"SOMETHINGELSE","observations":[]}', "no_observations", None),
    "NULLOBS": ('{"series_id":"NULLOBS","observations":null}', "no_observations", None),
    "LOWERID": ('{"series_id":"lowerid","observations":[%s]}' % _obs("2026-03-01"), "id_mismatch", None),
    "NOID": ('{"observations":[%s]}' % _obs("2026-03-01"), "id_mismatch", None),
    "BADDATE": ('{"series_id":"BADDATE","observations":[%s]}' % _obs("2026-3-01"), "malformed", None),
    "OK75": ('{"series_id":"OK75","observations":[%s]}' % _obs("2026-03-01", "2025-12-01"), "ok", 75),
    "STALE76": ('{"series_id":"STALE76","observations":[%s]}' % _obs("2026-02-28"), "stale", 76),
    "FUTURE": ('{"series_id":"FUTURE","observations":[%s]}' % _obs("2026-06-01"), "ok", -17),
    "DOTVALUE": ('{"series_id":"DOTVALUE","observations":[{"date":"2026-05-01","value":"."}]}', "ok", 14),
}


def _entries(*triples):
    return ",".join('{"year":"%s","period":"%s","value":"1"}' % t for t in triples)


BLS_CASES = {
    "BMISS": (None, "missing", None, None),
    "BBAD": ("{", "invalid_json", None, None),
    "BWRONG": ('{"series_id":"X","data":[]}', "id_mismatch", None, None),
    "BNODATA": ('{"series_id":"BNODATA"}', "no_observations", None, None),
    "BNULL": ('{"series_id":"BNULL","data":null}', "no_observations", None, None),
    "BANNUAL": ('{"series_id":"BANNUAL","data":[%s]}' % _entries(("2026", "M13"), ("2026", "Q01")),
                "no_monthly", 2, None),
    "BOK": ('{"series_id":"BOK","data":[%s]}' % _entries(("2026", "M03"), ("2026", "M13"), ("2026", "Q02")),
            "ok", 3, 75),
    "BM14": ('{"series_id":"BM14","data":[%s]}' % _entries(("2026", "M03"), ("2026", "M14")),
             "malformed", 2, None),
    "BM1X": ('{"series_id":"BM1X","data":[%s]}' % _entries(("2026", "M03"), ("2026", "M1x")), "malformed", 2, None),
    "BM": ('{"series_id":"BM","data":[%s]}' % _entries(("2026", "M03"), ("2026", "M")), "malformed", 2, None),
    "BMAB": ('{"series_id":"BMAB","data":[%s]}' % _entries(("2026", "Mab"), ("2026", "M03")), "malformed", 2, None),
    "BM0": ('{"series_id":"BM0","data":[%s]}' % _entries(("2026", "M00"), ("2026", "M03")), "malformed", 2, None),
    "BYEAR": ('{"series_id":"BYEAR","data":[%s]}' % _entries(("20x6", "M03")), "malformed", 1, None),
    "BSTALE": ('{"series_id":"BSTALE","data":[%s]}' % _entries(("2026", "M02")), "stale", 1, 103),
}


def _catalog(spark, source, ids, max_age=75):
    prefix = f"{source}-data-raw"
    rows = [(i, source, n, prefix, i, "monthly", max_age, None, None, None) for n, i in enumerate(ids)]
    return spark.createDataFrame(rows, "dataset string, source string, position bigint, prefix string, "
                                       "label string, frequency string, max_age_days int, min_rows bigint, "
                                       "min_mib double, max_mib double")


def _docs(spark, source, cases):
    rows = [(f"{source}-data-raw/series_{sid.lower()}_{RUN:%Y%m%d}.json", dt.datetime(2026, 5, 15), c[0])
            for sid, c in cases.items() if c[0] is not None]
    return spark.createDataFrame(rows, "object_key string, last_modified timestamp, body string")


def test_fred_audit_reasons(spark):
    out = {r.dataset: r for r in Q.fred_dq_audit(_docs(spark, "fred", FRED_CASES),
                                                  _catalog(spark, "fred", FRED_CASES), [RUN]).collect()}
    assert set(out) == set(FRED_CASES)
    for sid, (_, reason, age) in FRED_CASES.items():
        assert out[sid].reason == reason, sid
        assert out[sid].passed == (reason == "ok")
        assert out[sid].age_days == age, sid
    assert out["OK75"].latest_date == dt.date(2026, 3, 1)
    assert out["OK75"].n_obs == 2
    assert out["MISS"].n_obs is None


def test_bls_audit_reasons(spark):
    out = {r.dataset: r for r in Q.bls_dq_audit(_docs(spark, "bls", BLS_CASES),
                                                 _catalog(spark, "bls", BLS_CASES), [RUN]).collect()}
    assert set(out) == set(BLS_CASES)
    for sid, (_, reason, n_obs, age) in BLS_CASES.items():
        assert out[sid].reason == reason, sid
        if n_obs is not None:
            assert out[sid].n_obs == n_obs, sid
        assert out[sid].age_days == age, sid


def test_every_expected_key_yields_a_row(spark):
    cat = _catalog(spark, "fred", ["A1", "B2"])
    docs = spark.createDataFrame([], "object_key string, last_modified timestamp, body string")
    out = Q.fred_dq_audit(docs, cat, [RUN, RUN - dt.timedelta(days=1)]).collect()
    assert len(out) == 4 and all(r.reason == "missing" for r in out)


def test_payload_checks_flags(spark):
    cat = _catalog(spark, "fred", ["GOOD", "BADID"])
    docs = spark.createDataFrame([
        ("fred-data-raw/series_good_20260515.json", None, '{"series_id":"GOOD","observations":[%s]}' % _obs("2026-01-01")),
        ("fred-data-raw/series_badid_20260515.json", None, '{"series_id":"badid","observations":[]}'),
        ("fred-data-raw/series_unknown_20260515.json", None, '{"series_id":"UNKNOWN","observations":[1]}'),
        ("fred-data-raw/series_broken_20260515.json", None, '{"series_id":'),
    ], "object_key string, last_modified timestamp, body string")
    out = {r.object_key.split("_")[1]: r for r in S.payload_checks(docs, cat).collect()}
    assert (out["good"].valid_json, out["good"].has_observations, out["good"].id_matches) == (True, True, True)
    assert (out["badid"].has_observations, out["badid"].id_matches) == (False, False)
    assert out["unknown"].id_matches is True  # no catalog match: the key's id upper-cased is expected
    assert (out["broken"].valid_json, out["broken"].has_observations, out["broken"].id_matches) == (False, False, False)


@pytest.mark.parametrize("years,kept", [((2006, 2007, 2026, 2027), {2007, 2026})])
def test_bls_year_window(spark, years, kept):
    body = '{"series_id":"W","data":[%s]}' % _entries(*[(str(y), "M01") for y in years])
    docs = spark.createDataFrame([("bls-data-raw/series_w_20260515.json", None, body)],
                                 "object_key string, last_modified timestamp, body string")
    assert {r.year for r in S.bls_year_window(docs).collect()} == kept


def test_bls_monthly_observations_drop_non_monthly(spark):
    body = '{"series_id":"W","data":[%s]}' % _entries(("2026", "M03"), ("2026", "M13"), ("2026", "Q01"),
                                                      ("2026", "m04"), ("2025", "M12"))
    docs = spark.createDataFrame([("bls-data-raw/series_w_20260515.json", None, body)],
                                 "object_key string, last_modified timestamp, body string")
    rows = sorted((r.entry_no, r.obs_date) for r in S.bls_monthly_observations(docs).collect())
    assert rows == [(1, dt.date(2026, 3, 1)), (5, dt.date(2025, 12, 1))]
