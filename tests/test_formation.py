"""Completed business applications on made-up counts: hand-computed shares, and cells that can't be completed."""

from __future__ import annotations

import pytest

from creditlens.plans.formation import completed_formation_counts


@pytest.fixture(scope="module")
def geo(spark):
    states = [("AA", "West"), ("BB", "West"), ("CC", "West"), ("DD", "South"), ("EE", "South")]
    return spark.createDataFrame([(s, r) for s, r in states for _ in range(2)], "state string, region string")


def _complete(spark, geo, nation, regions, states):
    """Counts by level as {week: {place: text}}; returns {(state, week): (applications, status)}."""
    rows = []
    for level, weeks in (("us", {w: {None: n} for w, n in nation.items()}), ("region", regions), ("state", states)):
        for pull, shift in (("20260406", "9"), ("20260511", "")):  # the older pull has other counts
            cells = [(str(w), p, None if t is None else shift + t) for w, of_week in weeks.items() for p, t in of_week.items()]
            rows += [(f"census-data-raw/bfs_{level}_apps_weekly_nsa_{pull}.csv", k, *c) for k, c in enumerate(cells)]
    found = completed_formation_counts(spark.createDataFrame(
        rows, "object_key string, record_no long, week_id string, geo string, applications string"), geo)
    return {(r.state, r.week_id): (r.applications, r.status) for r in found.collect()}


def test_states_share_what_their_region_leaves(spark, geo):
    known = {"AA": "30", "BB": "10", "CC": "60", "DD": "5", "EE": "5"}
    found = _complete(
        spark, geo, {9: "110", 10: "1,210", 11: "110"},
        {9: {"West": "100", "South": "10"}, 10: {"West": "(S)", "South": "10"}, 11: {"West": "40", "South": "10"}},
        {9: known, 10: {" aa ": "(S)", "BB": None, "CC": "1,000", "DD": "10", "EE": "(S)"}, 11: {**known, "AA": "(S)"}})
    # the West's total is what the nation leaves, 1200; of the 200 after CC, AA and BB get three parts and one
    assert found["AA", 10] == (150.0, "completed") and found["BB", 10] == (50.0, "completed")
    assert found["CC", 10] == (1000.0, "reported")
    assert found["EE", 10] == (0.0, "completed")  # DD's count is all of the South's
    assert found["AA", 11] == (None, "unresolved")  # the others exceed the total
    assert found["BB", 11] == (10.0, "reported") and len(found) == 15


def test_weeks_order_as_numbers_and_later_counts_serve_where_none_came_before(spark, geo):
    found = _complete(
        spark, geo, {8: "9"},
        {8: {"West": "90", "South": "7"}, 9: {"South": "7"}, 10: {}},
        {8: {"AA": "(S)", "BB": "x", "CC": "30"}, 9: {"AA": "20", "BB": "0", "CC": "1"}, 10: {"AA": "1", "BB": "500", "CC": "2"},
         "n/a": {"AA": "9999"}})
    assert found["AA", 8] == (60.0, "completed") and found["BB", 8] == (0.0, "completed")
    assert found["DD", 8] == (None, "unresolved")  # never reported
    assert {w for _, w in found} == {8, 9, 10}


def test_no_areas_or_records(spark, geo):
    assert _complete(spark, geo.limit(0), {}, {}, {1: {"AA": "1"}}) == {}
    assert _complete(spark, geo, {}, {}, {}) == {}
