"""Level changes of monthly lending against trying all cuts, on made-up series."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from creditlens.plans.breaks import lending_breaks, segment_starts


def _all_cuts(n, shortest, start=0):
    """Every way to cut the months from ``start`` on, as lists of segment starts."""
    yield [start]
    for at in range(start + shortest, n - shortest + 1):
        for rest in _all_cuts(n, shortest, at):
            yield [start, *rest]


def test_cut_is_the_cheapest_of_all():
    rng = random.Random(3)
    for _ in range(60):
        n, levels = rng.randrange(6, 17), [rng.randrange(20) for _ in range(3)]
        series = np.array([levels[3 * k // n] + rng.randrange(4) for k in range(n)])
        fee = np.mean(np.diff(series) ** 2) * math.log(n)

        def cost(starts, series=series, fee=fee):
            return sum(series[a:b].var() * (b - a) + fee for a, b in zip(starts, [*starts[1:], len(series)], strict=True))

        found, cuts = segment_starts(series, 3), list(_all_cuts(n, 3))
        least = min(map(cost, cuts))
        assert found == min((c for c in cuts if cost(c) <= least * (1 + 1e-9) + 1e-12), key=lambda c: c[::-1])


def test_short_and_constant_series_stay_whole():
    assert segment_starts(np.array([0] * 11 + [50] * 12)) == [0]
    assert segment_starts(np.array([7] * 60)) == [0]
    assert segment_starts(np.array([5, 6] * 12 + [50, 51] * 12)) == [0, 24]


def test_markets_of_loans(spark):
    def day(k):
        return dt.date(2020 + k // 12, k % 12 + 1, 5)

    # two loans a month in TX, six from the third year on; one without state marks the end
    rows = [("TX", None, day(k)) for k in range(47) for _ in range((2 if k < 24 else 6) + k % 2)]
    rows += [(None, "72", day(47)), ("TX", "72", None)]
    staged = spark.createDataFrame(rows, "borrstate string, sector string, approvaldate date")
    found = {(r.market, r.first_month): r for r in lending_breaks(staged).collect()}
    assert sorted(found) == [("72", dt.date(2020, 1, 1)), ("TX", dt.date(2020, 1, 1)), ("TX", dt.date(2022, 1, 1))]
    second = found["TX", dt.date(2022, 1, 1)]
    assert second.last_month == dt.date(2023, 12, 1) and second.mean_loans == (6 * 23 + 11) / 24
    assert second.change == second.mean_loans / 2.5 - 1 and found["72", dt.date(2020, 1, 1)].change is None
    assert lending_breaks(staged.limit(0)).count() == 0
