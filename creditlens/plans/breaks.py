"""Months in which lending in a market moved to a new level."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.session import ship_package

#: Shorter segments would follow seasons.
MIN_MONTHS = 12
SEGMENTS = "market_type string, market string, first_month date, last_month date, mean_loans double, change double"


def segment_starts(counts: np.ndarray, shortest: int = MIN_MONTHS) -> list[int]:
    """Where the segments of the cheapest cut of a series begin.

    A segment costs its squared deviations from its mean, plus a fee that keeps noise from being cut: 2 v ln(n), with
    v half the mean squared change from one month to the next. Of cuts that cost the same, that with the
    earliest last segment holds, then that with the earliest one before it.

    The cheapest cut of the first ``end`` months has a last segment, and before it the cheapest cut of what is left. So it
    is found for one end after the other.
    """
    n = len(counts)
    if n < 2 * shortest:
        return [0]
    fee = float(np.mean(np.diff(counts) ** 2)) * math.log(n)
    # whole numbers, so that segments without any deviation cost exactly nothing
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (counts, counts ** 2))
    best, last = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        length, total = end - starts, sums[end] - sums[starts]
        deviations = (length * (squares[end] - squares[starts]) - total ** 2) / length
        costs = best[starts] + deviations + fee
        last[end] = np.flatnonzero(costs <= costs.min() * (1 + 1e-9))[0]
        best[end] = costs[last[end]]
    found, end = [], n
    while end:
        end = int(last[end])
        found.append(end)
    return found[::-1]


def lending_breaks(staged: DataFrame) -> DataFrame:
    """The segments of every state's and sector's monthly number of loans, from the first approval to the last.

    One row for each segment: its months, their mean, and the change against the segment before. Loans are counted
    by month first, so a market is a series of some hundred numbers, however many loans it has.
    """
    ship_package(staged.sparkSession)
    loans = staged.filter("approvaldate is not null").withColumn("month", F.trunc("approvaldate", "month"))
    markets = F.array(*[F.struct(F.lit(kind).alias("market_type"), F.col(column).alias("market"))
                        for kind, column in (("state", "borrstate"), ("sector", "sector"))])
    first, last = loans.agg(F.min("month"), F.max("month")).first()
    months = [dt.date(m // 12, m % 12 + 1, 1) for m in
              range(first.year * 12 + first.month - 1, last.year * 12 + last.month)] if first else []

    def cut(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts = rows.set_index("month")["n"].reindex(months, fill_value=0).to_numpy(np.int64)
        starts = segment_starts(counts)
        ends = [*starts[1:], len(counts)]
        means = np.array([counts[a:b].mean() for a, b in zip(starts, ends, strict=True)])
        changes = [None, *(b / a - 1 if a else None for a, b in zip(means[:-1], means[1:], strict=True))]
        return pd.DataFrame({"market_type": key[0], "market": key[1], "first_month": [months[a] for a in starts],
                             "last_month": [months[b - 1] for b in ends], "mean_loans": means, "change": changes})

    counted = loans.select("month", F.inline(markets)).filter("market is not null").groupBy("market_type", "market", "month")
    return counted.agg(F.count("*").alias("n")).groupBy("market_type", "market").applyInPandas(cut, SEGMENTS)
