"""Underserved counties: lending per resident beside that of counties with the most similar mix of industries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.plans.marts import county_funding_by_metro, county_matches

PEERS = 10


def county_peers(staged: DataFrame, geo: DataFrame, k: int = PEERS) -> DataFrame:
    """The ``k`` most similar counties of every county: county_fips, peer_fips, likeness.

    A county's mix is its number of loans in each sector, and likeness the cosine of two mixes, rounded to nine
    decimals; ties go to the smaller ``peer_fips``. Counties without a loan in a known sector are left out.

    However many loans there are, the mixes are one short row for each county (some 3,000 in the
    country). So every task gets all of them and compares its own counties with them exactly.
    """
    counts = (county_matches(staged, geo).filter("county_fips is not null and sector is not null")
              .groupBy("county_fips", "sector").agg(F.count("*").alias("n")))
    cells = counts.collect()  # at most one for each county and two-digit sector
    fips, sectors = sorted({r.county_fips for r in cells}), sorted({r.sector for r in cells})
    row, column = ({x: i for i, x in enumerate(xs)} for xs in (fips, sectors))
    mixes = np.zeros((len(fips), len(sectors)))
    for r in cells:
        mixes[row[r.county_fips], column[r.sector]] = r.n
    mixes /= np.linalg.norm(mixes, axis=1, keepdims=True)
    names = np.array(fips)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in (row[x] for x in batch["county_fips"].to_pylist()):
                likeness = np.round(mixes @ mixes[own], 9)
                likeness[own] = -1
                best = np.argsort(-likeness, kind="stable")[:min(k, len(fips) - 1)]  # counties are in order
                yield pa.RecordBatch.from_arrays(
                    [pa.array([fips[own]] * len(best), pa.string()), pa.array(names[best], pa.string()), pa.array(likeness[best])],
                    ["county_fips", "peer_fips", "likeness"])

    counties = staged.sparkSession.createDataFrame([(x,) for x in fips], "county_fips string")
    return counties.mapInArrow(nearest, "county_fips string, peer_fips string, likeness double")


def peer_gaps(funding: DataFrame, peers: DataFrame, counties: DataFrame) -> DataFrame:
    """Each of ``counties`` with its amount per resident, its peers' median, the gap, and its rank from the widest shortfall.

    ``funding`` has the amount per resident of every county, ``peers`` comes from :func:`county_peers`.
    """
    theirs = funding.select(F.col("county_fips").alias("peer_fips"), F.col("amount_per_resident").alias("theirs"))
    median = peers.join(theirs, "peer_fips").groupBy("county_fips").agg(F.median("theirs").alias("peer_amount"))
    gap = F.when(F.col("peer_amount") != 0, F.col("amount_per_resident") / F.col("peer_amount") - 1)
    rows = (funding.join(counties, "county_fips", "left_semi").join(median, "county_fips", "left")
            .select("county_fips", "state", "county", "amount_per_resident", "peer_amount", gap.alias("gap")))
    rank = F.rank().over(Window.orderBy(F.asc_nulls_last("gap")))  # one row for each county
    return rows.withColumn("shortfall_rank", F.when(F.col("gap").isNotNull(), rank).cast("int"))


def county_funding(staged: DataFrame, geo: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Funding of all counties, and those with a loan in a known sector."""
    known = county_matches(staged.filter("sector is not null"), geo).filter("county_fips is not null")
    return county_funding_by_metro(staged, geo), known.select("county_fips").distinct()
