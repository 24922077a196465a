"""Default job parameters, read from the landing zone rather than the clock.

Run dates and as-of dates are small bounded sets (one value per pull), so
they are collected to the driver and passed to the plans as literals, which
lets the optimizer prune by them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import functions as F

from creditlens.functions import keys as K
from creditlens.sources.tables import Landing


def _dates(df, col: str) -> list[dt.date]:
    return sorted(r[0] for r in df.select(F.col(col)).where(F.col(col).isNotNull()).distinct().collect())


def series_run_dates(landing: Landing) -> list[dt.date]:
    """Every pull date that appears in a landed series key."""
    return _dates(landing.series_docs.select(K.series_run_date().alias("d")), "d")


def census_run_dates(landing: Landing) -> list[dt.date]:
    """Every pull date of a landed formation file."""
    objs = landing.landed_objects.filter(F.col("object_key").startswith("census-data-raw/"))
    return _dates(objs.select(K.census_run_date().alias("d")), "d")


@dataclass(frozen=True)
class LoanRelease:
    """A loan release: its as-of date and the pull dates that landed it."""
    asof: dt.date
    run_dates: tuple[dt.date, ...]

    @property
    def run_date(self) -> dt.date:
        """The first pull of the release: the snapshot analyses read."""
        return self.run_dates[0]


def loan_snapshots(landing: Landing) -> list[tuple[dt.date, dt.date]]:
    """Every (asof, run_date) pair of the landed loan files, oldest first."""
    objs = landing.landed_objects.filter(K.is_loan_key())
    rows = objs.select(K.loan_asof().alias("a"), K.loan_run_date().alias("r")).distinct().collect()
    return sorted((r.a, r.r) for r in rows)


def latest_release(landing: Landing) -> LoanRelease:
    """The newest as-of date in the store and the pull dates that carry it."""
    snaps = loan_snapshots(landing)
    if not snaps:
        raise ValueError("no loan files are listed in the landing zone")
    asof = max(a for a, _ in snaps)
    return LoanRelease(asof, tuple(sorted(r for a, r in snaps if a == asof)))


def previous_release(landing: Landing) -> LoanRelease | None:
    """The release before the newest one, if any."""
    snaps = loan_snapshots(landing)
    asofs = sorted({a for a, _ in snaps})
    if len(asofs) < 2:
        return None
    asof = asofs[-2]
    return LoanRelease(asof, tuple(sorted(r for a, r in snaps if a == asof)))


def audit_run_dates(landing: Landing) -> list[dt.date]:
    """Series, formation and newest-release loan pull dates together."""
    return sorted(set(series_run_dates(landing)) | set(census_run_dates(landing))
                  | set(latest_release(landing).run_dates))


def audit_date_range(landing: Landing) -> tuple[dt.date, dt.date]:
    dates = audit_run_dates(landing)
    return dates[0], dates[-1]
