"""Column expressions that read source, dataset and dates out of object keys.

Key layouts of the landing zone:

* series: ``fred-data-raw/series_<lower id>_<yyyyMMdd>.json`` (``bls-data-raw`` alike)
* formation: ``census-data-raw/<stem>_<yyyyMMdd>.csv``
* loans: ``<sba-7a-raw|sba-504-raw>/dataset=<id>/asof=<yyyy-MM-dd>/run_date=<yyyy-MM-dd>/part-*.csv``
* dictionary: ``sba-data-dictionary/<stem>_asof_<yyMMdd>_pulled_<yyyyMMdd>.xlsx``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_KEY = r"^(fred|bls)-data-raw/series_(.+)_([0-9]{8})\.json$"
CENSUS_KEY = r"^census-data-raw/(.+)_([0-9]{8})\.csv$"
LOAN_KEY = (r"^(sba-7a-raw|sba-504-raw)/dataset=([^/]+)/asof=([0-9]{4}-[0-9]{2}-[0-9]{2})"
            r"/run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/")
DICT_KEY = r"^sba-data-dictionary/(.+)_asof_([0-9]{6})_pulled_([0-9]{8})\.[A-Za-z]+$"

LOAN_PREFIXES = ("sba-7a-raw", "sba-504-raw")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _extract(key, pattern: str, group: int) -> Column:
    value = F.regexp_extract(_col(key), pattern, group)
    return F.when(value != "", value)


def key_source(key="object_key") -> Column:
    """'fred', 'bls', 'census' or 'sba' by key prefix (null otherwise)."""
    k = _col(key)
    return (F.when(k.startswith("fred-data-raw/"), F.lit("fred"))
            .when(k.startswith("bls-data-raw/"), F.lit("bls"))
            .when(k.startswith("census-data-raw/"), F.lit("census"))
            .when(k.startswith("sba-"), F.lit("sba")))


def is_loan_key(key="object_key") -> Column:
    k = _col(key)
    return k.startswith("sba-7a-raw/") | k.startswith("sba-504-raw/")


def loan_prefix(key="object_key") -> Column:
    return _extract(key, LOAN_KEY, 1)


def loan_dataset(key="object_key") -> Column:
    return _extract(key, LOAN_KEY, 2)


def loan_asof(key="object_key") -> Column:
    return F.to_date(_extract(key, LOAN_KEY, 3), "yyyy-MM-dd")


def loan_run_date(key="object_key") -> Column:
    return F.to_date(_extract(key, LOAN_KEY, 4), "yyyy-MM-dd")


def loan_folder(key="object_key") -> Column:
    """The snapshot folder that a loan key starts with, or empty text."""
    return F.regexp_extract(_col(key), LOAN_KEY, 0)


def loan_folder_value(folder, name: str) -> Column:
    """The value of ``dataset``, ``asof`` or ``run_date`` in a folder of :func:`loan_folder`."""
    level = ("dataset", "asof", "run_date").index(name) + 2
    part = F.split_part(_col(folder), F.lit("/"), F.lit(level))
    return F.when(part != "", F.substr(part, F.lit(len(name) + 2)))


def loan_snapshot_folder(prefix, dataset, asof, run_date) -> Column:
    """``<prefix>/dataset=<id>/asof=<yyyy-MM-dd>/run_date=<yyyy-MM-dd>/``."""
    return F.concat(_col(prefix), F.lit("/dataset="), _col(dataset),
                    F.lit("/asof="), F.date_format(_col(asof), "yyyy-MM-dd"),
                    F.lit("/run_date="), F.date_format(_col(run_date), "yyyy-MM-dd"),
                    F.lit("/"))


def series_key_id(key="object_key") -> Column:
    """The series id as written in the key (lower case)."""
    return _extract(key, SERIES_KEY, 2)


def series_run_date(key="object_key") -> Column:
    return F.to_date(_extract(key, SERIES_KEY, 3), "yyyyMMdd")


def census_stem(key="object_key") -> Column:
    return _extract(key, CENSUS_KEY, 1)


def census_run_date(key="object_key") -> Column:
    return F.to_date(_extract(key, CENSUS_KEY, 2), "yyyyMMdd")


def key_dataset(key="object_key") -> Column:
    """Dataset named by any landing key (series ids stay lower case)."""
    return F.coalesce(loan_dataset(key), series_key_id(key), census_stem(key),
                      _extract(key, DICT_KEY, 1))


def key_asof(key="object_key") -> Column:
    """As-of date of loan and dictionary keys; null for other objects."""
    return F.coalesce(loan_asof(key), F.to_date(_extract(key, DICT_KEY, 2), "yyMMdd"))


def key_run_date(key="object_key") -> Column:
    """Pull date of any landing key."""
    return F.coalesce(loan_run_date(key), series_run_date(key), census_run_date(key),
                      F.to_date(_extract(key, DICT_KEY, 3), "yyyyMMdd"))


def series_key(prefix, dataset, run_date) -> Column:
    """Expected key of a series snapshot: ``<prefix>/series_<lower id>_<yyyyMMdd>.json``."""
    return F.concat(_col(prefix), F.lit("/series_"), F.lower(_col(dataset)), F.lit("_"),
                    F.date_format(_col(run_date), "yyyyMMdd"), F.lit(".json"))


def census_key(prefix, dataset, run_date) -> Column:
    """Expected key of a formation file: ``<prefix>/<stem>_<yyyyMMdd>.csv``."""
    return F.concat(_col(prefix), F.lit("/"), _col(dataset), F.lit("_"),
                    F.date_format(_col(run_date), "yyyyMMdd"), F.lit(".csv"))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))
