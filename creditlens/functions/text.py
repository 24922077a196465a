"""Cleaning and typing expressions for raw CSV and JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
ZIP_PATTERN = r"^[0-9]{5}(-[0-9]{4})?$"
NAICS_PATTERN = r"^[0-9]{6}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trimmed text, null when empty."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def upper_trim(c) -> Column:
    return F.upper(blank_to_null(c))


def collapse_ws(c) -> Column:
    """Inner white space runs become one space; ends trimmed; empty becomes null."""
    t = F.trim(F.regexp_replace(_col(c), r"\s+", " "))
    return F.when(t != "", t)


def strip_ws(c) -> Column:
    """Python-style ``str.strip()``: remove white space (incl. CR/LF/tab) at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_decimal_text(c, precision: int = 18, scale: int = 2) -> Column:
    """Plain decimal text (no exponent) as DECIMAL; anything else is null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def amount_text(c) -> Column:
    """Money text without one leading ``$`` and all grouping commas."""
    return F.regexp_replace(F.trim(_col(c)), r"^\$|,", "")


def parse_amount(c) -> Column:
    """Money text such as ``150000``, ``150000.00`` or ``$1,250,000.00`` as DECIMAL(18,2)."""
    return parse_decimal_text(amount_text(c))


def parse_integer(c) -> Column:
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_double(c) -> Column:
    """Finite decimal number text as DOUBLE; '.', '-', empty, NaN and words are null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_date(c, fmt: str) -> Column:
    """Strict date parse with one pattern; failures are null."""
    return F.try_to_date(F.trim(_col(c)), fmt)


def sector_of(naics) -> Column:
    """Two-digit sector of a six-digit industry code, else null."""
    t = _col(naics)
    return F.when(t.rlike(NAICS_PATTERN), F.substring(t, 1, 2))


def lender_key(c) -> Column:
    """Lender name compared upper-cased with white space collapsed."""
    return F.upper(collapse_ws(c))


def fiscal_year(d) -> Column:
    """US federal fiscal year: calendar year, plus one from October."""
    d = _col(d)
    return (F.year(d) + F.when(F.month(d) >= 10, 1).otherwise(0)).cast("int")


def decoded_length(binary) -> Column:
    """Characters in UTF-8 bytes decoded with invalid bytes replaced."""
    return F.length(F.make_valid_utf8(_col(binary).cast("string")))
