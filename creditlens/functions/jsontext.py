"""Strict JSON validation and field access for landed documents.

Spark's JSON readers are lenient (single quotes, trailing text), so validity is
the conjunction of three parses: the variant parser must accept the text, the
text must be exactly one element when wrapped in an array, and it must parse
as the value of an object field. Together they reject empty text, truncation,
single quotes, NaN, repeated keys and trailing text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_json(body) -> Column:
    """True only when ``body`` is exactly one strict JSON value (never null)."""
    b = _col(body)
    wrapped_array = F.concat(F.lit("["), b, F.lit("]"))
    wrapped_field = F.concat(F.lit('{"d":'), b, F.lit("}"))
    ok = (F.try_parse_json(b).isNotNull()
          & (F.json_array_length(wrapped_array) == 1)
          & F.try_parse_json(wrapped_field).isNotNull())
    return F.coalesce(ok, F.lit(False))


def json_object_text(body) -> Column:
    """True when the text starts, after white space, with an object brace."""
    return F.coalesce(F.regexp_like(_col(body), F.lit(r"^\s*\{")), F.lit(False))


def field_string(v, path: str) -> Column:
    """A JSON field as text (numbers rendered), null when absent or not scalar."""
    return F.try_variant_get(_col(v), path, "string")


def field_array(v, path: str) -> Column:
    """A JSON field as ``array<variant>``; null when absent, null or not an array."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def field_is_null(v, path: str) -> Column:
    """True when the field is absent or JSON null."""
    raw = F.try_variant_get(_col(v), path, "variant")
    return raw.isNull() | F.is_variant_null(raw)
