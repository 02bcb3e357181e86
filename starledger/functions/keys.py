"""Deterministic surrogate keys as Spark column expressions.

All keys are computed JVM-side from the row's own values, so they need no
join, are identical in every run and can be computed on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def currency_key(code: Column | str) -> Column:
    """Stable 64-bit key of a currency code.

    The first 15 hex digits of ``md5(code)`` read as a number: 60 bits, so
    always a non-negative ``bigint``. The key depends on the exact code text
    only, so it never changes when other codes appear. Null code, null key.
    """
    code = F.col(code) if isinstance(code, str) else code
    return F.conv(F.substring(F.md5(code), 1, 15), 16, 10).cast("bigint")


def _field_text(column: str) -> Column:
    """Unambiguous text of one field: null and every value differ, and the
    length prefix keeps field boundaries apart whatever the text holds."""
    text = F.col(column).cast("string")
    return F.when(text.isNull(), F.lit("n")).otherwise(
        F.concat(F.lit("v"), F.length(text).cast("string"), F.lit(":"), text)
    )


def row_fingerprint(columns: list[str], occurrence: Column | None = None) -> Column:
    """MD5 of a row's values (and optionally its occurrence number among
    identical rows) as 32 lower-case hex characters."""
    parts = [_field_text(c) for c in columns]
    if occurrence is not None:
        parts.append(F.concat(F.lit("#"), occurrence.cast("string")))
    return F.md5(F.concat_ws("|", *parts))
