"""Column-level helpers: surrogate keys and calendar functions."""

from starledger.functions.calendar import as_date, date_lit, dated_segment, event_date, month_start
from starledger.functions.keys import currency_key, row_fingerprint

__all__ = [
    "as_date",
    "currency_key",
    "date_lit",
    "dated_segment",
    "event_date",
    "month_start",
    "row_fingerprint",
]
