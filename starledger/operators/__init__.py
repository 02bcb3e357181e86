"""Table builders of the star schema and the operators behind them."""

from starledger.operators.dimensions import (
    dim_currencies,
    dim_date,
    dim_jurisdictions,
    dim_products,
    dim_user_levels,
    dim_users,
    product_jurisdiction,
)
from starledger.operators.facts import (
    activity_rows,
    calendar_enrichment,
    currency_enrichment,
    fact_deposits,
    fact_user_activity,
    fact_withdrawals,
    is_complete,
    with_activity_ids,
    with_row_ids,
)
from starledger.operators.history import (
    asof_join,
    latest_user_level,
    level_events,
    max_user_level,
    user_level_intervals,
)

__all__ = [
    "activity_rows",
    "asof_join",
    "calendar_enrichment",
    "currency_enrichment",
    "dim_currencies",
    "dim_date",
    "dim_jurisdictions",
    "dim_products",
    "dim_user_levels",
    "dim_users",
    "fact_deposits",
    "fact_user_activity",
    "fact_withdrawals",
    "is_complete",
    "latest_user_level",
    "level_events",
    "max_user_level",
    "product_jurisdiction",
    "user_level_intervals",
    "with_activity_ids",
    "with_row_ids",
]
