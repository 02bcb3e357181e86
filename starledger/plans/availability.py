"""Where products were on offer over time, and how many accounts that reached.

Beside each query is ``<NAME>_SQL``, the same question in DuckDB's SQL over the
raw tables, with the default parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import date_lit, month_start
from starledger.operators.history import LEVEL_KEYS, level_events


def product_jurisdiction_history(
    product_availability: DataFrame, products: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Spans of days on which each product was offered in each jurisdiction.

    ``available_to`` is the first day after the span, null if it has no end. A
    withdrawal wins over an offer of the same date, and a repeated offer
    doesn't split a span. Changes of unknown products, countries or statuses
    are ignored.
    """
    pair = ["product_id", "jurisdiction_id"]
    by_date = (
        product_availability.where(F.col("status").isin("offered", "withdrawn") & F.col("change_date").isNotNull())
        .join(products.select("product_id"), "product_id", "left_semi")
        .join(jurisdictions.select("jurisdiction_id", "country_code"), "country_code")
        .groupBy(*pair, "change_date")
        .agg(F.every(F.col("status") == "offered").alias("_offered"))
    )
    in_order = Window.partitionBy(*pair).orderBy("change_date")
    was_offered = F.lag("_offered", 1, False).over(in_order)
    switches = by_date.withColumn("_switched", F.col("_offered") != was_offered).where("_switched")
    return (
        switches.withColumn("available_to", F.lead("change_date").over(in_order))
        .where("_offered")
        .select(*pair, F.col("change_date").alias("available_from"), "available_to")
    )


PRODUCT_JURISDICTION_HISTORY_SQL = """
WITH c AS (
  SELECT a.product_id, j.jurisdiction_id, a.change_date, bool_and(a.status = 'offered') AS offered
  FROM product_availability a JOIN jurisdictions j USING (country_code)
  WHERE a.status IN ('offered', 'withdrawn') AND a.product_id IN (SELECT product_id FROM products)
  GROUP BY 1, 2, 3
),
firsts AS (
  SELECT * FROM c WHERE offered AND NOT coalesce((
    SELECT arg_max(p.offered, p.change_date) FROM c p
    WHERE p.product_id = c.product_id AND p.jurisdiction_id = c.jurisdiction_id AND p.change_date < c.change_date
  ), FALSE)
)
SELECT product_id, jurisdiction_id, change_date AS available_from,
       (SELECT MIN(n.change_date) FROM c n
        WHERE n.product_id = firsts.product_id AND n.jurisdiction_id = firsts.jurisdiction_id
          AND n.change_date > firsts.change_date AND NOT n.offered) AS available_to
FROM firsts
"""


def product_reach(
    products: DataFrame,
    jurisdictions: DataFrame,
    spans: DataFrame,
    user_levels: DataFrame,
    first_month: str | dt.date = "2023-07-01",
    last_month: str | dt.date = "2024-06-01",
) -> DataFrame:
    """Jurisdictions and accounts that each product could serve at the end of every month.

    An account belongs to a jurisdiction from its first level there on, and
    counts once however many of a product's jurisdictions it belongs to.

    Accounts that joined the same jurisdictions in the same months are counted
    together first, so only these groups meet the products.
    """
    first, last = date_lit(first_month), date_lit(last_month)
    joined = level_events(user_levels).groupBy(*LEVEL_KEYS).agg(month_start(F.min("event_timestamp")).alias("_month"))
    groups = (
        joined.where(F.col("_month") <= last)
        .join(jurisdictions.select("jurisdiction_id", F.col("country_code").alias("jurisdiction")), "jurisdiction")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set(F.struct("jurisdiction_id", F.greatest("_month", first).alias("since")))).alias("_in"))
        .groupBy("_in")
        .agg(F.count(F.lit(1)).alias("_accounts"))
    )
    months = products.select(
        "product_id", "product_name", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    month_end = F.last_day("month")
    offered = months.join(spans, "product_id").where(
        (F.col("available_from") <= month_end) & (F.col("available_to").isNull() | (F.col("available_to") > month_end))
    )
    keys = ["month", "product_id"]
    places = offered.groupBy(*keys).agg(F.count_distinct("jurisdiction_id").alias("_places"))
    served = (
        groups.select("_in", "_accounts", F.inline("_in"))
        .join(offered.select(*keys, "jurisdiction_id"), "jurisdiction_id")
        .where(F.col("since") <= F.col("month"))
        .select(*keys, "_in", "_accounts")
        .distinct()
        .groupBy(*keys)
        .agg(F.sum("_accounts").alias("_served"))
    )
    return (
        months.join(places, keys, "left")
        .join(served, keys, "left")
        .select(
            *keys,
            "product_name",
            F.coalesce("_places", F.lit(0)).alias("jurisdiction_count"),
            F.coalesce("_served", F.lit(0)).alias("account_count"),
        )
    )


PRODUCT_REACH_SQL = f"""
WITH spans AS ({PRODUCT_JURISDICTION_HISTORY_SQL}),
months AS (
  SELECT CAST(x AS DATE) AS month, last_day(CAST(x AS DATE)) AS month_end
  FROM range(TIMESTAMP '2023-07-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH) r(x)
),
members AS (
  SELECT l.user_id, j.jurisdiction_id, MIN(CAST(l.event_timestamp AS DATE)) AS since
  FROM user_levels l JOIN jurisdictions j ON j.country_code = l.jurisdiction
  WHERE l.user_id IS NOT NULL AND l.level IS NOT NULL AND l.event_timestamp IS NOT NULL
  GROUP BY 1, 2
)
SELECT m.month, p.product_id, p.product_name,
       COUNT(DISTINCT s.jurisdiction_id) AS jurisdiction_count, COUNT(DISTINCT u.user_id) AS account_count
FROM months m CROSS JOIN products p
LEFT JOIN spans s ON s.product_id = p.product_id AND s.available_from <= m.month_end
  AND (s.available_to IS NULL OR s.available_to > m.month_end)
LEFT JOIN members u ON u.jurisdiction_id = s.jurisdiction_id AND u.since <= m.month_end
GROUP BY 1, 2, 3
"""
