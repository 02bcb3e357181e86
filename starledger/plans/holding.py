"""How long deposited money stays before it is withdrawn, first in, first out.

``DEPOSIT_HOLDING_TIME_SQL`` asks the same question in DuckDB's SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import epoch_micros, event_date
from starledger.sources.sinks import save_table

_ACCOUNT = ["user_id", "currency"]
_DAY = [*_ACCOUNT, "day"]


def _money(amount: Column) -> Column:
    """Sums as ``decimal(30,8)``, so that further arithmetic keeps all eight decimals."""
    return amount.cast("decimal(30,8)")


def _flows(deposits_fact: DataFrame, withdrawals_fact: DataFrame) -> DataFrame:
    """Money in and out per account, currency and instant.

    The nulls of each key column are left out here, those of the day too. A join
    on these columns would leave them out on one side only; Spark would then take
    the two sides for different rows, and read and shuffle them twice.
    """
    zero = F.lit(0).cast("decimal(20,8)")
    keys = [*map(F.col, _ACCOUNT), event_date("event_timestamp")]

    def rows(fact: DataFrame, paid_in: Column, paid_out: Column) -> DataFrame:
        usable = fact.where(reduce(Column.__and__, [key.isNotNull() for key in keys], F.col("amount") > 0))
        return usable.select(*_ACCOUNT, F.col("event_timestamp").alias("at"), paid_in.alias("paid_in"), paid_out.alias("paid_out"))

    both = rows(deposits_fact, F.col("amount"), zero).unionByName(rows(withdrawals_fact, zero, F.col("amount")))
    sums = [_money(F.sum(c)).alias(c) for c in ("paid_in", "paid_out")]
    return both.groupBy(*_ACCOUNT, "at").agg(*sums).withColumn("day", event_date("at"))


def _positions(flows: DataFrame) -> DataFrame:
    """Each instant with its place on the account's line of deposited money.

    All money ever deposited forms a line, in order of time. ``in_to`` is where
    the deposit of an instant ends on it. Withdrawals eat the line from its
    start: ``out_to`` is where they have got after an instant, ``covered`` how
    much of it is new, and ``uncovered`` what the instant found no money for.

    What was ever uncovered is the largest lead that withdrawals had over
    deposits. That and the running sums are first taken within each day and
    then carried over the few days of an account, so a busy account is spread
    over tasks by day.
    """
    within = Window.partitionBy(*_DAY).orderBy("at")
    lead = F.col("sum_out") - F.col("sum_in")
    running = (
        flows.withColumn("sum_in", _money(F.sum("paid_in").over(within)))
        .withColumn("sum_out", _money(F.sum("paid_out").over(within)))
        .withColumn("most", _money(F.max(lead).over(within)))
        .withColumn("most_before", F.lag("most").over(within))
    )
    earlier = Window.partitionBy(*_ACCOUNT).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("decimal(30,8)")
    days = running.groupBy(*_DAY).agg(
        F.max("sum_in").alias("day_in"), F.max("sum_out").alias("day_out"), F.max("most").alias("day_most")
    )
    days = days.withColumn("before_in", _money(F.coalesce(F.sum("day_in").over(earlier), none)))
    days = days.withColumn("before_out", _money(F.coalesce(F.sum("day_out").over(earlier), none)))
    peak = F.max(F.col("before_out") - F.col("before_in") + F.col("day_most")).over(earlier)
    days = days.select(*_DAY, "before_in", "before_out", _money(F.greatest(none, peak)).alias("before_most"))
    carried = F.col("before_out") - F.col("before_in")
    lost = _money(F.greatest("before_most", carried + F.col("most")))
    lost_before = _money(F.greatest("before_most", carried + F.col("most_before")))
    return (
        running.join(days, _DAY)
        .withColumn("uncovered", _money(lost - lost_before))
        .withColumn("in_to", _money(F.col("before_in") + F.col("sum_in")))
        .withColumn("out_to", _money(F.col("before_out") + F.col("sum_out") - lost))
        .withColumn("covered", _money(F.col("paid_out") - F.col("uncovered")))
        .select(*_DAY, "at", "paid_in", "in_to", "out_to", "covered", "uncovered")
    )


def deposit_holding_time(deposits_fact: DataFrame, withdrawals_fact: DataFrame, work_path: str | None = None) -> DataFrame:
    """What became of deposited money: amounts by when they came and went.

    A withdrawal takes the earliest money that is still there. Money still held
    has no ``withdrawn_at``; what a withdrawal found no earlier deposit for has
    no ``deposited_at``, and later deposits don't make up for it.

    Withdrawals are cut at the ends of the days whose deposits they take. Each
    of these days is then worked through by itself, in the order of its money.

    The running sums are needed several times. With ``work_path``, a new folder
    that all executors share, they are stored there and computed only once.
    """
    places = _positions(_flows(deposits_fact, withdrawals_fact))
    if work_path:
        places = places.sparkSession.read.schema(places.schema).parquet(save_table(places, work_path))
    paid_in = places.where(F.col("paid_in") > 0)
    taken = places.where(F.col("covered") > 0).withColumn("out_from", _money(F.col("out_to") - F.col("covered")))

    def spans(rows: DataFrame, day: str, start: Column, end: str) -> DataFrame:
        return rows.groupBy(*_ACCOUNT, F.col("day").alias(day)).agg(
            F.min(start).alias(f"{day}_from"), F.max(end).alias(f"{day}_to")
        )

    in_from = _money(F.col("in_to") - F.col("paid_in"))
    deposit_days = spans(paid_in, "in_day", in_from, "in_to")
    meets = (F.col("in_day_from") < F.col("out_day_to")) & (F.col("out_day_from") < F.col("in_day_to"))
    pairs = deposit_days.join(spans(taken, "out_day", F.col("out_from"), "out_to"), _ACCOUNT).where(meets)
    pairs = pairs.select(*_ACCOUNT, "in_day", F.col("out_day").alias("day"), "in_day_from", "in_day_to")
    pieces = taken.join(pairs, _DAY).where((F.col("out_from") < F.col("in_day_to")) & (F.col("in_day_from") < F.col("out_to")))

    # Every place where a deposit or a withdrawal ends closes a stretch of money with one fate.
    # The first stretch of a day starts where its first deposit does, or the day that a withdrawal takes from.
    no_time = F.lit(None).cast("timestamp_ntz")
    ends = paid_in.select(
        *_ACCOUNT,
        F.col("day").alias("in_day"),
        F.col("in_to").alias("to"),
        in_from.alias("start"),
        F.col("at").alias("deposited"),
        no_time.alias("withdrawn"),
    ).unionByName(
        pieces.select(
            *_ACCOUNT,
            "in_day",
            F.least("out_to", "in_day_to").alias("to"),
            F.col("in_day_from").alias("start"),
            no_time.alias("deposited"),
            F.col("at").alias("withdrawn"),
        )
    )
    day = [*_ACCOUNT, "in_day"]
    stretches = ends.groupBy(*day, "to").agg(
        F.min("start").alias("start"), F.max("deposited").alias("deposited"), F.max("withdrawn").alias("withdrawn")
    )
    backwards = Window.partitionBy(*day).orderBy(F.desc("to"))
    matched = (
        stretches.withColumn("deposited_at", F.last("deposited", ignorenulls=True).over(backwards))
        .withColumn("withdrawn_at", F.last("withdrawn", ignorenulls=True).over(backwards))
        .withColumn("from", F.coalesce(F.lead("to").over(backwards), "start"))
        .select(*_ACCOUNT, "deposited_at", "withdrawn_at", _money(F.col("to") - F.col("from")).alias("amount"))
    )
    missing = places.where(F.col("uncovered") > 0).select(
        *_ACCOUNT, no_time.alias("deposited_at"), F.col("at").alias("withdrawn_at"), F.col("uncovered").alias("amount")
    )
    held = (epoch_micros("withdrawn_at") - epoch_micros("deposited_at")) / 1_000_000
    return matched.unionByName(missing).withColumn("held_seconds", held)


DEPOSIT_HOLDING_TIME_SQL = """
WITH f AS (
  SELECT user_id, currency, event_timestamp AS t, amount AS paid_in, 0 AS paid_out FROM deposits WHERE tx_status = 'complete'
  UNION ALL
  SELECT user_id, currency, event_timestamp, 0, amount FROM withdrawals WHERE tx_status = 'complete'
),
s AS (
  SELECT user_id, currency, t, SUM(paid_in) AS paid_in, SUM(paid_out) AS paid_out FROM f
  WHERE user_id IS NOT NULL AND currency IS NOT NULL AND t IS NOT NULL AND paid_in + paid_out > 0
  GROUP BY ALL
),
r AS (
  SELECT *, SUM(paid_in) OVER w AS d, SUM(paid_out) OVER w AS o FROM s WINDOW w AS (PARTITION BY user_id, currency ORDER BY t)
),
u AS (SELECT *, GREATEST(0, MAX(o - d) OVER (PARTITION BY user_id, currency ORDER BY t)) AS lost FROM r),
p AS (
  SELECT *, o - lost AS c, lost - COALESCE(LAG(lost) OVER (PARTITION BY user_id, currency ORDER BY t), 0) AS uncovered FROM u
),
m AS (
  SELECT i.user_id, i.currency, i.t AS deposited_at, o.t AS withdrawn_at,
         LEAST(i.d, o.c) - GREATEST(i.d - i.paid_in, o.c - (o.paid_out - o.uncovered)) AS amount
  FROM p i JOIN p o ON i.user_id = o.user_id AND i.currency = o.currency
   AND i.d - i.paid_in < o.c AND o.c - (o.paid_out - o.uncovered) < i.d
  WHERE i.paid_in > 0 AND o.paid_out > o.uncovered
),
e AS (SELECT user_id, currency, MAX(c) AS gone FROM p GROUP BY ALL),
a AS (
  SELECT * FROM m
  UNION ALL
  SELECT user_id, currency, t, NULL, LEAST(paid_in, d - gone) FROM p JOIN e USING (user_id, currency) WHERE paid_in > 0 AND d > gone
  UNION ALL
  SELECT user_id, currency, NULL, t, uncovered FROM p WHERE uncovered > 0
)
SELECT user_id, currency, deposited_at, withdrawn_at, CAST(amount AS DECIMAL(30, 8)) AS amount,
       (epoch_us(withdrawn_at) - epoch_us(deposited_at)) / 1000000 AS held_seconds
FROM a
"""
