"""Level history: validity intervals, current and highest level, and the
point-in-time (as-of) join of facts to the level held at their instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVEL_KEYS = ["user_id", "jurisdiction"]
INTERVAL_COLUMNS = ["user_id", "jurisdiction", "level", "valid_from", "valid_to"]


# Rows of a level history that one task takes at most.
HISTORY_ROWS = 100_000


def complete_events(user_levels: DataFrame) -> DataFrame:
    """Fully populated level events (rows with any null are ignored), repeats included."""
    return user_levels.select("user_id", "jurisdiction", "level", "event_timestamp").dropna()


def level_events(user_levels: DataFrame) -> DataFrame:
    """Distinct, fully populated level events."""
    return complete_events(user_levels).distinct()


def user_level_intervals(user_levels: DataFrame, history_rows: int = HISTORY_ROWS) -> DataFrame:
    """Half-open level validity intervals per account and jurisdiction.

    Events are ordered by time and then level; each is valid until the next
    one starts, the last without end (a null ``valid_to``). Intervals never
    overlap and each ``valid_to`` equals the next ``valid_from``. The lower
    levels of a tie would get an empty interval and are dropped, so at a tie
    the highest level holds.

    Histories of up to ``history_rows`` rows are shuffled once, whole. Longer
    ones, of which there can only be few, are spread over tasks by day.
    """
    events = complete_events(user_levels)
    long = F.broadcast(events.groupBy(*LEVEL_KEYS).count().where(F.col("count") > history_rows).select(*LEVEL_KEYS))
    in_order = Window.partitionBy(*LEVEL_KEYS).orderBy("event_timestamp", "level")
    short = events.join(long, LEVEL_KEYS, "left_anti").repartition(*LEVEL_KEYS).distinct()
    linked = short.withColumn("_next", F.lead("event_timestamp").over(in_order)).unionByName(
        _linked_by_day(events.join(long, LEVEL_KEYS, "left_semi"))
    )
    return linked.select(
        *LEVEL_KEYS, "level", F.col("event_timestamp").alias("valid_from"), F.col("_next").alias("valid_to")
    ).where(F.col("valid_to").isNull() | (F.col("valid_to") != F.col("valid_from")))


def _linked_by_day(user_levels: DataFrame) -> DataFrame:
    """Distinct level events with the time of the next one in ``_next``.

    The next event is looked up within the day first. A small table with the
    first event of each day then links the last event of a day to the next
    day that has any.
    """
    day = [*LEVEL_KEYS, "_day"]
    events = level_events(user_levels).withColumn("_day", F.to_date("event_timestamp"))
    within = Window.partitionBy(*day).orderBy("event_timestamp", "level")
    across = Window.partitionBy(*LEVEL_KEYS).orderBy("_day")
    firsts = events.groupBy(*day).agg(F.min("event_timestamp").alias("_first"))
    following = firsts.select(*day, F.lead("_first").over(across).alias("_next_day"))
    return (
        events.withColumn("_next", F.lead("event_timestamp").over(within))
        .join(following, day)
        .select(*LEVEL_KEYS, "level", "event_timestamp", F.coalesce("_next", "_next_day").alias("_next"))
    )


def latest_user_level(user_levels: DataFrame) -> DataFrame:
    """Current level: the level of the most recent change, the higher level
    winning a tie. ``max`` over (time, level) is a partial aggregation, so
    an account with a long history costs one row per map task."""
    latest = F.max(F.struct("event_timestamp", "level"))
    return (
        level_events(user_levels)
        .groupBy(*LEVEL_KEYS)
        .agg(latest.getField("level").alias("latest_level"))
    )


def max_user_level(level_dimension: DataFrame) -> DataFrame:
    """Highest level ever held per account and jurisdiction, over the level
    dimension; null accounts or jurisdictions form their own groups and a
    downgrade does not lower the value."""
    return level_dimension.groupBy(*LEVEL_KEYS).agg(F.max("level").alias("max_level"))


def _in_interval(ts: str = "event_timestamp"):
    return (F.col("valid_from") <= F.col(ts)) & (F.col("valid_to").isNull() | (F.col(ts) < F.col("valid_to")))


def asof_join(facts: DataFrame, intervals: DataFrame, ts: str = "event_timestamp") -> DataFrame:
    """Pair each fact with every interval of its account that holds at the
    fact's instant (``valid_from <= ts < valid_to``, open end allowed): one
    row per jurisdiction where the account held a level then.

    Facts without account or time, or with no holding interval, drop out;
    repeated facts give repeated rows. Output: the fact's columns plus
    ``jurisdiction`` and ``level``.

    One join on the account at every size: adaptive execution splits the
    partition of an account with very many facts, and broadcasts the
    intervals if they turn out small.
    """
    facts = facts.where(F.col("user_id").isNotNull() & F.col(ts).isNotNull())
    ivals = intervals.select("user_id", "jurisdiction", "level", "valid_from", "valid_to")
    return facts.join(ivals, "user_id").where(_in_interval(ts)).select(*facts.columns, "jurisdiction", "level")
