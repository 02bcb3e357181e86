"""Regenerating rows that were collapsed into a copy count, without putting a
large group of identical rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of one row regenerated together at most.
DEFAULT_COPIES_PER_TASK = 100_000


def expand_copies(
    df: DataFrame,
    copies: str = "_copies",
    occurrence: str = "_occurrence",
    per_task: int = DEFAULT_COPIES_PER_TASK,
) -> DataFrame:
    """Turn rows carrying a copy count back into that many rows, numbered
    1..n in ``occurrence``.

    Rows with up to ``per_task`` copies are expanded where they are. The others
    are cut into chunks of that many copies, which are spread over tasks before
    they are expanded. The partition count is explicit, so adaptive execution
    can't fold the small table of chunks back into one task.
    """
    cols = [c for c in df.columns if c != copies]
    n, chunk = F.col(copies), F.col("_chunk")
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = df.where(n <= per_task).select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), n)).alias(occurrence))
    many = (
        df.where(n > per_task)
        .select(*cols, copies, F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / per_task))).alias("_chunk"))
        .repartition(tasks, "_chunk", *cols)
        .select(*cols, F.explode(F.sequence(chunk * per_task + 1, F.least((chunk + 1) * per_task, n))).alias(occurrence))
    )
    return few.unionByName(many)
