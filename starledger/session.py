"""Session settings and the shared scratch area.

Jobs that must materialise data (sinks that read back what they wrote,
streaming checkpoints, stored tables) write below the folder the cluster
names in ``spark.checkpoint.dir``. That folder is shared by every executor,
so work written there survives the loss of any single machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job over the full feeds should run with. Adaptive execution
# re-plans joins from runtime sizes, coalesces small shuffle partitions and
# splits skewed join partitions (one account can hold a large share of rows).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Starting points for a large cluster over the full feeds: many initial
# shuffle partitions, which adaptive execution coalesces toward the advisory
# size, so no reducer holds more than a few hundred MB; input splits of the
# same order; and a skew threshold above the advisory size, so only truly
# oversized join partitions are split. Merge into ``conf`` of
# :func:`create_session` and scale the partition count with the data.
LARGE_CLUSTER_CONF: dict[str, str] = {
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    # Streaming state on disk, so that it may outgrow the executors' memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def create_session(
    app_name: str = "starledger",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset so the launcher decides; pass
    ``local[N]`` for a single machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a directory set through
    ``SparkContext.setCheckpointDir``). Raises when neither is set, because
    a machine-local fallback would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor shares before running jobs that materialise data"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/starledger/{purpose}-{uuid.uuid4().hex}"
