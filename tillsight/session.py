"""Session construction and shared scratch storage.

Jobs that cut lineage, keep streaming state or stage tables need a folder that
every executor can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
private folder of its own, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tillsight", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the UI off.

    On a cluster, leave ``master`` unset so spark-submit decides; size
    ``spark.sql.shuffle.partitions`` for the data (about 128 MB per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, streaming state and staged tables.

    Reads ``spark.checkpoint.dir`` (or the directory set with
    ``setCheckpointDir``). A local-mode session without one gets a fresh
    private folder, registered as its checkpoint directory; any other session
    must name a shared folder, because a machine-local one would lose data when
    an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tillsight-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared scratch root."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Iterative jobs reread the result many times; a reliable checkpoint keeps
    each pass from replaying the scan and parse, and survives lost executors.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)
