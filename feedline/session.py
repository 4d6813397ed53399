"""Session construction and run-folder placement.

Jobs that need scratch space (stream checkpoints, landing folders, lineage
cuts) place it under the shared folder the cluster names in
``spark.checkpoint.dir``.  Nothing is written to a machine-local temporary
folder unless the caller configured one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time, adaptive execution (runtime
# re-planning, partition coalescing and skew-join splitting), Arrow transfer.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "feedline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    A local session without one (a laptop run) gets a fresh folder of its own;
    on a cluster the setting is required, since a machine-local folder would
    not be seen by the executors.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for "
                "checkpoints and landing output")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedline-"))
        value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/feedline-runs/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and return it read back from there.

    The plan runs once: it is persisted while the checkpoint is written, since
    an eager checkpoint of an uncached plan computes it twice.  The result no
    longer depends on its inputs, so later reads neither recompute it nor see
    changes to the files it came from.
    """
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
