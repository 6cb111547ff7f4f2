"""Session settings and the shared folder that jobs write to.

The warehouse jobs are plain DataFrame plans, so the settings that matter
are the ones that let Catalyst and adaptive execution do their work at
scale: adaptive query execution (runtime join conversion, partition
coalescing and skew splitting), a bounded broadcast threshold, ANSI mode
(so decimal overflow and bad casts fail instead of turning into nulls) and
a fixed session time zone.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Sides estimated below this size are broadcast by the planner (and by
# adaptive execution after a shuffle has measured them); larger sides are
# joined with a sort-merge join.  Lookup tables of fixed size are broadcast
# explicitly where they are used.
BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(BROADCAST_THRESHOLD_BYTES),
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    # Let Spark delete the checkpoint files of sorts that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "starloom", **conf: str) -> SparkSession:
    """Return a session with the recommended settings, overridable per key."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def accept_repeated_fields(spark: SparkSession) -> None:
    """Let JSON objects repeat a field, as ``{"a":1,"a":2}`` does; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep tables, stream checkpoints and lineage cuts below it, so every
    executor sees the same files.  A session without the setting is an error:
    a machine-local folder would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one job run."""
    return os.path.join(shared_dir(spark), "starloom", f"{purpose}-{uuid.uuid4().hex[:12]}")
