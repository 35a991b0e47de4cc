"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for; applied by `configure`.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Turn on adaptive execution and skew handling and pin UTC."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder for tables the jobs publish: `<spark.checkpoint.dir>/tidewell`.

    The cluster names a shared, fault-tolerant folder in
    `spark.checkpoint.dir`; everything written there survives the loss of
    any executor. The setting is fixed when the session starts. Where it is
    unset, the context's own checkpoint folder serves, and a session that
    runs on one machine (`local[*]`) and has none gets a new temporary one;
    on a cluster the jobs refuse to fall back to a machine-local folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not folder and context.master.split("[")[0] != "local":
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for published tables")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tidewell-"))
    return (folder or context.getCheckpointDir()).rstrip("/") + "/tidewell"
