"""Session settings and the shared working folder.

Jobs that store tables, lake objects or checkpoints need a folder every
executor can reach. It is taken from the session's ``spark.checkpoint.dir``
(set by the cluster); only when that is unset in a local session, as in
tests, is a private temporary folder created and installed as the checkpoint
directory. On a cluster an unset setting is an error.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs rely on (adaptive execution
    with skew-join splitting, UTC session time)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Shared folder for this library's outputs: under the cluster's
    ``spark.checkpoint.dir``, else under the checkpoint folder that the session
    already has. The same session always gets the same folder."""
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    if not base and context.getCheckpointDir():
        # Spark appends a folder of its own to the one that was set.
        base = context.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not base:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="stakeflow-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base.rstrip("/") + "/stakeflow"


def shared_dir(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_root(spark), *parts])
