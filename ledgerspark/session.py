"""Session settings the library relies on.

The library never creates a session; the caller owns it. Jobs that cut
lineage (``DataFrame.checkpoint``) need the shared checkpoint folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that suit these jobs on any cluster size.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, if one is set."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, set from ``spark.checkpoint.dir`` when the context has none yet."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext.getCheckpointDir()
