"""Session settings for running the jobs, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins and coalesces or splits
# shuffle partitions from runtime sizes; skew handling splits a hot key's partition. Broadcasts
# are never chosen from file-size estimates (which understate decompressed rows): only from a
# bounded count in the library, or from sizes adaptive execution measured after a shuffle.
RECOMMENDED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "strata", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints and other state that must outlive an executor go below it. It must be
    storage every node sees; the session's setting is used as given.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage shared by the cluster")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: the folder named in ``spark.checkpoint.dir``, or a
    temporary one where the whole session runs on this machine and names none."""
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named and context.master.startswith("local") and not context.master.startswith("local-cluster"):
        named = tempfile.mkdtemp(prefix="strata-checkpoints-")
    context.setCheckpointDir(named or checkpoint_root(spark))


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path below the checkpoint root for one run's ``purpose``."""
    return f"{checkpoint_root(spark)}/strata/{purpose}-{uuid.uuid4().hex[:12]}"
