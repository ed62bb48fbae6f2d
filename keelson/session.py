"""Session settings the jobs rely on, and where they keep checkpoints."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC for calendar arithmetic, adaptive execution
# for runtime re-planning (partition coalescing, skew splits, broadcast
# conversion after a measured shuffle), no web UI, RocksDB for streaming state.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",  # the last value of a repeated key counts
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "keelson",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put stream checkpoints, state snapshots and lineage cuts under it, so
    they survive the loss of any executor. A local-mode session (one machine)
    without the setting gets a temporary folder; a cluster session without it
    is an error, since a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keelson-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


# Version of the stream jobs' state snapshot layout; a change of layout gets new folders
# instead of reading snapshots written in an older layout.
STATE_FORMAT = "6"


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, under the checkpoint root.

    The same job over the same inputs maps to the same folder, so a restarted
    run resumes from its checkpoint instead of starting over.
    """
    digest = hashlib.sha1("\0".join((STATE_FORMAT,) + inputs).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "keelson", f"{job}-{digest}")


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and return the reloaded frame."""
    checkpoint_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
