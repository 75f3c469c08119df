"""Spark session settings and the shared work folder.

Jobs that write intermediate tables (shredded sources, asset maps, snapshots)
put them under the folder the cluster names in ``spark.checkpoint.dir``. That
folder is read from the running session; only a locally built session (tests,
the command line) sets one itself.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every session should carry: UTC times, adaptive execution with
# skew-join splitting, and Arrow batches for the few Python steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def build_session(master: str = "local[*]", app: str = "coursemill",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A local session for tests and single-machine runs.

    On a cluster, create the session with the cluster's own launcher and pass it
    to the jobs; nothing here is required there.
    """
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g"))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` wins. Only a local session with
    no folder set gets a fresh temporary one (tests, single-machine runs); a
    cluster session without one is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    ctx_dir = jdir.get() if jdir.isDefined() else None
    if conf_dir and not ctx_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    if conf_dir or ctx_dir:
        return conf_dir or ctx_dir
    if fallback is None and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    path = fallback or tempfile.mkdtemp(prefix="coursemill-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and continue from there.

    Used for stages many jobs share (parsed manifests, shredded content) so that
    one plan never re-parses the same members, and a lost executor never forces
    a recompute from the raw archives.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder for checkpoints and written intermediate tables."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return None


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return os.path.join(base, "coursemill", *parts)


# Part of every workspace's name. It changes only when tables that a restarted job reads again get
# another layout, so a job that was stopped goes on after an update of this package.
WORKSPACE_LAYOUT = "1"


def run_token(*values: str) -> str:
    """Token naming a job's output folder: its inputs and the layout of its tables."""
    return stable_token(WORKSPACE_LAYOUT, *values)


def stable_token(*values: str) -> str:
    """A short deterministic token for naming a run's output folder."""
    h = hashlib.sha256("\x1f".join(values).encode("utf-8")).hexdigest()
    return h[:16]
