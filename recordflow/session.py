"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE re-plans joins and partition counts at
# run time, so a side becomes a broadcast only after its real size is measured.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "recordflow") -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and table versions.

    Read from ``spark.checkpoint.dir``. Only when the session has none is a private folder registered, below
    ``hadoop.tmp.dir`` on the session's default file system, which all executors reach.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        if not sc_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if sc_dir:
        # The context appends a random subfolder; use its parent for our files.
        return sc_dir.rstrip("/").rsplit("/", 1)[0]
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.get(hadoop).makeQualified(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hadoop.get("hadoop.tmp.dir"))
    )
    shared = f"{base.toString()}/recordflow-{uuid.uuid4().hex}"
    spark.sparkContext.setCheckpointDir(shared)
    return shared


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"

