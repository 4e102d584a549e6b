"""Session helpers: shared work folder and a local session builder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder jobs may write intermediate tables to.

    The folder is the one the cluster names in ``spark.checkpoint.dir``. On a cluster
    it must be set (a machine-local folder would not be visible to other executors).
    Only a local-mode session without the setting gets a fresh folder of its own.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running hotgrid jobs")
    path = tempfile.mkdtemp(prefix="hotgrid-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "hotgrid", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UI off, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", os.environ.get("HOTGRID_TZ", "UTC"))
        .config("spark.driver.memory", os.environ.get("HOTGRID_DRIVER_MEMORY", "8g"))
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def materialize(df):
    """Write ``df`` once into the shared checkpoint folder and read it from there.

    Used for small intermediate results (such as per-cell counts) that several
    branches of a plan read, so the large input behind them is scanned once; the
    checkpoint also survives the loss of the executors that computed it.
    """
    if df._jdf.queryExecution().analyzed().nodeName() == "LogicalRDD":
        return df  # already materialized
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def remove_job_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``job_dir`` named for this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
