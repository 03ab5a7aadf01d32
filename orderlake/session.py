"""Session helpers: a local session for development and tests, and the
shared folders a job may write scratch data to.

Jobs never create their own session; the caller passes one in.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app: str = "orderlake", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local-mode session configured like the cluster jobs expect.

    Adaptive execution is on (it coalesces small shuffle partitions and
    splits skewed ones), the UI is off and the time zone is UTC. A checkpoint
    folder is set only when the session has none.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set to a fresh local one only if unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used
    as is, and without it this raises an error; a local folder is only a
    fallback for single-machine runs.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="orderlake-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet below the checkpoint folder, and read from there.

    Later reads take only the columns they need. The files stay as long as the
    checkpoint folder does, since the result is read from them.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs publish when no destination is given.

    ``spark.orderlake.output.dir`` when set, else an ``orderlake`` folder in
    the session's warehouse directory.
    """
    root = spark.conf.get("spark.orderlake.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/orderlake"
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run's streaming checkpoints and sinks."""
    path = os.path.join(output_root(spark), "runs", f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path
