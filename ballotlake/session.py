"""Session helpers: a tuned local session for tests and tools, the UTC clock, and
the shared folder that jobs write tables and checkpoints to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ballotlake",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution with
    skew-join splitting, and no web UI.  ``checkpoint_dir`` becomes
    ``spark.checkpoint.dir``, the shared folder for tables and checkpoints."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Dates, months and days are UTC calendar units; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must name shared storage.  Only a local session without
    the setting gets a fresh folder of its own, registered as the context's
    checkpoint folder so later jobs of the same session reuse it."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="ballotlake-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` as a Parquet table under the shared folder and return a
    DataFrame that reads it back.

    Used where an intermediate result feeds several branches of one plan: the
    input is scanned once, the result is computed once (a reliable RDD
    checkpoint would run its last stage twice), and a lost executor costs a
    re-read of the written files rather than a recomputation from the raw
    tables.  The files are removed when the application ends."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
