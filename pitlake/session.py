"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC session clock (dates come from explicit
# zone conversions), adaptive execution for runtime broadcast and skew
# handling, and dynamic partition overwrite so a rewrite replaces only the
# partitions it writes.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the operators expect."""
    for k, v in SESSION_CONF.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, app: str = "pitlake") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that the driver and all
    executors share, so a missing setting is an error there.  Only a local
    session (one process) gets a fresh temporary folder instead.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="pitlake-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df, name: str):
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    This cuts the lineage with a single computation of the plan; a lost
    executor is recovered by re-reading the written files.
    """
    return Workspace(spark, name).write(df, "table")


class Workspace:
    """Written intermediate tables of one job run, in a folder of its own.

    ``write`` stores a table and reads it back; the shuffle files of that
    write are removed with it, so the disk holds one step at a time.
    ``drop`` removes a table that no later step reads.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_folder(spark, name)
        self.made: set[str] = set()

    def write(self, df, name: str):
        conf, key = self.spark.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        before = conf.get(key, "false")
        conf.set(key, "true")
        try:
            df.write.parquet(f"{self.root}/{name}")
        finally:
            conf.set(key, before)
        self.made.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self.made:
                self.made.remove(name)
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
