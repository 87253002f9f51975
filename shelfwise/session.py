"""Spark session settings and the shared working folder for the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution (partition coalescing
# and skew-join splitting), UTC timestamps and Arrow transfer for pandas.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Input splits of 256 MB keep tasks short on multi-terabyte landing
    # tables; shuffle partitions are coalesced at run time towards 128 MB.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def build_session(master: str | None = None, app_name: str = "shelfwise", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


SHARED_SUBDIR = "_shelfwise_shared"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, saved models and intermediate tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir`` or the
    one set with ``setCheckpointDir``), which every executor can reach. When
    the session names none, a folder under the SQL warehouse directory (the
    session's configured table storage) becomes the checkpoint directory.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/{SHARED_SUBDIR}")
        found = sc.getCheckpointDir()
    return found.rstrip("/")


class Workspace:
    """Tables that one run of a job writes to shared storage, reads again and may delete.

    Reading a written table cuts the lineage: after an executor is lost, work
    restarts from storage.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.path = spark, f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
        self._written: set[str] = set()

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a new table ``name`` of this run and read it back."""
        df.write.parquet(f"{self.path}/{name}")
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table written by ``stored``. Nothing may read from it any more."""
        self._written.remove(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
