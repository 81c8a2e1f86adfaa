"""Session helpers: time zone, shared working folders and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Years, days and ISO text derived from timestamps depend on the session zone;
    every job in this library defines them in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The folder is the one the cluster names in ``spark.checkpoint.dir``. When the
    setting is absent and Spark runs in local mode (tests, a laptop), a fresh
    folder is created and registered as the checkpoint directory. On a cluster
    without the setting this raises, because a machine-local folder is not
    visible to every executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (HDFS, object store) "
            "that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """Path of a fresh folder for one run of ``job`` under the shared root; the first write makes it."""
    return f"{shared_root(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Reliable checkpoints survive the loss of executors, unlike cached or
    locally checkpointed blocks.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
