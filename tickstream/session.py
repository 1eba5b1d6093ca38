"""Session helpers: UTC time zone and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """All window bounds and hour/day buckets in this library are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting (tests, notebooks) gets a fresh temporary folder of its own; a
    cluster session must name a shared folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tickstream-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    return join_path(base, "tickstream", f"{job}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts; works for local paths and URIs such as s3a:// or hdfs://."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def checkpointed(df):
    """Materialize a small intermediate result in the shared checkpoint folder and cut its lineage.

    Used where one small table feeds several branches of a plan, so the
    large input behind it is read once.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))
    # Without the cache, writing the checkpoint would compute the input a second time.
    cached = df.persist()
    materialized = cached.checkpoint(eager=True)
    cached.unpersist()
    return materialized
