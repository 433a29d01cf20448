"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library assumes: UTC timestamps, ANSI casts and
# adaptive execution (runtime coalescing, broadcast conversion and skew-join
# splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cinedex",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, RECOMMENDED_CONF[key])
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job tables: ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables below it, so that a
    lost executor never takes written data with it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    ensure_checkpoint_dir(spark, folder)
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    """Make ``DataFrame.checkpoint`` write into the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/cinedex/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Cuts the lineage of multi-step jobs, so a lost executor never forces a
    recomputation of earlier steps and later plans stay shallow; unlike an
    eager ``checkpoint`` the plan runs once and the copy is columnar.
    """
    spark = df.sparkSession
    path = new_job_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
