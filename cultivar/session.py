"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "cultivar", checkpoint_dir: str | None = None) -> SparkSession:
    """A session with UTC time, AQE and skew-join handling switched on and the web UI off.

    checkpoint_dir is the folder that driver and executors share; Spark takes it
    only when a session starts. Leave it out where the cluster sets it.
    """
    builder = SparkSession.builder if checkpoint_dir is None else SparkSession.builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir)."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        raise ValueError("start the session with spark.checkpoint.dir set to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(current)
    return current
