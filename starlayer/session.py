"""Spark session settings and the shared working folder.

The warehouse jobs are plain DataFrame plans; the settings here only make
Spark plan them well at any size: adaptive execution re-plans joins and
shuffle sizes at run time, splits skewed join partitions (one product or a
few customers can hold a large share of all sales lines), and the session
time zone is pinned so that dates never shift. The number of shuffle
partitions is left to the cluster: adaptive execution coalesces small
ones, so it should be set high for large inputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Split an oversized join partition even when that costs an extra shuffle:
    # a hot key must never leave one task with a third of all lines.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starlayer",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the warehouse defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Intermediate tables and reliable checkpoints go here so that losing an
    executor never loses work. The folder comes from the session
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir for the session")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder, one per call."""
    return f"{shared_dir(spark)}/starlayer-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the shared folder, for work that reads them several times.

    Rows keep their order and partitions, on which a seeded model depends.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
