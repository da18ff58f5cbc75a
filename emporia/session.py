"""Session settings and storage locations shared by every job."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Spark settings the jobs are written for.  Time is always UTC: event times
# are parsed as UTC and calendar dates are UTC dates.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

LAKEHOUSE_ROOT_KEY = "emporia.lakehouse.root"


def build_session(app_name: str = "emporia", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; dates and hours are UTC throughout."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from the running session (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting).  There is deliberately no fallback to a
    machine-local folder: on a cluster that would lose data with an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (a shared path) on the session")
    return root.rstrip("/")


def lakehouse_root(spark: SparkSession) -> str:
    """Root folder of the bronze, silver and gold tables.

    ``emporia.lakehouse.root`` if set, else a folder in the session's warehouse
    (``spark.sql.warehouse.dir``).  Never the checkpoint folder: tables outlast it.
    """
    root = spark.conf.get(LAKEHOUSE_ROOT_KEY, None)
    return root.rstrip("/") if root else spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/emporia-lakehouse"
