"""Session settings the jobs are designed for, and where jobs may write.

Jobs never pick a machine-local folder. Tables they write go under the shared folder named by
`spark.ludex.warehouse`, or else under Spark's own warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and partition counts from
# runtime sizes and splits skewed join partitions; timestamps are handled in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

WAREHOUSE_CONF = "spark.ludex.warehouse"
PUBLISHED_CONF = "spark.ludex.published"


def build_session(master: str | None = None, app_name: str = "ludex", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder where jobs cut lineage: the one the session names in
    `spark.checkpoint.dir`, or else one below its warehouse folder."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    return context.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """Where jobs write table snapshots, quarantines and reports, and find them in a later run:
    `spark.ludex.warehouse`, or else a fixed folder below Spark's own warehouse."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    return (configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ludex").rstrip("/")
