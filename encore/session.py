"""Session settings for running the reports on one machine.

On a cluster the session comes from the platform; these helpers only pin the
settings the reports rely on (ANSI SQL, UTC session zone, adaptive
execution) and give local runs a sane shuffle width.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

REPORT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "encore") -> SparkSession:
    """A local session with the report settings applied."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in REPORT_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and streaming checkpoints.

    Taken from ``spark.checkpoint.dir`` as the cluster names it.  That
    setting is fixed when the session starts, so when it is missing (a bare
    local run) a fresh private folder is made once and remembered in the
    session as ``encore.work.dir``; Spark's RDD checkpoints go there too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("encore.work.dir", None)
    if not configured and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="encore-work-")
        spark.conf.set("encore.work.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to a new folder under the work folder and read back.

    Like a checkpoint, this ends the plan; ids take a fraction of the space.
    """
    spark = rows.sparkSession
    folder = f"{work_dir(spark)}/stored/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
