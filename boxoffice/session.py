"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are written for: UTC wall-clock times, adaptive execution
# (runtime join choice, skew splitting, partition coalescing) and Arrow transfer
# for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder where jobs write their tables and checkpoints.

    This is the cluster's checkpoint folder (``spark.checkpoint.dir`` or the
    folder given to ``SparkContext.setCheckpointDir``), which every executor can
    reach. When none is set, a ``boxoffice_work`` folder inside the session's
    warehouse folder (``spark.sql.warehouse.dir``, shared storage on a cluster)
    becomes the checkpoint folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(f"{warehouse}/boxoffice_work")
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """The shared folder that stays the same for later sessions with the same settings.

    Spark gives each session a folder of its own below the checkpoint folder; this is the one above.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return configured.rstrip("/") if configured else work_dir(spark).rsplit("/", 1)[0]


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared working folder."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a table in the shared working folder and cut its lineage.

    Used where a decision table feeds several later steps, so that the plan
    above it is not run again for each of them, and so that lost executors
    read the table again instead of starting from the sources. (A reliable
    checkpoint would compute the plan twice: once to trigger it, once to write.)
    """
    path = new_output_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def deal(df: DataFrame, *keys: Column | str) -> DataFrame:
    """The rows dealt by ``keys`` over ``spark.sql.shuffle.partitions`` tasks, for joins and groups on them.

    Adaptive execution merges partitions by their compressed size. Ids compress so well that one
    task would get tens of millions of rows to sort or hash; a given number of partitions is kept.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def together(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt over tasks so that all rows with the same keys are in one, for functions that go through a task's rows.

    Spark drops a plain repartition by columns that the rows were just joined on. If that join then turns
    out small enough for a broadcast, its rows stay where they were read, and a key's rows are in several
    tasks. A hash of the keys is dealt in any case.
    """
    return deal(df, F.xxhash64(*keys))
