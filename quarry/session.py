"""Spark session helpers.

``build_session`` makes a session with the settings the jobs are tuned for
(adaptive execution, skew-join splitting, UTC time).  ``checkpoint_dir``
returns the shared checkpoint folder named by the cluster and only sets one
when the session has none, which is the case in local tests.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quarry", extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def stable_tag(*parts: object) -> str:
    """Short name for the given values that every process derives alike."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new one in the warehouse when none is set.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    it is.  An unset value gets a new folder beside the tables, which all
    machines of a cluster share as well.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        current = current.get() if current.isDefined() else None
    if not current:
        current = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints-{uuid.uuid4().hex}"
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def new_result_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for what one run of a job writes; its path is logged."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
    logging.getLogger("quarry").info("%s writes to %s", job, path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into the session's checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
