"""Intermediate tables in the storage that all machines of a cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_out(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in shared storage and read it back.

    What follows starts from finished files, so a lost executor costs only the
    tasks it was running, and nothing upstream is computed twice.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_by_hash(df: DataFrame, size: int, *columns: Column | str) -> list[Row]:
    """At most ``size`` rows with the smallest hashes of the given columns, which is the same sample every time.

    Only hashes are compared over all tasks; the driver gets the chosen rows alone.
    """
    hashed = F.xxhash64(*columns)
    smallest = df.select(hashed.alias("hash")).orderBy("hash").limit(size).agg(F.max("hash")).first()[0]
    return df.where(hashed <= smallest).limit(size).collect() if smallest is not None else []
