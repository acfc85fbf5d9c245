"""Loading named Parquet tables and writing results.

Tables live as ``<data_dir>/<name>.parquet``.  Loading is lazy; callers
select columns and filter before any action so Catalyst prunes the scan.
Floating NaN is turned into NULL on request, since pandas-style aggregates
skip NaN while Spark's do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None, nan_as_null: bool = False) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    if nan_as_null:
        df = nan_to_null(df)
    return df


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN by NULL in every float/double column."""
    exprs = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(field.name)
            exprs.append(F.when(F.isnan(c), F.lit(None).cast(field.dataType))
                         .otherwise(c).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             sep: str = ",", header: bool = True) -> DataFrame:
    """Delimited scan; a declared schema avoids an extra inference pass."""
    reader = spark.read.option("header", header).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = True) -> None:
    df.write.mode(mode).option("header", header).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
