"""Folders of image files, and labelled vectors kept as text with one folder per label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VECTOR_COLUMNS = "vec_id long, pixels string, label string"


def _path_part(origin: Column, place: int) -> Column:
    """Part of a file's URL, counted from its end; a plus sign there stands for itself."""
    return F.url_decode(F.replace(F.element_at(F.split(origin, "/"), place), F.lit("+"), F.lit("%2B")))


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    """``name`` (without its ending), ``label`` (the file's folder, spaces as ``_``) and ``image`` of every image file.

    Files that are no images are left out.
    """
    files = spark.read.format("image").option("dropInvalid", True).option("recursiveFileLookup", True).load(folder)
    return files.select(F.regexp_replace(_path_part(F.col("image.origin"), -1), r"\.[^.]*$", "").alias("name"),
                        F.replace(_path_part(F.col("image.origin"), -2), F.lit(" "), F.lit("_")).alias("label"), "image")


def write_labelled_vectors(vectors: DataFrame, folder: str) -> None:
    """Write ``vec_id`` and ``pixels`` as delimited text in a folder for each ``label``; numbers keep all digits."""
    vectors.select("vec_id", F.to_json("pixels").alias("pixels"), "label").write.partitionBy("label").csv(folder, sep=";", header=True)


def read_labelled_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """What ``write_labelled_vectors`` wrote; labels that look like numbers stay text."""
    rows = spark.read.schema(VECTOR_COLUMNS).csv(folder, sep=";", header=True)
    return rows.select("vec_id", "label", F.from_json("pixels", "array<double>").alias("pixels"))
