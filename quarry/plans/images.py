"""Image ingest: a folder of labelled image files becomes a table of labelled pixel vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.images import image_vector
from quarry.session import new_result_dir
from quarry.sources.images import read_images, read_labelled_vectors, write_labelled_vectors


def ingest_images(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write a vector for every image below ``folder`` and return the table as read back.

    Images lie in one folder per label and are named after their numbers.  The
    vectors go to ``out_dir`` (a new folder if not given), by label.
    """
    out_dir = out_dir or new_result_dir(spark, "image_vectors")
    images = read_images(spark, folder)
    write_labelled_vectors(images.select(F.col("name").cast("long").alias("vec_id"), "label", image_vector(F.col("image")).alias("pixels")), out_dir)
    return read_labelled_vectors(spark, out_dir)
