"""Hand-computed answers for inputs that divide by nothing or hold no value."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import encoding, profile
from quarry.plans import food, shop
from quarry.session import stable_tag


def test_undelivered_order_has_no_lateness(spark):
    day = dt.datetime(2018, 1, 1)
    rows = [("a", day, day, None, day, day), ("b", day, day, day + dt.timedelta(3), day + dt.timedelta(1), day)]
    orders = spark.createDataFrame(rows, "order_id string, order_purchase_timestamp timestamp, order_approved_at timestamp, "
                                         "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp, updated_at timestamp")
    orders = orders.select("*", *[F.lit(None).cast("string").alias(c) for c in (
        "customer_unique_id", "order_status", "product_category", "customer_state")],
        *[F.lit(0).alias(c) for c in ("payment_value", "freight_value", "payment_installments", "n_items", "review_score")])
    late = {r["order_id"]: r["late_days"] for r in shop.order_timing_features(orders).collect()}
    assert late == {"a": None, "b": 2.0}


def test_concentration_of_no_values(spark):
    empty = spark.createDataFrame([(None,), (None,)], "x double")
    row = profile.gini_coefficient(empty, "x").first()
    assert (row["n"], row["gini"]) == (0, None)
    assert [r["k"] for r in profile.lorenz_curve(empty, "x").collect()] == [0]


def test_date_text_of_many_digits(spark):
    rows = spark.createDataFrame([("1" * 25,), ("60",)], "t string").select(food.epoch_text("t").cast("long").alias("t")).collect()
    assert [r["t"] for r in rows] == [None, 60]


def test_tag_is_the_same_in_every_process():
    assert stable_tag("a", 1) == "391d545b6971354e"


def test_one_hot_of_many_levels(spark):
    rows = spark.range(200).select("id", F.when(F.col("id") > 0, F.col("id")).cast("string").alias("c"))
    found = encoding.one_hot_long(rows, "id", ["c"])
    assert found.count() == 200 * 200
    assert {(r["id"], r["indicator"]) for r in found.where("value = 1").collect()} == {(i, f"c_{i or 'nan'}") for i in range(200)}
