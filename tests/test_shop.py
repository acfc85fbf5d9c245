import numpy as np
import pytest
from duck_compare import assert_frames_match
from pyspark.sql import functions as F
from quarry.plans import shop


@pytest.mark.parametrize("job,sql", [
    (shop.order_timing_features_job, shop.ORDER_TIMING_FEATURES_SQL),
    (shop.customer_rfm_features_job, shop.CUSTOMER_RFM_FEATURES_SQL),
    (shop.customer_cohort_retention_job, shop.CUSTOMER_COHORT_RETENTION_SQL),
], ids=["timing", "rfm", "cohorts"])
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_matches_sql(spark, request, job, sql, scale):
    d = request.getfixturevalue(scale)
    assert_frames_match(job(spark, d), sql, d)


def test_cohort_laws(spark, sf01):
    rows = shop.customer_cohort_retention_job(spark, sf01).toPandas()
    first = rows[rows.months_since == 0]
    orders = shop.kept_orders(shop.read_table(spark, sf01, "shop_orders"))
    assert (first.retention == 1).all() and first.cohort_size.sum() == orders.select("customer_unique_id").distinct().count()
    assert rows.revenue.sum() == pytest.approx(orders.agg(F.sum("payment_value")).first()[0])
    assert shop.customer_cohort_retention(orders.where("false")).count() == 0


def test_ward_distances_non_decreasing(spark, sf01):
    rows = shop.centroid_hierarchy_job(spark, sf01).orderBy("step").collect()
    d = [r.distance for r in rows]
    assert len(rows) == 19 and all(b >= a - 1e-12 for a, b in zip(d, d[1:]))
    assert rows[-1].size == 20


def test_stability_laws(spark, sf001):
    rows = shop.customer_segment_stability_job(spark, sf001).collect()
    for unit in ("week", "month"):
        part = sorted((r for r in rows if r.step_unit == unit), key=lambda r: r.i)
        assert part[0].ari == 1.0
        assert all(b.n_customers <= a.n_customers for a, b in zip(part, part[1:]))


def test_kprototypes_assigns_every_customer(spark, sf001):
    out = shop.kprototypes_clustering_job(spark, sf001)
    feats = shop._features(spark, sf001)
    assert out.count() == feats.count()
    assert out.filter(F.col("cluster").isNull()).count() == 0


def test_order_hours_do_not_follow_the_session_time_zone(spark, sf001):
    want = sorted(map(tuple, shop.order_timing_features_job(spark, sf001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert sorted(map(tuple, shop.order_timing_features_job(spark, sf001).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
