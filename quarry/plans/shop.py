"""Online-shop jobs: current order versions, order timing, customer
recency-frequency-monetary features and customer segmentation."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering as C
from quarry.session import cut_lineage
from quarry.sources import read_table

RFM_FEATURES = ["recency_days", "frequency", "monetary", "mean_review"]
ORDER_COLUMNS = ["order_id", "customer_unique_id", "order_status", "order_purchase_timestamp",
                 "order_approved_at", "order_delivered_customer_date",
                 "order_estimated_delivery_date", "payment_value", "payment_installments",
                 "freight_value", "n_items", "review_score", "product_category", "customer_state",
                 "updated_at"]


def current_orders(orders: DataFrame) -> DataFrame:
    """Each order once, in its version with the greatest ``updated_at``.

    ``max_by`` is a partial aggregate, so an order exported many times is
    reduced on the map side.  Versions equal in (order_id, updated_at) are
    copies, so the choice among them does not matter.
    """
    cols = [c for c in orders.columns if c != "order_id"]
    best = orders.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("updated_at")).alias("r"))
    return best.select("order_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def kept_orders(orders: DataFrame) -> DataFrame:
    """Current versions of the orders that were neither cancelled nor unavailable."""
    return current_orders(orders).filter(~F.col("order_status").isin("canceled", "unavailable"))


def _days(a, b):
    return (F.unix_micros(a) - F.unix_micros(b)) / 86_400_000_000.0


WEEKDAYS = ("Thursday", "Friday", "Saturday", "Sunday", "Monday", "Tuesday", "Wednesday")


def order_timing_features(orders: DataFrame) -> DataFrame:
    cur = current_orders(orders)
    purchase = F.col("order_purchase_timestamp")
    approved = F.col("order_approved_at")
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    invalid = (approved < purchase) | (delivered < purchase)
    valid = ~F.coalesce(invalid, F.lit(False))
    return cur.select(
        "order_id",
        # From seconds since 1970-01-01, a Thursday, so that the session's time zone plays no part.
        F.element_at(F.array(*map(F.lit, WEEKDAYS)), (F.pmod(F.floor(F.unix_seconds(purchase) / 86_400), F.lit(7)) + 1).cast("int")).alias("purchase_weekday"),
        F.pmod(F.floor(F.unix_seconds(purchase) / 3_600), F.lit(24)).cast("int").alias("purchase_hour"),
        F.when(valid, _days(approved, purchase) * 24).alias("approval_hours"),
        F.when(valid, _days(delivered, purchase)).alias("delivery_days"),
        F.when(valid & delivered.isNotNull() & estimate.isNotNull(), F.greatest(_days(delivered, estimate), F.lit(0.0))).alias("late_days"),
        valid.alias("valid_dates"))


def customer_rfm_features(orders: DataFrame) -> DataFrame:
    cur = kept_orders(orders)
    reference = cur.agg(F.max("order_purchase_timestamp").alias("__ref"))
    per = cur.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("payment_value").alias("monetary"),
        F.avg("review_score").alias("mean_review"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.max_by(F.col("customer_state"),
                 F.struct(F.col("order_purchase_timestamp"), F.col("order_id"))).alias("customer_state"))
    cat = (cur.filter(F.col("product_category").isNotNull())
           .groupBy("customer_unique_id", "product_category").agg(F.count(F.lit(1)).alias("__n"))
           .groupBy("customer_unique_id").agg(
               F.min_by(F.col("product_category"),
                        F.struct(-F.col("__n"), F.col("product_category"))).alias("main_category")))
    out = per.join(cat, "customer_unique_id", "left").crossJoin(F.broadcast(reference))
    return out.select(
        "customer_unique_id", "frequency", "monetary",
        _days(F.col("__ref"), F.col("last_purchase")).alias("recency_days"),
        "mean_review", "first_purchase", "last_purchase", "customer_state", "main_category")


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first month order again in each later month, and what they spend.

    Months follow UTC.  Each cohort has a row for every month up to the latest
    of any order, with zeros where nobody ordered.  Orders without a purchase
    time belong to no month and are left out.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("order_purchase_timestamp") / 86_400).cast("int"))
    monthly = kept_orders(orders).where(F.col("order_purchase_timestamp").isNotNull()).groupBy(
        "customer_unique_id", F.trunc(day, "month").alias("month")).agg(F.sum("payment_value").alias("revenue"))
    latest = monthly.agg(F.max("month")).first()[0]
    # A customer has at most one entry a month, and so has a cohort.
    customers = monthly.groupBy("customer_unique_id").agg(
        F.min("month").alias("cohort_month"), F.collect_list(F.struct("month", "revenue")).alias("months"))
    seen = customers.select("cohort_month", F.explode("months").alias("m")).groupBy("cohort_month", "m.month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("m.revenue").alias("revenue"))
    cohorts = seen.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "revenue")))).alias("by_month"))
    months = F.sequence("cohort_month", F.lit(latest).cast("date"), F.expr("INTERVAL 1 MONTH"))
    rows = cohorts.select("cohort_month", F.col("by_month")[F.col("cohort_month")]["active"].alias("cohort_size"),
                          "by_month", F.posexplode(months).alias("months_since", "month"))
    active = F.coalesce(F.col("by_month")[F.col("month")]["active"], F.lit(0))
    return rows.select("cohort_month", "months_since", "cohort_size", active.alias("active_customers"),
                       (active / F.col("cohort_size")).alias("retention"),
                       F.coalesce(F.col("by_month")[F.col("month")]["revenue"], F.lit(0.0)).alias("revenue"))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm = customer_rfm_features(read_table(spark, data_dir, "shop_orders"))
    return rfm.select("customer_unique_id", *[F.col(c).cast("double").alias(c) for c in RFM_FEATURES],
                      "customer_state", "main_category").dropna(subset=RFM_FEATURES)


def segment_customers(features: DataFrame, k: int = 4, seed: int = 0,
                      n_starts: int = 10) -> tuple[DataFrame, np.ndarray]:
    scaled, _ = C.standardize(features, RFM_FEATURES)
    return C.kmeans(scaled, RFM_FEATURES, k, seed, n_starts)


def order_timing_features_job(spark, data_dir):
    return order_timing_features(read_table(spark, data_dir, "shop_orders"))


def customer_rfm_features_job(spark, data_dir):
    return customer_rfm_features(read_table(spark, data_dir, "shop_orders"))


def customer_cohort_retention_job(spark, data_dir):
    return customer_cohort_retention(read_table(spark, data_dir, "shop_orders"))


def kmeans_clustering_job(spark, data_dir, k: int = 4, seed: int = 0):
    labelled, _ = segment_customers(_features(spark, data_dir), k, seed)
    return labelled.select("customer_unique_id", "cluster")


def cluster_centroids_job(spark, data_dir, k: int = 4, seed: int = 0):
    feats = _features(spark, data_dir)
    labelled, _ = segment_customers(feats, k, seed)
    joined = feats.join(labelled.select("customer_unique_id", "cluster"), "customer_unique_id")
    return joined.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"),
                                         *[F.avg(c).alias(c) for c in RFM_FEATURES])


def cluster_quality_scores_job(spark, data_dir, k: int = 4, seed: int = 0):
    labelled, _ = segment_customers(_features(spark, data_dir), k, seed)
    labelled = labelled.select(*RFM_FEATURES, "cluster").persist()
    n, kk, ch, db = C.calinski_davies(labelled, RFM_FEATURES)
    sil = C.silhouette(labelled, RFM_FEATURES, seed=seed)
    labelled.unpersist()
    return spark.createDataFrame([(n, kk, ch, db, sil)],
                                 "n bigint, k int, calinski_harabasz double, davies_bouldin double, "
                                 "silhouette double")


def kprototypes_clustering_job(spark, data_dir, k: int = 4, seed: int = 0):
    feats = _features(spark, data_dir)
    scaled, _ = C.standardize(feats, RFM_FEATURES)
    labelled = C.kprototypes(scaled, RFM_FEATURES, ["customer_state", "main_category"], k,
                             gamma=0.5, seed=seed)
    return labelled.select("customer_unique_id", "cluster")


def centroid_hierarchy_job(spark, data_dir, k: int = 20, seed: int = 0):
    scaled, _ = C.standardize(_features(spark, data_dir), RFM_FEATURES)
    centres, _ = C.kmeans_fit(scaled, RFM_FEATURES, k, seed)
    steps = C.ward_merges(centres)
    return spark.createDataFrame([(s, int(a), int(b), float(d), int(z)) for s, a, b, d, z in steps],
                                 "step int, left_node int, right_node int, distance double, size int")


def customer_segment_stability_job(spark, data_dir, k: int = 4, seed: int = 0):
    rfm = customer_rfm_features(read_table(spark, data_dir, "shop_orders")).select(
        "customer_unique_id", "last_purchase")
    feats = cut_lineage(_features(spark, data_dir).join(rfm, "customer_unique_id"))
    t_max = rfm.agg(F.max("last_purchase")).first()[0]
    steps = [(unit, i, days * i) for unit, days, n in (("week", 7, 16), ("month", 30, 10)) for i in range(n)]
    # strict: even i = 0 drops the customers whose last purchase is the newest
    kept = [F.col("last_purchase") < F.lit(t_max) - F.expr(f"INTERVAL {days} DAYS") for _, _, days in steps]
    numbered = feats.select(*RFM_FEATURES, F.explode(F.array_compact(F.array(*[
        F.when(inside, F.lit(j)) for j, inside in enumerate(kept)]))).alias("step"))
    scales = {r["step"]: {c: (r[f"m_{c}"], r[f"s_{c}"] or 1.0) for c in RFM_FEATURES} for r in numbered.groupBy("step").agg(
        *[e for c in RFM_FEATURES for e in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).collect()}
    fits = C.kmeans_fits(feats, RFM_FEATURES, [(inside, scales.get(j, {})) for j, inside in enumerate(kept)], k, seed)

    def segments(step: int) -> DataFrame:
        """Each customer of the step in its segment and in that of the unit's first step."""
        first = next(j for j, s in enumerate(steps) if s[0] == steps[step][0])
        place = lambda j: C.nearest_centre([(F.col(c) - m) / s for c, (m, s) in scales[j].items()], fits[j][0])
        return feats.filter(kept[step]).select(F.lit(steps[step][0]).alias("step_unit"), F.lit(steps[step][1]).alias("i"),
                                               place(first).alias("a"), place(step).alias("b"))

    pairs = reduce(DataFrame.unionByName, [segments(j) for j in range(len(steps))])
    return C.adjusted_rand_index(pairs, "a", "b", ("step_unit", "i")).withColumnRenamed("n", "n_customers")


ORDER_TIMING_FEATURES_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
             FROM shop_orders WHERE order_id IS NOT NULL) WHERE rn = 1),
x AS (SELECT *, NOT coalesce(order_approved_at < order_purchase_timestamp
                             OR order_delivered_customer_date < order_purchase_timestamp, false) AS ok FROM cur)
SELECT order_id, dayname(order_purchase_timestamp) AS purchase_weekday,
  hour(order_purchase_timestamp)::INT AS purchase_hour,
  CASE WHEN ok THEN (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3600000000.0 END
    AS approval_hours,
  CASE WHEN ok THEN (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 END
    AS delivery_days,
  CASE WHEN ok AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL THEN greatest((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date))
    / 86400000000.0, 0) END AS late_days,
  ok AS valid_dates
FROM x
"""

CUSTOMER_RFM_FEATURES_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
             FROM shop_orders WHERE order_id IS NOT NULL) WHERE rn = 1
             AND order_status NOT IN ('canceled', 'unavailable')),
ref AS (SELECT max(order_purchase_timestamp) AS r FROM cur),
cat AS (SELECT customer_unique_id, arg_min(product_category, (-n, product_category)) AS main_category
        FROM (SELECT customer_unique_id, product_category, count(*) AS n FROM cur
              WHERE product_category IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
per AS (SELECT customer_unique_id, count(*) AS frequency, sum(payment_value) AS monetary,
          avg(review_score) AS mean_review, min(order_purchase_timestamp) AS first_purchase,
          max(order_purchase_timestamp) AS last_purchase,
          arg_max(customer_state, (order_purchase_timestamp, order_id)) AS customer_state
        FROM cur GROUP BY 1)
SELECT per.customer_unique_id, frequency, monetary,
  (epoch_us(ref.r) - epoch_us(last_purchase)) / 86400000000.0 AS recency_days, mean_review,
  first_purchase, last_purchase, customer_state, main_category
FROM per LEFT JOIN cat USING (customer_unique_id), ref
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH cur AS (SELECT *, date_trunc('month', make_timestamp(epoch_us(order_purchase_timestamp)))::DATE AS m
             FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
                   FROM shop_orders WHERE order_id IS NOT NULL)
             WHERE rn = 1 AND order_status NOT IN ('canceled', 'unavailable') AND order_purchase_timestamp IS NOT NULL),
o AS (SELECT *, min(m) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM cur),
c AS (SELECT cohort_month, count(DISTINCT coalesce(customer_unique_id, '')) AS cohort_size FROM o GROUP BY 1),
g AS (SELECT c.*, unnest(range(0, datediff('month', cohort_month, (SELECT max(m) FROM cur)) + 1))::INT AS months_since FROM c)
SELECT g.cohort_month, months_since, cohort_size, count(DISTINCT CASE WHEN m IS NOT NULL THEN coalesce(customer_unique_id, '') END)
    AS active_customers,
  count(DISTINCT CASE WHEN m IS NOT NULL THEN coalesce(customer_unique_id, '') END) / cohort_size AS retention,
  coalesce(sum(payment_value), 0) AS revenue
FROM g LEFT JOIN o ON o.cohort_month = g.cohort_month AND datediff('month', o.cohort_month, m) = months_since
GROUP BY 1, 2, 3
"""
