"""Order and return history per customer over the star schema.

Three aggregation levels, each a partial/final aggregate followed by a
left join that reuses the aggregate's hash partitioning:

1. lineitem by order: line count, quantity sum, share of returned lines;
2. orders (with their line summary) by customer: counts and price
   statistics overall and for open ('O') and filled ('F') orders;
3. customers, all kept, with a balance-to-spend ratio.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import safe_div
from quarry.sources import read_table


def order_lines(lineitem: DataFrame) -> DataFrame:
    """Per order: every line row counts, repeats included."""
    return lineitem.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("l_quantity").alias("quantity_sum"),
        F.avg(F.when(F.col("l_returnflag") == "R", 1.0).otherwise(0.0)).alias("return_share"),
    )


def customer_order_history(customer: DataFrame, orders: DataFrame,
                           lineitem: DataFrame) -> DataFrame:
    lines = order_lines(lineitem.select("l_orderkey", "l_quantity", "l_returnflag"))
    per_order = (orders.select("o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice")
                 .join(lines, F.col("o_orderkey") == F.col("l_orderkey"), "left"))
    price = F.col("o_totalprice")
    is_open = F.col("o_orderstatus") == "O"
    is_filled = F.col("o_orderstatus") == "F"
    per_customer = per_order.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("line_count").alias("line_count"),
        F.sum("quantity_sum").alias("quantity_sum"),
        F.sum(price).alias("price_sum"),
        F.avg(price).alias("price_mean"),
        F.min(price).alias("price_min"),
        F.max(price).alias("price_max"),
        F.avg("return_share").alias("return_share_mean"),
        F.count_if(is_open).alias("open_order_count"),
        F.sum(F.when(is_open, price)).alias("open_price_sum"),
        F.count_if(is_filled).alias("filled_order_count"),
        F.sum(F.when(is_filled, price)).alias("filled_price_sum"),
    )
    joined = customer.select("c_custkey", "c_acctbal").join(
        per_customer, F.col("c_custkey") == F.col("o_custkey"), "left")
    zero_l = F.lit(0).cast("bigint")
    zero_d = F.lit(0.0)
    price_sum = F.coalesce(F.col("price_sum"), zero_d)
    return joined.select(
        F.col("c_custkey").cast("bigint").alias("c_custkey"),
        F.coalesce("order_count", zero_l).alias("order_count"),
        F.coalesce(F.col("line_count").cast("bigint"), zero_l).alias("line_count"),
        F.coalesce(F.col("quantity_sum").cast("double"), zero_d).alias("quantity_sum"),
        price_sum.alias("price_sum"),
        F.col("price_mean").cast("double").alias("price_mean"),
        F.col("price_min").cast("double").alias("price_min"),
        F.col("price_max").cast("double").alias("price_max"),
        F.col("return_share_mean").cast("double").alias("return_share_mean"),
        F.coalesce("open_order_count", zero_l).alias("open_order_count"),
        F.coalesce(F.col("open_price_sum").cast("double"), zero_d).alias("open_price_sum"),
        F.coalesce("filled_order_count", zero_l).alias("filled_order_count"),
        F.coalesce(F.col("filled_price_sum").cast("double"), zero_d).alias("filled_price_sum"),
        safe_div(F.col("c_acctbal"), price_sum).alias("balance_to_spend"),
    )


def customer_order_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_order_history(read_table(spark, data_dir, "customer"),
                                  read_table(spark, data_dir, "orders"),
                                  read_table(spark, data_dir, "lineitem"))


CUSTOMER_ORDER_HISTORY_SQL = """
WITH lines AS (
  SELECT l_orderkey, count(*) AS line_count, sum(l_quantity) AS quantity_sum,
         avg(CASE WHEN l_returnflag = 'R' THEN 1.0 ELSE 0.0 END) AS return_share
  FROM lineitem GROUP BY l_orderkey
), per_customer AS (
  SELECT o_custkey, count(*) AS order_count, sum(line_count) AS line_count,
         sum(quantity_sum) AS quantity_sum, sum(o_totalprice) AS price_sum,
         avg(o_totalprice) AS price_mean, min(o_totalprice) AS price_min,
         max(o_totalprice) AS price_max, avg(return_share) AS return_share_mean,
         count(*) FILTER (WHERE o_orderstatus = 'O') AS open_order_count,
         sum(o_totalprice) FILTER (WHERE o_orderstatus = 'O') AS open_price_sum,
         count(*) FILTER (WHERE o_orderstatus = 'F') AS filled_order_count,
         sum(o_totalprice) FILTER (WHERE o_orderstatus = 'F') AS filled_price_sum
  FROM orders LEFT JOIN lines ON o_orderkey = l_orderkey GROUP BY o_custkey
)
SELECT c_custkey::BIGINT AS c_custkey,
       coalesce(order_count, 0)::BIGINT AS order_count,
       coalesce(line_count, 0)::BIGINT AS line_count,
       coalesce(quantity_sum, 0)::DOUBLE AS quantity_sum,
       coalesce(price_sum, 0)::DOUBLE AS price_sum,
       price_mean::DOUBLE AS price_mean, price_min::DOUBLE AS price_min,
       price_max::DOUBLE AS price_max, return_share_mean::DOUBLE AS return_share_mean,
       coalesce(open_order_count, 0)::BIGINT AS open_order_count,
       coalesce(open_price_sum, 0)::DOUBLE AS open_price_sum,
       coalesce(filled_order_count, 0)::BIGINT AS filled_order_count,
       coalesce(filled_price_sum, 0)::DOUBLE AS filled_price_sum,
       CASE WHEN coalesce(price_sum, 0) <> 0 THEN c_acctbal / price_sum END AS balance_to_spend
FROM customer LEFT JOIN per_customer ON c_custkey = o_custkey
"""
