"""Order-value statistics per customer market segment (shared order tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.operators.joins import join_on_keys
from learnlytics.operators.quantiles import exact_quantiles
from learnlytics.sources import read_table

ORDER_VALUE_BY_SEGMENT_SQL = """
SELECT c_mktsegment AS segment,
       count(*) AS n_orders,
       min(o_totalprice) AS min_price,
       round(avg(o_totalprice), 4) AS mean_price,
       round(quantile_cont(o_totalprice, 0.5), 4) AS median_price,
       max(o_totalprice) AS max_price,
       round(stddev_samp(o_totalprice), 4) AS sd_price
FROM orders JOIN customer ON o_custkey = c_custkey
GROUP BY c_mktsegment
"""


def order_value_stats(orders: DataFrame, customer: DataFrame) -> DataFrame:
    joined = (orders.select("o_custkey", "o_totalprice")
              .join(customer.select(F.col("c_custkey").alias("o_custkey"),
                                    F.col("c_mktsegment").alias("segment")), "o_custkey"))
    stats = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.min("o_totalprice").alias("min_price"),
        F.round(F.avg("o_totalprice"), 4).alias("mean_price"),
        F.max("o_totalprice").alias("max_price"),
        F.round(F.stddev_samp("o_totalprice"), 4).alias("sd_price"))
    median = exact_quantiles(joined, ["segment"], "o_totalprice", {"median_price": 0.5})
    return (join_on_keys(stats, median.drop("n"), ["segment"], "left")
            .select("segment", "n_orders", "min_price", "mean_price",
                    F.round("median_price", 4).alias("median_price"), "max_price", "sd_price"))


def order_value_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_value_stats(read_table(spark, base_dir, "orders"),
                             read_table(spark, base_dir, "customer"))
