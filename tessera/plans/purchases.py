"""Customer purchase analytics over ``purchases`` (cust_id, item_id,
amount_spent).  Amounts are FLOATs that encode two-decimal money values; every
sum is taken in exact decimal arithmetic."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.scalars import money
from tessera.session import scratch_path
from tessera.sources.files import file_view
from tessera.sources.tables import load

PURCHASES = "purchases"


def customer_totals(purchases: DataFrame) -> DataFrame:
    """Exact decimal total of each customer's non-null amounts (null when none);
    partially aggregated before the shuffle, so a house account with a large share
    of rows costs one row per task."""
    return purchases.groupBy("cust_id").agg(
        F.sum(money("amount_spent")).cast("decimal(38,2)").alias("total_spent"))


def customer_spend(purchases: DataFrame, cust_id: int | None = None) -> DataFrame:
    """Total per customer, smallest first (nulls first); optionally one customer,
    whose filter Catalyst pushes below the aggregation into the scan."""
    totals = customer_totals(purchases)
    if cust_id is not None:
        totals = totals.filter(F.col("cust_id") == F.lit(cust_id))
    return totals.orderBy(F.col("total_spent").asc_nulls_first(), F.col("cust_id").asc())


def customer_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spend(load(spark, data_dir, PURCHASES))


CUSTOMER_SPEND_SQL = """
SELECT cust_id, CAST(sum(CAST(round(CAST(amount_spent AS DOUBLE), 2) AS DECIMAL(12,2))) AS DECIMAL(38,2)) AS total_spent
FROM purchases GROUP BY cust_id ORDER BY total_spent NULLS FIRST, cust_id
"""


def frequent_buyers(purchases: DataFrame, min_rows: int = 100) -> DataFrame:
    """Customers with more than ``min_rows`` purchase rows."""
    return (purchases.groupBy("cust_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > min_rows))


def frequent_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_buyers(load(spark, data_dir, PURCHASES))


FREQUENT_BUYERS_SQL = """
SELECT cust_id, count(*) AS n_rows FROM purchases GROUP BY cust_id HAVING count(*) > 100
"""


def top_spenders(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest totals (ties: smaller id), numbered 1 to k.
    The top-k keeps k rows per task (no full sort); the numbering window then runs
    over those k rows only."""
    top = (customer_totals(purchases).filter(F.col("total_spent").isNotNull())
           .orderBy(F.col("total_spent").desc(), F.col("cust_id").asc()).limit(k))
    w = Window.orderBy(F.col("total_spent").desc(), F.col("cust_id").asc())
    return top.select(F.row_number().over(w).alias("position"), "cust_id", "total_spent")


def top_spenders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_spenders(load(spark, data_dir, PURCHASES))


TOP_SPENDERS_SQL = """
WITH t AS (SELECT cust_id, CAST(sum(CAST(round(CAST(amount_spent AS DOUBLE), 2) AS DECIMAL(12,2))) AS DECIMAL(38,2)) AS total_spent
           FROM purchases GROUP BY cust_id)
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, cust_id) AS INTEGER) AS position, cust_id, total_spent
FROM t WHERE total_spent IS NOT NULL ORDER BY total_spent DESC, cust_id LIMIT 10
"""


def largest_purchase(purchases: DataFrame) -> DataFrame:
    """The purchase row with the largest amount (ties: smaller cust_id, then
    item_id)."""
    return (purchases.filter(F.col("amount_spent").isNotNull())
            .orderBy(F.col("amount_spent").desc(), F.col("cust_id").asc(), F.col("item_id").asc())
            .limit(1).select("cust_id", "item_id", "amount_spent"))


def largest_purchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_purchase(load(spark, data_dir, PURCHASES))


LARGEST_PURCHASE_SQL = """
SELECT cust_id, item_id, amount_spent FROM purchases WHERE amount_spent IS NOT NULL
ORDER BY amount_spent DESC, cust_id, item_id LIMIT 1
"""


def spend_summary(purchases: DataFrame) -> DataFrame:
    """Counts, mean, sample deviation, extremes and exact total of the amounts, in
    one aggregation pass."""
    m = money("amount_spent")
    return purchases.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("amount_spent").alias("n_amounts"),
        (F.sum(m) / F.count(m).cast("decimal(20,0)")).cast("double").alias("mean_amount"),
        F.stddev_samp(m.cast("double")).alias("stddev_amount"),
        F.min(m).alias("min_amount"),
        F.max(m).alias("max_amount"),
        F.sum(m).cast("decimal(38,2)").alias("total_amount"))


def spend_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_summary(load(spark, data_dir, PURCHASES))


SPEND_SUMMARY_SQL = """
WITH p AS (SELECT CAST(round(CAST(amount_spent AS DOUBLE), 2) AS DECIMAL(12,2)) AS m FROM purchases)
SELECT count(*) AS n_rows, count(m) AS n_amounts, CAST(avg(m) AS DOUBLE) AS mean_amount,
  stddev_samp(CAST(m AS DOUBLE)) AS stddev_amount, min(m) AS min_amount, max(m) AS max_amount,
  CAST(sum(m) AS DECIMAL(38,2)) AS total_amount
FROM p
"""


def join_sum_filter(spark: SparkSession, purchases: DataFrame, modulus: int = 10,
                    right_size: int = 1000) -> DataFrame:
    """Join (item_id, item_id^2) pairs with (x, x^2 + 1) for x in [0, right_size),
    add the values and keep sums divisible by ``modulus``.  The generated side has
    a fixed, parameter-given size, so it is broadcast."""
    left = purchases.select(F.col("item_id").alias("key"))
    right = spark.range(0, right_size).select(
        F.col("id").alias("key"), (F.col("id") * F.col("id") + 1).alias("_rv"))
    return (left.join(F.broadcast(right), "key")
            .select("key", (F.col("key") * F.col("key") + F.col("_rv")).alias("value"))
            .filter(F.pmod(F.col("value"), F.lit(modulus)) == 0))


def save_pairs_as_text(pairs: DataFrame, path: str) -> None:
    """Write (key, value) pairs as text lines "key,value"."""
    pairs.select(F.concat_ws(",", "key", "value").alias("value")).write.mode("overwrite").text(path)


def read_pairs_text(spark: SparkSession, path: str) -> DataFrame:
    """Read "key,value" text lines back as (key, value) pairs."""
    parts = F.split("value", ",", -1)
    return spark.read.text(path).select(F.get(parts, 0).cast("bigint").alias("key"),
                                        F.get(parts, 1).cast("bigint").alias("value"))


def join_sum_filter_job(spark: SparkSession, data_dir: str, modulus: int = 10) -> DataFrame:
    """Compute the kept pairs, save them as text lines and return what was saved."""
    path = scratch_path(spark, "join_sum_filter")
    save_pairs_as_text(join_sum_filter(spark, load(spark, data_dir, PURCHASES), modulus), path)
    return read_pairs_text(spark, path)


JOIN_SUM_FILTER_SQL = """
SELECT p.item_id AS key, p.item_id * p.item_id + r.x * r.x + 1 AS value
FROM purchases p JOIN (SELECT range AS x FROM range(0, 1000)) r ON p.item_id = r.x
WHERE (p.item_id * p.item_id + r.x * r.x + 1) % 10 = 0
"""


def purchases_per_customer_from_files(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Rows per customer, computed with SQL over a temporary view declared directly
    on a folder of purchase files (no table load first)."""
    view = f"purchase_files_{uuid.uuid4().hex[:12]}"
    file_view(spark, view, fmt, folder)
    return spark.sql(f"SELECT cust_id, count(*) AS n_rows FROM `{view}` GROUP BY cust_id")


def customer_item_affinity(purchases: DataFrame, k: int = 3) -> DataFrame:
    """Per customer, the ``k`` items bought most often (purchase rows per item;
    ties go to the smaller item id), with their rank.  Rows are first counted
    per (customer, item), so the ranking window only sees one row per item a
    customer bought, even for a house account with a large share of rows."""
    counts = purchases.groupBy("cust_id", "item_id").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("cust_id").orderBy(F.col("n_rows").desc(), F.col("item_id").asc())
    return (counts.withColumn("item_rank", F.row_number().over(w))
            .filter(F.col("item_rank") <= k)
            .select("cust_id", "item_rank", "item_id", "n_rows"))


def customer_item_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_item_affinity(load(spark, data_dir, PURCHASES))


CUSTOMER_ITEM_AFFINITY_SQL = """
WITH c AS (SELECT cust_id, item_id, count(*) AS n_rows FROM purchases GROUP BY cust_id, item_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY cust_id ORDER BY n_rows DESC, item_id) AS INTEGER) AS item_rank FROM c)
SELECT cust_id, item_rank, item_id, n_rows FROM r WHERE item_rank <= 3
"""
