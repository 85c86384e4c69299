"""Reproducible stand-in tables sized from real data, for load tests.

Sizes come from a count over the given table (one scalar reaches the driver);
the rows themselves are generated in parallel on ``spark.range``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import generate
from tessera.sources.tables import load

DEFAULT_SEED = 42


def generate_employees_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One employee per friend_profiles row."""
    return generate.gen_employees(spark, load(spark, data_dir, "friend_profiles").count(), seed)


def generate_departments_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One department row per employee id, one per friend_profiles row."""
    return generate.gen_departments(spark, load(spark, data_dir, "friend_profiles").count(), seed)


def generate_customers_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One stand-in customer per distinct purchasing customer."""
    n = (load(spark, data_dir, "purchases").filter(F.col("cust_id").isNotNull())
         .select("cust_id").distinct().count())
    return generate.gen_customers(spark, n, seed)


def generate_random_columns_job(spark: SparkSession, data_dir: str,
                                seed: int = DEFAULT_SEED) -> DataFrame:
    """One row of random columns per ratings_log row."""
    return generate.gen_random_columns(spark, load(spark, data_dir, "ratings_log").count(), seed)
