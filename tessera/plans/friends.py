"""Social data set analytics over ``friend_profiles`` (person_id, name, age,
num_friends)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import exact_mean
from tessera.functions.udfs import map_partitions
from tessera.operators.ordering import rarest_groups
from tessera.operators.relational import run_sql
from tessera.sources.tables import load

PROFILES = "friend_profiles"


def average_friends_by_age(people: DataFrame) -> DataFrame:
    """Mean friend count per age (rows with a null age or count left out), exact
    and rounded to 2 decimals half away from zero from the exact quotient."""
    p = people.filter(F.col("age").isNotNull() & F.col("num_friends").isNotNull())
    agg = p.groupBy("age").agg(F.sum("num_friends").alias("_s"),
                               F.count(F.lit(1)).alias("num_rows"))
    return agg.select(
        "age", (F.col("_s") / F.col("num_rows")).alias("avg_friends"),
        exact_mean(F.col("_s").cast("decimal(20,0)"), "num_rows", 2).alias("friends_avg_2dp"),
        "num_rows")


def average_friends_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_friends_by_age(load(spark, data_dir, PROFILES))


AVERAGE_FRIENDS_BY_AGE_SQL = """
SELECT age, sum(num_friends) / count(*) AS avg_friends,
  ((2 * sum(num_friends) * 100 + count(*)) // (2 * count(*))) / 100.0 AS friends_avg_2dp,
  count(*) AS num_rows
FROM friend_profiles WHERE age IS NOT NULL AND num_friends IS NOT NULL GROUP BY age
"""


def teenage_profiles(spark: SparkSession, people: DataFrame) -> DataFrame:
    """Ages 13 to 19 selected with SQL over a registered view."""
    return run_sql(spark, "SELECT person_id, name, age, num_friends FROM {p} "
                          "WHERE age BETWEEN 13 AND 19", p=people)


def teenage_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return teenage_profiles(spark, load(spark, data_dir, PROFILES))


TEENAGE_PROFILES_SQL = """
SELECT person_id, name, age, num_friends FROM friend_profiles WHERE age BETWEEN 13 AND 19
"""


def rarest_ages(people: DataFrame, k: int = 5) -> DataFrame:
    """The k least frequent ages (null is a group, placed after every age on a
    tie)."""
    return rarest_groups(people, "age", k)


def rarest_ages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rarest_ages(load(spark, data_dir, PROFILES))


RAREST_AGES_SQL = """
SELECT age, count(*) AS count FROM friend_profiles GROUP BY age
ORDER BY count, age NULLS LAST LIMIT 5
"""

# Age bands: upper bound (inclusive) of each band and its label, youngest first.
AGE_BANDS = [
    (12, "under 13"), (19, "13-19"), (29, "20-29"), (39, "30-39"),
    (49, "40-49"), (59, "50-59"), (69, "60-69"),
]
OLDEST_BAND = "70+"
UNKNOWN_BAND = "unknown"


def build_band_lookup(max_age: int = 150) -> dict[int, str]:
    """Age -> band label for every age from 0 to ``max_age``."""
    table = {}
    for age in range(max_age + 1):
        table[age] = next((label for hi, label in AGE_BANDS if age <= hi), OLDEST_BAND)
    return table


def _band_label(table: dict[int, str], age) -> str:
    if age is None or pd.isna(age):
        return UNKNOWN_BAND
    age = int(age)
    if age in table:
        return table[age]
    return AGE_BANDS[0][1] if age < 0 else OLDEST_BAND


def age_band_labels(people: DataFrame) -> DataFrame:
    """Age band of each profile, from a lookup table built once per partition (the
    per-partition set-up pattern) and applied to Arrow batches."""
    def label(table: dict[int, str], batch: pd.DataFrame) -> pd.DataFrame:
        ages = batch["age"].astype("object").where(batch["age"].notna(), None)
        return pd.DataFrame({
            "person_id": batch["person_id"],
            "age": batch["age"],
            "band": [_band_label(table, a) for a in ages],
        })

    return map_partitions(people.select("person_id", "age"), build_band_lookup, label,
                          "person_id long, age int, band string")


def age_band_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_band_labels(load(spark, data_dir, PROFILES))


AGE_BAND_LABELS_SQL = """
SELECT person_id, age,
  CASE WHEN age IS NULL THEN 'unknown' WHEN age < 13 THEN 'under 13'
       WHEN age <= 19 THEN '13-19' WHEN age >= 70 THEN '70+'
       ELSE CAST(age // 10 * 10 AS VARCHAR) || '-' || CAST(age // 10 * 10 + 9 AS VARCHAR) END AS band
FROM friend_profiles
"""


def profiles_to_json(people: DataFrame) -> DataFrame:
    """Each profile packed into a struct and written as compact JSON text (null
    fields left out)."""
    packed = F.struct("person_id", "name", "age", "num_friends")
    return people.select("person_id", F.to_json(packed).alias("json"))


def profiles_to_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles_to_json(load(spark, data_dir, PROFILES))
