"""Reproducible synthetic data, generated on ``spark.range``.

Every random value is a function of (seed, column name, row id) through a 64-bit
xxHash, so results never depend on partitioning, task order or retries, and
generation scales out like any other scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Letters a random string draws from.
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
INT32_MAX = 2_147_483_647
INT64_MAX = 9_223_372_036_854_775_807
DEFAULT_TS_START = dt.datetime(2000, 1, 1)
DEFAULT_TS_END = dt.datetime(2050, 1, 1)


def _hash(seed: int, column: str, row_id: Column, *extra: Column) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(column), row_id, *extra)


def gen_integer(row_id: Column, column: str, seed: int, lo: int = -INT32_MAX,
                hi: int = INT32_MAX) -> Column:
    """Uniform whole number in [lo, hi], both ends included (as a BIGINT)."""
    span = int(hi) - int(lo) + 1
    h = _hash(seed, column, row_id)
    if span <= (1 << 62):
        return (F.lit(int(lo)) + F.pmod(h, F.lit(span))).cast("long")
    # Wider spans (up to the whole BIGINT range) are computed in decimals.
    shifted = h.cast("decimal(38,0)") + F.lit(str(1 << 63)).cast("decimal(38,0)")
    offset = F.pmod(shifted, F.lit(str(span)).cast("decimal(38,0)"))
    return (F.lit(str(int(lo))).cast("decimal(38,0)") + offset).cast("long")


def unit(row_id: Column, column: str, seed: int) -> Column:
    """Uniform real in [0, 1): the top 53 bits of the hash."""
    h = _hash(seed, column, row_id)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def gen_float(row_id: Column, column: str, seed: int, lo: float = -INT32_MAX,
              hi: float = INT32_MAX) -> Column:
    """Uniform real in [lo, hi)."""
    return F.lit(float(lo)) + unit(row_id, column, seed) * F.lit(float(hi) - float(lo))


def gen_string(row_id: Column, column: str, seed: int, size: int = 5) -> Column:
    """``size`` letters, each drawn from a-z and A-Z."""
    positions = F.sequence(F.lit(0), F.lit(int(size) - 1))

    def letter(i: Column) -> Column:
        pick = F.pmod(_hash(seed, column, row_id, i), F.lit(len(LETTERS))) + 1
        return F.substr(F.lit(LETTERS), pick.cast("int"), F.lit(1))

    return F.array_join(F.transform(positions, letter), "")


def gen_timestamp(row_id: Column, column: str, seed: int, start: dt.datetime = DEFAULT_TS_START,
                  end: dt.datetime = DEFAULT_TS_END) -> Column:
    """Whole-second zone-less timestamp in [start, end)."""
    span = int((end - start).total_seconds())
    offset = F.pmod(_hash(seed, column, row_id), F.lit(span))
    base = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", offset, base)


def gen_employees(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """Employees 1..n: department 1-10, a 7 + 10 letter name and a salary from
    10,000 to 1,000,000."""
    ids = spark.range(1, n + 1).select(F.col("id").alias("_id"))
    i = F.col("_id")
    return ids.select(
        i.cast("int").alias("empid"),
        gen_integer(i, "depid", seed, 1, 10).cast("int").alias("depid"),
        F.concat(gen_string(i, "empname_first", seed, 7), F.lit(" "),
                 gen_string(i, "empname_last", seed, 10)).alias("empname"),
        gen_integer(i, "salary", seed, 10_000, 1_000_000).cast("int").alias("salary"))


def gen_departments(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """One department row per employee id 1..n: department 1-10 (drawn
    independently of ``gen_employees``), a 7-letter name and a location 1-50."""
    ids = spark.range(1, n + 1).select(F.col("id").alias("_id"))
    i = F.col("_id")
    return ids.select(
        gen_integer(i, "department_depid", seed, 1, 10).cast("int").alias("depid"),
        i.cast("int").alias("empid"),
        gen_string(i, "depname", seed, 7).alias("depname"),
        gen_integer(i, "locationid", seed, 1, 50).cast("int").alias("locationid"))


def gen_customers(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """n customers (row numbers 0..n-1): a random id 1-9,999,999 (ids may repeat)
    and 10, 15 and 20 letters of first name, last name and email text."""
    ids = spark.range(0, n).select(F.col("id").alias("_id"))
    i = F.col("_id")
    return ids.select(
        gen_integer(i, "id", seed, 1, 9_999_999).cast("int").alias("id"),
        gen_string(i, "first_name", seed, 10).alias("first_name"),
        gen_string(i, "last_name", seed, 15).alias("last_name"),
        gen_string(i, "email", seed, 20).alias("email"))


def gen_random_columns(spark: SparkSession, n: int, seed: int, int_lo: int = -INT32_MAX,
                       int_hi: int = INT32_MAX, real_lo: float = -INT32_MAX,
                       real_hi: float = INT32_MAX, size: int = 5,
                       ts_start: dt.datetime = DEFAULT_TS_START,
                       ts_end: dt.datetime = DEFAULT_TS_END) -> DataFrame:
    """Rows 0..n-1 with a random integer, real, letter string and timestamp."""
    ids = spark.range(0, n).select(F.col("id").alias("row_id"))
    i = F.col("row_id")
    return ids.select(
        "row_id",
        gen_integer(i, "int_value", seed, int_lo, int_hi).alias("int_value"),
        gen_float(i, "real_value", seed, real_lo, real_hi).alias("real_value"),
        gen_string(i, "text_value", seed, size).alias("text_value"),
        gen_timestamp(i, "ts_value", seed, ts_start, ts_end).alias("ts_value"))


_UNQUOTED = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
             T.DoubleType, T.DecimalType, T.BooleanType)


def sql_literal(field: T.StructField) -> Column:
    """A column value as a SQL literal: numbers as plain text, text in single
    quotes with inner single quotes doubled, null as NULL."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, _UNQUOTED):
        text = c.cast("string")
    else:
        text = F.concat(F.lit("'"), F.replace(c.cast("string"), F.lit("'"), F.lit("''")), F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def render_inserts(df: DataFrame, namespace: str, table: str) -> DataFrame:
    """One ``INSERT INTO "ns"."table"(cols) VALUES (...);`` statement per row."""
    cols = ", ".join(df.columns)
    head = f'INSERT INTO "{namespace}"."{table}"({cols}) VALUES ('
    values = F.concat_ws(", ", *[sql_literal(f) for f in df.schema.fields])
    return df.select(F.concat(F.lit(head), values, F.lit(");")).alias("statement"))
