"""Small local data (lists of tuples or dicts, pandas frames) as distributed
tables, for lookups and fixtures; large inputs belong in files."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def from_local(spark: SparkSession, data: Any, schema: T.StructType | str | None = None) -> DataFrame:
    """A list of rows or a pandas frame as a DataFrame (pandas goes through Arrow)."""
    return spark.createDataFrame(data, schema) if schema is not None else spark.createDataFrame(data)
