"""Tables stored in key order, so that one key's rows lie in few files.

The files hold neighbouring ranges of the key.  A small table beside them lists the smallest
and largest key of each file; a lookup reads that list and opens the files it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.layout import repartition_by_range


def write_clustered(df: DataFrame, path: str, key: str, then: Sequence[str] = (), files: int | None = None) -> None:
    """Store all rows in about ``files`` files (default: the number of shuffle partitions) that
    follow each other by ``key``.  ``then`` orders the rows of one key; a key with many rows is
    cut along it into several files.  Repeated rows and null keys are kept."""
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (repartition_by_range(df, n, key, *then).sortWithinPartitions(key, *then)
     .write.mode("errorifexists").parquet(f"{path}/rows"))
    rows = df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")
    ranges = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(key).alias("low"), F.max(key).alias("high"), F.count_if(F.col(key).isNull()).alias("nulls"))
    ranges.write.mode("errorifexists").parquet(f"{path}/files")


def files_of(spark: SparkSession, path: str, value) -> list[str]:
    """The files that can hold rows of one key (of no key, for None)."""
    ranges = spark.read.parquet(f"{path}/files")
    held = F.col("nulls") > 0 if value is None else F.lit(value).between(F.col("low"), F.col("high"))
    return sorted(r.file for r in ranges.filter(held).select("file").collect())


def read_clustered(spark: SparkSession, path: str, key: str, value) -> DataFrame:
    """All rows of one key, from the files that can hold it."""
    schema = spark.read.parquet(f"{path}/rows").schema
    files = files_of(spark, path, value)
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*files).filter(F.col(key).eqNullSafe(F.lit(value)))
