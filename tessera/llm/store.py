"""Intermediate tables in the cluster's shared folder.

An operator that reads a derived table several times writes it once.  The files lie
under ``spark.checkpoint.dir``, so a lost executor costs a re-read and no recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import scratch_path


def written(table: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as Parquet and read back under a known schema."""
    spark = table.sparkSession
    path = scratch_path(spark, f"llm/{name}")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
