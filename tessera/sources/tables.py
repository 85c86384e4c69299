"""Loading the named input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Scans are lazy: column pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of one table of a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def folder_tag(data_dir: str) -> str:
    """Short stable tag of a data folder, used to name the tables a job keeps for
    that folder's data, so jobs over different folders never share state."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
