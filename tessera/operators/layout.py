"""Data layout controls.  They change partitioning or caching, never rows."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def repartition(df: DataFrame, n: int | None = None, *cols: str) -> DataFrame:
    """Spread rows evenly (round robin), or by a hash of ``cols`` so that equal keys
    share a partition."""
    if cols:
        return df.repartition(n, *cols) if n else df.repartition(*cols)
    return df.repartition(n)


def repartition_by_range(df: DataFrame, n: int, *cols: str) -> DataFrame:
    """Sampled range partitioning: neighbouring keys share a partition and ranges do
    not overlap."""
    return df.repartitionByRange(n, *cols)


def coalesce_partitions(df: DataFrame, n: int) -> DataFrame:
    """Fewer partitions by merging neighbours, with no shuffle."""
    return df.coalesce(n)


def partition_hint(df: DataFrame, name: str, *args) -> DataFrame:
    """``COALESCE``, ``REPARTITION`` or ``REPARTITION_BY_RANGE`` hint."""
    return df.hint(name.upper(), *args)


_LEVELS = {
    "MEMORY_ONLY": StorageLevel.MEMORY_ONLY,
    "MEMORY_AND_DISK": StorageLevel.MEMORY_AND_DISK,
    "DISK_ONLY": StorageLevel.DISK_ONLY,
    "MEMORY_AND_DISK_DESER": StorageLevel.MEMORY_AND_DISK_DESER,
}


def persisted(df: DataFrame, level: str = "MEMORY_AND_DISK") -> DataFrame:
    """Keep a result for reuse across actions; call ``unpersist`` when done."""
    return df.persist(_LEVELS[level.upper()])
