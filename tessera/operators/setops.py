"""Set operations with the duplicate rules of pair collections."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenate by column name; duplicates stay; no shuffle."""
    return a.unionByName(b)


def intersection(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both."""
    return a.intersect(b)


def subtract(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` with no equal row in ``b`` (null equals null); duplicates of
    ``a`` stay, so [1,1,2,2] minus [2] is [1,1]."""
    cond = None
    for c in a.columns:
        e = a[c].eqNullSafe(b[c])
        cond = e if cond is None else cond & e
    return a.join(b, cond, "left_anti")
