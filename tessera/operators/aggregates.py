"""Aggregations.  All of them plan as partial (map-side) plus final aggregation,
so a hot key is pre-reduced in every task before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import exact_mean


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by_value(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Histogram of one column (null is a value of its own), ordered by value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(col).asc_nulls_first())


def group_count(df: DataFrame, keys, name: str = "count") -> DataFrame:
    """Rows per key (null keys form their own group)."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def group_avg(df: DataFrame, keys, col: str, scale: int | None = None,
              name: str | None = None) -> DataFrame:
    """Mean per key.  With ``scale`` the mean of an integral or decimal column is
    rounded half away from zero from the exact quotient."""
    name = name or f"avg_{col}"
    if scale is None:
        return df.groupBy(*_keys(keys)).agg(F.avg(col).alias(name))
    total = F.sum(F.col(col).cast("decimal(28,10)"))
    return df.groupBy(*_keys(keys)).agg(exact_mean(total, F.count(col), scale).alias(name))


def group_sum(df: DataFrame, keys, col: str, scale: int | None = None,
              name: str | None = None) -> DataFrame:
    """Sum per key, optionally rounded half away from zero."""
    name = name or f"sum_{col}"
    total = F.sum(col)
    if scale is not None:
        total = F.round(total, scale)
    return df.groupBy(*_keys(keys)).agg(total.alias(name))


def group_min(df: DataFrame, keys, col: str, name: str | None = None) -> DataFrame:
    """Minimum per key; nulls are ignored."""
    return df.groupBy(*_keys(keys)).agg(F.min(col).alias(name or f"min_{col}"))


def group_max(df: DataFrame, keys, col: str, name: str | None = None) -> DataFrame:
    """Maximum per key; nulls are ignored."""
    return df.groupBy(*_keys(keys)).agg(F.max(col).alias(name or f"max_{col}"))


def group_agg(df: DataFrame, keys, **aggs: Column) -> DataFrame:
    """Several named aggregates in one pass; ``F.count(col)`` skips nulls."""
    return df.groupBy(*_keys(keys)).agg(*[e.alias(n) for n, e in aggs.items()])


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of numeric columns, typed
    (unlike ``DataFrame.describe``, which returns text), one row per column.
    Computed in a single aggregation pass."""
    numeric = ("tinyint", "smallint", "int", "bigint", "float", "double")
    names = list(cols) if cols else [
        f.name for f in df.schema.fields
        if f.dataType.simpleString() in numeric or f.dataType.simpleString().startswith("decimal")]
    aggs = []
    for c in names:
        x = F.col(c).cast("double")
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("count"),
                        F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
                        F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
               for c in names]
    return wide.select(F.inline(F.array(*entries)))


def collect_all(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """A whole column as one sorted array (nulls left out).  Only for inputs with
    a known size bound, since the array is a single value."""
    return df.agg(F.sort_array(F.collect_list(col)).alias(name or f"{col}_list"))


def collect_by_key(df: DataFrame, keys, col: str, name: str | None = None) -> DataFrame:
    """Sorted array of values per key, duplicates kept.  ``collect_list`` is
    partially aggregated in every task before the shuffle."""
    return df.groupBy(*_keys(keys)).agg(F.sort_array(F.collect_list(col)).alias(name or f"{col}_list"))


def collect_distinct(df: DataFrame, keys, col: str, name: str | None = None) -> DataFrame:
    """Sorted array of distinct values per key."""
    return df.groupBy(*_keys(keys)).agg(F.sort_array(F.collect_set(col)).alias(name or f"{col}_set"))


def distinct(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove rows that agree in every (chosen) column; null matches null."""
    return (df.select(*cols) if cols else df).distinct()


def count_rows(df: DataFrame, name: str = "row_count") -> DataFrame:
    """Total row count as a one-row DataFrame (Parquet answers it from metadata)."""
    return df.agg(F.count(F.lit(1)).alias(name))


_REDUCERS = {
    "sum": F.sum, "min": F.min, "max": F.max,
    "product": F.product, "count": F.count,
}


def reduce_all(df: DataFrame, col: str, op: str, name: str | None = None) -> DataFrame:
    """Fold a column to one value with sum, min, max, product or count."""
    return df.agg(_REDUCERS[op](col).alias(name or f"{op}_{col}"))
