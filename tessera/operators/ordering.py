"""Sorts, limits and top-k.  ``orderBy`` followed by ``limit`` plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
reach the final merge, so no full sort happens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort(df: DataFrame, col: str, descending: bool = False) -> DataFrame:
    """Global sort; ascending puts nulls first, descending puts them last."""
    return df.orderBy(F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_first())


def sort_multi(df: DataFrame, *orders: Column | str) -> DataFrame:
    """Several keys, each with its own direction (``F.col(a).desc()``)."""
    return df.orderBy(*orders)


def sort_by_value(df: DataFrame, key: str, value: str, descending: bool = False) -> DataFrame:
    """Order key/value pairs by value, then key."""
    v = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    return df.orderBy(v, F.col(key).asc_nulls_first())


def head(df: DataFrame, n: int, order: Sequence[Column | str] | None = None) -> DataFrame:
    """First n rows, in ``order`` when given (deterministic only with a unique
    order)."""
    return (df.orderBy(*order) if order else df).limit(n)


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """The k first rows under an order, without a full sort."""
    return df.orderBy(*order).limit(k)


def rarest_groups(df: DataFrame, keys: str | Sequence[str], k: int,
                  name: str = "count") -> DataFrame:
    """The k least frequent key values with their counts; ties go to the smaller
    key, nulls after every value."""
    ks = [keys] if isinstance(keys, str) else list(keys)
    counts = df.groupBy(*ks).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(F.col(name).asc(), *[F.col(c).asc_nulls_last() for c in ks]).limit(k)


def arg_max(df: DataFrame, by: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """The single row with the largest non-null measure; ties go to the smallest
    tie-break values."""
    return (df.filter(F.col(by).isNotNull())
            .orderBy(F.col(by).desc(), *[F.col(c).asc_nulls_first() for c in tie_break])
            .limit(1))
