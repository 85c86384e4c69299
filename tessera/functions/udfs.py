"""Extension points for caller-supplied Python functions.

The library's own jobs use Spark expressions; these wrappers exist for logic a
caller can only express in Python.  All of them move data in Arrow batches
(``useArrow``, pandas UDFs, ``mapInPandas``, ``applyInPandas``) rather than one
row at a time.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import tessera

# Python functions of this library that run on executors (tokenizers, merge
# functions, per-partition set-up) are shipped by value, so executors need not
# have the package installed or on their path.
cloudpickle.register_pickle_by_value(tessera)


def scalar_udf(fn: Callable[..., Any], return_type: str | T.DataType = "string") -> Callable[..., Column]:
    """A Python function applied per row, with Arrow-batched transfer."""
    return F.udf(fn, return_type, useArrow=True)


def broadcast_udf(spark: SparkSession, fn: Callable[[Any, Any], Any], shared: Any,
                  return_type: str | T.DataType = "string") -> Callable[..., Column]:
    """A UDF that reads a broadcast object: ``fn(shared, *args)``.  The object is
    shipped once per executor rather than once per task."""
    handle = spark.sparkContext.broadcast(shared)
    return F.udf(lambda *args: fn(handle.value, *args), return_type, useArrow=True)


def register_udf(spark: SparkSession, name: str, fn: Callable[..., Any],
                 return_type: str | T.DataType | None = None) -> None:
    """Make a Python function callable from SQL by name: a plain one of ``return_type``, or one
    that ``scalar_udf`` or ``broadcast_udf`` returned."""
    spark.udf.register(name, fn if return_type is None else F.udf(fn, return_type, useArrow=True))


def map_partitions(df: DataFrame, setup: Callable[[], Any],
                   fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
                   schema: str | T.StructType) -> DataFrame:
    """Run a costly ``setup()`` once per partition, then ``fn(state, batch)`` on
    each Arrow batch of that partition."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup()
        for batch in batches:
            yield fn(state, batch)
    return df.mapInPandas(run, schema)


def flat_map(df: DataFrame, col: str, fn: Callable[[Any], Sequence[Any]], keep: Sequence[str] = (),
             element_type: str = "string", value_name: str = "value",
             position_name: str | None = "position") -> DataFrame:
    """Apply ``fn`` to each value of ``col``, giving any number of output rows per
    input row.  ``fn`` runs in a pandas UDF over Arrow batches; the explode (with
    the element's zero-based position) runs in the JVM."""
    @F.pandas_udf(f"array<{element_type}>")
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else list(fn(v)))

    arr = apply(F.col(col))
    if position_name:
        return df.select(*keep, F.posexplode(arr).alias(position_name, value_name))
    return df.select(*keep, F.explode(arr).alias(value_name))


def reduce_by_key(df: DataFrame, keys: Sequence[str], value: str,
                  fn: Callable[[Any, Any], Any], value_type: str,
                  name: str | None = None) -> DataFrame:
    """Merge the values of each key with an associative, commutative function.

    Two phases, as a combining shuffle would do it: every partition first folds
    its own rows per key (``mapInPandas``), so at most one row per key and
    partition is shuffled; then each key's partial results are folded again
    (``applyInPandas``).  A hot key therefore costs one row per partition in the
    final step, never all of its rows."""
    keys = list(keys)
    out = name or value
    fields = [f for f in df.schema.fields if f.name in keys]
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    schema = f"{key_schema}, `{out}` {value_type}"

    def fold(series: pd.Series):
        return functools.reduce(fn, series.tolist())

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for batch in batches:
            batch = batch[batch[value].notna()]
            if batch.empty:
                continue
            grouped = batch.groupby(keys, dropna=False, sort=False)[value].agg(fold)
            for k, v in grouped.items():
                acc[k] = fn(acc[k], v) if k in acc else v
        if acc:
            rows = [(*(k if isinstance(k, tuple) else (k,)), v) for k, v in acc.items()]
            yield pd.DataFrame(rows, columns=keys + [out])

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        merged = fold(pdf[out])
        return pd.DataFrame([[*pdf.iloc[0][keys].tolist(), merged]], columns=keys + [out])

    return (df.select(*keys, value).mapInPandas(partial, schema)
            .groupBy(*keys).applyInPandas(final, schema))
