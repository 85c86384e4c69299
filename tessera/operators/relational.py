"""Projection, derivation, casting, filtering, SQL and sampling."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.scalars import strict_cast, unit_interval

ColumnOrName = Column | str


def project(df: DataFrame, *cols: ColumnOrName) -> DataFrame:
    """Pick columns by name (matched ignoring case, as Spark resolves names) or
    expression."""
    flat: list[ColumnOrName] = []
    for c in cols:
        flat.extend(c if isinstance(c, (list, tuple)) else [c])
    return df.select(*flat)


def derive(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns(exprs)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an old -> new mapping."""
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Remove columns; unknown names are ignored."""
    return df.drop(*cols)


def cast_columns(df: DataFrame, types: Mapping[str, str | T.DataType],
                 strict: bool = False) -> DataFrame:
    """Convert column types.  By default text that does not convert becomes null;
    with ``strict`` a bad value fails the job."""
    out = {}
    for name, dtype in types.items():
        target = dtype if isinstance(dtype, str) else dtype.simpleString()
        out[name] = strict_cast(name, target, name) if strict else F.col(name).try_cast(target)
    return df.withColumns(out)


def map_values(df: DataFrame, keys: Sequence[str], **exprs: Column) -> DataFrame:
    """Transform value columns while carrying the key columns unchanged."""
    return df.select(*keys, *[e.alias(n) for n, e in exprs.items()])


def filter_expr(df: DataFrame, sql: str) -> DataFrame:
    """Filter by a predicate written as SQL text."""
    return df.filter(sql)


_OPS = {
    "==": lambda c, v: c == v, "=": lambda c, v: c == v, "!=": lambda c, v: c != v,
    "<": lambda c, v: c < v, "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v, ">=": lambda c, v: c >= v,
}


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Equality or ordering test against a literal; rows with a null drop out."""
    return df.filter(_OPS[op](F.col(col), F.lit(value)))


def filter_compound(df: DataFrame, all_of: Iterable[Column] = (),
                    any_of: Iterable[Column] = ()) -> DataFrame:
    """AND of ``all_of`` predicates, further restricted by the OR of ``any_of``."""
    cond = F.lit(True)
    for p in all_of:
        cond = cond & p
    any_list = list(any_of)
    if any_list:
        alt = any_list[0]
        for p in any_list[1:]:
            alt = alt | p
        cond = cond & alt
    return df.filter(cond)


def filter_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Inclusive range test."""
    return df.filter(F.col(col).between(lo, hi))


def filter_groups(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column],
                  predicate: Column) -> DataFrame:
    """Aggregate, then keep the groups that satisfy a predicate on a key or a
    measure."""
    return df.groupBy(*keys).agg(*[e.alias(n) for n, e in aggs.items()]).filter(predicate)


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose text holds a substring, compared exactly.  Pushed to the
    Parquet reader as a string-contains filter."""
    return df.filter(F.col(col).contains(text))


def run_sql(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Register DataFrames as temporary views and run SQL over them.

    ``{name}`` placeholders in the query are replaced by unique view names, so
    concurrent calls never see each other's views."""
    names = {}
    for name, frame in views.items():
        unique = f"{name}_{uuid.uuid4().hex[:12]}"
        frame.createOrReplaceTempView(unique)
        names[name] = unique
    return spark.sql(query.format(**names))


def schema_of(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Column names, lower-case SQL type names and nullability, as rows."""
    spark = df.sparkSession
    rows = [(table_name, i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields)]
    schema = ("table_name string, position int, column_name string, "
              "data_type string, nullable boolean")
    return spark.createDataFrame(rows, schema)


def sample(df: DataFrame, fraction: float, seed: int, key: str | None = None) -> DataFrame:
    """Random subset.  With ``key`` the choice is made per key value from a hash of
    (seed, key), so whole groups are kept or dropped, the result does not depend
    on partitioning, and a larger fraction keeps a superset."""
    if key is None:
        return df.sample(fraction=fraction, seed=seed)
    return df.filter(unit_interval(seed, key) < F.lit(float(fraction)))


def random_split(df: DataFrame, weights: Sequence[float], seed: int,
                 key: str | None = None) -> DataFrame | list[DataFrame]:
    """Disjoint weighted parts covering the input.

    With ``key`` the result is one DataFrame with a ``split`` column (the part
    index), chosen from a hash of (seed, key), independent of partitioning.
    Without a key, Spark's ``randomSplit`` is used and a list is returned."""
    if key is None:
        return df.randomSplit(list(weights), seed)
    total = float(sum(weights))
    u = unit_interval(seed, key)
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        expr = F.when(u < F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return df.withColumn("split", expr.cast("int"))
