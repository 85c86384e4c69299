"""Window functions.

Every function takes the partition keys ``by`` and a sort order ``order`` (a
list of column names or ``Column`` sort expressions).  Functions whose result
depends on row position (row_number, ntile, lag, lead, running sums) need an
order that is unique within a partition to be deterministic; callers add
tie-breaking columns.  Several functions over the same specification share one
sort (Catalyst collapses them into one ``Window`` operator).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from tessera.functions.scalars import epoch_micros
from tessera.operators.joins import inner_join
from tessera.operators.relational import run_sql

OrderSpec = Sequence[Column | str]


def _as_list(x) -> list:
    return [x] if isinstance(x, (str, Column)) else list(x)


def spec(by, order: OrderSpec | None = None) -> WindowSpec:
    """Window partitioned by ``by`` and, when given, ordered by ``order``."""
    w = Window.partitionBy(*_as_list(by))
    return w.orderBy(*_as_list(order)) if order is not None else w


def partition_stats(df: DataFrame, by: str | Sequence[str], col: str) -> DataFrame:
    """Count, sum, mean, minimum and maximum of ``col`` in each row's group, repeated on
    every row as ``<col>_count`` and so on.  Rows whose keys are null form groups too.

    The groups are aggregated and joined back instead of windowed: a hot group costs
    one row per task in the aggregation, and its rows are never brought together."""
    keys = _as_list(by)
    stats = df.groupBy(*keys).agg(
        F.count(col).alias(f"{col}_count"), F.sum(col).alias(f"{col}_sum"), F.avg(col).alias(f"{col}_avg"),
        F.min(col).alias(f"{col}_min"), F.max(col).alias(f"{col}_max"))
    return inner_join(df, stats, keys, null_safe=True).select(*df.columns, *stats.columns[len(keys):])


def row_number(df: DataFrame, by, order: OrderSpec, name: str = "row_number") -> DataFrame:
    """1 to n within each group under the order."""
    return df.withColumn(name, F.row_number().over(spec(by, order)))


def rank(df: DataFrame, by, order: OrderSpec, name: str = "rank") -> DataFrame:
    """Ties share a rank and leave gaps."""
    return df.withColumn(name, F.rank().over(spec(by, order)))


def dense_rank(df: DataFrame, by, order: OrderSpec, name: str = "dense_rank") -> DataFrame:
    """Ties share a rank, with no gaps."""
    return df.withColumn(name, F.dense_rank().over(spec(by, order)))


def percent_rank(df: DataFrame, by, order: OrderSpec, name: str = "percent_rank") -> DataFrame:
    """(rank - 1) / (n - 1); 0 for a lone row."""
    return df.withColumn(name, F.percent_rank().over(spec(by, order)))


def ntile(df: DataFrame, by, order: OrderSpec, n: int, name: str | None = None) -> DataFrame:
    """n near-equal buckets, the earlier ones larger."""
    return df.withColumn(name or f"tile{n}", F.ntile(n).over(spec(by, order)))


def lag(df: DataFrame, by, order: OrderSpec, col: str, n: int = 1,
        name: str | None = None) -> DataFrame:
    """Earlier value, null at the edge; a negative ``n`` looks ahead."""
    return df.withColumn(name or f"lag_{col}", F.lag(col, n).over(spec(by, order)))


def lead(df: DataFrame, by, order: OrderSpec, col: str, n: int = 1,
         name: str | None = None) -> DataFrame:
    """Later value, null at the group's edge."""
    return df.withColumn(name or f"lead_{col}", F.lead(col, n).over(spec(by, order)))


def difference(df: DataFrame, by, order: OrderSpec, col: str, name: str | None = None) -> DataFrame:
    """Value minus the previous value (in double precision); null on a group's
    first row."""
    x = F.col(col).cast("double")
    return df.withColumn(name or f"{col}_change", x - F.lag(x, 1).over(spec(by, order)))


def moving_avg(df: DataFrame, by, order: OrderSpec, col: str, before: int = 1,
               after: int = 1, name: str = "moving_avg") -> DataFrame:
    """Mean over a sliding frame of rows; the frame shrinks at a group's edges."""
    w = spec(by, order).rowsBetween(-before, after)
    return df.withColumn(name, F.avg(F.col(col).cast("double")).over(w))


def running_sum(df: DataFrame, by, order: OrderSpec, col: str,
                name: str = "running_total") -> DataFrame:
    """Cumulative sum counted by rows, so tied rows get different totals."""
    w = spec(by, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(F.col(col).cast("double")).over(w))


def remaining_sum(df: DataFrame, by, order: OrderSpec, col: str,
                  name: str = "remaining_total") -> DataFrame:
    """Sum from this row to the end of the group: the group's total without what came before the
    row.  A frame that ends at the group's end would be summed anew for every row."""
    whole, upto = spec(by), spec(by, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.coalesce(F.col(col).cast("double"), F.lit(0.0))
    some = F.col(col).isNotNull().cast("int")
    left = F.sum(some).over(whole) - F.sum(some).over(upto) + some
    return df.withColumn(name, F.when(left > 0, F.sum(value).over(whole) - F.sum(value).over(upto) + value))


def range_frame(df: DataFrame, by, order_col: str, agg: Column, lo: int, hi: int,
                name: str) -> DataFrame:
    """Aggregate over a frame bounded by distance in a numeric ordering value."""
    w = spec(by, [order_col]).rangeBetween(lo, hi)
    return df.withColumn(name, agg.over(w))


def trailing_totals(df: DataFrame, by: str | Sequence[str], order_col: str, col: str, span: int) -> DataFrame:
    """Count and sum of ``col`` over the group's rows whose ``order_col``, a whole number or a time
    that is never null, lies from ``span`` (of a time, microseconds) below the row's own value up
    to it, as ``trailing_count`` and ``trailing_sum``.

    Every row enters a running total at its own value and leaves it again just beyond ``span``,
    so the work grows with the rows and not with the size of the frames.  The order is cut into
    buckets of two spans, which spreads a hot group over tasks.  A frame reaches into the bucket
    before its own at most, so only rows of a bucket's later half are sent to the next bucket
    too; what enters and leaves is written out after the shuffle."""
    keys = _as_list(by)
    order = epoch_micros(order_col) if dict(df.dtypes)[order_col] in _DATE_LIKE else F.col(order_col)
    at, bucket, step = F.col("_at"), F.col("_bucket"), F.col("_step")

    def start(x: Column) -> Column:
        return x - F.pmod(x, F.lit(2 * span))

    own = F.coalesce(at >= bucket, F.lit(True))
    rows = df.select("*", order.alias("_at")).select("*", start(at).alias("_first"), start(at + span).alias("_last"))
    rows = rows.select("*", F.explode(F.when(F.col("_first") < F.col("_last"), F.array("_first", "_last"))
                                      .otherwise(F.array("_first"))).alias("_bucket"))
    sent = [c if c in (*keys, order_col, col) else F.when(own, F.col(c)).alias(c) for c in df.columns]
    rows = rows.select(*sent, "_bucket").repartition(*keys, "_bucket")

    events = rows.select("*", order.alias("_at")).select("*", F.explode(F.array(F.lit(1), F.lit(-1))).alias("_step"))
    events = events.filter((step > 0) | (at + span < bucket + 2 * span)).select(
        *df.columns, "_bucket", "_step", ((step > 0) & own).alias("_own"),
        F.when(step > 0, at).otherwise(at + span + 1).alias("_at"))
    running = Window.partitionBy(*keys, "_bucket").orderBy("_at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    value = F.col(col).cast("double")
    return events.select(
        "*", F.sum(F.when(value.isNotNull(), step).otherwise(0)).over(running).alias("trailing_count"),
        F.sum(F.coalesce(value * step, F.lit(0.0))).over(running).alias("trailing_sum")).filter("_own").select(
        *df.columns, "trailing_count", "trailing_sum")


def first_with_stats(df: DataFrame, by, order: OrderSpec, col: str) -> DataFrame:
    """First row of each group (by ``order``) with whole-group aggregates of
    ``col``.  Written as one aggregation: the first row is the minimum of a struct
    whose leading fields are the sort columns, which Spark pre-aggregates in every
    task, so a hot group never has to be sorted in one task."""
    keys = _as_list(by)
    order_cols = [o for o in _as_list(order)]
    if not all(isinstance(o, str) for o in order_cols):
        raise TypeError("first_with_stats takes ascending column names as its order")
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    first = F.min(F.struct(*[F.col(c) for c in order_cols + rest])).alias("__first")
    out = df.groupBy(*keys).agg(
        first,
        F.sum(col).alias(f"{col}_sum"), F.avg(col).alias(f"{col}_avg"),
        F.min(col).alias(f"{col}_min"), F.max(col).alias(f"{col}_max"),
        F.count(col).alias(f"{col}_count"))
    return out.select(*keys, "__first.*", f"{col}_sum", f"{col}_avg", f"{col}_min",
                      f"{col}_max", f"{col}_count")


def sql_rank(spark: SparkSession, df: DataFrame, by: Sequence[str], order: str,
             where: str | None = None, name: str = "rn") -> DataFrame:
    """``RANK() OVER (PARTITION BY .. ORDER BY .. DESC)`` in SQL; the WHERE clause is
    applied before ranking."""
    cols = ", ".join(f"`{c}`" for c in df.columns)
    part = ", ".join(f"`{c}`" for c in by)
    where_sql = f"WHERE {where}" if where else ""
    query = (f"SELECT {cols}, RANK() OVER (PARTITION BY {part} ORDER BY `{order}` DESC) "
             f"AS `{name}` FROM {{t}} {where_sql}")
    return run_sql(spark, query, t=df)


# ---------------------------------------------------------------- hot-key sequences

_DATE_LIKE = ("date", "timestamp", "timestamp_ntz")


def _null_free(name: str, dtype: str) -> tuple[Column, Column]:
    """A column split into a never-null value (nulls replaced by a fixed stand-in)
    and a null flag, so it can be an equi-join and partitioning key that still
    tells null apart from every value."""
    stand_in = F.lit("1970-01-01").cast(dtype) if dtype in _DATE_LIKE else F.lit(0).cast(dtype)
    return F.coalesce(F.col(name), stand_in), F.col(name).isNull()


class ChunkKeys:
    """Names of the key columns ``chunked_sequence`` builds: ``group`` lists the
    group key columns; ``chunk_sort(i)`` gives the sort expressions of chunk
    value ``i`` (nulls first); ``chunk(i)`` the column pair identifying it."""

    def __init__(self, group: list[str], chunks: list[tuple[str, str]]):
        self.group = group
        self.chunks = chunks

    def chunk(self, i: int) -> list[str]:
        return list(self.chunks[i])

    def chunk_sort(self, i: int) -> list[Column]:
        value, is_null = self.chunks[i]
        return [F.col(is_null).desc(), F.col(value).asc()]

    def all_chunk_sort(self) -> list[Column]:
        return [e for i in range(len(self.chunks)) for e in self.chunk_sort(i)]

    def all_keys(self) -> list[str]:
        return self.group + [c for pair in self.chunks for c in pair]


def _neighbours_across_chunks(df: DataFrame, by: Sequence[str], order: Sequence[str],
                              chunks: Sequence[Column | str], carry: Sequence[str]) -> DataFrame:
    """Previous and next values of ``carry``, found within each chunk.  Only a chunk's first and last
    row have neighbours elsewhere, so they alone are brought together by group: there the row
    before a chunk's first is the last of the chunk before, and likewise at the chunk's end.

    Rows that tie in ``order`` are sorted by their other columns, so that the rows taken as edges
    are exactly those left out of the rest."""
    names = [c if isinstance(c, str) else f"_cv{i}" for i, c in enumerate(chunks)]
    others = [c for c in df.columns if c not in (*by, *order, *names)]
    sort = [F.col(c).asc_nulls_first() for c in (*order, *others)]
    chunk = spec([*by, *names], sort)
    group = spec(by, [*[F.col(n).asc_nulls_first() for n in names], *sort])
    local = df.select("*", *[c.alias(n) for c, n in zip(chunks, names) if not isinstance(c, str)]).select(
        "*", F.lag(F.lit(True)).over(chunk).isNull().alias("_starts"),
        F.lead(F.lit(True)).over(chunk).isNull().alias("_ends"),
        *[F.lag(c).over(chunk).alias(f"{c}_prev") for c in carry],
        *[F.lead(c).over(chunk).alias(f"{c}_next") for c in carry])
    at_edge = F.col("_starts") | F.col("_ends")
    found = []
    for c in carry:
        found += [F.when(F.col("_starts"), F.lag(c).over(group)).otherwise(F.col(f"{c}_prev")).alias(f"{c}_prev"),
                  F.when(F.col("_ends"), F.lead(c).over(group)).otherwise(F.col(f"{c}_next")).alias(f"{c}_next")]
    edges = local.filter(at_edge).select(*df.columns, *found)
    return local.filter(~at_edge).select(*edges.columns).union(edges)


def chunked_sequence(df: DataFrame, by, order: Sequence[str], chunks: Sequence[Column | str],
                     carry: Sequence[str] = (), running: Sequence[str] = (),
                     row_number_name: str | None = "row_number",
                     per_chunk=None) -> DataFrame:
    """Row numbers, previous/next values and running sums within each group of
    ``by`` ordered by ``order`` (ascending, nulls first), computed so that a hot
    group is spread over many tasks.

    ``chunks`` are expressions of the order columns, or names of columns that hold
    them, that never decrease along the order (for example the year of a timestamp
    that leads the order).  The window
    is partitioned by the group *and* the chunk, so every chunk is sorted in its
    own task.  A small per-chunk summary (row count, sums, first and last row),
    aggregated with partial aggregation, is then numbered per group: it gives each
    chunk's row offset and running-sum offset and the rows just outside the chunk,
    which fix up the first and last row of every chunk.  The big side is shuffled
    once, on (group, chunk), and keeps that partitioning through the join with the
    summary; only the summary is shuffled by group.  Keys are split into a
    never-null value and a null flag, so null keys form groups of their own while
    the join stays a plain equi-join on primitive columns.  Where only previous and
    next values are asked for, neither summary nor join is needed (see
    ``_neighbours_across_chunks``).

    Adds ``row_number``, ``<c>_prev`` and ``<c>_next`` for each ``carry`` column and
    ``<c>_running`` for each ``running`` column.  Previous/next values are exact
    when the order is unique within a group.  ``per_chunk``, if given, is called
    as ``per_chunk(info, keys)`` with the per-chunk summary (key columns named by
    the ``ChunkKeys`` ``keys``, row count ``_n``) and returns it with extra
    columns (typically windows over the group's chunks), which are added to every
    row of the chunk."""
    by = _as_list(by)
    order = list(order)
    if carry and not (running or row_number_name or per_chunk):
        return _neighbours_across_chunks(df, by, order, chunks, carry)
    chunks = [F.col(c) if isinstance(c, str) else c for c in chunks]
    staged = df.select("*", *[c.alias(f"_cv{i}") for i, c in enumerate(chunks)])
    types = dict(staged.dtypes)
    key_cols: list[Column] = []
    group, chunk_pairs = [], []
    for i, c in enumerate(by):
        value, is_null = _null_free(c, types[c])
        key_cols += [value.alias(f"_g{i}"), is_null.alias(f"_g{i}_null")]
        group += [f"_g{i}", f"_g{i}_null"]
    for i in range(len(chunks)):
        value, is_null = _null_free(f"_cv{i}", types[f"_cv{i}"])
        key_cols += [value.alias(f"_c{i}"), is_null.alias(f"_c{i}_null")]
        chunk_pairs.append((f"_c{i}", f"_c{i}_null"))
    keys = ChunkKeys(group, chunk_pairs)
    all_keys = keys.all_keys()
    base = staged.select(*df.columns, *key_cols)
    sort = [F.col(c).asc_nulls_first() for c in order]
    w = Window.partitionBy(*all_keys).orderBy(*sort)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.select(
        "*", F.row_number().over(w).alias("_pos"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry],
        *[F.lead(c).over(w).alias(f"_lead_{c}") for c in carry],
        *[F.sum(c).over(upto).alias(f"_run_{c}") for c in running])
    edge = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)] + \
           [F.col(c).alias(f"c{i}") for i, c in enumerate(carry)]
    summary = base.groupBy(*all_keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(c).alias(f"_tot_{c}") for c in running],
        *([F.min(F.struct(*edge)).alias("_first"), F.max(F.struct(*edge)).alias("_last")] if carry else []))
    wc = Window.partitionBy(*group).orderBy(*keys.all_chunk_sort())
    earlier = wc.rowsBetween(Window.unboundedPreceding, -1)
    info = summary.select(
        *all_keys, "_n",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        *[F.sum(f"_tot_{c}").over(earlier).alias(f"_runoff_{c}") for c in running],
        *([F.lag("_last").over(wc).alias("_prev"), F.lead("_first").over(wc).alias("_next")] if carry else []))
    extra: list[str] = []
    if per_chunk is not None:
        before_cols = set(info.columns)
        info = per_chunk(info, keys)
        extra = [c for c in info.columns if c not in before_cols]
    joined = local.join(info, all_keys)
    out = [F.col(c) for c in df.columns]
    if row_number_name:
        out.append((F.col("_offset") + F.col("_pos")).cast("int").alias(row_number_name))
    for i, c in enumerate(carry):
        out.append(F.when(F.col("_pos") == 1, F.col(f"_prev.c{i}")).otherwise(F.col(f"_lag_{c}"))
                   .alias(f"{c}_prev"))
        out.append(F.when(F.col("_pos") == F.col("_n"), F.col(f"_next.c{i}"))
                   .otherwise(F.col(f"_lead_{c}")).alias(f"{c}_next"))
    for c in running:
        before, here = F.col(f"_runoff_{c}"), F.col(f"_run_{c}")
        total = F.when(before.isNull() & here.isNull(), F.lit(None)).otherwise(
            F.coalesce(before, F.lit(0)) + F.coalesce(here, F.lit(0)))
        out.append(total.alias(f"{c}_running"))
    out.extend(F.col(c) for c in extra)
    return joined.select(*out)
