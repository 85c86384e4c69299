"""Joins.

Broadcasting is only ever applied behind a size check: either Spark's own
(adaptive execution compares the measured size of a join side with
``spark.sql.adaptive.autoBroadcastJoinThreshold`` at runtime) or an explicit row
bound checked with a bounded count before the hint is added.  Beyond the bound
the join stays a shuffle join, which adaptive execution splits when a key is
skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.  Reads at most
    ``max_rows + 1`` rows, so the check itself is bounded."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcasting when it is proven small; otherwise return it
    unchanged so the planner can choose a shuffle join."""
    return F.broadcast(df) if fits(df, max_rows) else df


def _condition(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def _join(left: DataFrame, right: DataFrame, on, how: str, null_safe: bool) -> DataFrame:
    keys = _keys(on)
    if not null_safe:
        return left.join(right, keys, how)
    # A null-safe join keeps one copy of each key column, coalescing both sides
    # as a USING join would.
    la, ra = left.alias("__l"), right.alias("__r")
    cond = None
    for k in keys:
        c = F.col(f"__l.{k}").eqNullSafe(F.col(f"__r.{k}"))
        cond = c if cond is None else cond & c
    joined = la.join(ra, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return joined
    key_cols = [F.coalesce(F.col(f"__l.{k}"), F.col(f"__r.{k}")).alias(k) for k in keys]
    rest_l = [F.col(f"__l.{c}") for c in left.columns if c not in keys]
    rest_r = [F.col(f"__r.{c}") for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest_l, *rest_r)


def inner_join(left: DataFrame, right: DataFrame, on, key_type: str | None = None,
               null_safe: bool = False) -> DataFrame:
    """Equi-join.  ``key_type`` casts the key columns on both sides first, so a
    text key can meet an integer key without an implicit cast."""
    if key_type:
        keys = _keys(on)
        left = left.withColumns({k: F.col(k).try_cast(key_type) for k in keys})
        right = right.withColumns({k: F.col(k).try_cast(key_type) for k in keys})
    return _join(left, right, on, "inner", null_safe)


def left_join(left: DataFrame, right: DataFrame, on, null_safe: bool = False) -> DataFrame:
    """Keeps unmatched left rows, with nulls for the right columns."""
    return _join(left, right, on, "left", null_safe)


def right_join(left: DataFrame, right: DataFrame, on, null_safe: bool = False) -> DataFrame:
    """Keeps unmatched right rows, with nulls for the left columns."""
    return _join(left, right, on, "right", null_safe)


def subtract_by_key(left: DataFrame, right: DataFrame, on, null_safe: bool = False) -> DataFrame:
    """Left rows whose key has no right row; left duplicates stay."""
    return _join(left, right, on, "left_anti", null_safe)


def broadcast_join(big: DataFrame, small: DataFrame, on, how: str = "inner",
                   max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join that avoids shuffling the large side when the small side is proven to
    hold at most ``max_rows`` rows; otherwise an ordinary join."""
    return big.join(broadcast_if_small(small, max_rows), _keys(on), how)


def one_row_per_key(dim: DataFrame, key: str | Sequence[str], value: str) -> DataFrame:
    """Reduce a lookup table to one row per key: the smallest non-null value in
    code-point order, so duplicate keys never multiply joined rows."""
    keys = _keys(key)
    return dim.groupBy(*keys).agg(F.min(value).alias(value))


def lookup(df: DataFrame, dim: DataFrame, key: str | Sequence[str], value: str,
           broadcast: bool | None = None, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``value`` from a lookup table; a miss gives null and rows never
    multiply.  ``broadcast=None`` lets adaptive execution decide from the measured
    size; ``True`` broadcasts after checking the row bound."""
    small = one_row_per_key(dim, key, value)
    if broadcast:
        small = broadcast_if_small(small, max_rows)
    return df.join(small, _keys(key), "left")


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str,
            right_value: str, left_name: str | None = None,
            right_name: str | None = None) -> DataFrame:
    """Per key present on either side, the sorted list of each side's values; a
    side with nothing gives an empty array.  Each side is aggregated before the
    join (map-side partial aggregation), so only one row per key is shuffled into
    the full outer join."""
    ln = left_name or left_value
    rn = right_name or right_value
    lg = left.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.sort_array(F.collect_list(left_value)).alias(ln))
    rg = right.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.sort_array(F.collect_list(right_value)).alias(rn))
    ltype = left.schema[left_value].dataType.simpleString()
    rtype = right.schema[right_value].dataType.simpleString()
    return lg.join(rg, key, "full").select(
        key,
        F.coalesce(F.col(ln), F.array().cast(f"array<{ltype}>")).alias(ln),
        F.coalesce(F.col(rn), F.array().cast(f"array<{rtype}>")).alias(rn),
    )
