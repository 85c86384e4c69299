"""Null, duplicate, tie and edge rules of the operators, on small frames built
here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions import scalars
from tessera.operators import aggregates, joins, layout, ordering, relational, setops, windows


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()] if cols else [tuple(r) for r in df.collect()]


def test_subtract_keeps_left_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (2,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    assert sorted(rows(setops.subtract(a, b))) == [(1,), (1,)]
    assert sorted(rows(setops.intersection(a, b))) == [(2,)]
    assert sorted(rows(setops.union(a, b))) == [(1,), (1,), (2,), (2,), (2,)]


def test_subtract_matches_nulls(spark):
    a = spark.createDataFrame([(None,), (1,)], "x int")
    b = spark.createDataFrame([(None,)], "x int")
    assert rows(setops.subtract(a, b)) == [(1,)]


def test_null_safe_joins_treat_null_as_a_key(spark):
    left = spark.createDataFrame([(None, "a"), (1, "b")], "k int, l string")
    right = spark.createDataFrame([(None, "x"), (2, "y")], "k int, r string")
    assert rows(joins.inner_join(left, right, "k")) == []
    assert rows(joins.inner_join(left, right, "k", null_safe=True)) == [(None, "a", "x")]
    assert sorted(rows(joins.left_join(left, right, "k", null_safe=True)),
                  key=repr) == sorted([(None, "a", "x"), (1, "b", None)], key=repr)
    assert rows(joins.subtract_by_key(left, right, "k", null_safe=True)) == [(1, "b")]
    assert sorted(rows(joins.right_join(left, right, "k")), key=repr) == sorted(
        [(None, None, "x"), (2, None, "y")], key=repr)


def test_inner_join_casts_text_keys(spark):
    left = spark.createDataFrame([("1", "a"), ("x", "b")], "k string, l string")
    right = spark.createDataFrame([(1, "r")], "k bigint, r string")
    assert rows(joins.inner_join(left, right, "k", key_type="bigint")) == [(1, "a", "r")]


def test_lookup_never_multiplies_rows(spark):
    facts = spark.createDataFrame([(1,), (1,), (2,), (3,)], "id int")
    dim = spark.createDataFrame([(1, "b"), (1, "a"), (2, None), (2, "z")], "id int, name string")
    out = sorted(rows(joins.lookup(facts, dim, "id", "name")), key=repr)
    assert out == sorted([(1, "a"), (1, "a"), (2, "z"), (3, None)], key=repr)
    assert rows(joins.lookup(facts, dim, "id", "name", broadcast=True).agg(F.count("*"))) == [(4,)]


def test_broadcast_only_when_proven_small(spark):
    small = spark.range(10)
    big = spark.range(100)
    assert joins.fits(small, 10) and not joins.fits(big, 10)
    plan = joins.broadcast_join(big, small, "id", max_rows=10)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan


def test_cogroup_gives_empty_arrays_for_absent_sides(spark):
    a = spark.createDataFrame([(1, "x"), (1, "w"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(1, 10), (3, 30), (3, 5)], "k int, w int")
    out = {r.k: (r.v, r.w) for r in joins.cogroup(a, b, "k", "v", "w").collect()}
    assert out == {1: (["w", "x"], [10]), 2: (["y"], []), 3: ([], [5, 30])}


def test_count_by_value_counts_null_as_a_value(spark):
    df = spark.createDataFrame([(None,), (1.0,), (1.0,), (0.5,)], "r double")
    assert rows(aggregates.count_by_value(df, "r")) == [(None, 1), (0.5, 1), (1.0, 2)]


def test_group_avg_rounds_half_away_from_zero_from_the_exact_value(spark):
    # 1.005 is not exact in binary; the decimal quotient is, and rounds up.
    df = spark.createDataFrame([("a", Decimal("1.005")), ("b", Decimal("-0.125")),
                                ("b", Decimal("-0.125"))], "k string, v decimal(10,3)")
    out = dict(rows(aggregates.group_avg(df, "k", "v", scale=2)))
    assert out == {"a": 1.01, "b": -0.13}


def test_describe_is_typed(spark):
    df = spark.createDataFrame([(1, 2.0), (3, None)], "a int, b double")
    out = {r.column: r for r in aggregates.describe(df).collect()}
    assert out["a"]["count"] == 2 and out["a"]["mean"] == 2.0 and out["a"]["min"] == 1.0
    assert out["b"]["count"] == 1 and out["b"]["stddev"] is None


def test_collect_helpers_sort_and_keep_duplicates(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (2, None)], "k int, v string")
    assert dict(rows(aggregates.collect_by_key(df, "k", "v"))) == {1: ["a", "a", "b"], 2: []}
    assert dict(rows(aggregates.collect_distinct(df, "k", "v"))) == {1: ["a", "b"], 2: []}
    assert rows(aggregates.collect_all(df, "v")) == [(["a", "a", "b"],)]
    assert rows(aggregates.reduce_all(df, "k", "sum")) == [(5,)]
    assert rows(aggregates.count_rows(df)) == [(4,)]
    assert len(rows(aggregates.distinct(df))) == 3


def test_filters(spark):
    df = spark.createDataFrame([(1, 13), (2, 19), (3, 20), (4, None)], "id int, age int")
    assert rows(relational.filter_between(df, "age", 13, 19), "id") == [(1,), (2,)]
    assert rows(relational.filter_compare(df, "age", ">=", 19), "id") == [(2,), (3,)]
    assert rows(relational.filter_expr(df, "age < 14"), "id") == [(1,)]
    both = relational.filter_compound(df, all_of=[F.col("age") > 12], any_of=[F.col("id") == 1, F.col("id") == 3])
    assert rows(both, "id") == [(1,), (3,)]
    grouped = relational.filter_groups(df, ["age"], {"n": F.count("*")}, F.col("n") > 0)
    assert grouped.count() == 4


def test_cast_columns_nulls_bad_text_unless_strict(spark):
    df = spark.createDataFrame([("1",), ("x",)], "v string")
    assert rows(relational.cast_columns(df, {"v": "int"})) == [(1,), (None,)]
    with pytest.raises(Exception):
        relational.cast_columns(df, {"v": "int"}, strict=True).collect()


def test_run_sql_uses_private_view_names(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert rows(relational.run_sql(spark, "SELECT sum(x) AS s FROM {t}", t=df)) == [(3,)]


def test_keyed_sample_is_monotone_and_partition_independent(spark):
    df = spark.range(0, 5000).withColumn("k", F.col("id") % 500)
    small = set(r.k for r in relational.sample(df, 0.1, 3, key="k").collect())
    large = set(r.k for r in relational.sample(df, 0.3, 3, key="k").collect())
    again = set(r.k for r in relational.sample(df.repartition(7), 0.1, 3, key="k").collect())
    assert small <= large and small == again
    assert 0.04 < len(small) / 500 < 0.16


def test_keyed_split_is_disjoint_and_complete(spark):
    df = spark.range(0, 20000)
    parts = relational.random_split(df, [0.8, 0.2], 11, key="id")
    counts = dict(rows(parts.groupBy("split").count()))
    assert sum(counts.values()) == 20000 and set(counts) == {0, 1}
    assert abs(counts[1] / 20000 - 0.2) < 0.02
    again = relational.random_split(df.repartition(5), [0.8, 0.2], 11, key="id")
    assert parts.exceptAll(again).count() == 0


def test_window_functions_on_ties_and_edges(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 1.0), ("a", 3, 3.0), ("b", 1, 5.0)],
                               "g string, t int, v double")
    order = [F.col("v"), F.col("t")]
    out = windows.rank(df, "g", ["v"])
    out = windows.dense_rank(out, "g", ["v"])
    out = windows.percent_rank(out, "g", ["v"])
    out = windows.row_number(out, "g", order)
    out = windows.ntile(out, "g", order, 2)
    got = sorted(rows(out, "g", "t", "rank", "dense_rank", "percent_rank", "row_number", "tile2"))
    assert got == [("a", 1, 1, 1, 0.0, 1, 1), ("a", 2, 1, 1, 0.0, 2, 1), ("a", 3, 3, 2, 1.0, 3, 2),
                   ("b", 1, 1, 1, 0.0, 1, 1)]


def test_lag_lead_difference_and_frames(spark):
    df = spark.createDataFrame([("s", d, v) for d, v in [(1, 6.0), (2, 7.0), (3, 8.0), (4, 9.0)]],
                               "s string, d int, v double")
    out = windows.lag(df, "s", ["d"], "v")
    out = windows.lead(out, "s", ["d"], "v")
    out = windows.lag(out, "s", ["d"], "v", n=-1, name="ahead")
    out = windows.difference(out, "s", ["d"], "v")
    got = rows(out.orderBy("d"), "lag_v", "lead_v", "ahead", "v_change")
    assert got == [(None, 7.0, 7.0, None), (6.0, 8.0, 8.0, 1.0), (7.0, 9.0, 9.0, 1.0), (8.0, None, None, 1.0)]
    ma = windows.moving_avg(spark.createDataFrame([("s", i, v) for i, v in enumerate([1.0, 2.0, 4.0, 6.0])],
                                                  "s string, d int, v double"), "s", ["d"], "v")
    assert [round(x, 6) for (x,) in rows(ma.orderBy("d"), "moving_avg")] == [1.5, round(7 / 3, 6), 4.0, 5.0]


def test_running_and_remaining_sums_count_rows(spark):
    df = spark.createDataFrame([("s", 1, 1.0), ("s", 1, 1.0), ("s", 2, 1.0)], "s string, d int, v double")
    w_order = ["d", "v"]
    out = windows.remaining_sum(windows.running_sum(df, "s", w_order, "v"), "s", w_order, "v")
    assert sorted(rows(out, "running_total", "remaining_total")) == [(1.0, 3.0), (2.0, 2.0), (3.0, 1.0)]


def test_range_frame_includes_both_ends(spark):
    df = spark.createDataFrame([("m", t, 1.0) for t in (0, 10, 30, 31)], "m string, t long, v double")
    out = windows.range_frame(df, "m", "t", F.count("v"), -30, 0, "n")
    assert rows(out.orderBy("t"), "n") == [(1,), (2,), (3,), (3,)]


def test_first_with_stats_agrees_with_group_agg(spark):
    df = spark.createDataFrame([("a", 2, 5.0), ("a", 1, None), ("a", 1, 3.0), ("b", 4, 1.0)],
                               "g string, t int, v double")
    out = {r.g: r for r in windows.first_with_stats(df, "g", ["t", "v"], "v").collect()}
    assert out["a"]["t"] == 1 and out["a"]["v"] is None
    plain = {r.g: r for r in aggregates.group_agg(df, "g", s=F.sum("v"), n=F.count("v")).collect()}
    assert out["a"]["v_sum"] == plain["a"]["s"] == 8.0 and out["a"]["v_count"] == plain["a"]["n"] == 2


def test_sql_rank_filters_first(spark):
    df = spark.createDataFrame([(1, 5), (1, 3), (1, 4)], "u int, r int")
    out = windows.sql_rank(spark, df, ["u"], "r", where="r >= 4")
    assert sorted(rows(out, "r", "rn")) == [(4, 2), (5, 1)]


def test_ordering_helpers(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("c", 3), ("d", None)], "k string, v int")
    assert rows(ordering.sort(df, "v"), "k")[0] == ("d",)
    assert rows(ordering.sort_by_value(df, "k", "v", descending=True), "k") == [("a",), ("c",), ("b",), ("d",)]
    assert rows(ordering.arg_max(df, "v", ["k"]), "k") == [("a",)]
    assert rows(ordering.top_k(df, [F.col("v").desc_nulls_last(), "k"], 2), "k") == [("a",), ("c",)]
    rare = spark.createDataFrame([(1,), (2,), (2,), (None,), (3,), (3,)], "age int")
    assert rows(ordering.rarest_groups(rare, "age", 2)) == [(1, 1), (None, 1)]


def test_layout_controls_keep_rows(spark):
    df = spark.range(100)
    assert layout.repartition(df, 4, "id").rdd.getNumPartitions() == 4
    assert layout.coalesce_partitions(layout.repartition(df, 4), 2).rdd.getNumPartitions() == 2
    ranged = layout.repartition_by_range(df, 4, "id")
    bounds = ranged.groupBy(F.spark_partition_id().alias("p")).agg(F.min("id"), F.max("id")).orderBy("p").collect()
    assert all(bounds[i][2] < bounds[i + 1][1] for i in range(len(bounds) - 1))
    assert layout.partition_hint(df, "repartition", 3).count() == 100
    cached = layout.persisted(df)
    assert cached.count() == 100 and cached.agg(F.sum("id")).first()[0] == 4950
    cached.unpersist()
    coalesced = layout.coalesce_partitions(df, 1)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in coalesced


def test_scalar_text_functions(spark):
    df = spark.createDataFrame([("Café's day", "a:b:c", " 1  2 3 ")], "t string, f string, b string")
    r = df.select(scalars.tokenize(F.lower("t")).alias("u"), scalars.tokenize("t", unicode=False).alias("a"),
                  scalars.split_field("f", ":", 1).alias("f1"), scalars.split_field("f", ":", 5).alias("f5"),
                  scalars.split_blanks("b").alias("b"), scalars.strip_non_ascii("t").alias("s"),
                  scalars.regex_extract("f", r"(\w):(\w)", 2).alias("x")).first()
    assert r.u == ["café", "s", "day"]
    assert r.a == ["Caf", "s", "day"]
    assert (r.f1, r.f5) == ("b", None)
    assert r.b == ["1", "2", "3"]
    assert r.s == "Caf's day" and r.x == "b"
    cafe = spark.createDataFrame([("Café",), ("",), (" ",)], "t string")
    assert [x for (x,) in rows(cafe.select(scalars.tokenize("t", unicode=False)))] == [
        ["Caf", ""], [""], ["", ""]]


def test_number_and_date_functions(spark):
    df = spark.createDataFrame([(-364.0, 12.345, "2021-02-29", "7/5/2004", "2020-06-01")],
                               "t float, m float, d1 string, d2 string, d3 string")
    r = df.select(F.round(scalars.tenths_c_to_f("t"), 2).alias("f"), scalars.money("m").alias("m"),
                  scalars.parse_iso_date("d1").alias("d1"), scalars.parse_iso_date("d2").alias("d2"),
                  scalars.parse_iso_date("d3").alias("d3"),
                  scalars.format_values("%s|%.2f", F.lit("x"), F.lit(1.5)).alias("s")).first()
    assert r.f == -33.52 and r.m == Decimal("12.35")
    assert r.d1 is None and r.d2 is None and r.d3 == dt.date(2020, 6, 1) and r.s == "x|1.50"


def test_chunked_sequence_matches_plain_windows_on_a_hot_key(spark):
    from pyspark.sql.window import Window
    # One hot group over many chunks, a group with a null key and null chunk values.
    data = [("hot", i, float(i % 7), i // 50) for i in range(600)]
    data += [(None, i, float(i), None) for i in range(5)] + [("cold", 1, None, 3), ("cold", 2, 2.0, None)]
    df = spark.createDataFrame(data, "g string, t int, v double, y int")
    got = windows.chunked_sequence(df, "g", ["y", "t"], [F.col("y")], carry=["v"], running=["v"])
    w = Window.partitionBy("g").orderBy(F.col("y").asc_nulls_first(), F.col("t"))
    want = df.select("*", F.row_number().over(w).alias("row_number"), F.lag("v").over(w).alias("v_prev"),
                     F.lead("v").over(w).alias("v_next"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("v_running"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_neighbours_across_chunks_match_plain_windows_without_a_join(spark):
    from pyspark.sql.window import Window
    # A hot group over many chunks, chunks of one row, null keys, chunks and values, and repeated rows.
    data = [("hot", i, float(i % 7), i // 50) for i in range(600)] + [("thin", i, None if i % 3 else 1.0, i) for i in range(9)]
    data += [(None, i, float(i), None) for i in range(5)] + [("cold", 1, None, 3), ("cold", 2, 2.0, None)] + [("twice", 1, 4.0, 1)] * 3
    df = spark.createDataFrame(data, "g string, t int, v double, y int")
    got = windows.chunked_sequence(df, "g", ["y", "t"], [F.col("y")], carry=["v"], row_number_name=None)
    w = Window.partitionBy("g").orderBy(F.col("y").asc_nulls_first(), F.col("t"))
    want = df.select("*", F.lag("v").over(w).alias("v_prev"), F.lead("v").over(w).alias("v_next"))
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()
    tied = spark.createDataFrame([("g", 1, float(v), 1) for v in range(40)], df.schema)
    out = windows.chunked_sequence(tied, "g", ["t"], [F.col("y")], carry=["v"], row_number_name=None)
    assert sorted(r.v for r in out.collect()) == [float(v) for v in range(40)]


def test_local_timestamps_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2020-03-08T02:30:00",), ("2020-02-30T01:00:00",), ("2020-03-08 02:30",)],
                                   "t string")
        got = [r[0] for r in df.select(scalars.parse_local_timestamp("t")).collect()]
        assert got == [dt.datetime(2020, 3, 8, 2, 30), None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_chunked_sequence_spreads_a_hot_key_over_tasks(spark):
    # One made-up key holding every row, over 24 chunks.
    df = spark.range(0, 2400).select(F.lit("hot").alias("g"), F.col("id").alias("t"),
                                     (F.col("id") / 100).cast("int").alias("chunk"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = windows.chunked_sequence(df, "g", ["t"], [F.col("chunk")])
        tasks = out.select(F.spark_partition_id().alias("p")).distinct().count()
        numbers = sorted(r.row_number for r in out.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert tasks > 1
    assert numbers == list(range(1, 2401))
