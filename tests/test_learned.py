"""Jobs whose results follow rules rather than SQL: expected ratings, recommendations, clusters,
flattened orders, caller functions over a shared lookup, and totals over sliding frames."""

import datetime as dt
import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import windows
from tessera.plans import features, heroes, prices, recommendations
from tessera.sources.tables import load

RATING_SCHEMA = "user_id long, movie_id long, rated_at timestamp_ntz, rating double, source string"


def _ratings(spark, newest):
    """Invented ratings of users with different habits; ``newest`` rates everything in 2025."""
    chance = random.Random(6)
    time = lambda year: F.lit(f"{year}-06-01 00:00:00").cast("timestamp_ntz")
    rows = [(u, m, 1.0 + u % 3 + m % 2 + chance.choice([0, 0.5])) for u in range(30) for m in range(25) if chance.random() < 0.6]
    frame = lambda rows, year: spark.createDataFrame(rows, "user_id long, movie_id long, rating double").select(
        "user_id", "movie_id", time(year).alias("rated_at"), "rating", F.lit("web").alias("source"))
    later = [(u, m, newest) for u in range(32) for m in range(0, 27, 2)] + [(1, 1, None)]
    return frame([*rows, *rows[:5], (3, 3, None)], 2023).union(frame(later + later[:3], 2025)), rows


def test_predictions_use_earlier_years_only_and_follow_taste(spark, tmp_path):
    table, rows = _ratings(spark, 5.0)
    other, _ = _ratings(spark, 0.5)
    got = {(r.user_id, r.movie_id): r.prediction for r in recommendations.predict_ratings(table).collect()}
    same = recommendations.predict_ratings(other).collect()
    assert len(same) == 32 * 14 + 3
    assert all(got[r.user_id, r.movie_id] == pytest.approx(r.prediction) for r in same)
    assert got[2, 2] > got[0, 2] + 0.5  # users 2, 5, 8 ... rate higher than users 0, 3, 6 ...
    assert got[31, 26] == pytest.approx(np.mean([r[2] for r in rows + rows[:5]]))
    nothing = recommendations.predict_ratings(table, 2023).collect()
    assert nothing and all(r.prediction is None for r in nothing)


def test_recommendations_are_the_best_unrated_movies(spark):
    table, rows = _ratings(spark, 5.0)
    model = recommendations.TasteModel(table.filter("year(rated_at) = 2023"))
    shift = {r.movie_id: r.movie_shift for r in model.movies.collect()}
    ranked = sorted(shift, key=lambda movie: (-shift[movie], movie))
    seen = {(u, m) for u, m, _ in rows}
    want = {(u, k + 1, m) for u in {u for u, _ in seen}
            for k, m in enumerate([m for m in ranked if (u, m) not in seen][:10])}
    assert {(r.user_id, r.position, r.movie_id) for r in model.recommend().collect()} == want


def test_clusters_are_tight_and_every_row_is_in_the_nearest(spark):
    chance = random.Random(7)
    centre = [{1: 9.0}, {2: 9.0, 40: 5.0}, {3: -9.0}]
    lines = [f" {k % 3}.0  5:77 " + " ".join(f"{i}:{v + chance.random():.3f}" for i, v in centre[k % 3].items()) + " 5:0.1"
             for k in range(90)] + ["1.0", "", "2.0 7:x"]
    rows = spark.createDataFrame(list(enumerate(lines)), "row_id long, line string")
    got = {r.row_id: r.cluster for r in features.cluster_sparse_rows(rows).collect()}
    assert len(got) == 93 and set(got.values()) == {0, 1, 2}
    assert all(len({got[k] for k in range(start, 90, 3)}) == 1 for start in range(3))
    assert features.cluster_sparse_rows(rows.limit(0)).count() == 0


def _orders(records):
    for record in records:
        try:
            found = json.loads(record.payload or "")
        except ValueError:
            continue
        for order in found if isinstance(found, list) else [found]:
            if (order.get("kind") or "").lower() == "order":
                yield record.record_id, order


def test_only_decimal_text_is_a_price(spark):
    row = lambda close: (1, "A", "2024-01-02", "1", "1", "1", close, "1", "1")
    schema = "batch_id long, ticker string, trade_date string, open string, high string, low string, close string, volume string, adj_close string"
    table = spark.createDataFrame([row("NaN"), row("12.5d")], schema)
    assert prices.monthly_price_summary(prices.current_prices(table)).count() == 0
    for text in "NaN", "12.5d":
        with pytest.raises(Exception, match="close is not a number"):
            prices.typed_quotes(spark.createDataFrame([row(text)], schema), strict=True).collect()
    assert prices.typed_quotes(spark.createDataFrame([row("12.5"), row("")], schema), strict=True).count() == 2


def test_callers_function_names_heroes_here_and_in_sql(spark):
    links = spark.createDataFrame([(1, " 5  6 7 6 "), (2, "7"), (3, "   "), (4, "6 512")], "line_id long, line string")
    names = spark.createDataFrame([(5, '"É/X"'), (6, "SIX"), (7, "Seven")], "hero_id long, hero_name string")
    shout = lambda lookup, hero_id: lookup.get(hero_id, f"no {hero_id}") + "!"
    want = [(1, 5, '"É/X"!', ["SIX!", "Seven!", "SIX!"]), (2, 7, "Seven!", []), (4, 6, "SIX!", ["no 512!"])]
    for most in 10, 2:  # the second is too few, so the lookup is joined instead of shared
        got = heroes.named_hero_links(links, names, shout, max_names=most)
        assert sorted(map(tuple, got.collect())) == want
    heroes.register_hero_names(names, shout, "shouted")
    assert spark.sql("SELECT shouted(array(7, 8)) AS n").first().n == ["Seven!", "no 8!"]


def test_trailing_totals_equal_the_frames_summed_one_by_one(spark):
    chance = random.Random(8)
    rows = [(chance.choice([1, 1, 1, 2, None]), chance.randint(-60, 60), chance.choice([None, 0.5, 1.0, 4.5])) for _ in range(400)]
    table = spark.createDataFrame(rows, "k int, t long, v double")
    got = windows.trailing_totals(table, "k", "t", "v", 10)
    want = []
    for k, t, v in rows:
        frame = [x for j, s, x in rows if j == k and t - 10 <= s <= t and x is not None]
        want.append((k, t, v, len(frame), sum(frame)))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr((k, t, v, n, float(s))) for k, t, v, n, s in want)
    # No frame starts at a distance from the row, which would sum it anew for every row.
    plan = got._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in plan and "rangeframe, -" not in plan


def test_trailing_totals_send_few_rows_twice(spark):
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    rows = [(7, day(n), x, f"note {n}") for n in (0, 0, 29, 30, 31, 60, 61, 200) for x in (1.0, 2.0, None)]
    rows += [(None, day(3), 4.0, None), (8, day(3), None, "alone"), (8, dt.datetime(1969, 12, 31), 0.5, "early")]
    table = spark.createDataFrame(rows, "k int, at timestamp_ntz, v double, note string")
    got = windows.trailing_totals(table, "k", "at", "v", 30 * 86_400 * 1_000_000)
    want = []
    for k, t, v, note in rows:
        frame = [x for j, s, x, _ in rows if j == k and t - dt.timedelta(days=30) <= s <= t and x is not None]
        want.append((k, t, v, note, len(frame), float(sum(frame))))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert windows.trailing_totals(table.limit(0), "k", "at", "v", 10).collect() == []
    # Rows are written out as what enters and what leaves only once they have reached their task.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("explode([1,-1])") < plan.index("RepartitionByExpression")


def test_partition_stats_keep_null_groups_and_use_no_window(spark):
    table = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 5.0), (None, None), ("b", None)], "k string, v double")
    got = windows.partition_stats(table, "k", "v")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([
        ("a", 1.0, 2, 4.0, 2.0, 1.0, 3.0), ("a", 3.0, 2, 4.0, 2.0, 1.0, 3.0), (None, 5.0, 1, 5.0, 5.0, 5.0, 5.0),
        (None, None, 1, 5.0, 5.0, 5.0, 5.0), ("b", None, 0, None, None, None, None)], key=repr)
    assert "window" not in got._jdf.queryExecution().optimizedPlan().toString().lower()
