"""Physical plan checks: filters and column pruning reach the Parquet scan,
small sides are broadcast, top-k avoids a full sort, built-in jobs never call
Python, and no job plans a cartesian product."""

import os

import pytest

from tessera.plans import books, heroes, purchases, ratings, weather
from tessera.sources.tables import load
from tests.support import data_root

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data():
    return os.path.join(data_root(), "sf0.01")


def test_filters_reach_the_scan(spark, data):
    p = plan(books.lines_containing(load(spark, data, "book_lines"), "the"))
    assert "StringContains(line,the)" in p
    p = plan(purchases.customer_spend(load(spark, data, "purchases"), cust_id=7))
    assert "EqualTo(cust_id,7)" in p
    p = plan(weather.station_min_temperature(load(spark, data, "station_readings")))
    assert "EqualTo(element,TMIN)" in p


def test_scans_read_only_needed_columns(spark, data):
    p = plan(ratings.rating_leaderboard(load(spark, data, "ratings_log"), load(spark, data, "movie_titles")))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in p
    p = plan(heroes.hero_degrees(load(spark, data, "hero_links")))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in p or "ReadSchema: struct<line:string>" in p


def test_lookup_side_is_broadcast(spark, data):
    df = ratings.rating_titles_lookup(load(spark, data, "ratings_log"), load(spark, data, "movie_titles"))
    df.collect()
    assert "BroadcastHashJoin" in plan(df)


def test_top_k_avoids_a_full_sort(spark, data):
    for df in (purchases.top_spenders(load(spark, data, "purchases")),
               purchases.largest_purchase(load(spark, data, "purchases")),
               heroes.most_connected_hero(load(spark, data, "hero_links"), load(spark, data, "hero_names"))):
        assert "TakeOrderedAndProject" in plan(df)


def test_built_in_jobs_stay_in_the_jvm(spark, data):
    jobs = [ratings.rating_leaderboard_job, ratings.user_rating_ranks_job,
            ratings.trailing_month_movie_rating_job, weather.daily_temperature_changes_job,
            weather.station_element_grid_job, books.word_frequencies_job, heroes.hero_cogroup_job,
            purchases.spend_summary_job]
    for job in jobs:
        p = plan(job(spark, data))
        assert not any(node in p for node in PYTHON_NODES), job.__name__


def test_no_cartesian_products(spark, data):
    for job in (weather.station_element_grid_job, purchases.join_sum_filter_job,
                ratings.movie_genre_ratings_job):
        p = plan(job(spark, data))
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_trailing_window_is_split_by_time_bucket(spark, data):
    p = plan(ratings.trailing_month_movie_rating_job(spark, data))
    assert "Window" in p and "bucket" in p


def test_daily_readings_are_shuffled_once_for_repeats_and_neighbours(spark, data):
    p = plan(weather.daily_temperature_changes_job(spark, data))
    # By station and month, once for either half of the result, and a month's edges by station.
    assert p.count("Exchange hashpartitioning(station_id") == 3
    assert p.count("ENSURE_REQUIREMENTS") == 1
