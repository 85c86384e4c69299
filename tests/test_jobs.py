"""Rules of the ready-made jobs, checked on small rows built here, including odd
rows (nulls, repeats, ties, placeholders)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions import generate, udfs
from tessera.plans import books, friends, heroes, prices, purchases, ratings, weather

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, source string"
READING_SCHEMA = ("station_id string, obs_day int, element string, value float, m_flag string, "
                  "q_flag string, s_flag string")
QUOTE_SCHEMA = ("batch_id bigint, ticker string, trade_date string, open string, high string, "
                "low string, close string, volume string, adj_close string")


def ts(day, sec=0):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=day, seconds=sec)


def readings(spark, rows):
    return spark.createDataFrame([(s, d, e, v, None, None, None) for s, d, e, v in rows], READING_SCHEMA)


def test_leaderboard_rounds_exactly_and_keeps_untitled_movies(spark):
    r = spark.createDataFrame([
        (1, 10, 4.5, ts(0), "web"), (2, 10, 4.0, ts(1), None), (3, 10, 4.0, ts(2), "ios"),
        (4, 20, None, ts(3), "web"), (5, 30, 0.5, ts(4), "web")], RATING_SCHEMA)
    t = spark.createDataFrame([(10, "Zed (1999)"), (10, "Alpha"), (30, None)], "movie_id bigint, title string")
    out = [tuple(x) for x in ratings.rating_leaderboard(r, t).collect()]
    assert out == [(10, "Alpha", 4.17, 12.5, 3), (30, None, 0.5, 0.5, 1), (20, None, None, None, 0)]


def test_first_rating_ties_and_stats(spark):
    r = spark.createDataFrame([
        (2, 1, 3.0, ts(0), "b"), (1, 1, None, ts(0), "a"), (1, 1, 2.0, ts(0), None), (9, 1, 5.0, ts(5), "x")],
        RATING_SCHEMA)
    row = ratings.movie_first_rating_stats(r).first()
    assert (row.first_user_id, row.first_rating) == (1, None)
    assert (row.rating_sum, row.rating_min, row.rating_max, row.rating_count) == (10.0, 2.0, 5.0, 3)


def test_user_rating_ranks_example(spark):
    r = spark.createDataFrame([(1, m, v, ts(m), "web") for m, v in [(1, 1.0), (2, 1.0), (3, 3.0)]], RATING_SCHEMA)
    got = [tuple(x) for x in ratings.user_rating_ranks(r).orderBy("movie_id")
           .select("row_number", "rank", "dense_rank", "percent_rank", "tile2").collect()]
    assert got == [(1, 1, 1, 0.0, 1), (2, 1, 1, 0.0, 1), (3, 3, 2, 1.0, 2)]


def test_trailing_frame_is_closed_and_crosses_buckets(spark):
    day = 86400
    rows = [(1, 7, 1.0, ts(0), "a"), (2, 7, 3.0, ts(30), "a"), (3, 7, 5.0, ts(30, 1), "a"),
            (4, 7, 2.0, ts(30), "a"), (5, 8, 4.0, ts(0), "a"), (6, 7, None, ts(29), "a")]
    r = spark.createDataFrame(rows, RATING_SCHEMA)
    out = {x.user_id: (x.trailing_count, x.trailing_avg) for x in ratings.trailing_movie_rating(r, 30).collect()}
    # The row at exactly 30 days later still sees the first rating; one second more does not.
    assert out[2] == (3, 2.0) and out[4] == (3, 2.0)
    assert out[3] == (3, (3.0 + 5.0 + 2.0) / 3)
    assert out[1] == (1, 1.0) and out[5] == (1, 4.0) and 6 not in out
    assert day == 86400


def test_raters_year_sets(spark):
    r = spark.createDataFrame([
        (1, 1, 1.0, dt.datetime(2020, 5, 1), "a"), (1, 2, None, dt.datetime(2021, 5, 1), "a"),
        (2, 1, 1.0, dt.datetime(2020, 5, 1), "a"), (2, 1, 1.0, dt.datetime(2020, 5, 1), "a"),
        (3, 1, 1.0, dt.datetime(2021, 12, 31, 23, 59, 59), "a")], RATING_SCHEMA)
    assert [x.user_id for x in ratings.raters_both_years(r).collect()] == [1]
    assert sorted(x.user_id for x in ratings.raters_first_year_only(r).collect()) == [2, 2]


def test_upsert_ratings_is_idempotent_and_keeps_the_latest(spark):
    r = spark.createDataFrame([
        (1, 1, 2.0, dt.datetime(2019, 1, 1), "web"), (1, 1, None, dt.datetime(2020, 1, 1), "ios"),
        (1, 1, 4.0, dt.datetime(2020, 1, 1), None), (2, 1, 1.0, dt.datetime(2019, 3, 1), "web"),
        (2, 1, 1.0, dt.datetime(2019, 3, 1), "web")], RATING_SCHEMA)
    first = ratings.upsert_ratings(spark, r, table="test_current_ratings").collect()
    again = ratings.upsert_ratings(spark, r, table="test_current_ratings").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    got = {(x.user_id, x.movie_id): (x.rating, x.source) for x in first}
    assert got == {(1, 1): (4.0, None), (2, 1): (1.0, "web")}
    # One commit per yearly batch gives the same table as the single-pass merge.
    stepwise = ratings.upsert_ratings(spark, r, table="test_current_ratings_steps", commit_each=True)
    assert sorted(map(tuple, stepwise.collect()), key=repr) == sorted(map(tuple, first), key=repr)


def test_genre_ratings_count_each_genre_once_per_movie(spark):
    r = spark.createDataFrame([(1, 1, 4.0, ts(0), "a"), (2, 2, 2.0, ts(0), "a"), (3, 3, 5.0, ts(0), "a")],
                              RATING_SCHEMA)
    t = spark.createDataFrame([(1, "A", "Drama|Comedy"), (1, "A2", "Drama"), (2, "B", "Drama"),
                               (3, "C", "(no genres listed)")], "movie_id bigint, title string, genres string")
    got = {x.genre: (x.num_ratings, x.avg_rating) for x in ratings.movie_genre_ratings(r, t).collect()}
    assert got == {"Drama": (2, 3.0), "Comedy": (1, 4.0)}


def test_station_temperatures_use_exact_codes(spark):
    df = readings(spark, [("S1", 20200101, "TMIN", -364.0), ("S1", 20200102, "tmin", -999.0),
                          ("S1", 20200103, " TMIN", -999.0), ("S1", 20200104, "TMIN", None),
                          ("S2", 20200101, "TMIN", 10.0), ("S1", 20200101, "TMAX", 250.0)])
    got = [tuple(x) for x in weather.station_min_temperature(df).collect()]
    assert got == [("S1", -33.52, "S1\t-33.52F"), ("S2", 33.8, "S2\t33.80F")]
    assert [tuple(x) for x in weather.station_max_temperature(df).collect()] == [("S1", 77.0, "S1\t77.00F")]


def test_daily_changes_and_moving_average_examples(spark):
    df = readings(spark, [("S", 20200100 + d, "TMAX", v) for d, v in [(1, 6.0), (2, 7.0), (3, 8.0), (4, 9.0)]]
                  + [("S", 20200104, "TMAX", 9.0)])
    got = [tuple(x) for x in weather.daily_temperature_changes(df).orderBy("obs_day")
           .select("prev_value", "next_value", "change").collect()]
    assert got == [(None, 7.0, None), (6.0, 8.0, 1.0), (7.0, 9.0, 1.0), (8.0, None, 1.0)]
    df2 = readings(spark, [("S", 20200100 + d, "TMAX", v) for d, v in [(1, 1.0), (2, 2.0), (3, 4.0), (4, 6.0)]])
    avg = [round(x.moving_avg, 6) for x in weather.temperature_moving_average(df2).orderBy("obs_day").collect()]
    assert avg == [1.5, round(7 / 3, 6), 4.0, 5.0]


def test_precipitation_totals_restart_each_year(spark):
    df = readings(spark, [("S", 20191231, "PRCP", 1.0), ("S", 20200101, "PRCP", 1.0),
                          ("S", 20200101, "PRCP", 2.0), ("S", 20200102, "PRCP", 1.0)])
    got = [tuple(x) for x in weather.cumulative_precipitation(df).orderBy("obs_day", "value")
           .select("year", "running_total", "remaining_total").collect()]
    assert got == [(2019, 1.0, 1.0), (2020, 1.0, 4.0), (2020, 3.0, 3.0), (2020, 4.0, 1.0)]


def test_element_grid_has_five_rows_per_station(spark):
    df = readings(spark, [("S", 1, "TMAX", 1.0), ("S", 2, "TMAX", None), ("S", 3, "tmax", 1.0)])
    got = {x.element: x.n_readings for x in weather.station_element_grid(df).collect()}
    assert got == {"TMAX": 2, "TMIN": 0, "PRCP": 0, "SNOW": 0, "SNWD": 0}


def test_custom_reduce_equals_plain_maximum(spark):
    df = readings(spark, [("S%d" % (i % 7), i, "TMAX", float((i * 37) % 101)) for i in range(400)])
    custom = {x.station_id: x.max_value for x in weather.hottest_reading_by_custom_reduce(df.repartition(5)).collect()}
    plain = {x.station_id: x.m for x in df.groupBy("station_id").agg(F.max("value").alias("m")).collect()}
    assert custom == plain


def test_word_counts_keep_empty_tokens(spark):
    lines = spark.createDataFrame([(1, "Café's CAFÉ"), (2, ""), (3, " ")], "line_id bigint, line string")
    got = {x.word: x["count"] for x in books.word_frequencies(lines).collect()}
    assert got == {"café": 2, "s": 1, "": 3}
    ascii_counts = {x.word: x["count"] for x in books.word_count_ascii(lines).collect()}
    assert ascii_counts == {"caf": 2, "s": 1, "": 4}


def test_token_function_law(spark):
    lines = spark.createDataFrame([(1, "Ab, ab! ÉTÉ_x 2"), (2, ""), (3, "x  y")], "line_id bigint, line string")
    by_fn = {x.token: x.n for x in books.tokens_by_function(lines).groupBy("token")
             .agg(F.count("*").alias("n")).collect()}
    builtin = {x.word: x["count"] for x in books.word_frequencies(lines).collect()}
    assert by_fn == builtin


def test_lines_containing_is_case_sensitive(spark):
    lines = spark.createDataFrame([(1, "The end"), (2, "other"), (3, "bathe")], "line_id bigint, line string")
    assert sorted(x.line_id for x in books.lines_containing(lines, "the").collect()) == [2, 3]


def test_hero_degrees_ignore_blank_runs(spark):
    links = spark.createDataFrame([(1, "5 1 2 2 "), (2, "5  7"), (3, "6"), (4, "  8 9")], "line_id bigint, line string")
    names = spark.createDataFrame([(5, "FIVE"), (6, '"SIX/ALIAS"'), (9, "NINE")], "hero_id bigint, hero_name string")
    deg = {x.hero_id: x.degree for x in heroes.hero_degrees(links).collect()}
    assert deg == {5: 4, 6: 0, 8: 1}
    assert [tuple(x) for x in heroes.most_connected_hero(links, names).collect()] == [(5, "FIVE", 4)]
    assert heroes.least_connected_heroes(links, names, 1).count() == 0
    co = {x.hero_id: (x.names, x.line_ids) for x in heroes.hero_cogroup(names, links).collect()}
    assert co[5] == (["FIVE"], [1, 2]) and co[9] == (["NINE"], []) and co[8] == ([], [4])


def test_hero_name_parts_example(spark):
    names = spark.createDataFrame([(1, '""ZOR/KAVA""'), (2, "PLAIN NAME"), (3, ' A / B/C ')],
                                  "hero_id bigint, hero_name string")
    got = {x.hero_id: (x.primary_name, x.alias) for x in heroes.hero_name_parts(names).collect()}
    assert got == {1: ("ZOR", "KAVA"), 2: ("PLAIN NAME", None), 3: ("A", "B/C")}


def test_age_bands(spark):
    people = spark.createDataFrame([(i, "n", a, 1) for i, a in enumerate([5, 13, 19, 20, 69, 70, None])],
                                   "person_id bigint, name string, age int, num_friends int")
    got = [x.band for x in friends.age_band_labels(people).orderBy("person_id").collect()]
    assert got == ["under 13", "13-19", "13-19", "20-29", "60-69", "70+", "unknown"]


def test_profiles_to_json_leaves_out_nulls(spark):
    # A made-up profile with a quote, a backslash and a non-ASCII letter.
    people = spark.createDataFrame([(10, 'Zoë "Z" \\', None, 3)], "person_id bigint, name string, age int, num_friends int")
    assert friends.profiles_to_json(people).first().json == '{"person_id":10,"name":"Zoë \\"Z\\" \\\\","num_friends":3}'


def test_spend_uses_exact_cents(spark):
    p = spark.createDataFrame([(1, 1, 0.1), (1, 2, 0.2), (1, 3, -0.3), (2, 1, None), (3, 1, 19.99)],
                              "cust_id bigint, item_id bigint, amount_spent float")
    got = [(x.cust_id, str(x.total_spent)) for x in purchases.customer_spend(p).collect()]
    assert got == [(2, "None"), (1, "0.00"), (3, "19.99")]
    assert [x.cust_id for x in purchases.customer_spend(p, cust_id=3).collect()] == [3]
    top = [tuple(x) for x in purchases.top_spenders(p, 2).select("position", "cust_id").collect()]
    assert top == [(1, 3), (2, 1)]
    s = purchases.spend_summary(p).first()
    assert (s.n_rows, s.n_amounts, str(s.total_amount), str(s.min_amount)) == (5, 4, "19.99", "-0.30")


def test_join_sum_filter_law(spark):
    p = spark.createDataFrame([(1, k, 1.0) for k in list(range(0, 12)) + [1, 5000]],
                              "cust_id bigint, item_id bigint, amount_spent float")
    assert purchases.join_sum_filter(spark, p, 10).count() == 0
    kept = sorted(x.key for x in purchases.join_sum_filter(spark, p, 3).collect())
    assert kept == [1, 1, 2, 4, 5, 7, 8, 10, 11]


def test_typed_quotes_and_strict_mode(spark):
    q = spark.createDataFrame([(1, "T", "2020-02-30", "1.5", "null", "", "-", " ", "12"),
                               (1, "T", "7/5/2004", "2", "3", "1", "2", "10", "1"),
                               (1, "T", "2020-03-02", "2", "3", "1", "2", "10.5", "1")], QUOTE_SCHEMA)
    got = [tuple(x) for x in prices.typed_quotes(q).collect()]
    assert got[0] == (1, "T", None, 1.5, None, None, None, None, 12.0)
    assert got[1][2] is None and got[2][2] == dt.date(2020, 3, 2) and got[2][7] is None
    with pytest.raises(Exception):
        prices.typed_quotes(q, strict=True).collect()
    ok = spark.createDataFrame([(1, "T", "2020-03-02", "2", "3", "1", "", "10", "1")], QUOTE_SCHEMA)
    assert prices.typed_quotes(ok, strict=True).first().close is None


def test_screen_prices_strict_bounds(spark):
    q = spark.createDataFrame([(1, "T", "d", o, "1", "1", c, "1", "1") for o, c in
                               [("100", "150"), ("100.01", "199.99"), ("150", "200"), ("-", "150"), ("150", " ")]],
                              QUOTE_SCHEMA)
    assert [(x.open, x.close) for x in prices.screen_prices(q).collect()] == [(100.01, 199.99)]
    assert prices.screen_prices(q, min_open=None).count() == 3


def test_price_load_rules(spark):
    q = spark.createDataFrame([
        (1, "T", "2020-01-02", "10", "11", "9", "10.5", "100", "10.5"),
        (2, "T", "2020-01-02", "10", "11", "9", "10.7", "120", "10.7"),
        (2, "T", "2020-01-02", "10", "11", "9", "10.6", "120", "10.6"),
        (3, "T", "2020-01-02", "10.1", "11", "9", "10.6", "90", "10.6"),
        (3, "T", "1/2/2020", "10", "11", "9", "10.6", "90", "10.6")], QUOTE_SCHEMA)
    table = prices.load_prices(spark, q, table="test_prices", quarantine="test_prices_bad")
    got = sorted((x.open, x.close) for x in table.collect())
    assert got == [("10", "10.7"), ("10.1", "10.6")]
    # Loading an old file again changes nothing.
    again = prices.load_prices(spark, q.filter("batch_id = 1"), table="test_prices",
                               quarantine="test_prices_bad")
    assert sorted((x.open, x.close) for x in again.collect()) == got
    assert spark.table("test_prices_bad").count() == 1
    assert sorted(map(tuple, prices.current_prices(q).collect())) == sorted(map(tuple, table.collect()))


def test_generators_are_reproducible_and_bounded(spark):
    a = generate.gen_employees(spark, 500, 7)
    b = generate.gen_employees(spark, 500, 7).repartition(3)
    assert a.exceptAll(b).count() == 0
    stats = a.agg(F.min("depid"), F.max("depid"), F.min("salary"), F.max("salary"),
                  F.min(F.length("empname")), F.max(F.length("empname"))).first()
    assert stats[0] >= 1 and stats[1] <= 10 and stats[2] >= 10000 and stats[3] <= 1000000
    assert stats[4] == stats[5] == 18
    assert a.filter(~F.col("empname").rlike("^[A-Za-z]{7} [A-Za-z]{10}$")).count() == 0
    cols = generate.gen_random_columns(spark, 2000, 3, int_lo=-2, int_hi=2, real_lo=0.0, real_hi=1.0, size=3)
    s = cols.agg(F.min("int_value"), F.max("int_value"), F.min("real_value"), F.max("real_value"),
                 F.min("ts_value"), F.max("ts_value")).first()
    assert (s[0], s[1]) == (-2, 2) and 0.0 <= s[2] and s[3] < 1.0
    assert s[4] >= dt.datetime(2000, 1, 1) and s[5] < dt.datetime(2050, 1, 1)
    wide = spark.range(1000).select(generate.gen_integer(F.col("id"), "w", 1, -generate.INT64_MAX,
                                                         generate.INT64_MAX).alias("v"))
    assert wide.filter(F.col("v").isNull()).count() == 0
    deps = generate.gen_departments(spark, 300, 7)
    assert deps.agg(F.min("locationid"), F.max("locationid")).first() == (1, 50)
    cust = generate.gen_customers(spark, 50, 7).first()
    assert 1 <= cust.id <= 9999999 and len(cust.email) == 20 and "@" not in cust.email


def test_insert_statements_quote_by_type(spark):
    df = spark.createDataFrame([(4, "TRANDLAPLE"), (5, "O'NEIL \"X\""), (6, None)], "hero_id bigint, hero_name string")
    got = [x.statement for x in generate.render_inserts(df, "nitro", "hero_names").collect()]
    assert got[0] == 'INSERT INTO "nitro"."hero_names"(hero_id, hero_name) VALUES (4, \'TRANDLAPLE\');'
    assert got[1].endswith("VALUES (5, 'O''NEIL \"X\"');") and got[2].endswith("VALUES (6, NULL);")


def test_udf_wrappers_agree_with_builtins(spark):
    df = spark.createDataFrame([("a b c",), ("x",)], "s string")
    count_words = udfs.scalar_udf(lambda s: len(s.split(" ")), "int")
    got = [tuple(x) for x in df.select(count_words("s"), F.size(F.split("s", " "))).collect()]
    assert all(a == b for a, b in got)
    names = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    lookup = udfs.broadcast_udf(spark, lambda table, k: table.get(k), {1: "one", 2: "two"})
    via_udf = [x[0] for x in names.orderBy("k").select(lookup("k")).collect()]
    dim = spark.createDataFrame([(1, "one"), (2, "two")], "k int, v string")
    via_join = [x.v for x in names.join(dim, "k", "left").orderBy("k").collect()]
    assert via_udf == via_join
    udfs.register_udf(spark, "square_it", lambda x: x * x, "int")
    assert spark.sql("SELECT square_it(7) AS v").first().v == 49
    exploded = udfs.flat_map(df, "s", lambda s: s.split(" "), keep=["s"])
    native = df.select("s", F.posexplode(F.split("s", " ")).alias("position", "value"))
    assert exploded.exceptAll(native).count() == 0 and exploded.count() == 4


def test_link_pairs_sum_to_degrees(spark):
    links = spark.createDataFrame([(1, "5 1 2 2 "), (2, "5  7"), (3, "6"), (4, "x 1")], "line_id bigint, line string")
    pairs = {(r.hero_id, r.neighbour_id): r.links for r in heroes.hero_link_pairs(links).collect()}
    assert pairs == {(5, 1): 1, (5, 2): 2, (5, 7): 1}
    degrees = {r.hero_id: r.degree for r in heroes.hero_degrees(links).collect()}
    summed = {}
    for (h, _), n in pairs.items():
        summed[h] = summed.get(h, 0) + n
    assert all(summed.get(h, 0) == d for h, d in degrees.items())


def test_item_affinity_ranks_items_per_customer(spark):
    p = spark.createDataFrame([(7, i, 1.0) for i in [1, 2, 2, 3, 3, 3, 4, 4, 4]] + [(8, 9, None)],
                              "cust_id bigint, item_id bigint, amount_spent float")
    got = [tuple(r) for r in purchases.customer_item_affinity(p).orderBy("cust_id", "item_rank").collect()]
    assert got == [(7, 1, 3, 3), (7, 2, 4, 3), (7, 3, 2, 2), (8, 1, 9, 1)]


def test_negative_zero_is_one_reading(spark):
    df = readings(spark, [("S", 20200101, "TMAX", -0.0), ("S", 20200101, "TMAX", 0.0), ("S", 20200102, "TMAX", 5.0)])
    got = [tuple(x) for x in weather.daily_temperature_changes(df).orderBy("obs_day")
           .select("obs_day", "prev_value", "next_value").collect()]
    assert got == [(20200101, None, 5.0), (20200102, 0.0, None)]


def test_neighbours_reach_over_months_and_repeats_collapse(spark):
    rows = [("S", 20200131, "TMAX", 1.0), ("S", 20200201, "TMAX", 2.0), ("S", 20200201, "TMAX", 3.0),
            ("S", 20211115, "TMAX", 4.0), (None, 20200131, "TMAX", 5.0), (None, 20200301, "TMAX", 6.0), ("S", 20200210, "tmax", 9.0)]
    df = readings(spark, rows * 2)
    got = [tuple(x) for x in weather.daily_temperature_changes(df).orderBy("value").select("value", "prev_value", "next_value").collect()]
    assert got == [(1.0, None, 2.0), (2.0, 1.0, 3.0), (3.0, 2.0, 4.0), (4.0, 3.0, None), (5.0, None, 6.0), (6.0, 5.0, None)]
    assert weather.daily_temperature_changes(df.limit(0)).collect() == []


def test_cli_runs_jobs_by_name(spark):
    import os
    import tempfile

    from tessera.cli import run
    from tests.support import sf_dir
    lines = run(spark, "station_min_temperature", sf_dir("sf0.01"), rows=3)
    assert len(lines) == 3 and all(line.endswith("F") and "\t" in line for line in lines)
    out = os.path.join(tempfile.mkdtemp(prefix="tessera-cli-"), "ages")
    assert run(spark, "average_friends_by_age", sf_dir("sf0.01"), output=out, fmt="csv") == []
    assert spark.read.option("header", "true").csv(out).count() > 0


def test_strict_casts_fail_without_ansi(spark):
    from tessera.operators import relational
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([("1",), ("x",)], "v string")
        assert [r.v for r in relational.cast_columns(df, {"v": "int"}).collect()] == [1, None]
        with pytest.raises(Exception):
            relational.cast_columns(df, {"v": "int"}, strict=True).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_price_load_rerun_after_a_stop_ends_with_the_same_table(spark, monkeypatch):
    import tessera.plans.prices as price_module
    q = spark.createDataFrame([
        (b, t, f"2020-0{1 + b % 3}-0{1 + b % 5}", str(10 + b % 2), "11", "9", str(10 + b / 10), "100", "10")
        for b in range(1, 9) for t in ("T", "U")], QUOTE_SCHEMA)
    real = price_module.upsert
    calls = {"n": 0}

    def stop_midway(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("simulated stop in the middle of the load")
        return real(*args, **kwargs)

    monkeypatch.setattr(price_module, "upsert", stop_midway)
    with pytest.raises(RuntimeError):
        prices.load_prices(spark, q, table="rerun_prices", quarantine="rerun_bad", files_per_commit=2)
    monkeypatch.setattr(price_module, "upsert", real)
    table = prices.load_prices(spark, q, table="rerun_prices", quarantine="rerun_bad", files_per_commit=2)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, prices.current_prices(q).collect()))


def test_rating_streaks_find_the_longest_run(spark):
    days = [(1, dt.datetime(2020, 1, d, h)) for d, h in [(1, 1), (1, 5), (2, 0), (3, 9), (7, 1), (8, 1), (9, 1)]]
    days += [(2, dt.datetime(2020, 12, 31)), (2, dt.datetime(2021, 1, 1)), (2, dt.datetime(2021, 3, 1))]
    r = spark.createDataFrame([(u, 1, 1.0, t, "web") for u, t in days], RATING_SCHEMA)
    got = {x.user_id: (x.longest_streak, x.streak_start, x.rating_days) for x in ratings.rating_streaks(r).collect()}
    assert got == {1: (3, dt.date(2020, 1, 1), 6), 2: (2, dt.date(2020, 12, 31), 3)}


def test_rating_streaks_sort_their_days_once(spark):
    days = [(1, None), (1, dt.datetime(2020, 1, 1)), (1, dt.datetime(2020, 1, 2)), (2, None), (2, None)]
    r = spark.createDataFrame([(u, 1, 1.0, t, "web") for u, t in days], RATING_SCHEMA)
    found = ratings.rating_streaks(r)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count(" Sort [") == 1
    assert sorted(map(tuple, found.collect())) == [(1, 2, dt.date(2020, 1, 1), dt.date(2020, 1, 2), 3),
                                                   (2, 1, None, None, 1)]


def test_release_year_ratings_parse_title_years(spark):
    r = spark.createDataFrame([(1, m, v, ts(0), "web") for m, v in [(1, 4.0), (1, 2.0), (2, 5.0), (3, None), (4, 1.0)]],
                              RATING_SCHEMA)
    t = spark.createDataFrame([(1, "Alpha (1999) "), (1, "Zeta (2001)"), (2, "Beta (1999)"), (3, "Gamma, The")],
                              "movie_id bigint, title string")
    got = {x.release_year: (x.n_movies, x.num_ratings, x.avg_rating) for x in ratings.release_year_ratings(r, t).collect()}
    assert got == {1999: (2, 3, 11.0 / 3), None: (2, 1, 1.0)}


def test_an_old_rating_batch_applied_again_changes_nothing(spark):
    rows = [(1, 1, 3.0, "2019-05-01", "a"), (1, 1, 4.0, "2020-05-01", "a"), (1, 1, None, "2020-05-01", "b"),
            (2, 1, 2.0, "2019-01-01", None), (2, 1, 2.0, "2019-01-01", "c")]
    log = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, at string, source string")
    log = log.withColumn("rated_at", F.col("at").cast("timestamp_ntz")).drop("at")
    old, new = log.where("year(rated_at) = 2019"), log.where("year(rated_at) = 2020")
    for batch in (new, old, new, old):
        got = ratings.upsert_ratings(spark, batch, table="test_ratings_any_order", buckets=2)
    assert sorted((r.user_id, r.rating, r.source) for r in got.collect()) == [(1, 4.0, "a"), (2, 2.0, "c")]
