"""Movie rating analytics over a rating event log and a movie title table.

Inputs: ``ratings_log`` (user_id, movie_id, rating, rated_at, source), which
grows with volume and may hold a hot movie with a tenth of all rows, and
``movie_titles`` (movie_id, title, genres), a lookup table of bounded size that
can hold several rows per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.scalars import exact_mean, strip_non_ascii
from tessera.operators.aggregates import count_by_value
from tessera.operators.joins import lookup, one_row_per_key
from tessera.operators.relational import run_sql, sample
from tessera.operators.windows import chunked_sequence, trailing_totals
from tessera.session import scratch_path
from tessera.sources.catalog import create_keyed_table, upsert_batches, upsert_in_sequence
from tessera.sources.clustered import read_clustered, write_clustered
from tessera.sources.tables import folder_tag, load

RATINGS = "ratings_log"
TITLES = "movie_titles"
RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "source"]


def _year_window(year: int) -> F.Column:
    """rated_at within one calendar year, written as a range on the raw column so
    the Parquet reader can skip row groups by their statistics."""
    lo = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (F.col("rated_at") >= lo) & (F.col("rated_at") < hi)


# ---------------------------------------------------------------- leaderboard

def rating_leaderboard(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Per movie: mean and total rating rounded to 2 decimals (half away from zero,
    from the exact decimal value), the count of non-null ratings, and the title.

    Plan: partial + final hash aggregate on movie_id (the hot movie is reduced in
    every task before the shuffle), then a left join with the title table reduced
    to one row per id, which adaptive execution broadcasts when its measured size
    is under the broadcast threshold."""
    stats = ratings.groupBy("movie_id").agg(
        F.count("rating").alias("num_ratings"),
        F.sum(F.col("rating").cast("decimal(10,6)")).alias("_total"))
    board = stats.select(
        "movie_id",
        exact_mean("_total", "num_ratings", 2).alias("avg_rating"),
        F.round("_total", 2).cast("double").alias("total_rating"),
        "num_ratings")
    return (lookup(board, titles, "movie_id", "title")
            .select("movie_id", "title", "avg_rating", "total_rating", "num_ratings")
            .orderBy(F.col("num_ratings").desc(), F.col("avg_rating").desc_nulls_last(),
                     F.col("movie_id").asc()))


def rating_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_leaderboard(load(spark, data_dir, RATINGS), load(spark, data_dir, TITLES))


RATING_LEADERBOARD_SQL = """
WITH stats AS (
  SELECT movie_id, count(rating) AS n,
         sum(CAST(rating AS DECIMAL(10,6))) AS total
  FROM ratings_log GROUP BY movie_id),
t AS (SELECT movie_id, min(title) AS title FROM movie_titles GROUP BY movie_id)
SELECT s.movie_id, t.title,
       CASE WHEN n > 0 THEN sign(total) * ((2 * abs(CAST(total * 1000000 AS HUGEINT)) + n * 10000)
            // (2 * n * 10000)) / 100.0 END AS avg_rating,
       CAST(round(total, 2) AS DOUBLE) AS total_rating,
       n AS num_ratings
FROM stats s LEFT JOIN t ON s.movie_id = t.movie_id
ORDER BY num_ratings DESC, avg_rating DESC NULLS LAST, s.movie_id
"""


# ---------------------------------------------------------------- cleaning

def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """One copy of each exactly repeated row (null matches null).  Duplicates are
    dropped map-side before the shuffle on the full row."""
    return ratings.select(*RATING_COLUMNS).distinct()


def dedupe_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_ratings(load(spark, data_dir, RATINGS))


DEDUPE_RATINGS_SQL = "SELECT DISTINCT user_id, movie_id, rating, rated_at, source FROM ratings_log"


# ---------------------------------------------------------------- first row + stats

def movie_first_rating_stats(ratings: DataFrame) -> DataFrame:
    """Each movie's earliest rating row (ties: smaller user_id, rating, source,
    nulls first) with whole-movie statistics of the rating.

    Hash aggregation only touches the full table: one pass gives the statistics
    and the earliest instant per movie; the rows at that instant are picked out by
    a join with that per-movie table (one row per movie, broadcast when small), and
    only those few candidate rows are ordered to break ties.  No window and no
    sort of the whole table, so the hot movie is never handled by one task."""
    stats = ratings.groupBy("movie_id").agg(
        F.min("rated_at").alias("_t0"),
        F.sum("rating").alias("rating_sum"), F.avg("rating").alias("rating_avg"),
        F.min("rating").alias("rating_min"), F.max("rating").alias("rating_max"),
        F.count("rating").alias("rating_count"))
    r = ratings.select("movie_id", "rated_at", "user_id", "rating", "source").alias("r")
    t = stats.select("movie_id", "_t0").alias("t")
    at_first = r.join(t, (F.col("r.movie_id") == F.col("t.movie_id")) & (F.col("r.rated_at") == F.col("t._t0")))
    first = at_first.groupBy(F.col("r.movie_id").alias("movie_id")).agg(
        F.min(F.struct(F.col("r.user_id").alias("user_id"), F.col("r.rating").alias("rating"),
                       F.col("r.source").alias("source"))).alias("_first"))
    return stats.join(first, "movie_id").select(
        "movie_id",
        F.col("_first.user_id").alias("first_user_id"),
        F.col("_t0").alias("first_rated_at"),
        F.col("_first.rating").alias("first_rating"),
        "rating_sum", "rating_avg", "rating_min", "rating_max", "rating_count")


def movie_first_rating_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_first_rating_stats(load(spark, data_dir, RATINGS))


MOVIE_FIRST_RATING_STATS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id
      ORDER BY rated_at, user_id, rating NULLS FIRST, source NULLS FIRST) AS rn
  FROM ratings_log),
stats AS (
  SELECT movie_id, sum(rating) AS rating_sum, avg(rating) AS rating_avg,
         min(rating) AS rating_min, max(rating) AS rating_max, count(rating) AS rating_count
  FROM ratings_log GROUP BY movie_id)
SELECT r.movie_id, r.user_id AS first_user_id, r.rated_at AS first_rated_at,
       r.rating AS first_rating, s.rating_sum, s.rating_avg, s.rating_min, s.rating_max,
       s.rating_count
FROM ranked r JOIN stats s ON r.movie_id = s.movie_id WHERE r.rn = 1
"""


# ---------------------------------------------------------------- ranking windows

def _rank_columns(info: DataFrame, keys) -> DataFrame:
    """Per (user, rating, year) chunk: the user's row count, the number of the
    user's rows with a smaller rating, and the dense rank of the rating."""
    by_user = Window.partitionBy(*keys.group)
    by_rating = Window.partitionBy(*keys.group).orderBy(*keys.chunk_sort(0))
    upto = by_rating.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy(*keys.group, *keys.chunk(0))
    return info.select(
        "*",
        F.sum("_n").over(by_user).alias("_user_rows"),
        (F.sum("_n").over(upto) - F.sum("_n").over(same)).alias("_below"),
        F.dense_rank().over(by_rating).alias("_dense"))


def user_rating_ranks(ratings: DataFrame) -> DataFrame:
    """Row number, rank, dense rank, percent rank and two-bucket tile of each
    rating within its user, ordered by rating (nulls first).  Ranks use the rating
    alone; row number and tile break ties by rated_at, movie_id and source.

    Skew-proof: rows are numbered per (user, rating, year) chunk and offset by the
    rows of the user's earlier chunks, so a user with a large share of all rows is
    spread over many tasks.  Ranks come from per-chunk counts: rank is one plus
    the number of the user's rows with a smaller rating."""
    r = ratings.select("user_id", "movie_id", "rating", "rated_at", "source")
    seq = chunked_sequence(r, "user_id", ["rating", "rated_at", "movie_id", "source"],
                           [F.col("rating"), F.year("rated_at")],
                           per_chunk=_rank_columns)
    n = F.col("_user_rows")
    rank = F.col("_below") + 1
    return seq.select(
        "user_id", "movie_id", "rating", "rated_at", "row_number",
        rank.cast("int").alias("rank"), F.col("_dense").cast("int").alias("dense_rank"),
        F.when(n > 1, F.col("_below") / (n - 1)).otherwise(F.lit(0.0)).alias("percent_rank"),
        F.when(F.col("row_number") <= F.ceil(n / 2), F.lit(1)).otherwise(F.lit(2)).cast("int").alias("tile2"))


def user_rating_ranks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_rating_ranks(load(spark, data_dir, RATINGS))


# Row numbers and tiles of identical rows may swap, so this check covers the
# columns that do not depend on how ties are broken.
USER_RATING_RANKS_SQL = """
SELECT user_id, movie_id, rating, rated_at,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating NULLS FIRST, rated_at, movie_id,
       source NULLS FIRST) AS INTEGER) AS row_number,
  CAST(rank() OVER (PARTITION BY user_id ORDER BY rating NULLS FIRST) AS INTEGER) AS rank,
  CAST(dense_rank() OVER (PARTITION BY user_id ORDER BY rating NULLS FIRST) AS INTEGER) AS dense_rank,
  percent_rank() OVER (PARTITION BY user_id ORDER BY rating NULLS FIRST) AS percent_rank,
  CAST(ntile(2) OVER (PARTITION BY user_id ORDER BY rating NULLS FIRST, rated_at, movie_id,
       source NULLS FIRST) AS INTEGER) AS tile2
FROM ratings_log
"""


def trailing_movie_rating(ratings: DataFrame, days: int = 30) -> DataFrame:
    """For every non-null rating, count and mean of the same movie's ratings whose
    rated_at lies in [rated_at - days, rated_at] (both ends included).

    Ratings enter and leave a running total (``trailing_totals``), so a busy month of a hot
    movie costs no more per rating than a quiet one, and the movie spreads over its months."""
    r = ratings.filter(F.col("rating").isNotNull()).select("user_id", "movie_id", "rated_at", "rating")
    framed = trailing_totals(r, "movie_id", "rated_at", "rating", int(days) * 86_400 * 1_000_000)
    return framed.select("user_id", "movie_id", "rated_at", "rating", "trailing_count",
                         (F.col("trailing_sum") / F.col("trailing_count")).alias("trailing_avg"))


def trailing_month_movie_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trailing_movie_rating(load(spark, data_dir, RATINGS), 30)


TRAILING_MONTH_MOVIE_RATING_SQL = """
SELECT user_id, movie_id, rated_at, rating,
  count(rating) OVER w AS trailing_count,
  sum(rating) OVER w / count(rating) OVER w AS trailing_avg
FROM ratings_log WHERE rating IS NOT NULL
WINDOW w AS (PARTITION BY movie_id ORDER BY rated_at
             RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW)
"""


def recent_high_ratings_rank(spark: SparkSession, ratings: DataFrame,
                             min_rating: float = 4.0) -> DataFrame:
    """SQL rank of each user's ratings of at least ``min_rating``, newest first;
    the WHERE clause filters before ranking (and is pushed to the scan).

    Written so that a user with a large share of rows is spread over tasks: RANK()
    runs per (user, year), newest year first, and is offset by the number of the
    user's kept rows in later years, taken from a small per-(user, year) count.
    Rows at the same instant share a rank and the next rank skips, exactly as a
    per-user RANK() would give."""
    query = f"""
        WITH kept AS (
          SELECT user_id, movie_id, rated_at, rating, year(rated_at) AS y
          FROM {{r}} WHERE rating >= {float(min_rating)!r}),
        per_year AS (SELECT user_id, y, count(*) AS n FROM kept GROUP BY user_id, y),
        later AS (
          SELECT user_id, y,
                 coalesce(sum(n) OVER (PARTITION BY user_id ORDER BY y DESC
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
          FROM per_year)
        SELECT k.user_id, k.movie_id, k.rated_at, k.rating,
               CAST(l.before + RANK() OVER (PARTITION BY k.user_id, k.y ORDER BY k.rated_at DESC) AS INT) AS rn
        FROM kept k JOIN later l ON k.user_id = l.user_id AND k.y = l.y"""
    return run_sql(spark, query, r=ratings)


def recent_high_ratings_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_high_ratings_rank(spark, load(spark, data_dir, RATINGS))


RECENT_HIGH_RATINGS_RANK_SQL = """
SELECT user_id, movie_id, rated_at, rating,
  CAST(rank() OVER (PARTITION BY user_id ORDER BY rated_at DESC) AS INTEGER) AS rn
FROM ratings_log WHERE rating >= 4.0
"""


# ---------------------------------------------------------------- lookups and joins

def rating_titles_lookup(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Every rating row with its movie's title (smallest non-null title when an id
    has several rows; null on a miss); rows never multiply."""
    return lookup(ratings.select("user_id", "movie_id", "rating", "rated_at"),
                  titles, "movie_id", "title").select(
        "user_id", "movie_id", "rating", "rated_at", "title")


def rating_titles_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_titles_lookup(load(spark, data_dir, RATINGS), load(spark, data_dir, TITLES))


RATING_TITLES_LOOKUP_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, t.title
FROM ratings_log r LEFT JOIN (SELECT movie_id, min(title) AS title FROM movie_titles
                              GROUP BY movie_id) t ON r.movie_id = t.movie_id
"""


def movie_rating_counts_all(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Every catalogued movie with its number of rating rows (0 when none).  The
    ratings are counted per movie before the join, so only one row per movie
    crosses the join."""
    ids = titles.select("movie_id").distinct()
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("num_ratings"))
    return ids.join(counts, "movie_id", "left").select(
        "movie_id", F.coalesce("num_ratings", F.lit(0).cast("long")).alias("num_ratings"))


def movie_rating_counts_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_counts_all(load(spark, data_dir, RATINGS), load(spark, data_dir, TITLES))


MOVIE_RATING_COUNTS_ALL_SQL = """
SELECT t.movie_id, coalesce(c.n, 0) AS num_ratings
FROM (SELECT DISTINCT movie_id FROM movie_titles) t
LEFT JOIN (SELECT movie_id, count(*) AS n FROM ratings_log GROUP BY movie_id) c
  ON t.movie_id = c.movie_id
"""


def orphan_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Rating rows whose movie has no title row, duplicates kept (anti join against
    the distinct title ids)."""
    ids = titles.select("movie_id").distinct()
    return ratings.join(ids, "movie_id", "left_anti").select(*RATING_COLUMNS)


def orphan_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_ratings(load(spark, data_dir, RATINGS), load(spark, data_dir, TITLES))


ORPHAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, source FROM ratings_log r
WHERE NOT EXISTS (SELECT 1 FROM movie_titles t WHERE t.movie_id = r.movie_id)
"""


def movie_genre_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Number and mean of ratings per genre.  Ratings are first reduced to one
    (count, sum) row per movie, then joined to the distinct (movie, genre) pairs,
    so the join and the genre aggregation only see one row per movie and genre."""
    genres = (titles.select("movie_id", F.explode(F.split("genres", r"\|", -1)).alias("genre"))
              .filter(F.col("genre") != "(no genres listed)").distinct())
    per_movie = (ratings.filter(F.col("rating").isNotNull()).groupBy("movie_id")
                 .agg(F.count("rating").alias("_n"), F.sum("rating").alias("_s")))
    return (genres.join(per_movie, "movie_id").groupBy("genre")
            .agg(F.sum("_n").alias("num_ratings"), F.sum("_s").alias("_s"))
            .select("genre", "num_ratings", (F.col("_s") / F.col("num_ratings")).alias("avg_rating")))


def movie_genre_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_genre_ratings(load(spark, data_dir, RATINGS), load(spark, data_dir, TITLES))


MOVIE_GENRE_RATINGS_SQL = """
WITH g AS (
  SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movie_titles),
g2 AS (SELECT * FROM g WHERE genre <> '(no genres listed)')
SELECT genre, count(r.rating) AS num_ratings, avg(r.rating) AS avg_rating
FROM g2 JOIN ratings_log r ON g2.movie_id = r.movie_id
WHERE r.rating IS NOT NULL GROUP BY genre
"""


# ---------------------------------------------------------------- histograms and counts

def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per rating value (null is a value of its own), ordered by rating."""
    return count_by_value(ratings, "rating")


def rating_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_histogram(load(spark, data_dir, RATINGS))


RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS count FROM ratings_log GROUP BY rating ORDER BY rating NULLS FIRST
"""


def ratings_by_source_year(ratings: DataFrame) -> DataFrame:
    """Rows per (source, calendar year); a null source is a group of its own."""
    return ratings.groupBy("source", F.year("rated_at").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"))


def ratings_by_source_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_by_source_year(load(spark, data_dir, RATINGS))


RATINGS_BY_SOURCE_YEAR_SQL = """
SELECT source, CAST(year(rated_at) AS INTEGER) AS year, count(*) AS n_rows
FROM ratings_log GROUP BY source, year(rated_at)
"""


def movies_per_user(ratings: DataFrame) -> DataFrame:
    """Sorted array of every rated movie per user, repeats kept.  collect_list is
    partially aggregated in each task; a single user's array is still one value,
    so its size is bounded by that user's row count."""
    return ratings.groupBy("user_id").agg(
        F.sort_array(F.collect_list("movie_id")).alias("movie_ids"),
        F.count(F.lit(1)).alias("n_rows"))


def movies_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies_per_user(load(spark, data_dir, RATINGS))


MOVIES_PER_USER_SQL = """
SELECT user_id, list_sort(list(movie_id)) AS movie_ids, count(*) AS n_rows
FROM ratings_log GROUP BY user_id
"""


# ---------------------------------------------------------------- sampling and sets

def sample_raters(ratings: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Every rating of about ``fraction`` of the users, chosen by a hash of (seed,
    user_id): no shuffle, independent of partitioning, monotone in fraction."""
    return sample(ratings, fraction, seed, key="user_id").select(*RATING_COLUMNS)


def sample_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_raters(load(spark, data_dir, RATINGS))


def raters_both_years(ratings: DataFrame, year_a: int = 2020, year_b: int = 2021) -> DataFrame:
    """Users with at least one rating in each of two years: one aggregation with
    two flags instead of two distincts and a join."""
    y = F.year("rated_at")
    return (ratings.filter(_year_window(year_a) | _year_window(year_b))
            .groupBy("user_id")
            .agg(F.max((y == year_a).cast("int")).alias("_a"),
                 F.max((y == year_b).cast("int")).alias("_b"))
            .filter((F.col("_a") == 1) & (F.col("_b") == 1)).select("user_id"))


def raters_both_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return raters_both_years(load(spark, data_dir, RATINGS))


RATERS_BOTH_YEARS_SQL = """
SELECT user_id FROM ratings_log WHERE year(rated_at) = 2020
INTERSECT
SELECT user_id FROM ratings_log WHERE year(rated_at) = 2021
"""


def raters_first_year_only(ratings: DataFrame, year_a: int = 2020, year_b: int = 2021) -> DataFrame:
    """One user_id row per rating in year_a by users with no rating in year_b;
    duplicates stay (anti join, not a set difference)."""
    a = ratings.filter(_year_window(year_a)).select("user_id")
    b = ratings.filter(_year_window(year_b)).select("user_id").distinct()
    return a.join(b, "user_id", "left_anti")


def raters_first_year_only_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return raters_first_year_only(load(spark, data_dir, RATINGS))


RATERS_FIRST_YEAR_ONLY_SQL = """
SELECT user_id FROM ratings_log a WHERE year(rated_at) = 2020
AND NOT EXISTS (SELECT 1 FROM ratings_log b WHERE year(b.rated_at) = 2021 AND b.user_id = a.user_id)
"""


# ---------------------------------------------------------------- keyed upserts

RATING_KEY = ["user_id", "movie_id"]
RATING_SCHEMA = ("user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, "
                 "source string")


def upsert_ratings(spark: SparkSession, ratings: DataFrame, table: str = "current_ratings",
                   commit_each: bool = False, buckets: int | None = None) -> DataFrame:
    """Keep one current rating per (user_id, movie_id) by applying the ratings as
    yearly batches to a keyed table created if absent.  The latest rated_at wins,
    then the larger rating and source (nulls lowest), whichever batch a row came in,
    so an old batch that is applied again changes nothing.  The batches are merged
    in one pass and committed by switching the table to a new version folder, so
    a rerun after a stop ends with the same table (``upsert_batches``).  The table
    is bucketed by the key (``buckets``, default the shuffle partition count), so
    a later load joins the stored rows in place and only shuffles the new rows."""
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    create_keyed_table(spark, table, RATING_SCHEMA, RATING_KEY, buckets=n)
    order = ["rated_at", "rating", "source"]
    rows = ratings.select(*RATING_COLUMNS)
    if commit_each:
        years = [r.y for r in rows.select(F.year("rated_at").alias("y")).distinct().orderBy("y").collect()]
        upsert_batches(spark, table, [rows.filter(_year_window(y)) for y in years], version_col=order,
                       commit_each=True)
    else:
        upsert_in_sequence(spark, table, rows.withColumn("_year", F.year("rated_at")), "_year",
                           version_col=order)
    return spark.table(table).select(*RATING_COLUMNS)


def upsert_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_ratings(spark, load(spark, data_dir, RATINGS),
                          table=f"current_ratings_{folder_tag(data_dir)}")


UPSERT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
      ORDER BY rated_at DESC, rating DESC NULLS LAST, source DESC NULLS LAST) AS rn
  FROM ratings_log) WHERE rn = 1
"""


def ascii_movie_titles(titles: DataFrame) -> DataFrame:
    """Titles with every character above code point 127 deleted (no
    transliteration); one row per title row."""
    return titles.select("movie_id", strip_non_ascii("title").alias("title_ascii"))


def ascii_movie_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ascii_movie_titles(load(spark, data_dir, TITLES))


ASCII_MOVIE_TITLES_SQL = """
SELECT movie_id, regexp_replace(title, '[^\x00-\x7F]', '', 'g') AS title_ascii FROM movie_titles
"""


def monthly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per movie and calendar month (its first day): rating rows, non-null ratings
    and their mean, for trend reports.  One partially aggregated pass."""
    month = F.trunc(F.to_date("rated_at"), "month").alias("month")
    return ratings.groupBy("movie_id", month).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("num_ratings"),
        F.avg("rating").alias("avg_rating"))


def monthly_rating_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_rating_trend(load(spark, data_dir, RATINGS))


MONTHLY_RATING_TREND_SQL = """
SELECT movie_id, CAST(date_trunc('month', rated_at) AS DATE) AS month, count(*) AS n_rows,
  count(rating) AS num_ratings, avg(rating) AS avg_rating
FROM ratings_log GROUP BY movie_id, date_trunc('month', rated_at)
"""


def rating_streaks(ratings: DataFrame) -> DataFrame:
    """Per user, the longest run of consecutive calendar days with at least one
    rating row, its first and last day, and the user's number of rating days.

    Distinct (user, day) pairs are read in order: a day that does not follow the
    day before it starts a run, and each day's distance from the last start is the
    run's length so far.  The window sees one row per rating day, so its size per
    user is bounded by the calendar (about 365 rows a year), not by how many ratings
    a busy user makes, and the maximum per user uses the same order, so a task
    sorts its rows once and holds no table of runs."""
    days = ratings.select("user_id", F.to_date("rated_at").alias("day")).distinct()
    w = Window.partitionBy("user_id").orderBy("day")
    follows = F.coalesce(F.datediff("day", F.lag("day").over(w)) == 1, F.lit(False))
    starts = days.withColumn("_start", F.when(~follows, F.col("day")))
    runs = starts.withColumn("_first", F.last("_start", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    # A row without a date counts as a day of its own.
    length = F.coalesce(F.datediff("day", "_first") + 1, F.lit(1)).cast("long")
    best = runs.groupBy("user_id").agg(
        F.max(F.struct(length.alias("_len"), F.negative(F.datediff("_first", F.lit("1970-01-01"))).alias("_neg"),
                       F.col("_first"), F.col("day").alias("_last"))).alias("_b"),
        F.count(F.lit(1)).alias("rating_days"))
    return best.select("user_id", F.col("_b._len").alias("longest_streak"),
                       F.col("_b._first").alias("streak_start"), F.col("_b._last").alias("streak_end"),
                       "rating_days")


def rating_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_streaks(load(spark, data_dir, RATINGS))


RATING_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(rated_at AS DATE) AS day FROM ratings_log),
i AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS run FROM d),
r AS (SELECT user_id, run, count(*) AS len, min(day) AS first_day, max(day) AS last_day FROM i GROUP BY user_id, run),
b AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY len DESC, first_day) AS rk,
             sum(len) OVER (PARTITION BY user_id) AS rating_days FROM r)
SELECT user_id, len AS longest_streak, first_day AS streak_start, last_day AS streak_end, rating_days
FROM b WHERE rk = 1
"""


def release_year_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Ratings per release year, the year read from a title ending in "(YYYY)"
    (trailing blanks allowed; the movie's smallest non-null title is used).
    Movies without such a year, or without a title row, form the null year.
    Ratings are reduced to one row per movie before the join with the small
    per-movie year table."""
    year_text = F.regexp_extract("title", r"\((\d{4})\)\s*$", 1)
    years = one_row_per_key(titles, "movie_id", "title").select(
        "movie_id", F.when(year_text != "", year_text.cast("int")).alias("release_year"))
    per_movie = ratings.groupBy("movie_id").agg(
        F.count("rating").alias("_n"), F.sum("rating").alias("_s"))
    joined = per_movie.join(years, "movie_id", "left")
    return joined.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n_movies"), F.sum("_n").alias("num_ratings"),
        (F.sum("_s") / F.sum("_n")).alias("avg_rating"))


def release_year_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_year_ratings(load(spark, data_dir, RATINGS), load(spark, data_dir, TITLES))


RELEASE_YEAR_RATINGS_SQL = r"""
WITH t AS (SELECT movie_id, min(title) AS title FROM movie_titles GROUP BY movie_id),
y AS (SELECT movie_id, CAST(nullif(regexp_extract(title, '\((\d{4})\)\s*$', 1), '') AS INTEGER) AS release_year FROM t),
m AS (SELECT movie_id, count(rating) AS n, sum(rating) AS s FROM ratings_log GROUP BY movie_id)
SELECT y.release_year, count(*) AS n_movies, sum(m.n) AS num_ratings, sum(m.s) / sum(m.n) AS avg_rating
FROM m LEFT JOIN y ON m.movie_id = y.movie_id GROUP BY y.release_year
"""


def rating_history(ratings: DataFrame, path: str, user_id: int | None = None) -> DataFrame:
    """Store the whole rating log at ``path`` in user order, then look one user up in it (by default
    the one with most rows).  Further lookups need only ``read_clustered`` and the path."""
    spark = ratings.sparkSession
    write_clustered(ratings.select(*RATING_COLUMNS), path, "user_id", ["rated_at", "movie_id"])
    if user_id is None:
        stored = spark.read.parquet(f"{path}/rows")
        top = stored.groupBy("user_id").count().orderBy(F.col("count").desc(), "user_id").first()
        user_id = top and top.user_id
    return read_clustered(spark, path, "user_id", user_id)


def rating_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_history(load(spark, data_dir, RATINGS), scratch_path(spark, "rating_history"))


RATING_HISTORY_LOOKUP_SQL = """
SELECT user_id, movie_id, rating, rated_at, source FROM ratings_log WHERE user_id = (
  SELECT user_id FROM ratings_log GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
"""


def source_share_trend(ratings: DataFrame) -> DataFrame:
    """Rating rows per year and source channel, and the channel's share of the year's rows.  Rows
    without a source are a channel of their own."""
    counts = ratings.groupBy(F.year("rated_at").alias("year"), "source").agg(F.count(F.lit(1)).alias("n_ratings"))
    # One row per year and channel is left here.
    return counts.withColumn("share", F.col("n_ratings") / F.sum("n_ratings").over(Window.partitionBy("year")))


def source_share_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_share_trend(load(spark, data_dir, RATINGS))


SOURCE_SHARE_TREND_SQL = """
SELECT CAST(year(rated_at) AS INTEGER) AS year, source, count(*) AS n_ratings,
  count(*) / sum(count(*)) OVER (PARTITION BY year(rated_at)) AS share
FROM ratings_log GROUP BY year(rated_at), source
"""
