"""Finding movies for users from the rating log: movies rated alike, expected ratings and
recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.joins import left_join, lookup
from tessera.plans.ratings import RATING_KEY, RATINGS, TITLES
from tessera.session import scratch_path
from tessera.sources.catalog import merge_latest
from tessera.sources.tables import load


def similar_movies(ratings: DataFrame, titles: DataFrame, movie_id: int | None = None) -> DataFrame:
    """The movies that users rated together with a given one (by default the one with most
    ratings), with the cosine similarity of the two movies' ratings over these users.

    Only the given movie's users are looked at, each with one row, so no pairs of other movies
    arise and a user's ratings are read once."""
    spark = ratings.sparkSession
    current = merge_latest(None, ratings.select(*RATING_KEY, "rated_at", "rating", "source"), RATING_KEY,
                           version_col=["rated_at", "rating", "source"])
    current = current.filter("rating is not null").select(*RATING_KEY, "rating")
    folder = scratch_path(spark, "current_ratings")
    current.write.parquet(folder)
    current = spark.read.schema(current.schema).parquet(folder)
    if movie_id is None:
        top = current.groupBy("movie_id").count().orderBy(F.col("count").desc(), "movie_id").first()
        movie_id = top and top.movie_id
    given = current.filter(F.col("movie_id") == F.lit(movie_id)).select("user_id", F.col("rating").alias("x"))
    both = current.filter(F.col("movie_id") != F.lit(movie_id)).join(given, "user_id")
    x, y = F.col("x"), F.col("rating")
    sums = both.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_users"), F.sum(x * y).alias("xy"),
                                        F.sum(x * x).alias("xx"), F.sum(y * y).alias("yy"))
    length = F.sqrt(F.col("xx") * F.col("yy"))
    return lookup(sums, titles, "movie_id", "title").select(
        "movie_id", "title", "n_users", F.when(length != 0, F.col("xy") / length).alias("similarity"))


def similar_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_movies(load(spark, data_dir, RATINGS), load(spark, data_dir, TITLES))


SIMILAR_MOVIES_SQL = """
WITH c AS (SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
      ORDER BY rated_at DESC, rating DESC NULLS LAST, source DESC NULLS LAST) AS rn FROM ratings_log)
  WHERE rn = 1 AND rating IS NOT NULL),
m AS (SELECT movie_id FROM c GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 1),
g AS (SELECT user_id, rating AS x FROM c WHERE movie_id = (SELECT movie_id FROM m)),
s AS (SELECT movie_id, count(*) AS n_users, sum(x * rating) AS xy, sum(x * x) * sum(rating * rating) AS d
      FROM c JOIN g ON g.user_id = c.user_id WHERE movie_id <> (SELECT movie_id FROM m) GROUP BY movie_id),
t AS (SELECT movie_id, min(title) AS title FROM movie_titles GROUP BY movie_id)
SELECT s.movie_id, title, n_users, CASE WHEN d <> 0 THEN xy / sqrt(d) END AS similarity
FROM s LEFT JOIN t ON t.movie_id = s.movie_id
"""


class TasteModel:
    """How far each movie is rated above the mean, and how far each user rates above what the
    movies they rated get.  Few ratings pull either towards zero: ``damping`` counts as that many
    average ones."""

    def __init__(self, ratings: DataFrame, damping: float = 25.0):
        self.ratings = ratings.filter("rating is not null").select("user_id", "movie_id", "rating")
        self.mean = self.ratings.agg(F.avg("rating")).first()[0]
        mean = F.lit(self.mean).cast("double")
        self.movies = self._shifts("movie_id", self.ratings.withColumn("rest", F.col("rating") - mean), damping)
        rest = self.ratings.join(self.movies, "movie_id").withColumn("rest", F.col("rating") - mean - F.col("movie_shift"))
        self.users = self._shifts("user_id", rest, damping)

    @staticmethod
    def _shifts(key: str, rest: DataFrame, damping: float) -> DataFrame:
        """One row per key, stored, since predictions and recommendations both read it."""
        name = key.replace("_id", "_shift")
        found = rest.groupBy(key).agg((F.sum("rest") / (F.count("rest") + F.lit(damping))).alias(name))
        folder = scratch_path(rest.sparkSession, name)
        found.write.parquet(folder)
        return rest.sparkSession.read.schema(found.schema).parquet(folder)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Adds ``prediction``.  Unknown users and movies count as average ones."""
        known = left_join(left_join(pairs, self.movies, "movie_id"), self.users, "user_id")
        shift = F.coalesce("movie_shift", F.lit(0.0)) + F.coalesce("user_shift", F.lit(0.0))
        return known.select(*pairs.columns, (F.lit(self.mean).cast("double") + shift).alias("prediction"))

    def recommend(self, n: int = 10) -> DataFrame:
        """For each user the ``n`` movies with the highest predictions that they have not rated:
        user_id, position, movie_id and prediction, ties by smaller movie_id.

        A user's own shift moves all movies alike, so all users share one ranking of the movies and
        differ in which places they have taken.  Before the j-th taken place r lie r - j free ones,
        so the k-th free place is k plus the number of taken places with fewer than k free ones
        before them.  No user is ever paired with movies that are not recommended."""
        spark = self.ratings.sparkSession
        place = F.row_number().over(Window.orderBy(F.col("movie_shift").desc(), "movie_id"))
        # One row per movie: the catalogue does not grow with the ratings.
        ranked = self.movies.withColumn("place", place)
        folder = scratch_path(spark, "ranked_movies")
        ranked.write.parquet(folder)
        ranked = spark.read.schema(ranked.schema).parquet(folder)
        taken = self.ratings.select("user_id", "movie_id").distinct().join(ranked, "movie_id")
        order = Window.partitionBy("user_id").orderBy("place")
        free = taken.select("user_id", (F.col("place") - F.row_number().over(order)).alias("free"))
        places = free.groupBy("user_id").agg(F.array(*(
            (F.lit(k) + F.count_if(F.col("free") < k)).cast("int") for k in range(1, n + 1))).alias("places"))
        best = places.select("user_id", F.posexplode("places").alias("position", "place")).join(ranked, "place")
        return self.predict(best.select("user_id", (F.col("position") + 1).alias("position"), "movie_id"))


def predict_ratings(ratings: DataFrame, year: int | None = None, recommendations: str | None = None) -> DataFrame:
    """Expected ratings for the ratings of one year (default: the latest), by a model that knows
    only earlier years.  ``recommendations`` names a folder for ten movies per earlier user."""
    rated = ratings.filter("rating is not null")
    if year is None:
        year = ratings.agg(F.max(F.year("rated_at"))).first()[0]
    start = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    model = TasteModel(rated.filter(F.col("rated_at") < start))
    if recommendations:
        model.recommend().write.parquet(recommendations)
    newest = rated.filter((F.col("rated_at") >= start) & (F.year("rated_at") == F.lit(year)))
    return model.predict(newest.select("user_id", "movie_id", "rated_at", "rating"))


def predict_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommendations are stored in a new folder under the shared one."""
    return predict_ratings(load(spark, data_dir, RATINGS), recommendations=scratch_path(spark, "recommendations"))
