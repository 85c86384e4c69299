"""Sparse feature file analytics over ``sparse_rows`` (row_id, line), where a
line is a label followed by blank-separated ``index:value`` tokens."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import split_blanks
from tessera.operators.layout import persisted
from tessera.sources.tables import load

SPARSE = "sparse_rows"


def feature_index_histogram(lines: DataFrame, position: int = 2, col: str = "line") -> DataFrame:
    """Lines per index text found in the token at ``position`` (zero-based; token 0
    is the label).  The index is the text before the token's first colon and
    stays text, so keys sort in code-point order ("10" before "2").  Lines with
    too few tokens are skipped."""
    token = F.get(split_blanks(col), position)
    index = F.substring_index(token, ":", 1)
    return (lines.select(index.alias("feature_index")).filter(F.col("feature_index").isNotNull())
            .groupBy("feature_index").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("feature_index"))


def feature_index_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_index_histogram(load(spark, data_dir, SPARSE))


FEATURE_INDEX_HISTOGRAM_SQL = r"""
WITH t AS (SELECT string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS tok
           FROM sparse_rows)
SELECT split_part(tok[3], ':', 1) AS feature_index, count(*) AS count
FROM t WHERE len(tok) >= 3 GROUP BY 1 ORDER BY 1
"""


def feature_vectors(lines: DataFrame) -> DataFrame:
    """row_id and ``features``, a vector with one place per index that occurs anywhere.  The label is
    left out; an index that a line lacks is 0, and of a repeated one the last value counts."""
    tokens = F.slice(split_blanks("line"), 2, F.greatest(F.size(split_blanks("line")) - 1, F.lit(0)))
    pairs = F.transform(tokens, lambda token: F.struct(
        F.substring_index(token, ":", 1).alias("index"), F.substring_index(token, ":", -1).try_cast("double").alias("value")))
    rows = lines.select("row_id", F.filter(pairs, lambda pair: pair["value"].isNotNull()).alias("pairs"))
    indexes = rows.select(F.explode("pairs.index").alias("name")).distinct().orderBy("name").collect()
    place = {r.name: k for k, r in enumerate(indexes)}

    @F.pandas_udf("array<double>")
    def spread(own: pd.Series, values: pd.Series) -> pd.Series:
        dense = np.zeros((len(own), max(1, len(place))))
        for row, (names, numbers) in enumerate(zip(own, values)):
            for name, number in zip(names, numbers):
                dense[row, place[name]] = number
        return pd.Series(list(dense))

    return rows.select("row_id", array_to_vector(spread("pairs.index", "pairs.value")).alias("features"))


def cluster_sparse_rows(lines: DataFrame, k: int = 3, starts: int = 4, seed: int = 1) -> DataFrame:
    """Group the rows into ``k`` clusters around their means: row_id and cluster, from 0.

    Centres are moved until they hold still, from several ``starts``; the result with the smallest
    squared distances is kept.  Only the centres are shared between tasks."""
    rows = persisted(feature_vectors(lines), "MEMORY_AND_DISK")
    try:
        if rows.isEmpty():
            return rows.select("row_id", F.lit(0).alias("cluster"))
        models = [KMeans(k=k, maxIter=100, tol=0.001, seed=seed + n, featuresCol="features", predictionCol="cluster").fit(rows)
                  for n in range(starts)]
        best = min(models, key=lambda model: model.summary.trainingCost)
    finally:
        rows.unpersist()
    return best.transform(rows).select("row_id", "cluster")


def cluster_sparse_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_sparse_rows(load(spark, data_dir, SPARSE))
