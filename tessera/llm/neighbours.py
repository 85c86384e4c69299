"""Approximate nearest neighbours by inner product.

Vectors are hashed by p-stable (Gaussian) projections cut into intervals: near vectors
tend to fall into the same or an adjoining interval.  A query looks into its own bucket and
then into those next to it, in the order in which they are likely to hold neighbours: the
nearer the query lies to the borders it has to cross, the sooner.  The candidates of all
tables are ranked by their exact inner product.

An inner product becomes a distance when every vector gets one more component that brings
all of them to the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.store import written
from tessera.sources.tables import load

TABLES = 3
PROJECTIONS = 3
INTERVAL = 1.5
PROBES = 18
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048
_STEPS = np.array(list(product((0, -1, 1), repeat=PROJECTIONS)))


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _tables(size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number, projections and offsets of each hash table for vectors of ``size``."""
    for table in range(TABLES):
        chance = np.random.default_rng([size, table])
        yield table, chance.normal(size=(size + 1, PROJECTIONS)), chance.uniform(0, 1, PROJECTIONS)


def _bucket(table: int, size: int, cells: np.ndarray) -> np.ndarray:
    """One number for the cells along the projections, the table and the vector size."""
    code = np.full(cells.shape[:-1], size * TABLES + table, np.int64)
    for k in range(PROJECTIONS):
        code = code * 1000 + np.clip(cells[..., k] + 500, 0, 999)
    return code


def _by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        yield batch.filter(pa.array(sizes == size))


def _hashed(vectors: DataFrame, longest: float, kind: str, probes: int) -> DataFrame:
    """bucket, id and vector: one row per table, or per table and probe for queries."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in _by_size(batch):
                x = _matrix(own.column("vector"))
                norm = np.sqrt((x * x).sum(1))
                if probes:
                    x = np.column_stack([x / norm[:, None], np.zeros(len(x))])
                else:
                    x = np.column_stack([x / longest, np.sqrt(np.maximum(0, 1 - (norm / longest) ** 2))])
                for table, lines, offset in _tables(x.shape[1] - 1):
                    at = x @ lines / INTERVAL + offset
                    cells = np.floor(at).astype(np.int64)
                    if not probes:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(_bucket(table, x.shape[1], cells)), *own.columns], ["bucket", "id", "vector"])
                        continue
                    inside = at - cells
                    gap = np.stack([np.zeros_like(inside), 1 - inside, inside], 2) ** 2  # stay, up, down
                    cost = sum(gap[:, k, _STEPS[:, k]] for k in range(PROJECTIONS))
                    for probe in np.argsort(cost, axis=1, kind="stable")[:, :probes].T:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(_bucket(table, x.shape[1], cells + _STEPS[probe])), *own.columns],
                            ["bucket", "id", "vector"])

    return vectors.mapInArrow(place, f"bucket bigint, id {kind}, vector array<float>")


def _best(queries: pa.Table, found: pa.Table, k: int) -> pa.Table:
    """The k best vectors of one block for each query of one block."""
    ids = found.column("id").to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, v = ids[order], _matrix(found.column("vector").combine_chunks())[order]
    names, q = queries.column("id").to_numpy(), _matrix(queries.column("vector").combine_chunks())
    rows = []
    for first in range(0, len(q), 256):
        part = q[first:first + 256]
        rough = part @ v.T
        rough[names[first:first + 256, None] == ids] = -np.inf
        keep = min(k, len(ids))
        # Rounding differs within a matrix product, so near ties are kept and scored alike.
        least = np.partition(rough, -keep, axis=1)[:, -keep] - 1e-9 * (1 + np.abs(rough[rough > -np.inf]).max(initial=0))
        for n, (row, limit) in enumerate(zip(rough, least)):
            near = np.flatnonzero((row >= limit) & (row > -np.inf))
            score = (v[near] * part[n]).sum(1)
            near = near[(best := np.argsort(-score, kind="stable")[:keep])]
            rows.append((np.full(len(near), names[first + n]), ids[near], score[best]))
    columns = [np.concatenate(c) for c in zip(*rows)]
    return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, probes: int = PROBES) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Both tables have vec_id and embedding; a query is not its own neighbour.  Returns
    query_id, rank (from 1), vec_id and score, the inner product in double precision; ties go
    to the smaller vec_id.  Vectors that are null, all zero or hold a null or non-finite
    component take no part, rows without vec_id neither.  Vectors of different lengths are
    never compared.  Repeated rows count once.  Other columns are ignored.

    Buckets are searched in blocks of bounded size, so a bucket may hold any share of the
    vectors.  Of equal vectors only the first k + 1 can be among the best k.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    sound = ("vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0) and "
             "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usable = lambda table: (table.where(sound).select(F.col("vec_id").alias("id"),
                                                      F.col("embedding").cast("array<float>").alias("vector")))
    queries, vectors = usable(queries), usable(vectors)
    longest = vectors.agg(F.max(F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + double(x) * x))"))).first()[0] or 1.0
    alike = Window.partitionBy("vector").orderBy("id")
    vectors = vectors.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1).drop("copy")
    index, asked = _hashed(vectors, longest, kind, 0), _hashed(queries, longest, kind, probes)
    found = written(_searched(index, asked, k, kind), "neighbours-found")
    # Where the probed buckets hold too few vectors, all of the same length are searched.
    enough = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= k)
    few = queries.join(enough.select(F.col("query_id").alias("id")), "id", "left_anti")
    if not few.isEmpty():
        whole = lambda table: table.select(F.size("vector").cast("long").alias("bucket"), "id", "vector")
        found = found.union(_searched(whole(vectors), whole(few), k, kind))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _searched(index: DataFrame, asked: DataFrame, k: int, kind: str) -> DataFrame:
    """The best ``k`` vectors of every block of each bucket that a query asks for."""
    blocks = (index.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("v_blocks"))
              .join(asked.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("q_blocks")), "bucket"))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).alias(n[0])
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).alias(n[0])
    index = index.join(blocks, "bucket").select("bucket", own("v_blocks"), "q_blocks", "id", "vector")
    index = index.select("bucket", "v", each("q_blocks"), "id", "vector")
    asked = asked.join(blocks, "bucket").select("bucket", own("q_blocks"), "v_blocks", "id", "vector")
    asked = asked.select("bucket", each("v_blocks"), "q", "id", "vector")

    def search(asked: pa.Table, found: pa.Table) -> pa.Table:
        if not len(asked) or not len(found):
            return pa.table({"query_id": pa.array([], found.schema.field("id").type),
                             "vec_id": pa.array([], found.schema.field("id").type), "score": pa.array([], pa.float64())})
        return _best(asked, found, k)

    return (asked.groupBy("bucket", "v", "q").cogroup(index.groupBy("bucket", "v", "q"))
             .applyInArrow(search, f"query_id {kind}, vec_id {kind}, score double"))


def nearest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty neighbours of every twentieth embedding among all embeddings."""
    vectors = load(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
