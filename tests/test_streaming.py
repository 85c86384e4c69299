"""Streaming jobs: a restart with the same checkpoint resumes with the files that
arrived since, replayed files change nothing, and the final state equals the
batch computation."""

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from tessera.plans.prices import current_prices
from tessera.session import stable_path
from tessera.streaming.quotes import run_quote_stream
from tessera.streaming.ratings import run_rating_counts

QUOTE_SCHEMA = ("batch_id bigint, ticker string, trade_date string, open string, high string, "
                "low string, close string, volume string, adj_close string")
RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, source string"


def deliver(spark, folder, rows):
    """Write delivered price rows, one sub-folder per file (batch_id)."""
    (spark.createDataFrame(rows, QUOTE_SCHEMA).write.mode("append").partitionBy("batch_id")
     .parquet(folder))


def test_quote_stream_resumes_and_tolerates_replays(spark):
    root = tempfile.mkdtemp(prefix="tessera-stream-")
    source, checkpoint = os.path.join(root, "in"), os.path.join(root, "ckpt")
    table, bad = f"s_prices_{uuid.uuid4().hex[:8]}", f"s_bad_{uuid.uuid4().hex[:8]}"
    first = [(1, "T", "2020-01-02", "10", "11", "9", "10.5", "100", "10.5"),
             (1, "T", "1/3/2020", "10", "11", "9", "10.5", "100", "10.5")]
    later = [(2, "T", "2020-01-02", "10", "11", "9", "10.8", "120", "10.8"),
             (2, "U", "2020-01-02", "5", "6", "4", "5.5", "10", "5.5")]
    deliver(spark, source, first)
    out1 = run_quote_stream(spark, source, checkpoint, table, bad, files_per_batch=1)
    assert [r.close for r in out1.collect()] == ["10.5"]
    deliver(spark, source, later)
    deliver(spark, source, first)
    out2 = run_quote_stream(spark, source, checkpoint, table, bad, files_per_batch=1)
    everything = spark.createDataFrame(first + later, QUOTE_SCHEMA)
    assert sorted(map(tuple, out2.collect())) == sorted(map(tuple, current_prices(everything).collect()))
    assert spark.table(bad).count() == 1


def test_quote_stream_does_not_rewrite_the_table_with_every_file(spark, tmp_path):
    source, table = str(tmp_path / "in"), f"s_many_{uuid.uuid4().hex[:8]}"
    # Made-up prices of one year: ten files of 4,000 rows, of which 100 correct rows of the first file.
    n, b = F.col("id") % 4000, F.floor(F.col("id") / 4000)
    text = lambda salt: F.xxhash64("id", F.lit(salt)).cast("string")
    rows = spark.range(40000).select(
        b.alias("batch_id"), F.when(n < 100, "T").otherwise(F.concat(F.lit("T"), b)).alias("ticker"),
        F.date_add(F.lit("2020-01-01"), (n % 300).cast("int")).cast("string").alias("trade_date"), n.cast("string").alias("open"),
        *(text(c).alias(c) for c in ("high", "low", "close", "volume", "adj_close")))
    rows.repartition("batch_id").write.partitionBy("batch_id").parquet(source)
    out = run_quote_stream(spark, source, str(tmp_path / "ckpt"), table, f"{table}_bad", files_per_batch=1)
    assert out.count() == 40000 - 9 * 100
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, current_prices(rows).collect()))
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    assert files.parquet(stable_path(spark, f"tables/{table}")).count() <= 3 * 40000


def test_rating_counts_resume_without_double_counting(spark):
    root = tempfile.mkdtemp(prefix="tessera-stream-")
    source, checkpoint = os.path.join(root, "in"), os.path.join(root, "ckpt")
    sink = f"s_counts_{uuid.uuid4().hex[:8]}"
    t = dt.datetime(2020, 1, 1)
    part1 = [(1, 10, 4.0, t, "web"), (2, 10, None, t, "web"), (3, 20, None, t, "ios")]
    part2 = [(4, 10, 2.0, t - dt.timedelta(days=3000), "web"), (5, 30, 5.0, t, None)]
    spark.createDataFrame(part1, RATING_SCHEMA).write.mode("append").parquet(source)
    run_rating_counts(spark, source, checkpoint, sink).collect()
    spark.createDataFrame(part2, RATING_SCHEMA).write.mode("append").parquet(source)
    got = sorted(map(tuple, run_rating_counts(spark, source, checkpoint, sink).collect()))
    batch = spark.createDataFrame(part1 + part2, RATING_SCHEMA).groupBy("movie_id").agg(
        F.count("rating").alias("n"), F.sum("rating").alias("s"))
    assert got == sorted(map(tuple, batch.collect()))
    assert dict((r[0], r[1]) for r in got) == {10: 2, 20: 0, 30: 1}


def test_rating_counts_survive_a_failed_micro_batch(spark, monkeypatch):
    import tessera.streaming.ratings as stream_module
    root = tempfile.mkdtemp(prefix="tessera-stream-")
    source, checkpoint = os.path.join(root, "in"), os.path.join(root, "ckpt")
    sink = f"s_fail_{uuid.uuid4().hex[:8]}"
    t = dt.datetime(2021, 6, 1)
    for part in range(4):
        rows = [(u, 100 + (u % 3), float(u % 5) if u % 7 else None, t, "web") for u in range(part * 10, part * 10 + 10)]
        spark.createDataFrame(rows, RATING_SCHEMA).write.mode("append").parquet(source)
    real_upsert = stream_module.upsert
    calls = {"n": 0}

    def failing_upsert(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated executor loss while publishing")
        return real_upsert(*args, **kwargs)

    monkeypatch.setattr(stream_module, "upsert", failing_upsert)
    try:
        run_rating_counts(spark, source, checkpoint, sink, files_per_batch=1)
    except Exception:
        pass
    monkeypatch.setattr(stream_module, "upsert", real_upsert)
    got = sorted(map(tuple, run_rating_counts(spark, source, checkpoint, sink, files_per_batch=1).collect()))
    batch = spark.read.parquet(source).groupBy("movie_id").agg(F.count("rating"), F.sum("rating"))
    assert calls["n"] >= 2
    assert got == sorted(map(tuple, batch.collect()))
