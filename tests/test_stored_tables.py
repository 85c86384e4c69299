"""Tables that one job stores and another reads: prices loaded from delivered files, lookups in a
clustered table.  All rows are made up for the tests."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tessera.plans import prices, ratings
from tessera.sources import clustered
from tessera.sources.stored import read_stored_table

HEADER = "ticker,trade_date,open,high,low,close,volume,adj_close\n"


def _deliver(folder, batch_id, *rows):
    path = folder / f"batch_id={batch_id}"
    path.mkdir(parents=True)
    (path / "prices.csv").write_text(HEADER + "".join(f"{row}\n" for row in rows))


def test_price_files_are_logged_once_and_loaded_in_order(spark, tmp_path):
    names = "log_prices", "log_prices_bad", "log_prices_log"
    first, second = tmp_path / "first", tmp_path / "second"
    _deliver(first, 1, "A,2024-01-02,1,2,1,1.5,10,1", "A,2024-01-03,1,2,1,1.6,10,1", "A,1/4/2024,1,2,1,1,1,1",
             "A,1/4/2024,1,2,1,1,1,1", "A,2024-02-30,1,,1,1,1,1")
    _deliver(first, 2, "A,2024-01-02,1,2,1,1.7,10,1", "A,2024-01-02,1,2,1,1.4,10,1", "A,2024-01-03,1,2,1,1.6,10,1",
             'B,2024-01-03,1,"2,5",1,null,10,')
    log = lambda folder: sorted(map(tuple, prices.load_price_files(spark, str(folder), *names).collect()))
    stored = lambda name: sorted(map(tuple, spark.table(name).collect()), key=repr)
    assert log(first) == [(1, 5, 3, 2, 0, 0), (2, 4, 0, 1, 1, 1)]
    once = stored(names[0]), stored(names[1])
    assert len(once[0]) == 3 and len(once[1]) == 3
    assert [r.close for r in spark.table(names[0]).filter("ticker = 'A'").orderBy("trade_date").collect()] == ["1.7", "1.6"]
    assert spark.table(names[0]).filter("ticker = 'B' and high = '2,5' and adj_close = ''").count() == 1
    assert log(first) == [(1, 5, 3, 2, 0, 0), (2, 4, 0, 1, 1, 1)]
    assert (stored(names[0]), stored(names[1])) == once
    # A file that comes later is compared with what the earlier load stored.
    _deliver(second, 3, "A,2024-01-02,1,2,1,1.7,10,1", "A,2024-01-03,1,2,1,9,10,1", "C,2024-01-03,1,2,1,9,10,1")
    assert log(second) == [(3, 3, 0, 1, 1, 1)]
    assert spark.table(names[0]).count() == 4


STORE_PRICES = """
import sys
from tessera.plans.prices import load_price_files
from tessera.session import build_session

spark = build_session(master="local[2]", conf={
    "spark.checkpoint.dir": sys.argv[2], "spark.sql.warehouse.dir": sys.argv[2] + "/warehouse", "spark.sql.shuffle.partitions": "2"})
load_price_files(spark, sys.argv[1], "far_prices", "far_bad", "far_log").count()
"""


def test_prices_of_an_ended_process_are_found_by_options(spark, tmp_path):
    _deliver(tmp_path / "in", 7, "A,2024-01-02,1,2,1,1.5,10,1", "A,2025-01-03,1,2,1,-,10,1", "A,2024-12-03,3,2,1,9.50,10,1",
             "A,2024-12-03,4,2,1,9.5,10,1", "A,2024-12-03,5,2,1,10,10,1", "B,2024-01-02,1,2,1,null,10,1", "é,2024-01-02,1,2,1,-3,10,1")
    store = str(tmp_path / "shared")
    done = subprocess.run([sys.executable, "-c", STORE_PRICES, str(tmp_path / "in"), store], text=True,
                          capture_output=True, cwd=Path(__file__).parents[1])
    assert done.returncode == 0, done.stderr
    assert not spark.catalog.tableExists("far_prices")
    report = prices.stored_price_report(spark, "far_prices", store=store)
    assert sorted((r.ticker, str(r.trade_date), r.price, r.report) for r in report.collect()) == [
        ("A", "2024-12-03", "10", "Stock A has price 10"), ("é", "2024-01-02", "-3", "Stock é has price -3")]
    whole = read_stored_table(spark, "far_prices", store=store)
    assert whole.count() == 7 and set(prices.PRICE_COLUMNS) < set(whole.columns)
    assert {r.trade_year for r in whole.select("trade_year").distinct().collect()} == {2024, 2025}
    with pytest.raises(Exception, match="no table unknown is stored"):
        read_stored_table(spark, "unknown", store=store)


def test_lookups_open_few_files_and_lose_no_row(spark, tmp_path):
    rows = spark.range(4000).select(
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 100 == 1, None).otherwise(F.col("id") % 50).alias("user_id"),
        (F.col("id") % 20).alias("movie_id"), F.lit(3.5).alias("rating"),
        F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("rated_at"), F.lit(None).cast("string").alias("source"))
    rows = rows.union(rows.limit(30))
    path = str(tmp_path / "history")
    top = ratings.rating_history(rows, path)
    want = {r.user_id: r.n for r in rows.groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    assert {r.user_id for r in top.collect()} == {7} and top.count() == want[7]
    for user_id, n in want.items():
        assert clustered.read_clustered(spark, path, "user_id", user_id).count() == n
    assert len(clustered.files_of(spark, path, 40)) <= 2 < len(clustered.files_of(spark, path, 7)) < 8
    assert clustered.read_clustered(spark, path, "user_id", 999).count() == 0
