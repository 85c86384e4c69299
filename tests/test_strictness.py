"""Values that plain casts and parsers would let through or change."""

from pyspark.sql import functions as F
from tessera.plans.prices import screen_prices, typed_quotes
from tessera.plans.purchases import join_sum_filter
from tessera.sources.files import read_csv_typed


def _quotes(spark, close):
    names = ["ticker", "trade_date", "open", "high", "low", "close", "adj_close", "volume"]
    return spark.createDataFrame([(1, "A", "2020-01-02", "150", "1", "1", c, "1", "1") for c in close],
                                 "batch_id long, " + ", ".join(f"{n} string" for n in names))


def test_only_decimal_text_is_a_number(spark):
    found = typed_quotes(_quotes(spark, ["12.5", "12.5d", "0x1p3", "NaN", "Infinity", "-"]))
    assert [r[0] for r in found.where("close is not null").select(F.col("close").cast("double")).collect()] == [12.5]


def test_screen_compares_exact_prices(spark):
    assert screen_prices(_quotes(spark, ["199.99999999999", "200"])).count() == 1


def test_large_keys_do_not_overflow(spark):
    items = spark.createDataFrame([(4_000_000_000,), (3,)], "item_id long")
    assert [tuple(r) for r in join_sum_filter(spark, items, modulus=1).collect()] == [(3, 19)]


def test_quotes_in_positional_csv(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"a ""q"", b",1\n')
    assert [tuple(r) for r in read_csv_typed(spark, str(tmp_path), "t string, n int").collect()] == [('a "q", b', 1)]
