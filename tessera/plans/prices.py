"""Stock price loading and analytics over delivered price files.

Input ``stock_quotes``: rows of headed CSV price files with every value still
text, tagged with ``batch_id`` (the delivering file; larger is later).  Files can
re-send rows with corrections, repeat rows, use another date format or carry
placeholders such as "null", "", "-" or " " for missing numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.scalars import parse_iso_date, strict_cast
from tessera.operators.joins import left_join, subtract_by_key
from tessera.sources.catalog import create_keyed_table, merge_latest, upsert
from tessera.sources.files import read_csv_header
from tessera.sources.stored import read_stored_table
from tessera.sources.tables import folder_tag, load

QUOTES = "stock_quotes"
PRICE_KEY = ["ticker", "trade_date", "open"]
PRICE_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume", "adj_close"]
# Within one delivered file, the row whose remaining values are greatest (in
# code-point order, column by column) wins a key.
WITHIN_BATCH_ORDER = ["high", "low", "close", "volume", "adj_close"]
# The stored table also keeps the delivering file's id (for version-aware merges)
# and is partitioned by trade year: a delivered file covers about a month, so a
# delivery rewrites one or two years of prices instead of the whole table.
PRICE_TABLE_SCHEMA = ("ticker string, trade_date date, open string, high string, low string, "
                      "close string, volume string, adj_close string, batch_id bigint, trade_year int")
PRICE_PARTITIONS = ["trade_year"]
QUARANTINE_COLUMNS = ["batch_id", "ticker", "trade_date", "open", "high", "low", "close",
                      "volume", "adj_close"]
# ``copy`` numbers equal rows of one file from 1, so that each is kept.
QUARANTINE_SCHEMA = ", ".join(f"{c} {'bigint' if c == 'batch_id' else 'string'}"
                              for c in QUARANTINE_COLUMNS) + ", copy bigint"
QUARANTINE_KEY = [*QUARANTINE_COLUMNS, "copy"]
LOG_SCHEMA = ("batch_id bigint, n_rows bigint, n_rejected bigint, n_new bigint, n_changed bigint, "
              "n_unchanged bigint")


# Decimal text; casts alone would also take "12.5d", "NaN" or hexadecimal numbers.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _number(col: str, strict: bool, dtype: str) -> Column:
    if not strict:
        return F.when(F.col(col).rlike(DECIMAL_TEXT), F.col(col)).try_cast(dtype)
    # Empty text is missing, not malformed: it becomes null even in strict mode.
    text = F.nullif(F.col(col), F.lit(""))
    bad = F.raise_error(F.concat(F.lit(f"{col} is not a number: "), text))
    return strict_cast(F.when(text.isNull() | text.rlike(DECIMAL_TEXT), text).otherwise(bad), dtype, col)


def typed_quotes(quotes: DataFrame, strict: bool = False) -> DataFrame:
    """Delivered price text converted to types: the date only when it is exactly
    yyyy-MM-dd and a real day, prices as the nearest double, volume as a whole
    number.  Text that does not parse becomes null, or fails the job in strict
    mode (empty text still becomes null)."""
    date = parse_iso_date("trade_date")
    if strict:
        bad = (F.col("trade_date") != "") & date.isNull()
        date = F.when(bad, F.raise_error(F.concat(F.lit("unparsable trade_date: "),
                                                  F.col("trade_date")))).otherwise(date)
    return quotes.select(
        "batch_id", "ticker", date.alias("trade_date"),
        *[_number(c, strict, "double").alias(c) for c in ("open", "high", "low", "close")],
        _number("volume", strict, "bigint").alias("volume"),
        _number("adj_close", strict, "double").alias("adj_close"))


def typed_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_quotes(load(spark, data_dir, QUOTES))


TYPED_QUOTES_SQL = r"""
SELECT batch_id, ticker,
  CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trade_date AS DATE) END AS trade_date,
  TRY_CAST(open AS DOUBLE) AS open, TRY_CAST(high AS DOUBLE) AS high, TRY_CAST(low AS DOUBLE) AS low,
  TRY_CAST(close AS DOUBLE) AS close, TRY_CAST(volume AS BIGINT) AS volume,
  TRY_CAST(adj_close AS DOUBLE) AS adj_close
FROM stock_quotes
"""


def screen_prices(quotes: DataFrame, max_close: float = 200, min_open: float | None = 100) -> DataFrame:
    """Delivered rows that closed strictly below ``max_close`` and opened strictly
    above ``min_open``; values are compared as exact decimals, and text that is not
    a number fails the test."""
    o = F.col("open").try_cast("decimal(38,18)")
    c = F.col("close").try_cast("decimal(38,18)")
    cond = c < F.lit(max_close).cast("decimal(38,18)")
    if min_open is not None:
        cond = cond & (o > F.lit(min_open).cast("decimal(38,18)"))
    return quotes.filter(cond).select(
        "batch_id", "ticker", "trade_date",
        F.col("open").try_cast("double").alias("open"),
        F.col("close").try_cast("double").alias("close"))


def screen_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen_prices(load(spark, data_dir, QUOTES))


SCREEN_PRICES_SQL = """
SELECT batch_id, ticker, trade_date, TRY_CAST(open AS DOUBLE) AS open, TRY_CAST(close AS DOUBLE) AS close
FROM stock_quotes
WHERE TRY_CAST(close AS DECIMAL(38,10)) < 200 AND TRY_CAST(open AS DECIMAL(38,10)) > 100
"""


def _with_date(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("_date", parse_iso_date("trade_date"))


def loadable_rows(quotes: DataFrame) -> DataFrame:
    """Delivered rows whose date is yyyy-MM-dd text, in the keyed table's shape."""
    q = _with_date(quotes)
    return q.filter(F.col("_date").isNotNull()).select(
        "ticker", F.col("_date").alias("trade_date"), "open", "high", "low", "close",
        "volume", "adj_close", "batch_id", F.year("_date").alias("trade_year"))


def quarantined_rows(quotes: DataFrame) -> DataFrame:
    """Delivered rows whose date does not parse, with their batch_id, equal ones numbered."""
    bad = _with_date(quotes).filter(F.col("_date").isNull())
    return bad.groupBy(*QUARANTINE_COLUMNS).agg(F.count(F.lit(1)).alias("_n")).select(
        *QUARANTINE_COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), "_n")).alias("copy"))


def current_prices(quotes: DataFrame) -> DataFrame:
    """The price table that loading every delivered file produces, computed as one
    aggregation: per (ticker, trade_date, open) the row of the largest batch_id,
    ties inside a file broken by the greatest remaining values."""
    return merge_latest(None, loadable_rows(quotes), PRICE_KEY, WITHIN_BATCH_ORDER,
                        version_col="batch_id").select(*PRICE_COLUMNS)


def load_prices(spark: SparkSession, quotes: DataFrame, table: str = "stock_prices",
                quarantine: str = "stock_prices_quarantine",
                files_per_commit: int | None = None) -> DataFrame:
    """Load delivered price files into a keyed table, creating it (and its
    quarantine table) only if absent and keeping stored rows.  The table is
    partitioned by trade year; a commit rewrites only the years it touches.

    Files are applied in batch_id order, ``files_per_commit`` at a time (all
    pending files in one commit by default).  The stored batch_id makes the
    merge version-aware: a row only replaces a stored row from the same or an
    earlier file, so loading a file again, or rerunning after a stop, leaves the
    same table.  Rows whose trade_date does not parse go to the quarantine
    table, keyed by the whole row and its number among equal ones, so none is lost and
    replays do not duplicate them."""
    create_keyed_table(spark, table, PRICE_TABLE_SCHEMA, PRICE_KEY, partition_by=PRICE_PARTITIONS)
    create_keyed_table(spark, quarantine, QUARANTINE_SCHEMA, QUARANTINE_KEY)
    if files_per_commit:
        ids = [r.batch_id for r in quotes.select("batch_id").distinct().orderBy("batch_id").collect()]
        chunks = [ids[i:i + files_per_commit] for i in range(0, len(ids), files_per_commit)]
        batches = [quotes.filter(F.col("batch_id").isin(chunk)) for chunk in chunks]
    else:
        batches = [quotes]
    for batch in batches:
        upsert(spark, table, loadable_rows(batch), WITHIN_BATCH_ORDER, version_col="batch_id")
        bad = quarantined_rows(batch)
        if not bad.isEmpty():
            upsert(spark, quarantine, bad)
    return spark.table(table).select(*PRICE_COLUMNS)


def load_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    suffix = folder_tag(data_dir)
    return load_prices(spark, load(spark, data_dir, QUOTES), table=f"stock_prices_{suffix}",
                       quarantine=f"stock_prices_quarantine_{suffix}")


LOAD_PRICES_SQL = r"""
WITH q AS (
  SELECT *, CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trade_date AS DATE) END AS d
  FROM stock_quotes),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, d, open
    ORDER BY batch_id DESC, high DESC, low DESC, close DESC, volume DESC, adj_close DESC) AS rn
  FROM q WHERE d IS NOT NULL)
SELECT ticker, d AS trade_date, open, high, low, close, volume, adj_close FROM r WHERE rn = 1
"""


def delivery_log(quotes: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """What each delivered file holds, file by file in batch_id order: rows, rejected rows (no real
    yyyy-MM-dd date), and the keys that are new, changed or unchanged against the last earlier file
    that delivered them.  ``stored`` is the price table before the load.

    One pass, with no load in between: a file's row for a key is compared with the row of the file
    before it among all that deliver this key."""
    values = F.struct(*WITHIN_BATCH_ORDER)
    rows = loadable_rows(quotes).groupBy(*PRICE_KEY, "batch_id").agg(F.max(values).alias("row"))
    rows = rows.withColumn("delivered", F.lit(True))
    if stored is not None:
        earlier = subtract_by_key(stored, quotes.select("batch_id").distinct(), "batch_id")
        rows = rows.unionByName(earlier.select(*PRICE_KEY, "batch_id", values.alias("row"), F.lit(False).alias("delivered")))
    before = F.lag("row").over(Window.partitionBy(*PRICE_KEY).orderBy("batch_id"))
    known = rows.withColumn("before", before).filter("delivered").groupBy("batch_id").agg(
        F.count_if(F.col("before").isNull()).alias("n_new"),
        F.count_if(F.col("before").isNotNull() & ~F.col("before").eqNullSafe(F.col("row"))).alias("n_changed"),
        F.count_if(F.col("before").eqNullSafe(F.col("row"))).alias("n_unchanged"))
    files = _with_date(quotes).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("_date").isNull()).alias("n_rejected"))
    return left_join(files, known, "batch_id").na.fill(0, ["n_new", "n_changed", "n_unchanged"])


def load_price_files(spark: SparkSession, folder: str, table: str = "stock_prices",
                     quarantine: str = "stock_prices_quarantine", log: str = "stock_prices_log") -> DataFrame:
    """Load delivered CSV files into the stored price table and return the log of these files.

    The files have headers; ``batch_id`` is a column or the name of their folder
    (``batch_id=12``).  Values stay exact text.  The log is written before the prices, once per
    file: a load that stopped is logged and completed by running it again, and a file that is
    delivered again keeps its first entry and changes neither prices nor quarantine."""
    text = read_csv_header(spark, folder)
    quotes = text.select(F.col("batch_id").cast("long").alias("batch_id"),
                         *(F.coalesce(c, F.lit("")).alias(c) for c in QUARANTINE_COLUMNS[1:]))
    create_keyed_table(spark, table, PRICE_TABLE_SCHEMA, PRICE_KEY, partition_by=PRICE_PARTITIONS)
    create_keyed_table(spark, log, LOG_SCHEMA, ["batch_id"])
    new = subtract_by_key(quotes, spark.table(log), "batch_id")
    if not new.isEmpty():
        upsert(spark, log, delivery_log(new, spark.table(table)))
    load_prices(spark, quotes, table, quarantine)
    return spark.table(log).join(quotes.select("batch_id").distinct(), "batch_id", "left_semi")


PRICE_LOAD_LOG_SQL = r"""
WITH q AS (
  SELECT *, CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trade_date AS DATE) END AS d
  FROM stock_quotes),
r AS (SELECT batch_id, ticker, d, open, max(struct_pack(high, low, close, volume, adj_close)) AS v
      FROM q WHERE d IS NOT NULL GROUP BY ALL),
s AS (SELECT batch_id, v, lag(v) OVER (PARTITION BY ticker, d, open ORDER BY batch_id) AS before FROM r),
k AS (SELECT batch_id, count(*) FILTER (before IS NULL) AS n_new, count(*) FILTER (before <> v) AS n_changed,
        count(*) FILTER (before = v) AS n_unchanged FROM s GROUP BY batch_id),
f AS (SELECT batch_id, count(*) AS n_rows, count(*) FILTER (d IS NULL) AS n_rejected FROM q GROUP BY batch_id)
SELECT f.*, coalesce(n_new, 0) AS n_new, coalesce(n_changed, 0) AS n_changed, coalesce(n_unchanged, 0) AS n_unchanged
FROM f LEFT JOIN k ON k.batch_id = f.batch_id
"""


def latest_prices(prices: DataFrame) -> DataFrame:
    """The last day with a numeric close of every ticker, that close as stored, and a report line.
    Of several closes on that day the largest number counts, then the greatest text."""
    close = F.when(F.col("close").rlike(r"\A-?[0-9]+([.][0-9]+)?\z"), F.col("close"))
    # Doubles order numbers of any length; decimals part those that are equal as doubles.
    last = prices.filter(close.isNotNull()).groupBy("ticker").agg(F.max(F.struct(
        "trade_date", close.try_cast("double").alias("number"), close.try_cast("decimal(38,18)").alias("exact"),
        close.alias("price"))).alias("last"))
    return last.select("ticker", "last.trade_date", "last.price",
                       F.format_string("Stock %s has price %s", "ticker", "last.price").alias("report"))


def stored_price_report(spark: SparkSession, table: str = "stock_prices", namespace: str = "default",
                        store: str | None = None) -> DataFrame:
    """Report the latest price of every stock from the price table that another job stored."""
    return latest_prices(read_stored_table(spark, table, namespace, store, "ticker string, trade_date date, close string"))


STORED_PRICE_REPORT_SQL = LOAD_PRICES_SQL.replace("SELECT ticker, d AS trade_date, open", """, p AS (
SELECT ticker, d AS trade_date, open""").rstrip() + r"""),
n AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC, CAST(close AS DECIMAL(38,10)) DESC, close DESC) AS rn
      FROM p WHERE regexp_full_match(close, '-?[0-9]+([.][0-9]+)?'))
SELECT ticker, trade_date, close AS price, 'Stock ' || ticker || ' has price ' || close AS report FROM n WHERE rn = 1
"""


def monthly_price_summary(prices: DataFrame) -> DataFrame:
    """Monthly first open, high, low, last close, volume and trading days per
    ticker, from the loaded price table with values typed.

    Two hash aggregations: first per (ticker, day), which makes the day unique and
    keeps the smallest open and largest close of days holding several rows; then
    per (ticker, month), where the first open and last close are taken by the
    earliest and latest day and the trading days are simply counted."""
    typed = prices.select(
        "ticker", "trade_date",
        *[_number(c, False, "double").alias(c) for c in ("open", "high", "low", "close")],
        _number("volume", False, "bigint").alias("volume"))
    typed = typed.filter(F.col("open").isNotNull() & F.col("high").isNotNull()
                         & F.col("low").isNotNull() & F.col("close").isNotNull()
                         & F.col("volume").isNotNull())
    days = typed.groupBy("ticker", "trade_date").agg(
        F.min("open").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max("close").alias("close"), F.sum("volume").alias("volume"))
    return days.groupBy("ticker", F.trunc("trade_date", "month").alias("month")).agg(
        F.min_by("open", "trade_date").alias("first_open"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "trade_date").alias("last_close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("n_days"))


def monthly_price_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_price_summary(current_prices(load(spark, data_dir, QUOTES)))


MONTHLY_PRICE_SUMMARY_SQL = r"""
WITH q AS (
  SELECT *, CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trade_date AS DATE) END AS d
  FROM stock_quotes),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, d, open
    ORDER BY batch_id DESC, high DESC, low DESC, close DESC, volume DESC, adj_close DESC) AS rn
  FROM q WHERE d IS NOT NULL),
p AS (SELECT ticker, d AS trade_date, TRY_CAST(open AS DOUBLE) AS o, TRY_CAST(high AS DOUBLE) AS h,
        TRY_CAST(low AS DOUBLE) AS l, TRY_CAST(close AS DOUBLE) AS c, TRY_CAST(volume AS BIGINT) AS v
      FROM r WHERE rn = 1),
f AS (SELECT *, date_trunc('month', trade_date)::DATE AS month FROM p
      WHERE o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL AND v IS NOT NULL),
g AS (SELECT *, min(trade_date) OVER (PARTITION BY ticker, month) AS d0,
             max(trade_date) OVER (PARTITION BY ticker, month) AS d1 FROM f)
SELECT ticker, month, min(o) FILTER (WHERE trade_date = d0) AS first_open, max(h) AS high,
  min(l) AS low, max(c) FILTER (WHERE trade_date = d1) AS last_close, sum(v)::BIGINT AS volume,
  CAST(count(DISTINCT trade_date) AS INTEGER) AS n_days
FROM g GROUP BY ticker, month
"""
