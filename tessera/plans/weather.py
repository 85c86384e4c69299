"""Weather station analytics over daily observation rows.

Input ``station_readings`` (station_id, obs_day yyyymmdd, element, value in
tenths, flags).  Element codes are compared exactly as delivered, so lower-case
or padded codes never count as a valid code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.scalars import format_values, round_half_up, tenths_c_to_f, trim_blanks
from tessera.functions.udfs import reduce_by_key
from tessera.operators.windows import chunked_sequence, partition_stats, remaining_sum, running_sum
from tessera.sources.tables import load

READINGS = "station_readings"
ELEMENTS = ["TMAX", "TMIN", "PRCP", "SNOW", "SNWD"]


def _element(readings: DataFrame, code: str) -> DataFrame:
    return readings.filter((F.col("element") == code) & F.col("value").isNotNull())


def _extreme_report(readings: DataFrame, code: str, agg) -> DataFrame:
    ext = _element(readings, code).groupBy("station_id").agg(agg("value").alias("_v"))
    temp = round_half_up(tenths_c_to_f("_v"), 2)
    return ext.select("station_id", temp.alias("temperature_f")).select(
        "station_id", "temperature_f",
        format_values("%s\t%.2fF", "station_id", "temperature_f").alias("report"))


def station_min_temperature(readings: DataFrame) -> DataFrame:
    """Lowest TMIN per station in degrees Fahrenheit (2 decimals), with a
    tab-separated report line, coldest first.  The element filter is pushed to the
    Parquet scan; the minimum is partially aggregated before the shuffle."""
    return _extreme_report(readings, "TMIN", F.min).orderBy("temperature_f", "station_id")


def station_min_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_min_temperature(load(spark, data_dir, READINGS))


STATION_MIN_TEMPERATURE_SQL = """
WITH m AS (SELECT station_id, min(value) AS v FROM station_readings
           WHERE element = 'TMIN' AND value IS NOT NULL GROUP BY station_id),
t AS (SELECT station_id, round(CAST(v AS DOUBLE) * 0.1::DOUBLE * 1.8::DOUBLE + 32.0::DOUBLE, 2) AS temperature_f FROM m)
SELECT station_id, temperature_f, station_id || chr(9) || printf('%.2f', temperature_f) || 'F' AS report
FROM t ORDER BY temperature_f, station_id
"""


def station_max_temperature(readings: DataFrame) -> DataFrame:
    """Highest TMAX per station in degrees Fahrenheit, with a report line."""
    return _extreme_report(readings, "TMAX", F.max)


def station_max_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_max_temperature(load(spark, data_dir, READINGS))


STATION_MAX_TEMPERATURE_SQL = """
WITH m AS (SELECT station_id, max(value) AS v FROM station_readings
           WHERE element = 'TMAX' AND value IS NOT NULL GROUP BY station_id),
t AS (SELECT station_id, round(CAST(v AS DOUBLE) * 0.1::DOUBLE * 1.8::DOUBLE + 32.0::DOUBLE, 2) AS temperature_f FROM m)
SELECT station_id, temperature_f, station_id || chr(9) || printf('%.2f', temperature_f) || 'F' AS report
FROM t
"""


def daily_readings(readings: DataFrame, code: str = "TMAX", period: F.Column | None = None) -> DataFrame:
    """One row per distinct (station_id, obs_day, value) of an exact element code
    with a non-null value; repeated deliveries collapse.

    ``period``, worked out from the day, is added as a column.  Readings are then dealt
    to tasks by station and period and sorted, which puts repeats side by side, so steps
    that work by station and period need no shuffle and no sort of their own."""
    d = _element(readings, code).select("station_id", "obs_day", "value")
    if period is None:
        return d.distinct()
    # Adding 0 turns -0.0 into 0.0: they are one value, as for distinct().
    d = d.select("station_id", "obs_day", (F.col("value") + F.lit(0).cast("float")).alias("value"),
                 period.alias("period")).repartition("station_id", "period")
    reading = F.struct("obs_day", "value")
    before = F.lag(reading).over(Window.partitionBy("station_id", "period").orderBy("obs_day", "value"))
    return d.withColumn("_repeat", before.eqNullSafe(reading)).filter(~F.col("_repeat")).drop("_repeat")


def _station_order():
    return Window.partitionBy("station_id").orderBy("obs_day", "value")


def _year_of_day() -> F.Column:
    return F.floor(F.col("obs_day") / 10000).cast("int")


def neighbour_readings(readings: DataFrame, code: str = "TMAX") -> DataFrame:
    """Daily readings of one element with the previous and next reading of the same
    station.  The window runs per (station, month) so a station with a large
    share of all rows is spread over its months; only each month's first and last
    readings are then compared across months (see ``chunked_sequence``)."""
    month = F.floor(F.col("obs_day") / 100).cast("int")
    d = daily_readings(readings, code, period=month)
    return chunked_sequence(d, "station_id", ["obs_day", "value"], ["period"],
                            carry=["value"], row_number_name=None).drop("period")


def daily_temperature_changes(readings: DataFrame) -> DataFrame:
    """Previous and next daily maximum of each station and the change from the
    previous one."""
    n = neighbour_readings(readings, "TMAX")
    return n.select(
        "station_id", "obs_day", "value",
        F.col("value_prev").alias("prev_value"), F.col("value_next").alias("next_value"),
        (F.col("value").cast("double") - F.col("value_prev").cast("double")).alias("change"))


def daily_temperature_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_temperature_changes(load(spark, data_dir, READINGS))


DAILY_TEMPERATURE_CHANGES_SQL = """
-- value + 0 turns -0.0 into 0.0: they are one value, as Spark's DISTINCT treats them.
WITH d AS (SELECT DISTINCT station_id, obs_day, value + CAST(0 AS FLOAT) AS value FROM station_readings
           WHERE element = 'TMAX' AND value IS NOT NULL)
SELECT station_id, obs_day, value,
  lag(value) OVER w AS prev_value, lead(value) OVER w AS next_value,
  CAST(value AS DOUBLE) - CAST(lag(value) OVER w AS DOUBLE) AS change
FROM d WINDOW w AS (PARTITION BY station_id ORDER BY obs_day, value)
"""


def temperature_moving_average(readings: DataFrame, before: int = 1, after: int = 1) -> DataFrame:
    """Centred moving average of the daily maximum over a frame of rows that
    shrinks at a station's first and last readings.

    The default one-before, one-after frame is computed from each reading's
    neighbours (hot stations spread over their months, summed in frame order);
    other frame sizes use a window per station."""
    if before == 1 and after == 1:
        n = neighbour_readings(readings, "TMAX")
        v, p, x = (F.col(c).cast("double") for c in ("value", "value_prev", "value_next"))
        total = F.when(p.isNotNull(), p + v).otherwise(v)
        total = F.when(x.isNotNull(), total + x).otherwise(total)
        count = F.lit(1) + p.isNotNull().cast("int") + x.isNotNull().cast("int")
        return n.select("station_id", "obs_day", "value", (total / count).alias("moving_avg"))
    d = daily_readings(readings, "TMAX")
    w = _station_order().rowsBetween(-before, after)
    return d.select("station_id", "obs_day", "value",
                    F.avg(F.col("value").cast("double")).over(w).alias("moving_avg"))


def temperature_moving_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature_moving_average(load(spark, data_dir, READINGS))


TEMPERATURE_MOVING_AVERAGE_SQL = """
-- value + 0 turns -0.0 into 0.0: they are one value, as Spark's DISTINCT treats them.
WITH d AS (SELECT DISTINCT station_id, obs_day, value + CAST(0 AS FLOAT) AS value FROM station_readings
           WHERE element = 'TMAX' AND value IS NOT NULL)
SELECT station_id, obs_day, value,
  avg(CAST(value AS DOUBLE)) OVER (PARTITION BY station_id ORDER BY obs_day, value
      ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS moving_avg
FROM d
"""


def cumulative_precipitation(readings: DataFrame) -> DataFrame:
    """Running and remaining precipitation totals within each station's calendar
    year.  Partitioning by (station, year) spreads a hot station over its years; the
    remaining total is the year's total without what came before."""
    d = daily_readings(readings, "PRCP").withColumn(
        "year", F.floor(F.col("obs_day") / 10000).cast("int"))
    by, order = ["station_id", "year"], ["obs_day", "value"]
    return remaining_sum(running_sum(d, by, order, "value"), by, order, "value").select(
        "station_id", "year", "obs_day", "value", "running_total", "remaining_total")


def cumulative_precipitation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_precipitation(load(spark, data_dir, READINGS))


CUMULATIVE_PRECIPITATION_SQL = """
-- value + 0 turns -0.0 into 0.0: they are one value, as Spark's DISTINCT treats them.
WITH d AS (SELECT DISTINCT station_id, obs_day, value + CAST(0 AS FLOAT) AS value FROM station_readings
           WHERE element = 'PRCP' AND value IS NOT NULL)
SELECT station_id, CAST(obs_day // 10000 AS INTEGER) AS year, obs_day, value,
  sum(CAST(value AS DOUBLE)) OVER (PARTITION BY station_id, obs_day // 10000 ORDER BY obs_day, value
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
  sum(CAST(value AS DOUBLE)) OVER (PARTITION BY station_id, obs_day // 10000 ORDER BY obs_day, value
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS remaining_total
FROM d
"""


def station_elements(readings: DataFrame) -> DataFrame:
    """Distinct element texts of each station, as delivered, sorted."""
    return readings.groupBy("station_id").agg(
        F.sort_array(F.collect_set("element")).alias("elements"))


def station_elements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_elements(load(spark, data_dir, READINGS))


STATION_ELEMENTS_SQL = """
SELECT station_id, list_sort(list(DISTINCT element)) AS elements
FROM station_readings GROUP BY station_id
"""


def station_element_grid(readings: DataFrame, codes=tuple(ELEMENTS)) -> DataFrame:
    """Every station with every valid element code and its reading count (0 when
    none arrived).  One aggregation counts all codes per station at once; the
    grid rows are then produced by unpivoting, with no cross join."""
    counts = readings.groupBy("station_id").agg(*[
        F.count(F.when(F.col("element") == c, F.lit(1))).alias(f"_{c}") for c in codes])
    cells = F.array(*[F.struct(F.lit(c).alias("element"), F.col(f"_{c}").alias("n_readings"))
                      for c in codes])
    return counts.select("station_id", F.inline(cells))


def station_element_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_element_grid(load(spark, data_dir, READINGS))


STATION_ELEMENT_GRID_SQL = """
WITH s AS (SELECT DISTINCT station_id FROM station_readings),
e AS (SELECT unnest(['TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD']) AS element),
c AS (SELECT station_id, element, count(*) AS n FROM station_readings GROUP BY ALL)
SELECT s.station_id, e.element, coalesce(c.n, 0) AS n_readings
FROM s CROSS JOIN e LEFT JOIN c ON c.station_id = s.station_id AND c.element = e.element
"""


def station_yearly_extremes(readings: DataFrame) -> DataFrame:
    """Coldest TMIN and hottest TMAX per station and year, in Fahrenheit."""
    r = readings.filter(F.col("element").isin("TMIN", "TMAX") & F.col("value").isNotNull())
    agg = r.groupBy("station_id", F.floor(F.col("obs_day") / 10000).cast("int").alias("year")).agg(
        F.min(F.when(F.col("element") == "TMIN", F.col("value"))).alias("_lo"),
        F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("_hi"))
    return agg.select("station_id", "year",
                      round_half_up(tenths_c_to_f("_lo"), 2).alias("min_temp_f"),
                      round_half_up(tenths_c_to_f("_hi"), 2).alias("max_temp_f"))


def station_yearly_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_yearly_extremes(load(spark, data_dir, READINGS))


STATION_YEARLY_EXTREMES_SQL = """
WITH a AS (
  SELECT station_id, CAST(obs_day // 10000 AS INTEGER) AS year,
    min(CASE WHEN element = 'TMIN' THEN value END) AS lo,
    max(CASE WHEN element = 'TMAX' THEN value END) AS hi
  FROM station_readings WHERE element IN ('TMIN', 'TMAX') AND value IS NOT NULL
  GROUP BY station_id, obs_day // 10000)
SELECT station_id, year,
  round(CAST(lo AS DOUBLE) * 0.1::DOUBLE * 1.8::DOUBLE + 32.0::DOUBLE, 2) AS min_temp_f,
  round(CAST(hi AS DOUBLE) * 0.1::DOUBLE * 1.8::DOUBLE + 32.0::DOUBLE, 2) AS max_temp_f
FROM a
"""


def larger(a, b):
    """The larger of two numbers: the merge function of the hottest-reading job."""
    return a if a >= b else b


def hottest_reading_by_custom_reduce(readings: DataFrame, fn=larger) -> DataFrame:
    """Fold each station's TMAX values with a caller-supplied associative,
    commutative function (two-phase: per partition, then per key)."""
    values = _element(readings, "TMAX").select("station_id", "value")
    return reduce_by_key(values, ["station_id"], "value", fn, "float", name="max_value")


def keyed_custom_reduce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hottest_reading_by_custom_reduce(load(spark, data_dir, READINGS))


KEYED_CUSTOM_REDUCE_SQL = """
SELECT station_id, max(value) AS max_value FROM station_readings
WHERE element = 'TMAX' AND value IS NOT NULL GROUP BY station_id
"""


def station_coverage_by_year(readings: DataFrame, code: str = "TMAX") -> DataFrame:
    """Per station and year, the number of calendar days with a valid reading of an
    exact element code and that number's share of the year's days.  Distinct
    days are found by a first aggregation on (station, day), then counted."""
    days = (_element(readings, code).select("station_id", "obs_day").distinct()
            .withColumn("year", _year_of_day()))
    per_year = days.groupBy("station_id", "year").agg(F.count(F.lit(1)).alias("n_days"))
    y = F.col("year")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days_in_year = F.when(leap, F.lit(366)).otherwise(F.lit(365))
    return per_year.select("station_id", "year", "n_days",
                           (F.col("n_days") / days_in_year).alias("coverage"))


def station_coverage_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_coverage_by_year(load(spark, data_dir, READINGS))


STATION_COVERAGE_BY_YEAR_SQL = """
WITH d AS (SELECT DISTINCT station_id, obs_day FROM station_readings
           WHERE element = 'TMAX' AND value IS NOT NULL),
y AS (SELECT station_id, CAST(obs_day // 10000 AS INTEGER) AS year, count(*) AS n_days FROM d GROUP BY 1, 2)
SELECT station_id, year, n_days,
  n_days / CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END AS coverage
FROM y
"""


def temperature_anomalies(readings: DataFrame, code: str = "TMAX") -> DataFrame:
    """Every daily reading of an element beside what is normal for its station in that
    calendar month of any year, and its distance from the mean."""
    month = F.floor(F.col("obs_day") / 100).cast("int") % 100
    stats = partition_stats(daily_readings(readings, code).withColumn("month", month), ["station_id", "month"], "value")
    return stats.select(
        "station_id", "obs_day", "value", F.col("value_count").alias("n_readings"),
        F.col("value_avg").alias("normal_avg"), F.col("value_min").alias("normal_min"),
        F.col("value_max").alias("normal_max"),
        (F.col("value").cast("double") - F.col("value_avg")).alias("anomaly"))


def temperature_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature_anomalies(load(spark, data_dir, READINGS))


TEMPERATURE_ANOMALIES_SQL = """
-- value + 0 turns -0.0 into 0.0: they are one value, as Spark's DISTINCT treats them.
WITH d AS (SELECT DISTINCT station_id, obs_day, value + CAST(0 AS FLOAT) AS value FROM station_readings
           WHERE element = 'TMAX' AND value IS NOT NULL)
SELECT station_id, obs_day, value, count(*) OVER w AS n_readings, avg(CAST(value AS DOUBLE)) OVER w AS normal_avg,
  min(value) OVER w AS normal_min, max(value) OVER w AS normal_max,
  CAST(value AS DOUBLE) - avg(CAST(value AS DOUBLE)) OVER w AS anomaly
FROM d WINDOW w AS (PARTITION BY station_id, obs_day // 100 % 100)
"""


def daily_weather_table(readings: DataFrame) -> DataFrame:
    """One row per station and day with the day's elements side by side: highest TMAX and
    lowest TMIN in Fahrenheit, and the largest PRCP, SNOW and SNWD as delivered.

    Codes are repaired first (blanks around them and case do not matter).  One aggregation
    reads each value into the column of its element, so nothing is joined."""
    r = readings.select("station_id", "obs_day", "value", F.upper(trim_blanks("element")).alias("code"))
    r = r.filter(F.col("code").isin(ELEMENTS) & F.col("value").isNotNull())
    of = lambda code: F.when(F.col("code") == code, F.col("value"))
    days = r.groupBy("station_id", "obs_day").agg(
        F.max(of("TMAX")).alias("tmax"), F.min(of("TMIN")).alias("tmin"),
        *(F.max(of(code)).alias(code.lower()) for code in ("PRCP", "SNOW", "SNWD")))
    return days.select("station_id", "obs_day", round_half_up(tenths_c_to_f("tmax"), 2).alias("tmax_f"),
                       round_half_up(tenths_c_to_f("tmin"), 2).alias("tmin_f"), "prcp", "snow", "snwd")


def daily_weather_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_weather_table(load(spark, data_dir, READINGS))


DAILY_WEATHER_TABLE_SQL = r"""
WITH r AS (SELECT station_id, obs_day, value, upper(regexp_replace(element, '^\s+|\s+$', '', 'g')) AS code
           FROM station_readings WHERE value IS NOT NULL),
d AS (SELECT station_id, obs_day, max(value) FILTER (code = 'TMAX') AS hi, min(value) FILTER (code = 'TMIN') AS lo,
        max(value) FILTER (code = 'PRCP') AS prcp, max(value) FILTER (code = 'SNOW') AS snow,
        max(value) FILTER (code = 'SNWD') AS snwd
      FROM r WHERE code IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD') GROUP BY ALL)
SELECT station_id, obs_day, round(CAST(hi AS DOUBLE) * 0.1::DOUBLE * 1.8::DOUBLE + 32.0::DOUBLE, 2) AS tmax_f,
  round(CAST(lo AS DOUBLE) * 0.1::DOUBLE * 1.8::DOUBLE + 32.0::DOUBLE, 2) AS tmin_f, prcp, snow, snwd
FROM d
"""
