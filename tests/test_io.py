"""Sources and sinks: round trips of odd values, save modes, folder layouts,
catalog tables and bulk transfer."""

import os
import subprocess
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tessera.sources import files


@pytest.fixture()
def folder():
    return os.path.join(tempfile.mkdtemp(prefix="tessera-io-"), "data")


# Made-up text values for the tests: newlines, quotes, commas, blanks, a carriage
# return, non-ASCII letters, an empty string and a null.
ODD_TEXT = ['plain', 'a,b', 'say "hi"', 'two\nlines', '  padded  ', 'cr\rinside', 'Zoë ß', '', None, '\\back']


def test_csv_round_trip_keeps_every_value(spark, folder):
    df = spark.createDataFrame(list(enumerate(ODD_TEXT)), "id bigint, payload string")
    files.write_csv(df.repartition(3), folder)
    back = files.read_csv_exact(spark, folder, "id bigint, payload string")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_headed_csv_reads_text_with_empty_strings(spark, folder):
    df = spark.createDataFrame([("1", ""), ("2", " "), ("3", "null"), ("4", "-")], "a string, b string")
    files.write_csv(df, folder)
    back = files.read_csv_header(spark, folder)
    assert back.columns == ["a", "b"]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_text_lines_keep_carriage_returns_and_empty_lines(spark, folder):
    df = spark.createDataFrame([("a\rb",), ("",), ("  x ",)], "value string")
    files.write_text(df, folder)
    back = files.read_text(spark, folder, min_partitions=4)
    assert sorted(r.value for r in back.collect()) == sorted(["a\rb", "", "  x "])


def test_json_round_trip_leaves_out_nulls(spark, folder):
    df = spark.createDataFrame([(1, "Zoë", None, 3), (2, None, 30, None)], "person_id bigint, name string, age int, num_friends int")
    files.write_json(df, folder)
    raw = spark.read.text(folder).collect()
    assert all("null" not in r.value for r in raw)
    back = files.read_json(spark, folder, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    inferred = files.read_json(spark, folder)
    assert dict(inferred.dtypes)["person_id"] == "bigint"


def test_parquet_and_avro_round_trips(spark, folder):
    df = spark.createDataFrame([(1, "Zoë" * 200, None), (1, None, "x")], "id bigint, t string, g string")
    files.write_parquet(df, folder + "/p")
    files.write_avro(df, folder + "/a")
    for back in (files.read_parquet(spark, folder + "/p"), files.read_avro(spark, folder + "/a")):
        assert back.dtypes == df.dtypes
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_delimited_reader_handles_quoted_names(spark, folder):
    lines = ['1 "A B"', '2 "SAY ""HI"""', '3 "Ö/ALIAS"']
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(folder)
    back = files.read_delimited(spark, folder, " ", "hero_id BIGINT, hero_name STRING")
    assert sorted(map(tuple, back.collect())) == [(1, "A B"), (2, 'SAY "HI"'), (3, "Ö/ALIAS")]


def test_typed_csv_by_position_and_header_flag(spark, folder):
    spark.createDataFrame([("S1,20200101, TMIN,-12,,",), ("S2,x,TMAX,abc,M,Q",)], "value string").coalesce(1).write.text(folder)
    schema = "station_id STRING, entity_id INT, temp_type STRING, temp FLOAT, col_5 STRING, col_6 STRING"
    rows = sorted(map(tuple, files.read_csv_typed(spark, folder, schema).collect()))
    assert rows == [("S1", 20200101, " TMIN", -12.0, None, None), ("S2", None, "TMAX", None, "M", "Q")]
    assert files.read_csv_typed(spark, folder, schema, header=True).count() == 1


def test_parse_lines_by_position(spark):
    df = spark.createDataFrame([("7, Ann ,,12",), ("x,B,3,",)], "value string")
    out = files.parse_lines(df, ",", [(0, "id", "bigint"), (1, "name", "string"), (2, "age", "int"),
                                      (3, "n", "int")])
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(7, " Ann ", None, 12), (None, "B", 3, None)], key=repr)


def test_partitioned_write_prunes_folders(spark, folder):
    df = spark.range(100).select(F.col("id"), (F.col("id") % 3).cast("int").alias("year"),
                                 (F.col("id") % 2).cast("int").alias("month"))
    files.write_partitioned(df, folder, ["year", "month"])
    assert sorted(d for d in os.listdir(folder) if d.startswith("year=")) == ["year=0", "year=1", "year=2"]
    filtered = spark.read.parquet(folder).filter("year = 1 AND month = 0")
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    assert filtered.count() == len([i for i in range(100) if i % 3 == 1 and i % 2 == 0])


def test_file_view_queries_files_directly(spark, folder):
    spark.range(10).write.parquet(folder)
    files.file_view(spark, "ten_rows", "parquet", folder)
    assert spark.sql("SELECT count(*) AS n FROM ten_rows").first().n == 10


def test_read_by_extension(spark, folder):
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    df.write.json(folder + "/t.json")
    assert files.format_of(folder + "/t.json") == "json"
    assert files.read_by_extension(spark, folder + "/t.json").count() == 1


STORE_ONE_BATCH = """
import sys
from pyspark.sql import SparkSession
from tessera.sources import catalog

folder, key = sys.argv[1], int(sys.argv[2])
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", str(1 + key))
         .config("spark.sql.warehouse.dir", f"{folder}/warehouse-{key}").getOrCreate())
batch = spark.createDataFrame([(key, "v", 2020 + key)], "k int, v string, y int")
for name, how in {"plain": {}, "by_year": {"partition_by": ["y"]}, "bucketed": {"buckets": 1 + key}}.items():
    catalog.create_keyed_table(spark, name, batch.schema, ["k", "y"], root=f"{folder}/{name}", **how)
    catalog.upsert(spark, name, batch)
    print(name, sorted(r.k for r in spark.table(name).collect()))
"""


def test_keyed_tables_keep_their_rows_between_processes(folder):
    for key, stored in (1, [1]), (2, [1, 2]), (3, [1, 2, 3]):
        done = subprocess.run([sys.executable, "-c", STORE_ONE_BATCH, folder, str(key)], text=True,
                              capture_output=True, cwd=Path(__file__).parents[1])
        assert done.stdout.splitlines() == [f"{name} {stored}" for name in ("plain", "by_year", "bucketed")], done.stderr
