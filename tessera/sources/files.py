"""File sources and sinks: text, CSV, JSON lines, Parquet, Avro, SQL views over
files and partitioned writes.  Readers never infer a schema unless asked, since
inference costs an extra pass over the data."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.scalars import strict_cast

# Avro support ships with Spark but its short name is not always registered, so
# the data source is addressed by class name.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# CSV written so that any text survives a round trip: RFC-style doubled quotes,
# no trimming of leading or trailing blanks, empty strings quoted (nulls stay
# empty fields).
CSV_EXACT_WRITE = {"escape": '"', "ignoreLeadingWhiteSpace": "false",
                   "ignoreTrailingWhiteSpace": "false"}

# Reading side of the same convention.  Spark's default null marker is the empty
# string, which would turn a quoted empty field into null too; a NUL character
# as the marker leaves unquoted empty fields null and quoted ones empty.
CSV_EXACT_READ = {"escape": '"', "nullValue": "\u0000"}


# ---------------------------------------------------------------- text

def read_text(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """One row (column ``value``) per line; only a newline ends a line, so a
    carriage return inside a line is kept.  ``min_partitions`` spreads small
    inputs over more tasks and changes no row."""
    df = spark.read.option("lineSep", "\n").text(path)
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def write_text(df: DataFrame, path: str, cols: Sequence[str] | None = None, sep: str = " ",
               mode: str = "overwrite") -> None:
    """One line per row: the chosen columns joined by ``sep``; no escaping."""
    cols = list(cols) if cols else df.columns
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]) if len(cols) > 1 \
        else F.col(cols[0]).cast("string")
    df.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


# ---------------------------------------------------------------- CSV

def read_csv_header(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Headed CSV with every column as text, named by the header.  A quoted empty
    field reads as an empty string, an unquoted empty field as null."""
    return (spark.read.options(**CSV_EXACT_READ).option("header", "true")
            .option("multiLine", str(multiline).lower()).csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV with types inferred from the values (an extra pass)."""
    return (spark.read.option("header", "true").option("inferSchema", "true")
            .option("escape", '"').csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str,
                   header: bool = False, strict: bool = False, sep: str = ",") -> DataFrame:
    """CSV bound to a given schema by position.  A field that does not parse
    reads as null, or fails the job with ``strict``."""
    return (spark.read.schema(schema).option("header", str(header).lower())
            .option("sep", sep).option("mode", "FAILFAST" if strict else "PERMISSIVE")
            .option("escape", '"').csv(path))


def read_delimited(spark: SparkSession, path: str, sep: str, schema: T.StructType | str,
                   header: bool = False) -> DataFrame:
    """Any single-character delimiter, with double-quoted fields whose inner quotes
    are doubled (e.g. ``12 "NAME WITH SPACES"``)."""
    return (spark.read.schema(schema).option("sep", sep).option("quote", '"')
            .option("escape", '"').option("header", str(header).lower()).csv(path))


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite",
              **opts: str) -> None:
    """Headed CSV that preserves any text, including embedded newlines, quotes,
    commas and surrounding blanks; read it back with ``multiline=True``."""
    options = {**CSV_EXACT_WRITE, "header": str(header).lower(), **opts}
    df.write.mode(mode).options(**options).csv(path)


def read_csv_exact(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read CSV written by ``write_csv`` under a schema, records spanning lines."""
    return (spark.read.schema(schema).options(**CSV_EXACT_READ).option("header", "true")
            .option("multiLine", "true").csv(path))


# ---------------------------------------------------------------- JSON

def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines; a missing key reads as null.  Without a schema the types are
    inferred (whole numbers as BIGINT, columns in name order)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON lines, one object per row, null fields left out."""
    df.write.mode(mode).json(path)


# ---------------------------------------------------------------- columnar

def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Columnar files, replacing an earlier copy by default."""
    df.write.mode(mode).parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of Parquet files."""
    return spark.read.parquet(path)


def write_avro(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Row-oriented files that carry their own schema."""
    df.write.mode(mode).format(AVRO_FORMAT).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro files with the schema they carry."""
    return spark.read.format(AVRO_FORMAT).load(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite",
                      fmt: str = "parquet", tasks: int | None = None) -> None:
    """One folder per value of the partition columns, so reads filtered on them
    open only the matching folders.

    Rows are range-partitioned on the partition columns followed by a row hash:
    small folders share a task (few files), while a folder holding a large share
    of the rows is split over several tasks by hash range instead of landing in
    one task."""
    spark = df.sparkSession
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    laid_out = df.repartitionByRange(n, *[F.col(c) for c in by], spread)
    laid_out.write.mode(mode).partitionBy(*by).format(fmt).save(path)


def file_view(spark: SparkSession, name: str, fmt: str, path: str) -> None:
    """A temporary SQL view declared directly over a folder of files."""
    fmt_name = AVRO_FORMAT if fmt == "avro" else fmt
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` USING {fmt_name} OPTIONS (path '{path}')")


def format_of(path: str) -> str:
    """Format from a file name: the text after its last dot."""
    return os.path.basename(path.rstrip("/")).rsplit(".", 1)[-1].lower()


def read_by_extension(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a file by its extension (csv with a header and every column as text,
    json, parquet, avro, txt)."""
    fmt = (fmt or format_of(path)).lower()
    if fmt == "csv":
        return read_csv_header(spark, path, multiline=True)
    if fmt in ("json", "jsonl"):
        return spark.read.json(path)
    if fmt == "avro":
        return read_avro(spark, path)
    if fmt in ("txt", "text"):
        return read_text(spark, path)
    return spark.read.format(fmt).load(path)


# ---------------------------------------------------------------- parsing lines

def parse_lines(df: DataFrame, sep: str, fields: Sequence[tuple[int, str, str]],
                col: str = "value", strict: bool = False) -> DataFrame:
    """Split each line on a literal separator (no quoting) and pick fields by
    position, naming and casting them: ``fields`` is a list of (index, name,
    type).  An empty or unparsable field gives null (or fails with ``strict``)."""
    import re
    parts = F.split(F.col(col), re.escape(sep), -1)
    out: list[Column] = []
    for index, name, dtype in fields:
        raw = F.get(parts, index)
        if dtype == "string":
            out.append(raw.alias(name))
        else:
            value = F.nullif(raw, F.lit(""))
            out.append((strict_cast(value, dtype, name) if strict else value.try_cast(dtype)).alias(name))
    return df.select(*out)
