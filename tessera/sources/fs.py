"""File listing and removal through Spark, so paths on any Hadoop-compatible file
system work the same as local ones."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> list[str]:
    """Paths of the data files in a folder (hidden and underscore files skipped).

    Uses the binary-file source with only the ``path`` column selected, so file
    contents are never read; only the list of names reaches the driver."""
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    rows = reader.load(folder).select("path").orderBy("path").collect()
    return [r.path for r in rows]


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the immediate sub-folders holding data files."""
    root = folder.rstrip("/")
    names = set()
    for path in list_files(spark, folder, recursive=True):
        rest = path.split(root.split(":", 1)[-1].rstrip("/"), 1)[-1].lstrip("/")
        if "/" in rest:
            names.add(rest.split("/", 1)[0])
    return sorted(names)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in a folder, sorted; none if it is absent."""
    p, fs = _hadoop_path(spark, folder)
    return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []


def exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Size of all files in a folder."""
    p, fs = _hadoop_path(spark, folder)
    return fs.getContentSummary(p).getLength()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def file_name(path: str) -> str:
    """Last path component."""
    return path.rstrip("/").rsplit("/", 1)[-1]


def base_name_column(col: str = "path"):
    """Column holding the last path component of a path column."""
    return F.element_at(F.split(F.col(col), "/"), -1)
