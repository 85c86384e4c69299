"""Reading keyed tables from other jobs, by format, namespace and name.

    spark.dataSource.register(StoredTables)
    spark.read.format("tessera").options(store=folder, namespace="default", table="stock_prices").load()

``store`` is the shared folder of the job that wrote the table (``session.shared_root``).  The
catalog of that job is not needed: the latest version is looked up in the table's own records.
A schema given to the reader picks columns, and only those are read from the files.

Tables whose upserts only add rows hold several rows per key.  ``read_stored_table`` keeps the
latest; the format alone reads them only with the option ``all_rows`` set to true.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

import tessera
from tessera.session import shared_root
from tessera.sources.catalog import merge_latest

cloudpickle.register_pickle_by_value(tessera)


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it, for a plain path or a URI of any scheme that Arrow knows."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _files(system: fs.FileSystem, folder: str, ending: str) -> list[str]:
    found = system.get_file_info(fs.FileSelector(folder, recursive=True))
    return sorted(f.path for f in found if f.is_file and f.path.endswith(ending))


class StoredFile(InputPartition):
    """One file of a table and the folder of the version that it belongs to."""

    def __init__(self, path: str, base: str):
        self.path, self.base = path, base

    def rows(self) -> ds.Dataset:
        """The file as a dataset; columns that its folders name are part of it."""
        system, path = _opened(self.path)
        return ds.dataset([path], filesystem=system, format="parquet", partition_base_dir=_opened(self.base)[1],
                          partitioning=ds.HivePartitioning.discover())


class StoredTables(DataSource):
    """Keyed tables by ``namespace`` and ``table`` under the folder ``store``."""

    @classmethod
    def name(cls) -> str:
        return "tessera"

    def table(self) -> tuple[str, list[dict]]:
        """Folder of the table and the records of its latest version."""
        missing = [o for o in ("store", "table") if not self.options.get(o)]
        if missing:
            raise ValueError(f"option {missing[0]} is not set")
        namespace, table = self.options.get("namespace", "default"), self.options["table"]
        name = table if namespace == "default" else f"{namespace}.{table}"
        root = f"{self.options['store'].rstrip('/')}/tessera/tables/{name}"
        system, path = _opened(root)
        if system.get_file_info(f"{path}/versions").type == fs.FileType.NotFound:
            raise ValueError(f"no table {name} is stored under {self.options['store']}")
        complete = _files(system, f"{path}/versions", "/_SUCCESS")
        records = _files(system, complete[-1].rsplit("/", 1)[0], ".json")
        lines = [line for record in records for line in system.open_input_stream(record).read().decode().splitlines()]
        return root, [json.loads(line) for line in lines]

    def files(self) -> list[StoredFile]:
        root, records = self.table()
        if "latest_by" in records[0] and self.options.get("all_rows") != "true":
            raise ValueError("the table holds several rows per key: use read_stored_table, or set all_rows to true")
        files = []
        for folder in sorted({record["folder"] for record in records}):
            own = _opened(folder)
            scheme = folder[:len(folder) - len(own[1])] if folder.endswith(own[1]) else ""
            files += [StoredFile(scheme + file, root) for file in _files(*own, ".parquet")]
        return files

    def schema(self) -> StructType:
        return from_arrow_schema(self.files()[0].rows().schema)

    def reader(self, schema: StructType) -> DataSourceReader:
        return StoredTableReader(self.files(), schema)


class StoredTableReader(DataSourceReader):
    """Reads the columns of a schema, one task per file."""

    def __init__(self, files: list[StoredFile], schema: StructType):
        self.files, self.schema = files, schema

    def partitions(self) -> list[StoredFile]:
        return self.files

    def read(self, partition: StoredFile) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(self.schema)
        for batch in partition.rows().to_batches(columns=target.names):
            yield pa.RecordBatch.from_arrays([batch.column(f.name).cast(f.type) for f in target], schema=target)


def read_stored_table(spark: SparkSession, table: str, namespace: str = "default", store: str | None = None,
                      schema: StructType | str | None = None) -> DataFrame:
    """A keyed table that this or another job stored, by namespace and name.  ``store`` defaults to
    this session's shared folder."""
    spark.dataSource.register(StoredTables)
    options = {"store": store or shared_root(spark), "namespace": namespace, "table": table}
    reader = spark.read.format(StoredTables.name()).options(**options)
    record = StoredTables(options).table()[1][0]
    if "latest_by" in record:
        rows = reader.option("all_rows", "true").load()
        latest = merge_latest(None, rows, record["key"].split(","), [c for c in record["latest_by"].split(",") if c])
        wanted = StructType.fromDDL(schema) if isinstance(schema, str) else schema or latest.schema
        return latest.select(*(latest[f.name].cast(f.dataType) for f in wanted))
    return (reader.schema(schema) if schema is not None else reader).load()
