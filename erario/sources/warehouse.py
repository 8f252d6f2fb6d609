"""A star-schema warehouse: partitioned Parquet folders and one pointer.

Every write puts its rows into a new folder, ``<table>/load_batch=<id>``,
with facts split further by period. A small JSON file then names the
folders that make up each table; the newest such file is the warehouse as
readers see it. A table is therefore one partitioned dataset and one scan,
however many loads it took, and what a reader has open is never
overwritten. Changes of several tables that belong together, such as new
facts and the log of their requests, share one pointer (``together``).

A warehouse may start from a folder of seed tables (``<name>.parquet``),
which are only ever read. Each table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.schemas import FACT_SOURCE, TABLES
from erario.sources.tables import table_path

POINTERS = "_pointers"
BATCH = "load_batch"
#: Tables that are split by a column, so that parts of them can be replaced.
PARTITIONED_BY = {"fato_fiscal": "id_tempo"}
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seed_folder: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_folder = seed_folder
        self._changes: dict[str, dict] | None = None
        self._newest: tuple[int, dict[str, dict]] = (0, {})
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._path, self._files = hadoop.Path, hadoop.Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # ------------------------------------------------------------------ read
    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """The current rows of a table (none if it was never written)."""
        return self.rows(name).select(*(columns or TABLES[name].names))

    def rows(self, name: str) -> DataFrame:
        """Like ``read``, with the columns that tell where facts came from.
        Whatever is written back to a table must start from these."""
        table, schema = self._table(name), _stored_schema(name)
        frames = []
        if table["seed"]:
            frames.append(self.spark.read.schema(schema).parquet(table["seed"]))
        if table["folders"]:
            base = f"{self.root}/{name}"
            reader = self.spark.read.schema(T.StructType([*schema, T.StructField(BATCH, T.StringType())]))
            found = reader.option("basePath", base).parquet(*[f"{base}/{folder}" for folder in table["folders"]])
            frames.append(found.select(*schema.names))
        if not frames:
            return self.spark.createDataFrame([], schema)
        return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])

    def has(self, name: str) -> bool:
        table = self._table(name)
        return bool(table["seed"] or table["version"])

    def version(self, name: str) -> int:
        """How often the table was written."""
        return self._table(name)["version"]

    def meta(self, name: str) -> dict:
        """Small facts kept with the table, such as the largest id ever stored."""
        return self._table(name)["meta"]

    # ----------------------------------------------------------------- write
    @contextmanager
    def together(self) -> Iterator[None]:
        """Publish what the block writes to several tables, each once, in one
        step at its end. Until then, and if the block fails, readers (the
        block's own included) see the tables as they were."""
        self._changes = {}
        try:
            yield
            changes, self._changes = self._changes, None
            self._publish(changes)
        finally:
            self._changes = None

    def replace(self, name: str, df: DataFrame, meta: dict | None = None) -> DataFrame:
        """Make ``df`` the whole table."""
        return self._change(name, None, self._write(name, df), meta)

    def append(self, name: str, df: DataFrame, meta: dict | None = None) -> DataFrame:
        """Add rows to a table without touching the stored ones."""
        table = self._table(name)
        return self._change(name, table["seed"], table["folders"] + self._write(name, df), meta)

    def replace_partitions(self, name: str, df: DataFrame, values: DataFrame, meta: dict | None = None) -> DataFrame:
        """Replace the partitions listed in ``values`` by ``df``, their
        complete new content. The others keep their folders; a seed table,
        which has none, is split on the first call."""
        column = PARTITIONED_BY[name]
        gone = {r[0] for r in values.select(column).distinct().collect()}
        names = {f"{column}={NULL_PARTITION if value is None else value}" for value in gone}
        table = self._table(name)
        kept = [folder for folder in table["folders"] if folder.rsplit("/", 1)[1] not in names]
        if table["seed"]:
            seed = self.spark.read.schema(_stored_schema(name)).parquet(table["seed"])
            value = F.col(column)
            kept += self._write(name, seed.where(
                F.when(value.isNull(), F.lit(None not in gone)).otherwise(~value.isin([v for v in gone if v is not None]))
            ))
        return self._change(name, None, kept + self._write(name, df), meta)

    def compact(self, name: str) -> DataFrame:
        """Rewrite a table of many small batches as a single one."""
        return self.replace(name, self.rows(name))

    # ------------------------------------------------------------- internals
    def _write(self, name: str, df: DataFrame) -> list[str]:
        """Write rows as a new batch; returns its folders below the table's."""
        batch = f"{BATCH}={uuid.uuid4().hex}"
        path = f"{self.root}/{name}/{batch}"
        missing = {f.name: F.lit(None).cast(f.dataType) for f in FACT_SOURCE if f.name not in df.columns}
        writer = df.withColumns(missing).select(*_stored_schema(name).names).write
        column = PARTITIONED_BY.get(name)
        if column is None:
            writer.parquet(path)
            return [batch]
        writer.partitionBy(column).parquet(path)
        return sorted(f"{batch}/{folder}" for folder in self._names(path) if folder.startswith(f"{column}="))

    def _change(self, name: str, seed: str | None, folders: list[str], meta: dict | None) -> DataFrame:
        before = self._table(name)
        table = {"seed": seed, "folders": folders, "version": before["version"] + 1, "meta": before["meta"] | (meta or {})}
        if self._changes is None:
            self._publish({name: table})
        else:
            self._changes[name] = table
        return self.read(name)

    def _table(self, name: str) -> dict:
        found = self._pointer()[1].get(name)
        if found:
            return found
        seed = table_path(self.seed_folder, name) if self.seed_folder else None
        if seed:
            # Seeds may lie on another file system than the warehouse.
            path = self._path(seed)
            seed = seed if path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path) else None
        return {"seed": seed, "folders": [], "version": 0, "meta": {}}

    def _pointer(self) -> tuple[int, dict[str, dict]]:
        """The newest pointer: its number, and the tables it names."""
        number = max((int(f[:-5]) for f in self._names(f"{self.root}/{POINTERS}") if f.endswith(".json")), default=0)
        if number != self._newest[0]:
            stream = self._files.open(self._path(f"{self.root}/{POINTERS}/{number}.json"))
            try:
                self._newest = number, json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()
        return self._newest

    def _publish(self, changes: dict[str, dict]) -> None:
        """Write a pointer under another name, then rename it into place. If
        a job that changes other tables was quicker, build on its pointer."""
        while True:
            number, tables = self._pointer()
            written = self._path(f"{self.root}/{POINTERS}/{uuid.uuid4().hex}.new")
            out = self._files.create(written, False)
            try:
                out.write(bytearray(json.dumps(tables | changes).encode()))
            finally:
                out.close()
            target = self._path(f"{self.root}/{POINTERS}/{number + 1}.json")
            if self._files.rename(written, target):
                return
            if not self._files.exists(target):
                raise RuntimeError(f"could not publish {target}")

    def _names(self, path: str) -> list[str]:
        found = self._path(path)
        return [status.getPath().getName() for status in self._files.listStatus(found)] if self._files.exists(found) else []


def _stored_schema(name: str) -> T.StructType:
    return T.StructType([*TABLES[name], *FACT_SOURCE]) if name == "fato_fiscal" else TABLES[name]
