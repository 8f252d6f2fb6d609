"""Readers for the tables of a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from erario.schemas import TABLES

LINES_PER_TASK = 500_000


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` when its scan has fewer splits than
    the cluster has cores.

    A large table stored as a few big Parquet row groups scans as a few
    tasks, and every per-row expression after the scan would run on those
    few cores. Spreading it costs one shuffle of the rows and only happens
    for such under-split inputs; a table spread over many files is left as
    it is. Hashing on the row key keeps the layout deterministic (safe to
    recompute after an executor loss) and lets a later deduplication on the
    same key reuse it.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    if splits >= cores:
        return df
    return df.repartition(cores, *keys)


def by_request(lines: DataFrame, n_lines: int) -> DataFrame:
    """Deal ``n_lines`` report lines to tasks by request, about ``LINES_PER_TASK`` to each.

    What follows request by request, such as leaving out copies of a line,
    needs no further shuffle, and the memory of a task doesn't grow with the table.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(max(cores, -(-n_lines // LINES_PER_TASK)), "request_id")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table with its fixed schema, optionally only some columns.

    Selecting columns right after the scan lets the Parquet reader prune
    the others (the plan's ``ReadSchema`` lists only what is used).
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


class TableFolder:
    """The tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __call__(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.folder, name, columns)
