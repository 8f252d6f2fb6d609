"""Streaming jobs over a table folder: ``job(spark, tables_dir)``.

Each job reads its source table as a file stream (a glob over the one
file, so the same code reads a landing folder of many files), runs to the
end of the available input with an ``availableNow`` trigger, and returns
the final state. Checkpoints and outputs live in a new folder under the
shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.plans.loading import _warehouse
from erario.sources.tables import TableFolder
from erario.streaming import fiscal as S


def stream_source(tables_dir: str, name: str) -> str:
    """A file-stream path for ``<tables_dir>/<name>.parquet``.

    File streams read folders; the one-character class turns the file
    name into a pattern, which they accept.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def stream_load_fiscal(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _warehouse(spark, tables_dir, "stream_load_fiscal")
    lines = S.read_line_stream(spark, stream_source(tables_dir, "rreo_itens"))
    return S.stream_load_fiscal(wh, lines, lambda: TableFolder(spark, tables_dir)("requisicoes"), f"{wh.root}/_checkpoint")


def stream_load_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _warehouse(spark, tables_dir, "stream_load_funnel")
    lines = S.read_line_stream(spark, stream_source(tables_dir, "rreo_itens"))
    return S.stream_load_funnel(wh, lines, lambda: TableFolder(spark, tables_dir)("requisicoes"), f"{wh.root}/_checkpoint")


def stream_spend_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _warehouse(spark, tables_dir, "stream_spend_by_municipality")
    cities = TableFolder(spark, tables_dir)("dim_municipio", ["id_ibge", "nome_municipio"])
    return S.stream_spend_by_municipality(
        spark, stream_source(tables_dir, "fato_fiscal"), cities, wh, f"{wh.root}/_checkpoint"
    )
