"""Scans of saved API responses.

The registry and report endpoints answer with JSON objects of the form
``{"items": [...]}``. Saved responses are read as a distributed file scan
with a fixed schema (every payload field nullable text) and unnested with
``posexplode``, whose position becomes ``item_pos``. A response that
failed or has no ``items`` contributes no rows.

Report responses are expected one per file under Hive-style folders
``.../id_ibge=<id>/ano=<year>/periodo=<p>/request_id=<n>/*.json``, so the
batch key comes from the request (the path), not from the payload. Many
responses can also share a file, one JSON object per line, each with those
four keys beside its ``items``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.schemas import ENTITY_ITEM, REPORT_ITEM, REPORT_PAYLOAD_FIELDS

_ENTITY_RESPONSE = T.StructType([T.StructField("items", T.ArrayType(ENTITY_ITEM), True)])
_REPORT_RESPONSE = T.StructType(
    [
        T.StructField("items", T.ArrayType(REPORT_ITEM), True),
        T.StructField("id_ibge", T.LongType(), True),
        T.StructField("ano", T.IntegerType(), True),
        T.StructField("periodo", T.IntegerType(), True),
        T.StructField("request_id", T.LongType(), True),
    ]
)


def scan_entities(spark: SparkSession, path: str) -> DataFrame:
    """Registry items, one row per item, with ``item_pos``."""
    raw = spark.read.schema(_ENTITY_RESPONSE).json(path, multiLine=True)
    exploded = raw.select(F.posexplode("items").alias("item_pos", "item"))
    return exploded.select(*[F.col(f"item.{f.name}").alias(f.name) for f in ENTITY_ITEM.fields],
                           F.col("item_pos").cast("int"))


def scan_budget_reports(spark: SparkSession, path: str, one_per_line: bool = False) -> DataFrame:
    """Report items, one row per item, keyed by the request."""
    raw = spark.read.schema(_REPORT_RESPONSE).json(path, multiLine=not one_per_line)
    exploded = raw.select(
        "request_id", "id_ibge", "ano", "periodo", F.posexplode("items").alias("item_pos", "item")
    )
    return exploded.select(
        "request_id", "id_ibge", "ano", "periodo", F.col("item_pos").cast("int"),
        *[F.col(f"item.{name}").alias(name) for name in REPORT_PAYLOAD_FIELDS],
    )
