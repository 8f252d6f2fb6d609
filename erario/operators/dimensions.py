"""Upserts of the dimension tables.

Each upsert is a pure ``DataFrame`` function of the stored table and the
incoming rows; the caller writes the result as a new snapshot. Dimension
tables are bounded by the real world (municipalities, two-monthly periods,
account names), so the joins here broadcast a side after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.classify import period_key, period_label
from erario.operators.joins import bounded_broadcast
from erario.schemas import ACCOUNT_FLAGS, DIM_TEMPO


def upsert_by_key(current: DataFrame, incoming: DataFrame, key: str | list[str]) -> DataFrame:
    """Insert or replace by key: incoming rows win, other stored rows stay.

    ``incoming`` must not repeat a key; check it with
    ``quality.duplicate_keys`` first. Empty input changes nothing.
    """
    columns = current.columns
    kept = current.join(bounded_broadcast(incoming.select(key)), key, "left_anti")
    return kept.unionByName(incoming.select(*columns))


def upsert_accounts(current: DataFrame, contributed: DataFrame) -> DataFrame:
    """Partial upsert by ``cod_conta``.

    The contributed name replaces the stored one; stored flags are kept
    exactly (nulls included); new accounts get false for every flag.
    """
    new = contributed.select("cod_conta", F.col("nome_conta").alias("new_name"))
    joined = current.withColumn("stored", F.lit(True)).join(new, "cod_conta", "full_outer")
    flags = [
        F.when(F.col("stored"), F.col(flag)).otherwise(F.lit(False)).alias(flag) for flag in ACCOUNT_FLAGS
    ]
    return joined.select(
        "cod_conta", F.coalesce(F.col("new_name"), F.col("nome_conta")).alias("nome_conta"), *flags
    )


def period_rows(periods: DataFrame) -> DataFrame:
    """Period dimension rows from (ano, periodo) pairs."""
    return periods.select(
        period_key("ano", "periodo").alias("id_tempo"),
        F.col("ano").cast("int").alias("ano"),
        F.col("periodo").cast("int").alias("periodo_cod"),
        period_label("periodo").alias("periodo_rotulo"),
    ).select(*[f.name for f in DIM_TEMPO.fields])


def upsert_periods(current: DataFrame, periods: DataFrame) -> DataFrame:
    """Add a row for every reported period; an added row replaces a stored one."""
    return upsert_by_key(current, period_rows(periods).dropDuplicates(["id_tempo"]), "id_tempo")
