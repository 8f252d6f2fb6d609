"""Data-quality, delete and request-log jobs: ``job(spark, tables_dir)``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.numbers import parse_truncated_long
from erario.operators import quality as Q
from erario.operators import requests as RQ
from erario.operators.entities import municipal_rows
from erario.operators.joins import bounded_broadcast
from erario.plans.loading import _stage, _warehouse
from erario.schemas import TABLES
from erario.sources.tables import TableFolder
from erario.sources.warehouse import Warehouse

WAREHOUSE_TABLES = ("dim_municipio", "dim_tempo", "dim_contas", "fato_fiscal", "indicadores")


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = TableFolder(spark, tables_dir)
    return {name: t(name) for name in WAREHOUSE_TABLES}


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.constraint_violations(_tables(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_keys(_tables(spark, tables_dir))


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.orphan_rows(_tables(spark, tables_dir))


def repeated_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.repeated_facts(TableFolder(spark, tables_dir)("fato_fiscal"))


def blocked_account_deletes(spark: SparkSession, tables_dir: str, codes: Iterable[str] | None = None) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return Q.blocked_account_deletes(t("dim_contas", ["cod_conta"]), t("fato_fiscal", ["cod_conta"]), codes)


def cascade_delete_municipalities(
    spark: SparkSession, tables_dir: str, ids: DataFrame | None = None
) -> DataFrame:
    """Remove municipalities (default: those that left the registry) with
    their facts and indicators; returns the remaining facts.

    All three tables change in one step. Facts with a null city stay.
    """
    t = TableFolder(spark, tables_dir)
    wh = _warehouse(spark, tables_dir, "cascade_delete_municipalities")
    if ids is None:
        registry = municipal_rows(t("entes")).select(parse_truncated_long("cod_ibge").alias("id_ibge"))
        ids = Q.departed_municipalities(wh.read("dim_municipio"), registry.where(F.col("id_ibge").isNotNull()))
    delete_municipalities_into(wh, ids)
    return wh.read("fato_fiscal")


def delete_municipalities_into(wh: Warehouse, ids: DataFrame) -> DataFrame:
    """Delete municipalities (``id_ibge``) with their facts and indicators.

    Readers see all of the deletion or none of it. Only periods that lose
    facts are rewritten. Returns the receipt: rows ``removed`` and ``kept``
    of cities, indicators, and each period of facts that lost some.
    """
    gone = bounded_broadcast(ids.select("id_ibge").where("id_ibge is not null").distinct().withColumn("gone", F.lit(True)))

    def marked(name: str) -> DataFrame:
        return wh.rows(name).join(gone, "id_ibge", "left")

    counts = [F.count_if(F.col("gone").isNotNull()).alias("removed"), F.count_if(F.col("gone").isNull()).alias("kept")]
    receipt = marked("fato_fiscal").groupBy("id_tempo").agg(*counts).where("removed > 0").select(F.lit("fato_fiscal").alias("tabela"), "*")
    for name in ("dim_municipio", "indicadores"):
        receipt = receipt.unionByName(marked(name).agg(*counts).select(F.lit(name).alias("tabela"), F.lit(None).cast("int").alias("id_tempo"), "*"))
    receipt = _stage(wh, "deleted_municipalities", receipt)

    periods = receipt.where("tabela = 'fato_fiscal'").select(F.col("id_tempo").alias("period"))
    facts = marked("fato_fiscal").where("gone is null").drop("gone")
    left = facts.join(bounded_broadcast(periods), F.col("id_tempo").eqNullSafe(F.col("period")), "left_semi")
    with wh.together():
        for name in ("dim_municipio", "indicadores", "fato_indicadores", "indicadores_escolares"):
            if wh.has(name):
                wh.replace(name, marked(name).where("gone is null").drop("gone"))
        wh.replace_partitions("fato_fiscal", left, periods.withColumnRenamed("period", "id_tempo"))
    return receipt


def delete_municipalities(spark: SparkSession, tables_dir: str, ids: Iterable[int] | None = None) -> DataFrame:
    """Delete municipalities from a stored warehouse (default: the one with
    the most facts) and return the receipt."""
    wh = _warehouse(spark, tables_dir, "delete_municipalities")
    if ids is None:
        stored = wh.read("fato_fiscal", ["id_ibge"]).groupBy("id_ibge").count()
        chosen = wh.read("dim_municipio", ["id_ibge"]).join(stored, "id_ibge", "left").orderBy(F.desc_nulls_last("count"), "id_ibge").limit(1)
    else:
        chosen = spark.createDataFrame([(i,) for i in ids], "id_ibge long")
    return delete_municipalities_into(wh, chosen)


def cascade_delete_periods(spark: SparkSession, tables_dir: str, years: Iterable[int] | None = None) -> DataFrame:
    """Retire the periods of some years (default: the oldest) and every fact
    filed under them; returns the remaining facts. Facts whose period is
    unknown stay."""
    wh = _warehouse(spark, tables_dir, "cascade_delete_periods")
    return delete_periods_into(wh, years)


def delete_periods_into(wh: Warehouse, years: Iterable[int] | None = None) -> DataFrame:
    """Delete periods and their facts in a warehouse; returns the facts left.

    Facts are partitioned by period, so their delete drops partition folders
    from the table instead of rewriting rows (a seed table that is
    not yet partitioned is split once).
    """
    periods = wh.read("dim_tempo")
    gone = Q.oldest_year_periods(periods, years).select("id_tempo")
    gone = wh.spark.createDataFrame(gone.collect(), "id_tempo int")
    empty = wh.spark.createDataFrame([], TABLES["fato_fiscal"])
    with wh.together():
        wh.replace("dim_tempo", Q.delete_keys(periods, gone, "id_tempo"))
        wh.replace_partitions("fato_fiscal", empty, gone)
    return wh.read("fato_fiscal")


def failed_requests_to_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RQ.failed_requests_to_retry(TableFolder(spark, tables_dir)("requisicoes"))


def late_requests(spark: SparkSession, tables_dir: str, days: int = 60) -> DataFrame:
    return RQ.late_requests(TableFolder(spark, tables_dir)("requisicoes"), days)


def missing_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return RQ.missing_reports(t("requisicoes"), t("rreo_itens", ["id_ibge", "ano", "periodo"]))


def approx_active_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RQ.approx_active_municipalities(TableFolder(spark, tables_dir)("rreo_itens", ["id_ibge", "ano", "periodo"]))


def request_latency_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return RQ.request_latency_by_state(t("requisicoes"), t("dim_municipio", ["id_ibge", "uf"]))
