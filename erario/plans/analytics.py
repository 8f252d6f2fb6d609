"""Audit and model jobs: legal minimums, peer clusters, IDEB estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.operators import analytics as A
from erario.operators import indicators as I
from erario.operators import reports as R
from erario.plans.reports import _cities, _view
from erario.sources.tables import TableFolder


def _marked_share(spark: SparkSession, tables_dir: str, spending_mark: str, revenue_mark: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    tables = (t("requisicoes"), t("rreo_itens"), t("dim_municipio"), t("marcadores_contas"))
    return A.marked_share(*tables, spending_mark, revenue_mark)


def education_share_of_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Education upkeep spending over the tax revenue base, per municipality and year."""
    shares = _marked_share(spark, tables_dir, "is_despesa_mde", "is_base_receita_25")
    return shares.withColumnsRenamed({"spending": "education_spend", "revenue": "revenue_base"})


def mde_25_percent_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a quarter of the tax revenue base goes to education upkeep."""
    return A.reaches(_marked_share(spark, tables_dir, "is_despesa_mde", "is_base_receita_25"), A.MDE_MINIMUM)


def fundeb_70_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether 70% of the education-fund money received goes to teacher pay."""
    return A.reaches(_marked_share(spark, tables_dir, "is_fundeb_70", "is_receita_fundeb"), A.FUNDEB_PAY_MINIMUM)


def health_15_percent_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether 15% of the revenue base goes to health."""
    return A.reaches(_marked_share(spark, tables_dir, "is_despesa_saude", "is_base_receita_25"), A.HEALTH_MINIMUM)


def cluster_municipalities(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    per_capita = R.spend_per_capita(_view(spark, tables_dir), _cities(spark, tables_dir))
    profiles = A.municipality_profiles(per_capita, TableFolder(spark, tables_dir)("indicadores"))
    return A.cluster_municipalities(profiles, k)


def _ideb_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    indicators = TableFolder(spark, tables_dir)("indicadores")
    annual = R.annual_education_spend(_view(spark, tables_dir))
    return A.ideb_training_rows(I.spend_per_student(annual, indicators), indicators)


def predict_missing_ideb(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.predict_missing_ideb(_ideb_rows(spark, tables_dir))
