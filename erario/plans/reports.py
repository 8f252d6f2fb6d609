"""Report jobs: ``job(spark, tables_dir, ...) -> DataFrame``.

Each job reads only the columns it uses from ``<tables_dir>/<name>.parquet``
and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.budget import FIXED_PARENT_CODES, PARENT_CODES
from erario.operators import cube
from erario.operators import reports as R
from erario.operators.joins import bounded_broadcast
from erario.sources.tables import TableFolder

FACT_COLUMNS = ["id_fato", "id_ibge", "id_tempo", "cod_conta", "estagio_orcamentario", "valor"]


def _view(spark: SparkSession, tables_dir: str, city_columns=(), with_names=False, parents=PARENT_CODES) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    facts = t("fato_fiscal", FACT_COLUMNS)
    view = R.known_facts(facts, t("dim_municipio", ["id_ibge", *city_columns]), city_columns, parents)
    if with_names:
        names = bounded_broadcast(t("dim_contas", ["cod_conta", "nome_conta"]).withColumnRenamed("nome_conta", "n"))
        view = view.join(names, "cod_conta", "left").withColumn("nome_conta", F.coalesce("n", "cod_conta")).drop("n")
    return view


def _cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableFolder(spark, tables_dir)("dim_municipio")


def fiscal_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return R.fiscal_view(t("fato_fiscal"), t("dim_municipio"), t("dim_contas", ["cod_conta", "nome_conta"]))


def list_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.list_municipalities(_view(spark, tables_dir, ["nome_municipio"]))


def municipality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.municipality_profile(_view(spark, tables_dir, ["nome_municipio", "populacao", "porte_municipio"]))


def total_education_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.headline_totals(_view(spark, tables_dir, ["nome_municipio"]))


def total_education_spend_fixed_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals that also treat the loader's own 'educao' key as a parent."""
    return R.headline_totals(_view(spark, tables_dir, ["nome_municipio"], parents=FIXED_PARENT_CODES))


def city_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.city_dashboard(_view(spark, tables_dir, ["nome_municipio", "populacao", "porte_municipio"]))


def formatted_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.formatted_city_summary(_view(spark, tables_dir, ["nome_municipio", "populacao", "porte_municipio"]))


def spend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.spend_by_category(_view(spark, tables_dir, ["nome_municipio"], with_names=True))


def spend_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.spend_by_municipality(_view(spark, tables_dir, ["nome_municipio"]))


def spend_by_municipality_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.spend_by_municipality_id(_view(spark, tables_dir), _cities(spark, tables_dir))


def spend_by_municipality_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.spend_by_municipality_period(_view(spark, tables_dir, ["nome_municipio"]))


def spend_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.spend_per_capita(_view(spark, tables_dir), _cities(spark, tables_dir))


def top_spenders_by_state(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_spenders_by_state(_view(spark, tables_dir), _cities(spark, tables_dir), k)


def spend_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.spend_by_state(_view(spark, tables_dir), _cities(spark, tables_dir))


def spend_by_size_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.spend_by_size_class(_view(spark, tables_dir), _cities(spark, tables_dir))


def approx_spend_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_spend_percentiles(_view(spark, tables_dir), _cities(spark, tables_dir))


def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.category_totals(_view(spark, tables_dir, with_names=True))


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.category_share(_view(spark, tables_dir, with_names=True))


def spend_change_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.spend_change_by_period(_view(spark, tables_dir))


def annual_education_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.annual_education_spend(_view(spark, tables_dir))


def total_vs_detail_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.total_vs_detail_check(_view(spark, tables_dir))


def flagged_spend_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.flagged_spend_by_city(_view(spark, tables_dir), TableFolder(spark, tables_dir)("dim_contas"))


def spending_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Education spending for every combination of state, size class, year and account, subtotals included."""
    t = TableFolder(spark, tables_dir)
    return cube.spending_cube(t("fato_fiscal"), t("dim_municipio"), t("dim_contas"))


def unusual_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Education amounts per inhabitant far from those of municipalities of the same size."""
    t = TableFolder(spark, tables_dir)
    return cube.unusual_amounts(t("fato_fiscal"), t("dim_municipio"))
