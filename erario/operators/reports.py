"""Education spending reports over the fiscal facts.

Every report starts from the facts of known municipalities (an inner join
with the city dimension, broadcast after a size check) and classifies
each fact once:

* ``cumulative``: the stage contains 'ATÉ O BIMESTRE' (case ignored,
  accents not; a null stage is not cumulative);
* ``parent``: the account is one of the parent codes (a null code is not);
* ``detail``: cumulative and not a parent.

Reports aggregate with ``groupBy`` so Spark combines map-side before the
shuffle; a municipality holding a third of all facts costs one partial
aggregate per task, not one oversized task. Windows only ever run over
already-aggregated rows (one per municipality, name or period).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.budget import PARENT_CODES, is_cumulative, is_parent
from erario.functions.classify import key_year
from erario.functions.display import format_population, format_reais
from erario.operators.joins import bounded_broadcast

MONEY = "decimal(38,2)"
HALF_MONEY = "decimal(38,3)"
CITY_VIEW_COLUMNS = ["nome_municipio", "uf", "populacao", "porte_municipio", "cnpj"]


# --------------------------------------------------------------------- view
def with_fact_flags(df: DataFrame, parents: Iterable[str] = PARENT_CODES) -> DataFrame:
    cumulative = is_cumulative("estagio_orcamentario")
    parent = is_parent("cod_conta", parents)
    return df.withColumns({"cumulative": cumulative, "parent": parent, "detail": cumulative & ~parent})


def known_facts(
    facts: DataFrame, cities: DataFrame, city_columns: Iterable[str] = (), parents: Iterable[str] = PARENT_CODES
) -> DataFrame:
    """Facts whose ``id_ibge`` is in the city dimension, with city columns."""
    dim = bounded_broadcast(cities.select("id_ibge", *city_columns))
    return with_fact_flags(facts.join(dim, "id_ibge", "inner"), parents)


def fiscal_view(facts: DataFrame, cities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Facts with their city's attributes and the account display name.

    The name falls back to the code when the account is unknown (so it is
    null for a null code). Facts of unknown or null cities are dropped.
    """
    names = bounded_broadcast(accounts.select("cod_conta", F.col("nome_conta").alias("account_name")))
    view = facts.join(bounded_broadcast(cities.select("id_ibge", *CITY_VIEW_COLUMNS)), "id_ibge", "inner")
    view = view.join(names, "cod_conta", "left")
    return view.select(
        "id_fato", "id_ibge", "id_tempo", "cod_conta", "anexo_origem", "estagio_orcamentario", "valor",
        *CITY_VIEW_COLUMNS,
        F.coalesce(F.col("account_name"), F.col("cod_conta")).alias("nome_conta"),
    )


def select_municipality(view: DataFrame, name: str) -> DataFrame:
    """The rows of one city, chosen by name as the dashboard does (so
    namesakes in other states are included)."""
    return view.where(F.col("nome_municipio") == name)


def select_period(view: DataFrame, id_tempo: int) -> DataFrame:
    """Rows of one reported period, for reports that should not add up
    year-to-date amounts of different periods."""
    return view.where(F.col("id_tempo") == id_tempo)


def filter_cumulative_detail(view: DataFrame) -> DataFrame:
    """Year-to-date rows that are not parent accounts (a null code passes)."""
    return view.where("detail")


def filter_parent_accounts(view: DataFrame) -> DataFrame:
    """Parent-account rows of any stage."""
    return view.where("parent")


def year_shown(id_tempo: Column | str) -> Column:
    """The year the dashboard shows: the first four characters of the key."""
    col = F.col(id_tempo) if isinstance(id_tempo, str) else id_tempo
    return F.substring(col.cast("string"), 1, 4)


# Display labels of the two dashboard tables.
CATEGORY_LABELS = {"nome_conta": "Categoria de Despesa", "total": "Total (R$)"}
COMPARISON_LABELS = {"nome_municipio": "Município", "total": "Total Liquidado (R$)"}


def label_category_report(report: DataFrame) -> DataFrame:
    """Category table with display labels and a formatted amount column."""
    out = report.withColumn("total_text", format_reais("total"))
    return out.withColumnsRenamed(CATEGORY_LABELS)


def label_comparison_report(report: DataFrame) -> DataFrame:
    """Cross-city table with display labels and a formatted amount column."""
    out = report.withColumn("total_text", format_reais("total"))
    return out.withColumnsRenamed(COMPARISON_LABELS)


def _money(col: Column, type_name: str = MONEY) -> Column:
    return col.cast(type_name)


def _sum_if(cond: Column, value: str = "valor") -> Column:
    return F.sum(F.when(cond, F.col(value)))


# ---------------------------------------------------------------- dashboard
def _tier_aggregates() -> list[Column]:
    return [
        F.count_if("detail").alias("n_detail"),
        _sum_if(F.col("detail")).alias("sum_detail"),
        _sum_if(F.col("cumulative") & F.col("parent")).alias("sum_cum_parent"),
        F.count_if("parent").alias("n_parent"),
        _sum_if(F.col("parent")).alias("sum_parent"),
    ]


def _tier_and_total() -> tuple[Column, Column]:
    cum_parent = F.coalesce(F.col("sum_cum_parent"), F.lit(0))
    tier = (
        F.when(F.col("n_detail") > 0, F.lit(1))
        .when(cum_parent != 0, F.lit(2))
        .when(F.col("n_parent") > 0, F.lit(3))
        .otherwise(F.lit(4))
    )
    total = (
        F.when(tier == 1, F.col("sum_detail"))
        .when(tier == 2, F.col("sum_cum_parent"))
        .when(tier == 3, F.col("sum_parent") * F.lit(0.5).cast("decimal(2,1)"))
        .otherwise(F.lit(0))
    )
    return tier.cast("int"), total.cast(HALF_MONEY)


def headline_totals(view: DataFrame, key: str = "nome_municipio") -> DataFrame:
    """Headline spend per name, by the first tier that applies.

    1. any detail row: their sum (even if zero);
    2. year-to-date parent rows summing to non-zero: that sum;
    3. any parent row: half the sum of all parent rows, every stage;
    4. otherwise zero.
    """
    agg = view.groupBy(key).agg(*_tier_aggregates())
    tier, total = _tier_and_total()
    return agg.select(key, tier.alias("tier"), total.alias("total"))


def _profile() -> Column:
    return F.min_by(F.struct("id_fato", "populacao", "porte_municipio", "id_tempo"), "id_fato").alias("first")


def list_municipalities(view: DataFrame) -> DataFrame:
    """Names in order of first appearance (smallest id_fato).

    The numbering runs over one row per name, which the city dimension
    bounds, never over facts.
    """
    names = view.groupBy("nome_municipio").agg(F.min("id_fato").alias("first_id_fato"))
    order = Window.orderBy("first_id_fato", "nome_municipio")
    return names.select("nome_municipio", "first_id_fato", F.row_number().over(order).cast("int").alias("position"))


def municipality_profile(view: DataFrame) -> DataFrame:
    """Population, size class and year shown, from each name's first fact."""
    first = view.groupBy("nome_municipio").agg(_profile())
    return first.select(
        "nome_municipio",
        F.col("first.populacao").alias("populacao"),
        F.col("first.porte_municipio").alias("porte_municipio"),
        year_shown(F.col("first.id_tempo")).alias("ano_detectado"),
    )


def city_dashboard(view: DataFrame) -> DataFrame:
    """Every name's dashboard numbers from one aggregate."""
    agg = view.groupBy("nome_municipio").agg(_profile(), *_tier_aggregates())
    tier, total = _tier_and_total()
    return agg.select(
        "nome_municipio",
        F.col("first.id_fato").alias("first_id_fato"),
        F.col("first.populacao").alias("populacao"),
        F.col("first.porte_municipio").alias("porte_municipio"),
        year_shown(F.col("first.id_tempo")).alias("ano_detectado"),
        tier.alias("tier"),
        total.alias("total"),
    )


def formatted_city_summary(view: DataFrame) -> DataFrame:
    dash = city_dashboard(view)
    return dash.select(
        "nome_municipio",
        format_population("populacao").alias("populacao_text"),
        format_reais("total").alias("total_text"),
    )


def spend_by_category(view: DataFrame) -> DataFrame:
    """Per name and account name: detail rows, or all rows for a name
    without any detail row. Null account names are left out."""
    per_cat = view.groupBy("nome_municipio", "nome_conta").agg(
        F.count_if("detail").alias("n_detail"),
        _sum_if(F.col("detail")).alias("sum_detail"),
        F.sum("valor").alias("sum_all"),
    )
    name_has_detail = F.max(F.col("n_detail") > 0).over(Window.partitionBy("nome_municipio"))
    per_cat = per_cat.withColumn("name_has_detail", name_has_detail)
    used = F.when(F.col("name_has_detail"), F.col("n_detail") > 0).otherwise(F.lit(True))
    total = F.when(F.col("name_has_detail"), F.col("sum_detail")).otherwise(F.col("sum_all"))
    return per_cat.where(used & F.col("nome_conta").isNotNull()).select(
        "nome_municipio", "nome_conta", _money(total).alias("total")
    )


def _comparison(view: DataFrame, keys: list[str]) -> DataFrame:
    """Detail sums per key if the whole view has a detail row, else all rows."""
    any_detail = view.where("detail").exists()
    agg = view.groupBy(*keys).agg(F.count_if("detail").alias("n_detail"), _sum_if(F.col("detail")).alias("sum_detail"),
                                  F.sum("valor").alias("sum_all"))
    keep = F.when(any_detail, F.col("n_detail") > 0).otherwise(F.lit(True))
    total = F.when(any_detail, F.col("sum_detail")).otherwise(F.col("sum_all"))
    return agg.where(keep).select(*keys, _money(total).alias("total"))


def spend_by_municipality(view: DataFrame) -> DataFrame:
    return _comparison(view, ["nome_municipio"])


def spend_by_municipality_id(view: DataFrame, cities: DataFrame) -> DataFrame:
    out = with_city(_comparison(view, ["id_ibge"]), cities, ["nome_municipio", "uf"])
    return out.select("id_ibge", "nome_municipio", "uf", "total")


def spend_by_municipality_period(view: DataFrame) -> DataFrame:
    return _comparison(view, ["nome_municipio", "id_tempo"])


# ------------------------------------------------------ detail-row reports
def detail_by_city(view: DataFrame) -> DataFrame:
    """Exact detail sum per municipality that has detail rows."""
    return view.where("detail").groupBy("id_ibge").agg(F.sum("valor").alias("total"), F.count(F.lit(1)).alias("rows"))


def with_city(df: DataFrame, cities: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.join(bounded_broadcast(cities.select("id_ibge", *columns)), "id_ibge", "inner")


def spend_per_capita(view: DataFrame, cities: DataFrame) -> DataFrame:
    per_city = with_city(detail_by_city(view), cities, ["nome_municipio", "uf", "porte_municipio", "populacao"])
    return per_city.where(F.col("populacao") > 0).select(
        "id_ibge", "nome_municipio", "uf", "porte_municipio", "populacao",
        _money(F.col("total")).alias("total"),
        (F.col("total").cast("double") / F.col("populacao")).alias("per_capita"),
    )


def top_spenders_by_state(view: DataFrame, cities: DataFrame, k: int = 10) -> DataFrame:
    """The k highest spenders per inhabitant of each state (ties: smaller id)."""
    per_capita = spend_per_capita(view, cities)
    order = Window.partitionBy("uf").orderBy(F.col("per_capita").desc(), F.col("id_ibge").asc())
    ranked = per_capita.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("uf", "rank", "id_ibge", "nome_municipio", "per_capita")


def spend_by_state(view: DataFrame, cities: DataFrame) -> DataFrame:
    per_city = with_city(detail_by_city(view), cities, ["uf", "populacao"])
    return per_city.groupBy("uf").agg(
        F.count(F.lit(1)).alias("municipalities"),
        _money(F.sum("total")).alias("total"),
        F.sum(F.coalesce(F.col("populacao"), F.lit(0)).cast("long")).alias("population"),
    )


def spend_by_size_class(view: DataFrame, cities: DataFrame) -> DataFrame:
    per_city = with_city(detail_by_city(view), cities, ["porte_municipio"])
    return per_city.groupBy("porte_municipio").agg(
        F.count(F.lit(1)).alias("municipalities"), _money(F.sum("total")).alias("total")
    )


def approx_spend_percentiles(view: DataFrame, cities: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of spend per inhabitant per
    size class; ``accuracy`` bounds the rank error to about n / accuracy."""
    per_capita = spend_per_capita(view, cities)
    return per_capita.groupBy("porte_municipio").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("per_capita", 0.5, accuracy).alias("p50"),
        F.percentile_approx("per_capita", 0.9, accuracy).alias("p90"),
    )


def category_totals(view: DataFrame) -> DataFrame:
    detail = view.where(F.col("detail") & F.col("nome_conta").isNotNull())
    return detail.groupBy("nome_conta").agg(
        _money(F.sum("valor")).alias("total"),
        F.count_distinct("id_ibge").alias("municipalities"),
        F.count(F.lit(1)).alias("rows"),
    )


def category_share(view: DataFrame) -> DataFrame:
    detail = view.where(F.col("detail") & F.col("nome_conta").isNotNull())
    per_cat = detail.groupBy("id_ibge", "nome_conta").agg(F.sum("valor").alias("total"))
    city_total = F.sum("total").over(Window.partitionBy("id_ibge"))
    return per_cat.select(
        "id_ibge", "nome_conta", _money(F.col("total")).alias("total"),
        F.when(city_total != 0, F.col("total").cast("double") / city_total.cast("double")).alias("share"),
    )


def detail_by_period(view: DataFrame) -> DataFrame:
    """Detail sum per municipality and non-null period."""
    rows = view.where(F.col("detail") & F.col("id_tempo").isNotNull())
    return rows.groupBy("id_ibge", "id_tempo").agg(F.sum("valor").alias("total"))


def spend_change_by_period(view: DataFrame) -> DataFrame:
    per_period = detail_by_period(view).withColumn("ano", key_year("id_tempo"))
    order = Window.partitionBy("id_ibge", "ano").orderBy("id_tempo")
    prev_id = F.lag("id_tempo").over(order)
    prev_total = F.lag("total").over(order)
    return per_period.select(
        "id_ibge", "id_tempo", _money(F.col("total")).alias("total"),
        prev_id.alias("previous_id_tempo"), _money(prev_total).alias("previous_total"),
        _money(F.col("total") - prev_total).alias("change"),
    )


def annual_education_spend(view: DataFrame) -> DataFrame:
    """Spend of each year from its latest year-to-date period with detail rows."""
    per_period = detail_by_period(view).withColumn("ano", key_year("id_tempo"))
    annual = per_period.groupBy("id_ibge", "ano").agg(
        F.max("id_tempo").alias("last_id_tempo"), F.max_by("total", "id_tempo").alias("spend")
    )
    return annual.select("id_ibge", "ano", "last_id_tempo", _money(F.col("spend")).alias("spend"))


def total_vs_detail_check(view: DataFrame) -> DataFrame:
    rows = view.where(F.col("cumulative") & F.col("id_tempo").isNotNull())
    agg = rows.groupBy("id_ibge", "id_tempo").agg(
        F.count_if("parent").alias("n_parent"),
        F.count_if(~F.col("parent")).alias("n_detail"),
        _sum_if(F.col("parent")).alias("parent_total"),
        _sum_if(~F.col("parent")).alias("detail_total"),
    )
    return agg.where((F.col("n_parent") > 0) & (F.col("n_detail") > 0)).select(
        "id_ibge", "id_tempo",
        _money(F.col("parent_total")).alias("parent_total"),
        _money(F.col("detail_total")).alias("detail_total"),
        _money(F.col("parent_total") - F.col("detail_total")).alias("difference"),
    )


FLAG_COLUMNS = {
    "mde": "is_despesa_mde",
    "fundeb_70": "is_fundeb_70",
    "saude": "is_despesa_saude",
    "assistencia": "is_bloco_assistencia",
    "pessoal": "is_gasto_pessoal",
    "base_receita_25": "is_base_receita_25",
}


def flagged_spend_by_city(view: DataFrame, accounts: DataFrame) -> DataFrame:
    """Detail spend per municipality under each hand-set account flag."""
    flags = bounded_broadcast(accounts.select("cod_conta", *FLAG_COLUMNS.values()))
    rows = view.where("detail").join(flags, "cod_conta", "left")
    sums = [
        _money(F.coalesce(_sum_if(F.coalesce(F.col(flag), F.lit(False))), F.lit(0))).alias(name)
        for name, flag in FLAG_COLUMNS.items()
    ]
    return rows.groupBy("id_ibge").agg(*sums)
