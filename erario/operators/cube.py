"""Education spending from every side, and amounts that stand out from similar municipalities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.budget import is_detail
from erario.operators.joins import bounded_broadcast

DIMENSIONS = {"uf": "all_uf", "porte_municipio": "all_porte", "ano": "all_ano", "conta": "all_conta"}
MONEY = "decimal(38,2)"


def latest_detail(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Year-to-date detail spending per ``id_ibge, ano, cod_conta``, from each year's latest reported period."""
    detail = facts.where(is_detail() & F.col("id_tempo").isNotNull()).join(bounded_broadcast(cities.select("id_ibge")), "id_ibge", "left_semi")
    sums = detail.groupBy("id_ibge", "id_tempo", "cod_conta").agg(F.sum("valor").cast(MONEY).alias("amount")).withColumn("ano", F.expr("id_tempo div 100").cast("int"))
    latest = sums.groupBy("id_ibge", "ano").agg(F.max("id_tempo").alias("id_tempo"))
    return sums.join(latest, ["id_ibge", "ano", "id_tempo"]).select("id_ibge", "ano", "cod_conta", "amount")


def spending_cube(facts: DataFrame, cities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Spending and number of municipalities for each combination of state, size class, year and account name.

    Subtotals have null in the dimensions they add up and true in their
    ``all_`` columns, so they stay apart from values that are missing.
    """
    named = latest_detail(facts, cities).join(bounded_broadcast(accounts.select("cod_conta", "nome_conta")), "cod_conta", "left")
    rows = named.join(bounded_broadcast(cities.select("id_ibge", "uf", "porte_municipio")), "id_ibge").withColumn("conta", F.coalesce("nome_conta", "cod_conta"))
    cube = rows.cube(*DIMENSIONS).agg(
        *((F.grouping(c) == 1).alias(flag) for c, flag in DIMENSIONS.items()), F.sum("amount").cast(MONEY).alias("spend"), F.count_distinct("id_ibge").alias("municipalities")
    )
    return cube.select(*DIMENSIONS, *DIMENSIONS.values(), "spend", "municipalities")


def unusual_amounts(facts: DataFrame, cities: DataFrame, spreads: float = 5, least: int = 5) -> DataFrame:
    """Amounts per inhabitant more than ``spreads`` median distances from the median of
    the same year, account and size class, where at least ``least`` amounts can be compared."""
    sized = cities.where("populacao > 0 and porte_municipio is not null").select("id_ibge", "populacao", "porte_municipio")
    amounts = latest_detail(facts, cities).join(bounded_broadcast(sized), "id_ibge").withColumn("per_inhabitant", F.col("amount").cast("double") / F.col("populacao"))
    # One row per year, account and size class; a null account is one of its own.
    keys = ["ano", "porte_municipio", "account"]
    amounts = amounts.withColumn("account", F.struct("cod_conta"))
    middle = amounts.groupBy(*keys).agg(F.median("per_inhabitant").alias("median"), F.count("*").alias("n")).where(F.col("n") >= least)
    apart = amounts.join(middle, keys).withColumn("distance", F.abs(F.col("per_inhabitant") - F.col("median")))
    spread = apart.groupBy(*keys).agg(F.median("distance").alias("spread")).where("spread > 0")
    scored = apart.join(spread, keys).where(F.col("distance") > spreads * F.col("spread"))
    return scored.select("id_ibge", "ano", "cod_conta", "amount", "per_inhabitant", "median", ((F.col("per_inhabitant") - F.col("median")) / F.col("spread")).alias("score"))
