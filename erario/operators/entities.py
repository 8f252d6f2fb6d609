"""From the entity registry to the city dimension.

Registry rows are kept when they are municipal (``esfera`` exactly 'M')
and their ``cod_ibge`` parses as a decimal number, truncated toward zero.
Population is parsed the same way, 0 when missing or unparseable, and
gives the size class. Names, states and tax ids are copied untrimmed.

The registry and the city dimension are bounded by the number of
municipalities, so the per-id checks here group or broadcast freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.classify import size_class
from erario.functions.numbers import parse_truncated_long, truncate_to_int
from erario.operators.joins import bounded_broadcast
from erario.schemas import DIM_MUNICIPIO

MUNICIPAL_LEVEL = "M"
NAME_MAX_CHARS = 100
UF_MAX_CHARS = 2
CNPJ_MAX_CHARS = 14
CITY_COLUMNS = [f.name for f in DIM_MUNICIPIO.fields]
CITY_ATTRIBUTES = CITY_COLUMNS[1:]


def municipal_rows(entities: DataFrame, level: str = MUNICIPAL_LEVEL) -> DataFrame:
    return entities.where(F.col("esfera") == level)


def clean_municipal_entities(entities: DataFrame, level: str = MUNICIPAL_LEVEL) -> DataFrame:
    """Every municipal registry row with a parseable id, as a city row."""
    rows = municipal_rows(entities, level).withColumn("id_ibge", parse_truncated_long("cod_ibge"))
    population = F.coalesce(truncate_to_int("populacao"), F.lit(0))
    return rows.where(F.col("id_ibge").isNotNull()).select(
        "item_pos",
        "id_ibge",
        F.col("ente").alias("nome_municipio"),
        "uf",
        population.alias("populacao"),
        size_class(population).alias("porte_municipio"),
        "cnpj",
    )


def rejected_entities(entities: DataFrame, level: str = MUNICIPAL_LEVEL) -> DataFrame:
    """Municipal registry rows that cannot become city rows, first reason."""
    rows = municipal_rows(entities, level).withColumn("id_ibge", parse_truncated_long("cod_ibge"))
    counts = rows.where(F.col("id_ibge").isNotNull()).groupBy("id_ibge").agg(F.count(F.lit(1)).alias("n_same_id"))
    df = rows.join(bounded_broadcast(counts), "id_ibge", "left")
    reason = (
        F.when(F.col("id_ibge").isNull(), F.lit("bad_id"))
        .when(F.col("n_same_id") > 1, F.lit("duplicate_id"))
        .when(F.col("ente").isNull(), F.lit("null_name"))
        .when(F.char_length("ente") > NAME_MAX_CHARS, F.lit("long_name"))
        .when(F.col("uf").isNull() | (F.char_length("uf") > UF_MAX_CHARS), F.lit("bad_uf"))
        .when(F.coalesce(F.char_length("cnpj") > CNPJ_MAX_CHARS, F.lit(False)), F.lit("long_cnpj"))
    )
    return df.select("item_pos", "cod_ibge", reason.alias("reason")).where(F.col("reason").isNotNull())


def write_blockers(incoming: DataFrame) -> DataFrame:
    """Incoming city rows that would make the whole upsert fail, with reasons.

    Mirrors the city table's constraints: names and states are required,
    text lengths are limited, and an id may appear only once in a write.
    """
    counts = incoming.groupBy("id_ibge").agg(F.count(F.lit(1)).alias("n_same_id"))
    df = incoming.join(bounded_broadcast(counts), "id_ibge", "left")
    reason = (
        F.when(F.col("n_same_id") > 1, F.lit("duplicate_id"))
        .when(F.col("nome_municipio").isNull(), F.lit("null_name"))
        .when(F.char_length("nome_municipio") > NAME_MAX_CHARS, F.lit("long_name"))
        .when(F.col("uf").isNull() | (F.char_length("uf") > UF_MAX_CHARS), F.lit("bad_uf"))
        .when(F.coalesce(F.char_length("cnpj") > CNPJ_MAX_CHARS, F.lit(False)), F.lit("long_cnpj"))
    )
    return df.select(*incoming.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def restrict_to_targets(df: DataFrame, targets: DataFrame, keys: str | list[str] = "id_ibge") -> DataFrame:
    """Keep rows whose keys are among the targets (a semi join)."""
    return df.join(bounded_broadcast(targets.select(keys).distinct()), keys, "left_semi")


def upsert_municipalities(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """All-or-nothing upsert by ``id_ibge``.

    If any incoming row is a write blocker the stored table is returned
    unchanged; otherwise incoming rows replace stored rows with the same
    id. The all-or-nothing choice is an ``EXISTS`` subquery, evaluated by
    Spark once, not a decision taken on collected rows.
    """
    rows = incoming.select(*CITY_COLUMNS)
    blocked = write_blockers(rows).exists()
    kept = current.join(bounded_broadcast(rows.select("id_ibge")), "id_ibge", "left_anti")
    upserted = kept.unionByName(rows)
    return upserted.where(~blocked).unionByName(current.select(*CITY_COLUMNS).where(blocked))


def municipality_changes(registry_rows: DataFrame, current: DataFrame) -> DataFrame:
    """What a registry load would change, per id: new, changed, conflict, absent."""
    per_id = registry_rows.groupBy("id_ibge").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct(*[F.col(c) for c in CITY_ATTRIBUTES]), "item_pos").alias("incoming"),
    )
    stored = current.select("id_ibge", F.struct(*[F.col(c) for c in CITY_ATTRIBUTES]).alias("stored"))
    df = per_id.join(stored, "id_ibge", "full_outer")
    differs = None
    for c in CITY_ATTRIBUTES:
        d = ~F.col(f"incoming.{c}").eqNullSafe(F.col(f"stored.{c}"))
        differs = d if differs is None else differs | d
    change = (
        F.when(F.col("n").isNull(), F.lit("absent"))
        .when(F.col("n") >= 2, F.lit("conflict"))
        .when(F.col("stored").isNull(), F.lit("new"))
        .when(differs, F.lit("changed"))
    )
    return df.select("id_ibge", change.alias("change")).where(F.col("change").isNotNull())


def size_class_counts(cities: DataFrame) -> DataFrame:
    """Municipalities and population per state and computed size class."""
    computed = size_class("populacao")
    return cities.groupBy("uf", computed.alias("porte")).agg(
        F.count(F.lit(1)).alias("municipalities"),
        F.sum(F.coalesce(F.col("populacao"), F.lit(0)).cast("long")).alias("population"),
        F.count_if(~F.col("porte_municipio").eqNullSafe(computed)).alias("stale"),
    )


def namesake_municipalities(cities: DataFrame) -> DataFrame:
    """Names carried by two or more ids (compared exactly)."""
    per_name = cities.groupBy("nome_municipio").agg(
        F.count_distinct("id_ibge").alias("n_ids"),
        F.array_sort(F.collect_set("id_ibge")).alias("ids"),
        F.array_sort(F.collect_set("uf")).alias("ufs"),
    )
    return per_name.where(F.col("n_ids") >= 2)
