"""Loads that follow one another load every fact once, whatever happens in between."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from erario.operators.ledger import assign_fact_ids
from erario.plans import loading
from erario.sources import TableFolder, Warehouse

#: Facts of a full load of the smallest tables, and facts stored there before.
LOADED, STORED = 682, 431


@pytest.fixture
def tables(spark, small_dir):
    return TableFolder(spark, small_dir)


@pytest.fixture
def warehouse(spark, small_dir, scratch):
    return Warehouse(spark, scratch, seed_folder=small_dir)


def _load(warehouse, lines, requests):
    loading.load_new_requests_into(warehouse, lines, requests)
    return warehouse.read("fato_fiscal").count()


def test_compaction_and_replacement_keep_the_log(warehouse, tables):
    lines, requests = tables("rreo_itens"), tables("requisicoes")
    assert _load(warehouse, lines, requests) == STORED + LOADED
    warehouse.compact("fato_fiscal")
    assert _load(warehouse, lines, requests) == STORED + LOADED
    warehouse.replace("fato_fiscal", warehouse.read("fato_fiscal").where("valor < 0"))
    kept = warehouse.read("fato_fiscal").count()
    assert _load(warehouse, lines, requests) == kept


def test_lines_that_arrive_later_are_loaded_later(warehouse, tables):
    lines, requests = tables("rreo_itens"), tables("requisicoes")
    early = lines.where(F.col("request_id") % 2 == 0)
    assert _load(warehouse, early, requests) < STORED + LOADED
    assert _load(warehouse, lines, requests) == STORED + LOADED


def test_a_city_added_later_gets_its_facts(warehouse, tables):
    lines, requests, cities = tables("rreo_itens"), tables("requisicoes"), tables("dim_municipio")
    warehouse.replace("dim_municipio", cities.where(F.col("id_ibge") % 2 == 0))
    assert _load(warehouse, lines, requests) < STORED + LOADED
    warehouse.replace("dim_municipio", cities)
    assert _load(warehouse, lines, requests) == STORED + LOADED


def test_fact_ids_are_unique_without_exchange_reuse(spark):
    facts = spark.range(300_000).select(
        F.col("id").alias("request_id"), F.lit(0).alias("item_pos"), F.timestamp_seconds(F.xxhash64("id") % 10**9).alias("fetched_at"),
        *(F.lit(1).alias(c) for c in ("id_ibge", "id_tempo", "cod_conta", "anexo_origem", "estagio_orcamentario", "valor")),
    )
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert assign_fact_ids(facts, 7).agg(F.count_distinct("id_fato"), F.min("id_fato")).first() == (300_000, 8)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
