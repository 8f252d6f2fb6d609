"""Jobs over filed reports, on small made-up tables with worked results."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as Dec

import pytest
from pyspark.sql import functions as F

from erario.operators import filings as G
from erario.operators.names import count_names, misspelt_names
from erario.plans.audits import delete_municipalities_into
from erario.plans.filings import load_audit_facts_into, load_saved_responses_into
from erario.plans.loading import load_new_requests_into, load_saved_registry_into
from erario.schemas import DIM_MUNICIPIO, FATO_FISCAL, INDICADORES, REQUISICOES, RREO_ITENS, TABLES
from erario.sources import Warehouse

SO_FAR = "ATÉ O BIMESTRE (x)"
LIQUIDATED = f"DESPESAS LIQUIDADAS {SO_FAR}"


def day(n):
    return dt.datetime(2024, 1, n)


@pytest.fixture(scope="module")
def requests(spark):
    """City 1 filed twice, city 2 once after a failure, city 3 is unknown."""
    rows = [(10, 1, 200, day(1)), (11, 1, 200, day(5)), (20, 2, 500, day(1)), (21, 2, 200, day(2)), (30, 3, 200, day(3))]
    return spark.createDataFrame([(r, i, 2023, 6, "RREO", status, at) for r, i, status, at in rows], REQUISICOES)


@pytest.fixture(scope="module")
def lines(spark):
    """Report lines: request, account, stage and amount. Every line is stored twice."""
    rows = [
        (10, "Ensino Médio", "Dotação Atualizada", "100"), (10, "Ensino Médio", LIQUIDATED, "30.005"), (10, "Saúde", LIQUIDATED, "5"),
        (11, " Ensino Médio", "Dotação Atualizada", "100.00"), (11, "Ensino Médio", LIQUIDATED, "4e1"), (11, "Saúde", LIQUIDATED, "n/d"),
        (11, "Receita de Impostos", f"Receitas Realizadas {SO_FAR}", "900"),
        (21, "Creche", f"Despesas Pagas {SO_FAR}", "7"), (21, "Creche", "Despesas Pagas no Bimestre", "1"), (21, None, None, None),
        (21, "Saúde", LIQUIDATED, "1e30"), (21, "Saúde", LIQUIDATED, "3"),
        (30, "Receita de Impostos", "Receitas Realizadas", "50"),
    ]
    made = [
        (request, request // 10, 2023, 6, n, day(1), None, None, "Anexo", None, stage, "code", None, account, amount)
        for n, (request, account, stage, amount) in enumerate(rows)
    ]
    return spark.createDataFrame(made * 2, RREO_ITENS)


def test_rectified_reports(requests, lines):
    got = {(r["conta"], r["coluna"]): (r["first_total"], r["last_total"]) for r in G.rectified_reports(requests, lines).collect()}
    assert got == {
        ("Ensino Médio", LIQUIDATED): (Dec("30.01"), Dec(40)), ("Saúde", LIQUIDATED): (Dec(5), None),
        ("Receita de Impostos", f"Receitas Realizadas {SO_FAR}"): (None, Dec(900)),
    }


def test_budget_execution_reads_the_latest_report(requests, lines):
    got = sorted(tuple(r) for r in G.education_budget_execution(requests, lines).collect())
    assert got == [(1, 2023, 6, "ensino_mdio", 100, 0, 40, 0, 0.4), (2, 2023, 6, "creche", 0, 0, 0, 7, None)]


@pytest.fixture
def warehouse(spark, scratch):
    made = Warehouse(spark, scratch)
    made.replace("dim_municipio", spark.createDataFrame([(i, f"City {i}", "SP", 1, "Pequeno", None) for i in (1, 2)], DIM_MUNICIPIO))
    return made


def test_audit_facts_stay_apart(spark, warehouse, requests, lines):
    flags = [f.name for f in TABLES["dim_contas"].fields[2:]] + ["is_receita_fundeb"]
    marks = spark.createDataFrame([("receita_de_impostos", "Receita de Impostos"), ("sade", "Saúde")], "cod_conta string, nome_conta string").select(
        "*", *(F.lit(flag == "is_base_receita_25").alias(flag) if flag != "is_despesa_saude" else (F.col("cod_conta") == "sade").alias(flag) for flag in flags)
    ).withColumn("is_base_receita_25", F.col("cod_conta") != "sade")
    warehouse.replace("dim_contas", spark.createDataFrame([("sade", "Health", *[None] * 6)], TABLES["dim_contas"]))
    loaded = load_audit_facts_into(warehouse, requests, lines, marks)
    # Request 21 has an amount too large to store, city 3 is unknown.
    assert sorted((r["request_id"], r["cod_conta"], r["valor"]) for r in loaded.collect()) == [(10, "sade", 5), (11, "receita_de_impostos", 900)]
    assert warehouse.read("fato_auditoria").count() == 2 and warehouse.read("fato_fiscal").count() == 0
    assert {(r["nome_conta"], r["is_base_receita_25"]) for r in warehouse.read("dim_contas").collect()} == {("Health", None), ("Receita de Impostos", True)}
    assert [r["id_tempo"] for r in warehouse.read("dim_tempo").collect()] == [202306]


@pytest.mark.parametrize("one_per_line", [True, False])
def test_saved_responses_become_facts(spark, warehouse, requests, scratch, one_per_line):
    # Made-up responses of two municipalities.
    items = {11: [("Saúde", "1"), ("Ensino Médio", "40"), ("Creche", "0")], 21: [("Creche", "7")]}
    for request, found in items.items():
        body = {"items": [{"conta": account, "coluna": LIQUIDATED, "valor": amount, "co_conta": "code"} for account, amount in found]}
        keys = {"id_ibge": request // 10, "ano": 2023, "periodo": 6, "request_id": request}
        folder = "one_per_line" if one_per_line else "/".join(f"{k}={v}" for k, v in keys.items())
        text = json.dumps(body | keys if one_per_line else body, indent=None if one_per_line else 1)
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").text(f"{scratch}/saved/{folder}")
    path = f"{scratch}/saved/one_per_line" if one_per_line else f"{scratch}/saved"
    got = load_saved_responses_into(warehouse, path, requests, ids=[1], ano=2023, one_per_line=one_per_line)
    assert [(r["request_id"], r["position"], r["id_tempo"], r["cod_conta"], r["valor"]) for r in got.collect()] == [(11, 1, 202306, "ensino_mdio", 40)]
    assert warehouse.read("fato_fiscal").count() == 1
    load_saved_responses_into(warehouse, path, requests, one_per_line=one_per_line)
    assert warehouse.read("fato_fiscal").count() == 3


def test_deleted_municipalities_leave_no_row(spark, warehouse):
    facts = [(1, 1, 202301), (2, 1, None), (3, 2, 202301), (4, 2, 202302), (5, None, None), (6, 1, 202301)]
    warehouse.replace("fato_fiscal", spark.createDataFrame([(n, i, t, "a", "b", "c", Dec(1)) for n, i, t in facts], FATO_FISCAL))
    for name in ("indicadores", "fato_indicadores"):
        rows = spark.createDataFrame([(n, i, 2023, *[None] * 9) for n, i in ((1, 1), (2, 2), (3, None))], INDICADORES)
        warehouse.replace(name, rows.select(*(F.col(f.name).cast(f.dataType) for f in TABLES[name].fields)))
    ids = spark.createDataFrame([(1,), (99,)], "id_ibge long")
    receipt = {tuple(r) for r in delete_municipalities_into(warehouse, ids).collect()}
    assert receipt == {("fato_fiscal", 202301, 2, 1), ("fato_fiscal", None, 1, 1), ("dim_municipio", None, 1, 1), ("indicadores", None, 1, 2)}
    assert sorted(r[0] for r in warehouse.read("fato_fiscal", ["id_fato"]).collect()) == [3, 4, 5]
    for name in ("dim_municipio", "indicadores", "fato_indicadores"):
        assert warehouse.read(name).where("id_ibge = 1").count() == 0
    again = delete_municipalities_into(warehouse, ids).collect()
    assert len(again) == 2 and not any(r["removed"] for r in again)


def test_deleted_facts_do_not_come_back(spark, warehouse, requests, lines):
    assert {r["id_ibge"] for r in load_new_requests_into(warehouse, lines, requests).collect()} == {1}
    delete_municipalities_into(warehouse, spark.createDataFrame([(1,)], "id_ibge long"))
    assert load_new_requests_into(warehouse, lines, requests).count() == 0


def test_changes_that_belong_together_fail_together(spark, warehouse):
    cities = warehouse.read("dim_municipio")
    with pytest.raises(ZeroDivisionError), warehouse.together():
        warehouse.replace("dim_municipio", cities.where("id_ibge = 1"))
        1 / 0
    assert warehouse.read("dim_municipio").count() == 2
    with warehouse.together():
        warehouse.replace("dim_municipio", cities.where("id_ibge = 1"))
        assert warehouse.read("dim_municipio").count() == 2
    assert warehouse.read("dim_municipio").count() == 1
    warehouse.replace("dim_municipio", cities)
    assert warehouse.read("dim_municipio").count() == 2


def test_saved_registry(spark, warehouse, scratch):
    # Made-up registry responses.
    def load(name, body):
        spark.createDataFrame([(json.dumps(body, indent=1),)], "value string").coalesce(1).write.text(f"{scratch}/{name}")
        ids = spark.createDataFrame([(2,), (3,)], "id_ibge long")
        return {r["id_ibge"]: (r["nome_municipio"], r["populacao"]) for r in load_saved_registry_into(warehouse, f"{scratch}/{name}", ids).collect()}

    before = {1: ("City 1", 1), 2: ("City 2", 1)}
    assert load("no_items", {"error": "busy"}) == before
    city = {"esfera": "M", "ente": "New", "uf": "SP", "populacao": 20_000}
    assert load("blocked", {"items": [city | {"cod_ibge": 2}, city | {"cod_ibge": "3", "uf": None}]}) == before
    items = [city | {"cod_ibge": 2}, city | {"cod_ibge": "3.0", "populacao": "n/d"}, city | {"cod_ibge": 4}, city | {"cod_ibge": 1, "esfera": "E"}]
    assert load("good", {"items": items}) == {1: ("City 1", 1), 2: ("New", 20_000), 3: ("New", 0)}


def test_spending_known_by_month(spark):
    """City 1 corrects its report in March, city 2 reports in May; nothing came in February and April."""
    rows = [(1, 1, 200, 1), (2, 1, 200, 3), (3, 2, 200, 5), (4, 2, 500, 6)]
    filed = spark.createDataFrame([(r, i, 2023, 6, "RREO", s, dt.datetime(2024, m, 31 if m != 6 else 1)) for r, i, s, m in rows], REQUISICOES)
    made = [(r, i, 2023, 6, 0, day(1), None, None, None, None, LIQUIDATED, None, None, "Creche", v) for r, i, v in ((1, 1, "10"), (2, 1, "7"), (3, 2, "n/d"))]
    marks = spark.createDataFrame([("creche", True)], "cod_conta string, is_despesa_mde boolean")
    got = G.spend_known_by_month(filed, spark.createDataFrame(made * 2, RREO_ITENS), marks).orderBy("month").collect()
    assert [(r["month"].month, r["reports"], r["rectified"], r["spend"]) for r in got] == [(1, 1, 0, 10), (2, 1, 0, 10), (3, 1, 1, 7), (4, 1, 1, 7), (5, 2, 1, 7)]


def _changes(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_misspelt_names_equal_brute_force(spark):
    # Made-up names with slips at the ends, in the middle, doubled and swapped letters.
    counts = {"educação infantil": 90, "educaçao infantil": 3, "ducação infanti": 2, "educação infantill": 90, "eudcação infantil": 1,
              "educação infantil xyz": 5, "despesas": 9, "despesa": 1, "despesaas": 2, "dspesaas": 1, "sesepsad": 1, "aaaaaaaa": 2, "aaaaaaaaaa": 4}
    names = spark.createDataFrame(list(counts.items()), "name string, lines long")
    want = {}
    for name, lines in counts.items():
        near = [(_changes(name, b), -n, b) for b, n in counts.items() if n > lines and min(len(name), len(b)) >= 8 and _changes(name, b) <= 2]
        if near:
            changes, fewer, best = min(near)
            want[name] = (lines, best, -fewer, changes)
    assert {r[0]: tuple(r[1:]) for r in misspelt_names(names).collect()} == want and len(want) >= 6


def test_names_are_counted_in_one_form(spark):
    texts = [("Educac\u0327a\u0303o  Infantil ",), ("educação\u00a0infantil",), (" ",), (None,), ("",)]
    assert [tuple(r) for r in count_names(spark.createDataFrame(texts, "conta string")).collect()] == [("educação infantil", 2)]


def test_only_distinct_texts_are_composed(spark):
    plan = count_names(spark.range(9).selectExpr("cast(id % 2 as string) conta"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and plan.index("ArrowEvalPython") < plan.rindex("Aggregate")
