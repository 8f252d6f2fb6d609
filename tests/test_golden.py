"""Golden cases for single columns, the fiscal load and the dashboard tiers.

All rows here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erario.functions import (
    format_population,
    format_reais,
    is_education,
    is_nonzero_decimal_text,
    parse_decimal,
    parse_truncated_long,
    period_key,
    period_label,
    slugify,
)
from erario.operators import entities as E
from erario.operators import reports as R
from erario.plans.loading import load_fiscal_into
from erario.schemas import DIM_MUNICIPIO, ENTES, FATO_FISCAL, REQUISICOES, RREO_ITENS
from erario.sources.warehouse import Warehouse


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_entity_ids_parse_and_truncate(spark):
    df = _one_column(spark, ["3529005", "12.7", "-3.9", "1e3", "n/d", None, "", "9612345.0"])
    got = [r[0] for r in df.select(parse_truncated_long("v")).collect()]
    assert got == [3529005, 12, -3, 1000, None, None, None, 9612345]


def test_population_and_size_class(spark):
    rows = [(str(i), "Cidade", "SP", "M", pop, "1", i) for i, pop in enumerate(
        [None, "n/d", "19999", "20000", "99999", "100000", "749999", "750000", "12.345", "45000.0"])]
    entes = spark.createDataFrame(
        [(cod, ente, None, None, uf, esf, None, pop, cnpj, pos) for cod, ente, uf, esf, pop, cnpj, pos in rows], ENTES
    )
    got = {r.item_pos: (r.populacao, r.porte_municipio) for r in E.clean_municipal_entities(entes).collect()}
    assert [got[i] for i in range(10)] == [
        (0, "Muito Pequeno"), (0, "Muito Pequeno"), (19999, "Muito Pequeno"), (20000, "Pequeno"),
        (99999, "Pequeno"), (100000, "Médio"), (749999, "Médio"), (750000, "Grande"),
        (12, "Muito Pequeno"), (45000, "Pequeno"),
    ]


def test_lowercase_level_is_not_municipal(spark):
    entes = spark.createDataFrame([("1", "A", None, None, "SP", "m", None, "1", "1", 0)], ENTES)
    assert E.clean_municipal_entities(entes).count() == 0


def test_period_key_and_label(spark):
    df = spark.createDataFrame([(2023, 1), (2023, 0), (2024, 6)], "ano int, periodo int")
    got = df.select(period_key("ano", "periodo"), period_label("periodo")).collect()
    assert [tuple(r) for r in got] == [(202301, "1º Bimestre (RREO)"), (202300, "Anual (DCA)"), (202406, "6º Bimestre (RREO)")]


def test_education_keywords_ignore_case_not_accents(spark):
    df = _one_column(spark, ["Educação", "creches", "Ensino Médio", "EDUCAÇÃO BÁSICA", "Educacao", "Saúde", None])
    assert [r[0] for r in df.select(is_education("v")).collect()] == [True, True, True, True, False, False, False]


def test_account_slugs(spark):
    df = _one_column(spark, ["Educação", "Ensino Médio", "FUNDEB - 70%", "- Creche", "Ensino Fundamental (*)",
                             "Creche Municipal", "Pré\tescola"])
    assert [r[0] for r in df.select(slugify("v")).collect()] == [
        "educao", "ensino_mdio", "fundeb_70", "_creche", "ensino_fundamental_", "creche_municipal", "pr_escola"
    ]


def test_amounts(spark):
    df = _one_column(spark, ["0", "0.00", "n/d", "1.234,56", None, "", "NaN", "-", "-5", "1e3", "2.5E2", "0.004",
                             "0.005", "-0.015"])
    got = [(r[0], r[1]) for r in df.select(is_nonzero_decimal_text("v"), parse_decimal("v", "decimal(20,2)")).collect()]
    ok = [g[0] for g in got]
    assert ok == [False, False, False, False, False, False, False, False, True, True, True, True, True, True]
    assert [g[1] for g in got[8:]] == [Decimal("-5.00"), Decimal("1000.00"), Decimal("250.00"), Decimal("0.00"),
                                       Decimal("0.01"), Decimal("-0.02")]


def test_display_formats(spark):
    df = spark.createDataFrame(
        [(Decimal("1234567.5"), 1234567), (Decimal("-1234.5"), None), (Decimal("1220400.245"), 6303),
         (Decimal("-0.005"), 0)],
        "t decimal(38,3), p int",
    )
    got = df.select(format_reais("t"), format_population("p")).collect()
    assert [tuple(r) for r in got] == [
        ("R$ 1,234,567.50", "1,234,567 hab"), ("R$ -1,234.50", None), ("R$ 1,220,400.25", "6,303 hab"),
        ("R$ -0.01", "0 hab"),
    ]


# ------------------------------------------------------------ fiscal load
T = "RREO2TotalDespesas"
STAGE = "Despesas Liquidadas Até o Bimestre"
FETCHED = dt.datetime(2023, 3, 10, tzinfo=dt.timezone.utc)


def _load(spark, scratch, batches, code_column="cod_conta", runs=1, known=True):
    """Load batches of (conta, code, valor[, coluna]) lines; return the warehouse."""
    lines, requests = [], []
    for rid, batch in enumerate(batches, start=1):
        requests.append((rid, 3529005, 2023, 1, "RREO", 200, FETCHED + dt.timedelta(days=rid)))
        for pos, line in enumerate(batch):
            conta, code, valor = line[:3]
            coluna = line[3] if len(line) > 3 else STAGE
            cod = code if code_column == "cod_conta" else None
            co = code if code_column == "co_conta" else None
            lines.append((rid, 3529005, 2023, 1, pos, FETCHED + dt.timedelta(days=rid),
                          None, None, None, None, coluna, cod, co, conta, valor))
    wh = Warehouse(spark, scratch)
    cities = [(3529005 if known else 1, "Marília", "SP", 240000, "Médio", None)]
    wh.replace("dim_municipio", spark.createDataFrame(cities, DIM_MUNICIPIO))
    for _ in range(runs):
        load_fiscal_into(wh, spark.createDataFrame(lines, RREO_ITENS), spark.createDataFrame(requests, REQUISICOES))
    return wh


def _facts(wh):
    return sorted((r.cod_conta, r.valor) for r in wh.read("fato_fiscal").collect())


def test_total_line_dropped(spark, scratch):
    wh = _load(spark, scratch, [[("Educação", T, "100"), ("Ensino Fundamental", "C1", "60")]])
    assert _facts(wh) == [("ensino_fundamental", Decimal("60.00"))]
    facts = wh.read("fato_fiscal").first()
    assert (facts.anexo_origem, facts.estagio_orcamentario, facts.id_tempo) == ("RREO-Anexo 08", STAGE, 202301)


def test_totals_only_batch_keeps_all_and_parents_are_summed(spark, scratch):
    wh = _load(spark, scratch, [[("Educação", T, "100"), ("Ensino Fundamental", T, "60"), ("Educação Infantil", T, "40")]])
    assert _facts(wh) == [("educao", Decimal("100.00")), ("educao_infantil", Decimal("40.00")),
                          ("ensino_fundamental", Decimal("60.00"))]
    view = R.known_facts(wh.read("fato_fiscal"), wh.read("dim_municipio"), ["nome_municipio"])
    assert R.headline_totals(view).first().total == Decimal("200.000")
    fixed = R.known_facts(wh.read("fato_fiscal"), wh.read("dim_municipio"), ["nome_municipio"],
                          parents=("educacao", "educao", T, "RREO2TotalDespesasIntra"))
    assert R.headline_totals(fixed).first().total == Decimal("100.000")


def test_zero_detail_still_writes_dimensions(spark, scratch):
    wh = _load(spark, scratch, [[("Educação", T, "100"), ("Creche", "C1", "0")]])
    assert _facts(wh) == []
    assert [r.cod_conta for r in wh.read("dim_contas").collect()] == ["creche"]
    assert [r.id_tempo for r in wh.read("dim_tempo").collect()] == [202301]


def test_slug_collision_names_account_by_first_line(spark, scratch):
    wh = _load(spark, scratch, [[("Ensino Fundamental", "C1", "1"), ("ENSINO FUNDAMENTAL", "C2", "2")]])
    assert _facts(wh) == [("ensino_fundamental", Decimal("1.00")), ("ensino_fundamental", Decimal("2.00"))]
    assert [(r.cod_conta, r.nome_conta) for r in wh.read("dim_contas").collect()] == [("ensino_fundamental", "Ensino Fundamental")]


def test_null_code_is_not_a_total(spark, scratch):
    wh = _load(spark, scratch, [[("Educação", T, "100"), ("Creche", None, "5")]])
    assert _facts(wh) == [("creche", Decimal("5.00"))]


def test_other_code_column(spark, scratch):
    wh = _load(spark, scratch, [[("Educação", T, "100"), ("Ensino Fundamental", "C1", "60")]], code_column="co_conta")
    assert _facts(wh) == [("ensino_fundamental", Decimal("60.00"))]


def test_no_code_column_writes_nothing(spark, scratch):
    wh = _load(spark, scratch, [[("Educação", T, "100"), ("Ensino Fundamental", "C1", "60")]], code_column=None)
    assert _facts(wh) == []
    assert wh.read("dim_contas").count() == 0


def test_reload_appends_again(spark, scratch):
    wh = _load(spark, scratch, [[("Educação", T, "100"), ("Ensino Fundamental", "C1", "60")]], runs=2)
    assert _facts(wh) == [("ensino_fundamental", Decimal("60.00"))] * 2
    assert wh.read("dim_contas").count() == 1 and wh.read("dim_tempo").count() == 1
    ids = [r.id_fato for r in wh.read("fato_fiscal").collect()]
    assert len(set(ids)) == 2


def test_long_stage_rejects_the_batch_but_writes_dimensions(spark, scratch):
    long_stage = "Despesas Liquidadas Até o Bimestre " + "x" * 16
    assert len(long_stage) == 51
    wh = _load(spark, scratch, [[("Creche", "C1", "5"), ("Ensino Médio", "C2", "7", long_stage)]])
    assert _facts(wh) == []
    assert sorted(r.cod_conta for r in wh.read("dim_contas").collect()) == ["creche", "ensino_mdio"]


def test_unknown_city_writes_no_facts(spark, scratch):
    wh = _load(spark, scratch, [[("Creche", "C1", "5")]], known=False)
    assert _facts(wh) == []


# -------------------------------------------------------------- dashboard
CUM, PER = "Até o Bimestre", "No Bimestre"
CITY_FACTS = {
    "A": [("x", CUM, "60"), ("y", CUM, "40"), ("educacao", CUM, "100"), ("x", PER, "7")],
    "B": [("educacao", CUM, "80"), ("educacao", PER, "30")],
    "C": [("educacao", PER, "30.01")],
    "D": [("x", PER, "9")],
    "E": [("x", CUM, "5"), ("y", CUM, "-5"), ("educacao", CUM, "50")],
    "F": [("educacao", CUM, "5"), ("educacao", CUM, "-5"), ("educacao", PER, "8")],
    "G": [(None, CUM, "3"), ("x", None, "4")],
}


def _city_view(spark, names):
    facts, cities, fid = [], [], 0
    for i, name in enumerate(sorted(CITY_FACTS), start=1):
        cities.append((i, name, "SP", 1000 * i, "Muito Pequeno", None))
        if name not in names:
            continue
        for code, stage, valor in CITY_FACTS[name]:
            fid += 1
            facts.append((fid, i, 202301, code, "RREO-Anexo 08", stage, Decimal(valor)))
    f = spark.createDataFrame(facts, FATO_FISCAL)
    c = spark.createDataFrame(cities, DIM_MUNICIPIO)
    view = R.known_facts(f, c, ["nome_municipio"])
    return view.withColumn("nome_conta", F.col("cod_conta"))


def test_headline_tiers(spark):
    got = {r.nome_municipio: (r.tier, r.total) for r in R.headline_totals(_city_view(spark, CITY_FACTS)).collect()}
    assert got == {
        "A": (1, Decimal("100.000")), "B": (2, Decimal("80.000")), "C": (3, Decimal("15.005")),
        "D": (4, Decimal("0.000")), "E": (1, Decimal("0.000")), "F": (3, Decimal("4.000")), "G": (1, Decimal("3.000")),
    }


def test_spend_by_category_fallbacks(spark):
    got = sorted((r.nome_municipio, r.nome_conta, r.total) for r in R.spend_by_category(_city_view(spark, CITY_FACTS)).collect())
    assert got == [
        ("A", "x", Decimal("60.00")), ("A", "y", Decimal("40.00")), ("B", "educacao", Decimal("110.00")),
        ("C", "educacao", Decimal("30.01")), ("D", "x", Decimal("9.00")), ("E", "x", Decimal("5.00")),
        ("E", "y", Decimal("-5.00")), ("F", "educacao", Decimal("8.00")),
    ]


def test_cross_city_comparison_and_whole_table_fallback(spark):
    got = sorted((r.nome_municipio, r.total) for r in R.spend_by_municipality(_city_view(spark, CITY_FACTS)).collect())
    assert got == [("A", Decimal("100.00")), ("E", Decimal("0.00")), ("G", Decimal("3.00"))]
    only = sorted((r.nome_municipio, r.total) for r in R.spend_by_municipality(_city_view(spark, {"B", "C", "D"})).collect())
    assert only == [("B", Decimal("110.00")), ("C", Decimal("30.01")), ("D", Decimal("9.00"))]


@pytest.mark.parametrize("names", [set(CITY_FACTS), {"B", "C", "D"}])
def test_detail_sum_by_category_equals_headline_in_tier_one(spark, names):
    view = _city_view(spark, names).where(F.col("cod_conta").isNotNull())
    heads = {r.nome_municipio: r.total for r in R.headline_totals(view).collect() if r.tier == 1}
    cats: dict[str, Decimal] = {}
    for r in R.spend_by_category(view).collect():
        cats[r.nome_municipio] = cats.get(r.nome_municipio, Decimal(0)) + r.total
    for name, total in heads.items():
        assert cats[name] == total


def test_single_city_views_and_labels(spark):
    view = _city_view(spark, CITY_FACTS)
    a = R.select_municipality(view, "A")
    assert a.count() == 4
    assert R.filter_cumulative_detail(a).count() == 2
    assert R.filter_parent_accounts(a).count() == 1
    assert R.select_period(view, 202301).count() == view.count()
    assert view.select(R.year_shown("id_tempo")).first()[0] == "2023"
    cats = R.label_category_report(R.spend_by_category(a).drop("nome_municipio"))
    assert cats.columns == ["Categoria de Despesa", "Total (R$)", "total_text"]
    assert sorted(r["total_text"] for r in cats.collect()) == ["R$ 40.00", "R$ 60.00"]
    comp = R.label_comparison_report(R.spend_by_municipality(view))
    assert comp.columns == ["Município", "Total Liquidado (R$)", "total_text"]
