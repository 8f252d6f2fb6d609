"""Column expressions against plain-Python versions, and batch-order laws."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation, localcontext

from compare import diff_rows, rows_of_spark
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from erario.functions import is_nonzero_decimal_text, parse_decimal, parse_truncated_long, slugify, trim_unicode
from erario.plans.loading import load_fiscal_into
from erario.sources.tables import TableFolder
from erario.sources.warehouse import Warehouse

LITERAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
TEXT = st.text(alphabet=st.sampled_from(list("aAéÉçÇ zZ09-_%()\t  　\x1cíÍõ.,")), max_size=20)
NUMBER = st.one_of(
    st.from_regex(r"\A[+-]?[0-9]{1,20}(\.[0-9]{0,6})?([eE][+-]?[0-9]{1,2})?\Z"),
    st.sampled_from(["", "n/d", "NaN", "-", "1.234,56", "12,5", " 5", "Infinity", "1e", ".", "+.5e1"]),
)


def python_slug(text: str) -> str:
    return re.sub(r"\s+", "_", re.sub(r"[^a-z0-9\s]", "", text.lower()))


def python_amount(text: str):
    if not LITERAL.fullmatch(text):
        return None
    with localcontext(Context(prec=200, Emax=10**6, Emin=-(10**6))):
        try:
            value = Decimal(text)
        except InvalidOperation:
            return None
        rounded = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        return rounded if abs(rounded) < Decimal(10) ** 18 else None


def python_truncated(text: str):
    if not LITERAL.fullmatch(text):
        return None
    with localcontext(Context(prec=200, Emax=10**6, Emin=-(10**6))):
        value = int(Decimal(text))
    return value if -(2**63) <= value < 2**63 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=200))
def test_trim_and_slug_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(trim_unicode("v"), slugify(trim_unicode("v"))).collect()
    assert [(r[0], r[1]) for r in got] == [(t.strip(), python_slug(t.strip())) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBER, min_size=1, max_size=200))
def test_number_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(parse_decimal("v", "decimal(20,2)"), is_nonzero_decimal_text("v"), parse_truncated_long("v")).collect()
    for text, row in zip(texts, got):
        amount, nonzero, truncated = row
        assert amount == python_amount(text), text
        assert nonzero == (LITERAL.fullmatch(text) is not None and Decimal(text) != 0), text
        assert truncated == python_truncated(text), text


def test_loading_one_request_at_a_time_equals_loading_together(spark, small_dir, tmp_path_factory):
    from erario.session import new_run_dir

    t = TableFolder(spark, small_dir)
    lines, requests = t("rreo_itens"), t("requisicoes")
    chosen = requests.where("http_status = 200").orderBy("fetched_at", "request_id").limit(3)
    order = [r.request_id for r in chosen.collect()]
    together = Warehouse(spark, new_run_dir(spark, "together"), seed_folder=small_dir)
    load_fiscal_into(together, lines, chosen)
    apart = Warehouse(spark, new_run_dir(spark, "apart"), seed_folder=small_dir)
    for rid in order:
        load_fiscal_into(apart, lines, requests.where(F.col("request_id") == rid))
    content = ["id_ibge", "id_tempo", "cod_conta", "anexo_origem", "estagio_orcamentario", "valor"]
    for name, cols in (("fato_fiscal", content), ("dim_contas", None), ("dim_tempo", None)):
        a = together.read(name)
        b = apart.read(name)
        if cols:
            a, b = a.select(*cols), b.select(*cols)
        assert diff_rows(rows_of_spark(a), rows_of_spark(b)) == "", name


KEYWORD_TEXT = st.lists(
    st.one_of(
        st.sampled_from(["Despesas Liquidadas", "despesas liquidadas", "DESPESAS LIQUIDADAS", "ATÉ O BIMESTRE",
                         "até o bimestre", "Ate o Bimestre", "Até o Bimestre", "EDUCAÇÃO", "educação", "Educacao",
                         "ensino", "Infantil", "creche", "FUNDEB", "mde", "Ensino Médio", "Saúde"]),
        st.text(alphabet=st.sampled_from(list("aAeEiIıİsSſkKKçÇãÃéÉ́ - \t")), max_size=6),
    ),
    min_size=1, max_size=4,
).map("".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(KEYWORD_TEXT, min_size=1, max_size=200))
def test_case_insensitive_rules_match_python(spark, texts):
    from erario.functions import is_cumulative, is_education, is_liquidated

    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(is_liquidated("v"), is_education("v"), is_cumulative("v")).collect()
    education = "EDUCAÇÃO|ENSINO|INFANTIL|CRECHE|FUNDEB|MDE"
    for text, row in zip(texts, got):
        want = (
            re.search("Despesas Liquidadas", text, re.IGNORECASE) is not None,
            re.search(education, text, re.IGNORECASE) is not None,
            re.search("ATÉ O BIMESTRE", text, re.IGNORECASE) is not None,
        )
        assert tuple(row) == want, text
