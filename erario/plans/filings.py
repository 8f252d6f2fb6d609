"""Jobs over what municipalities filed: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.operators import dimensions as D
from erario.operators import filings as G
from erario.operators.joins import bounded_broadcast
from erario.operators.ledger import MAX_BROADCAST_REQUESTS
from erario.plans.loading import _raw, _report, _stage, _warehouse, load_fiscal_into
from erario.schemas import ACCOUNT_FLAGS
from erario.sources.responses import scan_budget_reports
from erario.sources.tables import TableFolder
from erario.sources.warehouse import Warehouse


def rectified_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed between the first and the last download of a report."""
    lines, requests = _raw(spark, tables_dir)
    return G.rectified_reports(requests, lines)


def education_budget_execution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each municipality has carried out its education budget."""
    lines, requests = _raw(spark, tables_dir)
    return G.education_budget_execution(requests, lines)


def spend_known_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the education spending known for each period grew and changed."""
    lines, requests = _raw(spark, tables_dir)
    return G.spend_known_by_month(requests, lines, TableFolder(spark, tables_dir)("marcadores_contas"))


def load_audit_facts_into(wh: Warehouse, requests: DataFrame, lines: DataFrame, marks: DataFrame) -> DataFrame:
    """Load revenue and health lines into ``fato_auditoria``, a table of
    their own, so that education reports never count them.

    Accounts the dimension lacks are added with their marks; stored ones
    stay as they are. Requests that were rejected are reported with the
    reason beside the warehouse. Returns the loaded facts.
    """
    rows = _stage(wh, "audit_lines", G.audit_lines(requests, lines, marks, wh.read("dim_municipio", ["id_ibge"])))
    rejected = rows.where("reason is not null").groupBy("request_id").agg(F.max("reason").alias("reason"))
    _report(wh, "rejected_audit_requests", rejected)
    facts = rows.join(bounded_broadcast(rejected), "request_id", "left_anti")

    accounts = wh.read("dim_contas")
    missing = marks.join(bounded_broadcast(facts.select("cod_conta").distinct()), "cod_conta", "left_semi")
    missing = missing.join(accounts.select("cod_conta"), "cod_conta", "left_anti")
    wh.replace("dim_contas", accounts.unionByName(missing.select("cod_conta", "nome_conta", *ACCOUNT_FLAGS)))
    wh.replace("dim_tempo", D.upsert_periods(wh.read("dim_tempo"), facts.select("ano", "periodo").distinct()))
    loaded = _stage(wh, "audit_facts", facts.drop("ano", "periodo", "reason"))
    wh.append("fato_auditoria", loaded)
    return loaded


def load_audit_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts for the audits of legal minimums, from every successful request."""
    lines, requests = _raw(spark, tables_dir)
    wh = _warehouse(spark, tables_dir, "load_audit_facts")
    columns = ["request_id", "item_pos", "id_ibge", "id_tempo", "cod_conta", "anexo_origem", "estagio_orcamentario", "valor"]
    return load_audit_facts_into(wh, requests, lines, TableFolder(spark, tables_dir)("marcadores_contas")).select(*columns)


def load_saved_responses_into(
    wh: Warehouse, responses: str, requests: DataFrame, ids: Iterable[int] | None = None,
    ano: int | None = None, periodo: int | None = None, one_per_line: bool = False,
) -> DataFrame:
    """Load facts from report responses saved under the path ``responses``.

    ``requests`` tells each response's status and time. ``ids``, ``ano`` and
    ``periodo`` choose municipalities, year and period; all by default. Why a
    response gave no facts is reported beside the warehouse. Returns the new
    facts, each with its ``position`` in the response.
    """
    for column, wanted in (("id_ibge", ids), ("ano", None if ano is None else [ano]), ("periodo", None if periodo is None else [periodo])):
        if wanted is not None:
            requests = requests.where(F.col(column).isin(list(wanted)))
    times = requests.select("request_id", "fetched_at")
    lines = scan_budget_reports(wh.spark, responses, one_per_line).join(bounded_broadcast(times, MAX_BROADCAST_REQUESTS), "request_id")
    loaded = load_fiscal_into(wh, lines, requests, with_funnel=True)
    _report(wh, "load_funnel", loaded.funnel())
    return loaded.facts.drop("id_fato").withColumnRenamed("item_pos", "position")
