"""Load jobs: registry to city dimension, report lines to fiscal facts.

The library-level functions take a :class:`Warehouse` and return what they
wrote; the ``job(spark, tables_dir)`` wrappers build a warehouse in a new
folder under the shared checkpoint directory, seeded read-only from
``tables_dir``, so a run never changes its input tables.

Order of writes follows the star schema: dimensions before facts. A
failed write raises and stops the
job before anything that depends on it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.classify import period_key
from erario.operators import dimensions as D
from erario.operators import entities as E
from erario.operators import ledger as L
from erario.operators.changes import changed_copies
from erario.operators.joins import bounded_broadcast, fits_broadcast
from erario.schemas import FACT_SOURCE
from erario.session import new_run_dir
from erario.sources.responses import scan_entities
from erario.sources.tables import TableFolder
from erario.sources.warehouse import Warehouse

FACT_KEYED_COLUMNS = [
    "request_id", "item_pos", "id_fato", "id_ibge", "id_tempo", "cod_conta", "anexo_origem",
    "estagio_orcamentario", "valor",
]
LOADED_REQUESTS = "loaded_requests"


def _warehouse(spark: SparkSession, tables_dir: str, label: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label), seed_folder=tables_dir)


def _stage(wh: Warehouse, label: str, df: DataFrame) -> DataFrame:
    """Write an intermediate result under the warehouse and read it back.

    Cuts the lineage where one result feeds several writes, so the line
    table is scanned once per load rather than once per sink.
    """
    path = f"{wh.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return wh.spark.read.schema(df.schema).parquet(path)


# --------------------------------------------------------------- cities
@dataclass
class CityLoad:
    cities: DataFrame
    blockers: DataFrame


def load_municipalities_into(wh: Warehouse, entities: DataFrame, targets: DataFrame | None) -> CityLoad:
    """Upsert the registry's municipal rows into ``dim_municipio``.

    All or nothing: if any incoming row would break the table's rules the
    stored table is kept as it is; the blocking rows are returned with
    their reasons (computed from the staged incoming rows on demand).
    """
    incoming = E.clean_municipal_entities(entities)
    if targets is not None:
        incoming = E.restrict_to_targets(incoming, targets)
    incoming = _stage(wh, "incoming_cities", incoming.drop("item_pos"))
    blockers = E.write_blockers(incoming)
    new_dim = E.upsert_municipalities(wh.read("dim_municipio"), incoming)
    return CityLoad(wh.replace("dim_municipio", new_dim), blockers)


def load_municipalities(spark: SparkSession, tables_dir: str, targets: DataFrame | None = None) -> DataFrame:
    """City dimension after loading the registry; targets default to every
    municipality that has report requests. Rows that block the write are
    reported beside the warehouse, with their reasons."""
    t = TableFolder(spark, tables_dir)
    if targets is None:
        targets = t("requisicoes", ["id_ibge"])
    wh = _warehouse(spark, tables_dir, "load_municipalities")
    loaded = load_municipalities_into(wh, t("entes"), targets)
    _report(wh, "blocked_cities", loaded.blockers)
    return loaded.cities


def load_saved_registry_into(wh: Warehouse, response: str, targets: DataFrame | None = None) -> DataFrame:
    """Load the city dimension from registry responses saved under the path
    ``response``, for the ids in ``targets`` or for every municipality. Items
    that block the load are reported beside the warehouse, with reasons."""
    loaded = load_municipalities_into(wh, scan_entities(wh.spark, response), targets)
    _report(wh, "blocked_cities", loaded.blockers)
    return loaded.cities


def clean_municipal_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.clean_municipal_entities(TableFolder(spark, tables_dir)("entes"))


def rejected_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.rejected_entities(TableFolder(spark, tables_dir)("entes"))


def municipality_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return E.municipality_changes(E.clean_municipal_entities(t("entes")), t("dim_municipio"))


def size_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.size_class_counts(TableFolder(spark, tables_dir)("dim_municipio"))


def namesake_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.namesake_municipalities(TableFolder(spark, tables_dir)("dim_municipio", ["id_ibge", "nome_municipio", "uf"]))


# ---------------------------------------------------------------- fiscal
@dataclass
class FiscalLoad:
    facts: DataFrame  # new facts, with request_id and item_pos
    accounts: DataFrame
    periods: DataFrame
    lines: DataFrame
    requests: DataFrame
    cities: DataFrame
    decisions: DataFrame | None = None

    def funnel(self) -> DataFrame:
        """Per request: counts, and why it wrote nothing (built on demand,
        from the staged decisions when the load kept them)."""
        if self.decisions is not None:
            return L.funnel_from_decisions(self.requests, self.decisions, self.cities, self.decisions.count())
        return L.load_funnel(self.requests, self.lines, self.cities)


SELECTED_COLUMNS = [
    "request_id", "item_pos", "id_ibge", "ano", "periodo", "fetched_at", "coluna", "conta", "slug",
    "amount", "selected", "written", "batch_slug_long",
]


def _selected_with_decisions(lines: DataFrame, requests: DataFrame, cities: DataFrame) -> DataFrame:
    return L.classify_lines(lines, requests, cities).where("selected").select(*SELECTED_COLUMNS)


def _all_decisions(lines: DataFrame, requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Every line's decisions; the payload columns are only filled for
    candidate lines, so the staged copy stays narrow."""
    columns = list(dict.fromkeys(SELECTED_COLUMNS + L.FUNNEL_LINE_COLUMNS))
    return L.classify_lines(lines, requests, cities).select(*columns)


def load_fiscal_into(
    wh: Warehouse,
    lines: DataFrame,
    requests: DataFrame,
    log_requests: bool = False,
    with_funnel: bool = False,
) -> FiscalLoad:
    """Load every successful request of ``requests`` from ``lines``.

    Dimensions are upserted first (accounts, then periods), then the
    batch's facts are appended to ``fato_fiscal`` partitioned by period,
    with ids above every stored id. Stored facts are never rewritten or
    deduplicated. With ``log_requests`` the ids of the loaded requests are
    published together with the facts, for incremental loads, and each fact
    keeps the request and line it came from. With
    ``with_funnel`` every line's decisions are staged in the load's single
    pass over the lines, and the funnel is computed from that copy.
    """
    stored_max = stored_max_fact_id(wh)
    decisions = None
    if with_funnel:
        decisions = _stage(wh, "line_decisions", _all_decisions(lines, requests, wh.read("dim_municipio", ["id_ibge"])))
    keyed = load_fiscal_into_staging(wh, lines, requests, stored_max, decisions)
    meta = _max_id_meta(keyed, stored_max)
    if log_requests:
        with wh.together():
            wh.append("fato_fiscal", keyed, meta)
            wh.append(LOADED_REQUESTS, finished_requests(wh, lines, requests))
    else:
        wh.append("fato_fiscal", keyed.drop(*FACT_SOURCE.names), meta)
    cities = wh.read("dim_municipio", ["id_ibge"])
    return FiscalLoad(keyed, wh.read("dim_contas"), wh.read("dim_tempo"), lines, requests, cities, decisions)


def finished_requests(wh: Warehouse, lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Ids of the successful requests that a load is done with: their lines
    have arrived and their city is known. Others are tried again."""
    ok = L.successful_requests(requests).select("request_id", "id_ibge")
    known = ok.join(wh.read("dim_municipio", ["id_ibge"]), "id_ibge", "left_semi")
    return known.join(lines.select("request_id").distinct(), "request_id", "left_semi").select("request_id").distinct()


def _report(wh: Warehouse, label: str, df: DataFrame) -> None:
    """Write a report beside the warehouse's tables."""
    df.write.mode("errorifexists").parquet(f"{wh.root}/_reports/{label}-{uuid.uuid4().hex[:12]}")


def _raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = TableFolder(spark, tables_dir)
    return t("rreo_itens"), t("requisicoes")


def load_fiscal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New facts of a fiscal load over every successful request. Why a
    request wrote nothing is reported beside the warehouse."""
    lines, requests = _raw(spark, tables_dir)
    wh = _warehouse(spark, tables_dir, "load_fiscal")
    loaded = load_fiscal_into(wh, lines, requests, with_funnel=True)
    _report(wh, "load_funnel", loaded.funnel())
    return loaded.facts


def refresh_warehouse_into(wh: Warehouse, entities: DataFrame, lines: DataFrame, requests: DataFrame) -> DataFrame:
    """City load, then fiscal load against the updated cities; returns the
    whole fact table afterwards. The per-request funnel is written beside
    the warehouse."""
    load_municipalities_into(wh, entities, requests.select("id_ibge"))
    result = load_fiscal_into(wh, lines, requests, with_funnel=True)
    _report(wh, "load_funnel", result.funnel())
    return wh.read("fato_fiscal")


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    wh = _warehouse(spark, tables_dir, "refresh_warehouse")
    return refresh_warehouse_into(wh, t("entes"), t("rreo_itens"), t("requisicoes"))


def load_new_requests_into(
    wh: Warehouse, lines: DataFrame, requests: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Incremental load of requests not yet loaded.

    Requests fetched before ``since`` count as loaded; so do requests in
    the load log, which is published in the same step as their facts. A
    stop at any point leaves either both or neither, so a restart loads
    each request exactly once. A request whose lines or city are still
    missing is not logged and is tried again by the next load. Returns the
    facts in this warehouse that incremental loads wrote, keyed by request
    and line.
    """
    pending = requests
    if since is not None:
        pending = pending.where(F.col("fetched_at") >= F.lit(since))
    pending = pending.join(wh.read(LOADED_REQUESTS), "request_id", "left_anti")
    load_fiscal_into(wh, lines, pending, log_requests=True)
    return loaded_facts(wh)


def loaded_facts(wh: Warehouse) -> DataFrame:
    """Stored facts that incremental or streaming loads wrote."""
    columns = [c for c in FACT_KEYED_COLUMNS if c != "id_fato"]
    return wh.rows("fato_fiscal").where("request_id is not null").select(*columns)


def load_new_requests(spark: SparkSession, tables_dir: str, since: datetime | None = None) -> DataFrame:
    lines, requests = _raw(spark, tables_dir)
    wh = _warehouse(spark, tables_dir, "load_new_requests")
    return load_new_requests_into(wh, lines, requests, since)


def latest_successful_requests(requests: DataFrame) -> DataFrame:
    """The latest status-200 request of each municipality and period."""
    ok = L.successful_requests(requests)
    latest = ok.groupBy("id_ibge", "ano", "periodo").agg(
        F.max_by("request_id", F.struct("fetched_at", "request_id")).alias("request_id")
    )
    return ok.join(latest.select("request_id"), "request_id", "left_semi")


def reload_fiscal_replace_batch_into(wh: Warehouse, lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Fiscal load in replace mode.

    Only the latest successful download of each (municipality, period)
    counts. Stored facts of every (municipality, period) with a successful
    download are replaced by that download's facts, even when it writes
    none. Only the affected period partitions are rewritten.
    """
    counted = latest_successful_requests(requests)
    replaced = counted.select("id_ibge", (F.col("ano") * 100 + F.col("periodo")).cast("int").alias("id_tempo"))
    replaced = _stage(wh, "replaced_pairs", replaced.distinct())
    stored = wh.rows("fato_fiscal")
    stored_max = stored_max_fact_id(wh)
    result = load_fiscal_into_staging(wh, lines, counted, stored_max)
    periods = replaced.select("id_tempo").distinct()
    affected_old = stored.join(F.broadcast(periods) if fits_broadcast(periods) else periods, "id_tempo", "left_semi")
    kept_old = affected_old.join(replaced, ["id_ibge", "id_tempo"], "left_anti")
    new_content = kept_old.unionByName(result.drop(*FACT_SOURCE.names), allowMissingColumns=True)
    new_content = _stage(wh, "replaced_partitions", new_content)
    return wh.replace_partitions("fato_fiscal", new_content, periods, meta=_max_id_meta(result, stored_max))


MAX_ID_KEY = "max_id_fato"


def stored_max_fact_id(wh: Warehouse) -> int:
    """Largest fact id ever stored: kept in the table's version metadata,
    so a load does not scan the whole id column; a table without it (such
    as a seed table) is scanned once."""
    known = wh.meta("fato_fiscal").get(MAX_ID_KEY)
    if known is not None:
        return int(known)
    return wh.read("fato_fiscal", ["id_fato"]).agg(F.max("id_fato")).first()[0] or 0


def _max_id_meta(new_facts: DataFrame, stored_max: int) -> dict:
    top = new_facts.agg(F.max("id_fato")).first()[0]
    return {MAX_ID_KEY: max(stored_max, top or 0)}


def load_fiscal_into_staging(
    wh: Warehouse, lines: DataFrame, requests: DataFrame, stored_max: int, decisions: DataFrame | None = None
) -> DataFrame:
    """Dimensions upserted and facts computed (ids above ``stored_max``),
    but the facts are only staged, for callers that publish them themselves.
    ``decisions`` is an already staged classification of the lines."""
    if decisions is not None:
        selected = decisions.where("selected").select(*SELECTED_COLUMNS)
    else:
        cities = wh.read("dim_municipio", ["id_ibge"])
        selected = _stage(wh, "selected_lines", _selected_with_decisions(lines, requests, cities))
    wh.replace("dim_contas", D.upsert_accounts(wh.read("dim_contas"), L.account_contributions(selected)))
    wh.replace("dim_tempo", D.upsert_periods(wh.read("dim_tempo"), L.period_contributions(selected)))
    small = fits_broadcast(L.successful_requests(requests).select("request_id"), L.MAX_BROADCAST_REQUESTS)
    keyed = L.assign_fact_ids(L.fact_lines(selected), stored_max, small)
    return _stage(wh, "new_facts", keyed.select(*FACT_KEYED_COLUMNS))


def reload_fiscal_replace_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, requests = _raw(spark, tables_dir)
    wh = _warehouse(spark, tables_dir, "reload_fiscal_replace_batch")
    return reload_fiscal_replace_batch_into(wh, lines, requests)


def preview_fiscal_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts that ``reload_fiscal_replace_batch`` would add or remove, with
    their number of copies before and after. Writes nothing."""
    t = TableFolder(spark, tables_dir)
    counted = latest_successful_requests(t("requisicoes"))
    pairs = counted.select("id_ibge", period_key("ano", "periodo").alias("id_tempo"))
    replaced = t("fato_fiscal").join(bounded_broadcast(pairs), ["id_ibge", "id_tempo"], "left_semi")
    new = L.fact_lines(_selected_with_decisions(t("rreo_itens"), counted, t("dim_municipio", ["id_ibge"])))
    return changed_copies(replaced, new, [c for c in FACT_KEYED_COLUMNS if c not in ("request_id", "item_pos", "id_fato")])


# ------------------------------------------------- line-level inspections
def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return L.classify_lines(t("rreo_itens"), t("requisicoes"), t("dim_municipio", ["id_ibge"]))


def select_education_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.selected_lines(_classified(spark, tables_dir))


def quarantine_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.quarantined_lines(_classified(spark, tables_dir))


def load_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return L.load_funnel(t("requisicoes"), t("rreo_itens"), t("dim_municipio", ["id_ibge"]))


def slug_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.slug_collisions(_classified(spark, tables_dir))


def stage_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return L.stage_variants(t("rreo_itens", ["request_id", "item_pos", "coluna"]), t("requisicoes"))


def upsert_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account dimension after a load's account upsert (written as a snapshot)."""
    t = TableFolder(spark, tables_dir)
    wh = _warehouse(spark, tables_dir, "upsert_accounts")
    selected = _stage(wh, "selected_lines", _selected_with_decisions(t("rreo_itens"), t("requisicoes"), t("dim_municipio", ["id_ibge"])))
    return wh.replace("dim_contas", D.upsert_accounts(wh.read("dim_contas"), L.account_contributions(selected)))


def upsert_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period dimension after a load's period upsert (written as a snapshot)."""
    t = TableFolder(spark, tables_dir)
    wh = _warehouse(spark, tables_dir, "upsert_periods")
    selected = _stage(wh, "selected_lines", _selected_with_decisions(t("rreo_itens"), t("requisicoes"), t("dim_municipio", ["id_ibge"])))
    return wh.replace("dim_tempo", D.upsert_periods(wh.read("dim_tempo"), L.period_contributions(selected)))
