"""Laws the jobs promise: idempotence, partition independence, restarts."""

from __future__ import annotations

import math

from compare import diff_rows, rows_of_spark, scans
from pyspark.sql import functions as F

from erario.operators import ledger as L
from erario.operators import reports as R
from erario.plans import audits, loading, reports
from erario.plans.loading import load_municipalities_into, load_new_requests_into, reload_fiscal_replace_batch_into
from erario.sources.tables import TableFolder
from erario.sources.warehouse import Warehouse


def test_quarantine_and_facts_cover_every_line(spark, odd_dir):
    t = TableFolder(spark, odd_dir)
    classified = L.classify_lines(t("rreo_itens"), t("requisicoes"), t("dim_municipio"))
    lines = classified.select(*L.LINE_KEY).distinct()
    kept = L.fact_lines(classified).select(*L.LINE_KEY)
    dropped = L.quarantined_lines(classified).select(*L.LINE_KEY)
    assert kept.join(dropped, L.LINE_KEY).count() == 0
    assert kept.count() + dropped.count() == lines.count()
    reasons = {r.reason for r in L.quarantined_lines(classified).select("reason").distinct().collect()}
    assert reasons <= set(L.REASONS)
    stops = {r.stop for r in L.load_funnel(t("requisicoes"), t("rreo_itens"), t("dim_municipio")).collect()}
    assert stops <= set(L.STOPS) | {None}


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    t = TableFolder(spark, odd_dir)
    lines = t("rreo_itens")
    shuffled = lines.repartition(13, F.rand(seed=3))
    a = rows_of_spark(L.selected_lines(L.classify_lines(lines, t("requisicoes"), t("dim_municipio"))))
    b = rows_of_spark(L.selected_lines(L.classify_lines(shuffled, t("requisicoes"), t("dim_municipio"))))
    assert diff_rows(a, b) == ""


def test_comparison_by_id_sums_to_comparison_by_name(spark, odd_dir):
    by_id = reports.spend_by_municipality_id(spark, odd_dir).groupBy("nome_municipio").agg(F.sum("total").alias("t"))
    by_name = reports.spend_by_municipality(spark, odd_dir)
    by_period = reports.spend_by_municipality_period(spark, odd_dir).groupBy("nome_municipio").agg(F.sum("total").alias("t"))
    want = rows_of_spark(by_name)
    assert diff_rows(rows_of_spark(by_id), want) == ""
    assert diff_rows(rows_of_spark(by_period), want) == ""


def test_fixed_parents_only_change_names_with_loader_parent(spark, odd_dir):
    t = TableFolder(spark, odd_dir)
    with_key = R.known_facts(t("fato_fiscal"), t("dim_municipio"), ["nome_municipio"]).where(
        F.col("cod_conta") == "educao").select("nome_municipio").distinct()
    plain = reports.total_education_spend(spark, odd_dir).join(with_key, "nome_municipio", "left_anti")
    fixed = reports.total_education_spend_fixed_parents(spark, odd_dir).join(with_key, "nome_municipio", "left_anti")
    assert diff_rows(rows_of_spark(plain), rows_of_spark(fixed)) == ""


def test_city_upsert_is_idempotent(spark, odd_dir, scratch):
    t = TableFolder(spark, odd_dir)
    wh = Warehouse(spark, scratch, seed_folder=odd_dir)
    first = rows_of_spark(load_municipalities_into(wh, t("entes"), t("requisicoes")).cities)
    second = rows_of_spark(load_municipalities_into(wh, t("entes"), t("requisicoes")).cities)
    assert diff_rows(first, second) == ""
    assert wh.version("dim_municipio") == 2


def test_blocked_city_write_keeps_the_table(spark, small_dir, scratch):
    t = TableFolder(spark, small_dir)
    wh = Warehouse(spark, scratch, seed_folder=small_dir)
    entes = t("entes")
    # A repeated registry row for a targeted id blocks the whole write.
    target = t("requisicoes").select("id_ibge").limit(1)
    doubled = entes.unionByName(entes.where(F.col("esfera") == "M"))
    result = load_municipalities_into(wh, doubled, target)
    assert diff_rows(rows_of_spark(result.cities), rows_of_spark(t("dim_municipio"))) == ""
    assert result.blockers.where(F.col("reason") == "duplicate_id").count() >= 1


def test_incremental_load_resumes_without_loading_twice(spark, small_dir, scratch):
    t = TableFolder(spark, small_dir)
    lines, requests = t("rreo_itens"), t("requisicoes")
    full = rows_of_spark(loading.load_new_requests(spark, small_dir))
    wh = Warehouse(spark, scratch, seed_folder=small_dir)
    # Stop after the first half of the requests, then restart over all of them, twice.
    cut = requests.select(F.percentile_approx("request_id", 0.5)).first()[0]
    load_new_requests_into(wh, lines, requests.where(F.col("request_id") <= cut))
    load_new_requests_into(wh, lines, requests)
    again = load_new_requests_into(wh, lines, requests)
    assert diff_rows(rows_of_spark(again), full) == ""
    ids = wh.read("fato_fiscal").groupBy("id_fato").count().where("count > 1")
    assert ids.count() == 0


def test_replace_mode_is_repeatable(spark, small_dir, scratch):
    t = TableFolder(spark, small_dir)
    wh = Warehouse(spark, scratch, seed_folder=small_dir)
    content = ["id_ibge", "id_tempo", "cod_conta", "anexo_origem", "estagio_orcamentario", "valor"]
    first = rows_of_spark(reload_fiscal_replace_batch_into(wh, t("rreo_itens"), t("requisicoes")).select(*content))
    second = rows_of_spark(reload_fiscal_replace_batch_into(wh, t("rreo_itens"), t("requisicoes")).select(*content))
    assert diff_rows(first, second) == ""
    ids = wh.read("fato_fiscal").select("id_fato")
    assert ids.distinct().count() == ids.count()


def test_replace_mode_keeps_untouched_pairs(spark, small_dir):
    t = TableFolder(spark, small_dir)
    ok = t("requisicoes").where("http_status = 200").select(
        "id_ibge", (F.col("ano") * 100 + F.col("periodo")).cast("int").alias("id_tempo"))
    stored = t("fato_fiscal").join(ok, ["id_ibge", "id_tempo"], "left_anti")
    out = loading.reload_fiscal_replace_batch(spark, small_dir)
    assert stored.join(out, "id_fato", "left_anti").count() == 0


def test_refresh_adds_new_facts_above_stored_ids(spark, small_dir):
    stored = TableFolder(spark, small_dir)("fato_fiscal")
    out = loading.refresh_warehouse(spark, small_dir)
    top = stored.agg(F.max("id_fato")).first()[0]
    new = out.where(F.col("id_fato") > top)
    assert out.count() == stored.count() + new.count()
    assert new.select("id_fato").distinct().count() == new.count() > 0


def test_cascade_deletes_are_repeatable(spark, small_dir, scratch):
    first = rows_of_spark(audits.cascade_delete_periods(spark, small_dir))
    wh = Warehouse(spark, scratch, seed_folder=small_dir)
    years = [wh.read("dim_tempo").agg(F.min("ano")).first()[0]]
    audits.delete_periods_into(wh, years)
    again = audits.delete_periods_into(wh, years)
    assert diff_rows(rows_of_spark(again), first) == ""
    # Deletes drop folders of periods, so the table is one partitioned dataset by now.
    assert scans(wh.read("fato_fiscal")) == 1


def test_approximate_percentiles_are_close_to_exact_ranks(spark, odd_dir):
    t = TableFolder(spark, odd_dir)
    view = R.known_facts(t("fato_fiscal"), t("dim_municipio"))
    values = R.spend_per_capita(view, t("dim_municipio"))
    exact: dict = {}
    for r in values.collect():
        exact.setdefault(r.porte_municipio, []).append(r.per_capita)
    for r in reports.approx_spend_percentiles(spark, odd_dir).collect():
        vals = sorted(exact[r.porte_municipio])
        n = len(vals)
        assert r.n == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            rank = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(pos - rank) for pos in positions) <= max(1, 0.01 * n)


def test_approximate_active_municipalities(spark, odd_dir):
    lines = TableFolder(spark, odd_dir)("rreo_itens")
    exact = {(r.ano, r.periodo): r.n for r in lines.groupBy("ano", "periodo").agg(
        F.count_distinct("id_ibge").alias("n")).collect()}
    got = {(r.ano, r.periodo): r.municipalities for r in audits.approx_active_municipalities(spark, odd_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


def test_fact_ids_are_unique_and_follow_load_order(spark, small_dir):
    from erario.operators.ledger import assign_fact_ids

    t = TableFolder(spark, small_dir)
    facts = L.fact_lines(L.classify_lines(t("rreo_itens"), t("requisicoes"), t("dim_municipio")))
    ids = assign_fact_ids(facts.repartition(5), 1000).collect()
    assert len({r.id_fato for r in ids}) == len(ids) and min(r.id_fato for r in ids) > 1000
    fetched = {r.request_id: r.fetched_at for r in t("requisicoes").collect()}
    by_request: dict = {}
    for r in ids:
        lo, hi = by_request.get(r.request_id, (r.id_fato, r.id_fato))
        by_request[r.request_id] = (min(lo, r.id_fato), max(hi, r.id_fato))
    ordered = sorted(by_request, key=lambda q: (fetched[q], q))
    for a, b in zip(ordered, ordered[1:]):
        assert by_request[a][1] < by_request[b][0]


def test_request_latency_matches_exact_ranks(spark, odd_dir):
    from erario.functions.classify import period_close

    t = TableFolder(spark, odd_dir)
    ok = t("requisicoes").where("http_status = 200")
    first = ok.groupBy("id_ibge", "ano", "periodo").agg(F.min("fetched_at").alias("f"))
    days = first.select("id_ibge", "ano", F.floor((F.unix_micros("f") - F.unix_micros(period_close("ano", "periodo")))
                                                  / F.lit(86_400_000_000)).alias("d"))
    days = days.join(t("dim_municipio").select("id_ibge", "uf"), "id_ibge", "left")
    exact: dict = {}
    for r in days.collect():
        exact.setdefault((r.uf, r.ano), []).append(r.d)
    for r in audits.request_latency_by_state(spark, odd_dir).collect():
        vals = sorted(exact[(r.uf, r.ano)])
        assert r.reports == len(vals) and r.max_days == vals[-1]
        for p, got in ((0.5, r.median_days), (0.9, r.p90_days)):
            rank = math.ceil(p * len(vals))
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(q - rank) for q in positions) <= max(1, 0.01 * len(vals))


def test_largest_fact_id_travels_with_the_table(spark, small_dir, scratch):
    t = TableFolder(spark, small_dir)
    wh = Warehouse(spark, scratch, seed_folder=small_dir)
    assert wh.meta("fato_fiscal") == {}
    for _ in range(2):
        loading.load_fiscal_into(wh, t("rreo_itens"), t("requisicoes"))
        top = wh.read("fato_fiscal").agg(F.max("id_fato")).first()[0]
        assert wh.meta("fato_fiscal")["max_id_fato"] == top
    ids = wh.read("fato_fiscal").select("id_fato")
    assert ids.distinct().count() == ids.count()


def test_funnel_from_staged_decisions_equals_fresh_funnel(spark, odd_dir, scratch):
    t = TableFolder(spark, odd_dir)
    wh = Warehouse(spark, scratch, seed_folder=odd_dir)
    result = loading.load_fiscal_into(wh, t("rreo_itens"), t("requisicoes"), with_funnel=True)
    fresh = L.load_funnel(t("requisicoes"), t("rreo_itens"), t("dim_municipio"))
    assert diff_rows(rows_of_spark(result.funnel()), rows_of_spark(fresh)) == ""
