"""Streaming jobs survive a restart: responses land in two steps, one of
them twice, and the final state equals the batch result, each row once."""

from __future__ import annotations

from compare import diff_rows, rows_of_spark
from pyspark.sql import functions as F

from erario.operators import ledger as L
from erario.plans import loading
from erario.plans.streams import stream_source
from erario.schemas import FATO_FISCAL, RREO_ITENS
from erario.sources.tables import TableFolder
from erario.sources.warehouse import Warehouse
from erario.streaming import fiscal as S


def _land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def _split_by_request(t):
    lines = t("rreo_itens")
    cut = t("requisicoes").select(F.percentile_approx("request_id", 0.5)).first()[0]
    early = lines.where(F.col("request_id") <= cut)
    late = lines.where(F.col("request_id") > cut)
    again = lines.where(F.col("request_id") == cut)
    return early, late, again


def test_stream_load_resumes_and_loads_each_response_once(spark, small_dir, scratch):
    t = TableFolder(spark, small_dir)
    early, late, again = _split_by_request(t)
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    wh = Warehouse(spark, f"{scratch}/warehouse", seed_folder=small_dir)
    _land(early, landing)
    S.stream_load_fiscal(wh, S.read_line_stream(spark, landing, 1), lambda: t("requisicoes"), checkpoint)
    _land(late, landing)
    _land(again, landing)
    got = S.stream_load_fiscal(wh, S.read_line_stream(spark, landing, 1), lambda: t("requisicoes"), checkpoint)
    want = loading.load_new_requests(spark, small_dir)
    assert diff_rows(rows_of_spark(got), rows_of_spark(want)) == ""
    stored = wh.read("fato_fiscal")
    assert stored.select("id_fato").distinct().count() == stored.count()


def test_stream_funnel_counts_each_request_once(spark, small_dir, scratch):
    t = TableFolder(spark, small_dir)
    early, late, again = _split_by_request(t)
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    wh = Warehouse(spark, f"{scratch}/warehouse", seed_folder=small_dir)
    _land(early, landing)
    S.stream_load_funnel(wh, S.read_line_stream(spark, landing), lambda: t("requisicoes"), checkpoint)
    _land(late, landing)
    _land(again, landing)
    got = S.stream_load_funnel(wh, S.read_line_stream(spark, landing), lambda: t("requisicoes"), checkpoint)
    want = L.load_funnel(t("requisicoes"), t("rreo_itens"), t("dim_municipio")).select(
        "request_id", "received", "liquidated", "selected", "written", "stop")
    assert diff_rows(rows_of_spark(got), rows_of_spark(want)) == ""


def test_running_totals_survive_restart(spark, small_dir, scratch):
    t = TableFolder(spark, small_dir)
    facts = t("fato_fiscal")
    cut = facts.select(F.percentile_approx("id_fato", 0.5)).first()[0]
    landing, checkpoint = f"{scratch}/facts", f"{scratch}/checkpoint"
    wh = Warehouse(spark, f"{scratch}/warehouse")
    cities = t("dim_municipio")
    _land(facts.where(F.col("id_fato") <= cut), landing)
    S.stream_spend_by_municipality(spark, landing, cities, wh, checkpoint)
    _land(facts.where(F.col("id_fato") > cut), landing)
    got = S.stream_spend_by_municipality(spark, landing, cities, wh, checkpoint)
    batch = S.running_spend_by_municipality(spark.read.schema(FATO_FISCAL).parquet(landing), cities)
    assert diff_rows(rows_of_spark(got), rows_of_spark(batch)) == ""


def test_stream_source_pattern_names_one_table():
    assert stream_source("/data/tables/", "rreo_itens") == "/data/tables/rreo_itens.parque[t]"


def test_lines_wait_for_their_request_row(spark, small_dir, scratch):
    """Lines that land before their request row are loaded once it is there."""
    t = TableFolder(spark, small_dir)
    landing, requests = f"{scratch}/lines", f"{scratch}/requests"
    t("rreo_itens").repartition(2, "request_id").write.parquet(landing)
    t("requisicoes").limit(1).write.parquet(requests)

    def read():
        return spark.read.schema(t("requisicoes").schema).parquet(requests)

    facts, funnel = (Warehouse(spark, f"{scratch}/{name}", seed_folder=small_dir) for name in ("facts", "funnel"))
    S.stream_load_fiscal(facts, S.read_line_stream(spark, landing), read, f"{scratch}/c1")
    S.stream_load_funnel(funnel, S.read_line_stream(spark, landing), read, f"{scratch}/c2")
    t("requisicoes").join(read(), "request_id", "left_anti").write.mode("append").parquet(requests)
    got = S.stream_load_fiscal(facts, S.read_line_stream(spark, landing), read, f"{scratch}/c1")
    assert got.count() == got.select("request_id", "item_pos").distinct().count() == 682
    stops = S.stream_load_funnel(funnel, S.read_line_stream(spark, landing), read, f"{scratch}/c2")
    want = loading.load_funnel(spark, small_dir).select(*stops.columns)
    assert sorted(map(tuple, stops.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def _land_in_many_files(t, landing):
    """Every response lies in several of 70 files."""
    t("rreo_itens").repartition(70).write.parquet(landing)


def test_stream_load_keeps_responses_whole_that_lie_in_many_files(spark, small_dir, scratch):
    t = TableFolder(spark, small_dir)
    _land_in_many_files(t, f"{scratch}/landing")
    wh = Warehouse(spark, f"{scratch}/warehouse", seed_folder=small_dir)
    got = S.stream_load_fiscal(wh, S.read_line_stream(spark, f"{scratch}/landing"), lambda: t("requisicoes"), f"{scratch}/checkpoint")
    assert diff_rows(rows_of_spark(got), rows_of_spark(loading.load_new_requests(spark, small_dir))) == ""


def test_stream_funnel_counts_responses_whole_that_lie_in_many_files(spark, small_dir, scratch):
    t = TableFolder(spark, small_dir)
    _land_in_many_files(t, f"{scratch}/landing")
    wh = Warehouse(spark, f"{scratch}/warehouse", seed_folder=small_dir)
    got = S.stream_load_funnel(wh, S.read_line_stream(spark, f"{scratch}/landing"), lambda: t("requisicoes"), f"{scratch}/checkpoint")
    assert diff_rows(rows_of_spark(got), rows_of_spark(loading.load_funnel(spark, small_dir).select(*got.columns))) == ""


def test_funnel_monitor_reads_the_lines_of_a_micro_batch_once(spark, small_dir, scratch):
    t = TableFolder(spark, small_dir)
    requests = t("requisicoes").where("http_status = 200")
    lines = t("rreo_itens").join(requests.select("request_id"), "request_id", "left_semi").select(*RREO_ITENS.names)
    read = spark.sparkContext.accumulator(0)

    def counted(line):
        read.add(1)
        return line

    wh = Warehouse(spark, f"{scratch}/wh", seed_folder=small_dir)
    S._funnel_batches(wh, lambda: requests)(spark.createDataFrame(lines.rdd.map(counted), RREO_ITENS))
    assert read.value == lines.count()
    want = L.load_funnel(requests, lines, t("dim_municipio")).where("received > 0")
    columns = ["request_id", "received", "liquidated", "selected", "written", "stop"]
    assert diff_rows(rows_of_spark(wh.read(S.FUNNEL).select(*columns)), rows_of_spark(want.select(*columns))) == ""
