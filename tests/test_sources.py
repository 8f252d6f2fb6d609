"""Saved API responses read back exactly, and table readers prune columns."""

from __future__ import annotations

from compare import diff_rows, rows_of_spark, scans
from pyspark.sql import functions as F

from erario.schemas import ENTITY_ITEM, FATO_FISCAL, REPORT_PAYLOAD_FIELDS
from erario.sources import TableFolder, Warehouse, scan_budget_reports, scan_entities, tables


def test_report_responses_round_trip(spark, small_dir, scratch):
    t = TableFolder(spark, small_dir)
    ids = [r.request_id for r in t("requisicoes").where("http_status = 200").orderBy("request_id").limit(3).collect()]
    lines = t("rreo_itens").where(F.col("request_id").isin(ids)).dropDuplicates(["request_id", "item_pos"])
    responses = lines.groupBy("request_id", "id_ibge", "ano", "periodo").agg(
        F.sort_array(F.collect_list(F.struct("item_pos", *REPORT_PAYLOAD_FIELDS))).alias("sorted")
    ).select("request_id", "id_ibge", "ano", "periodo",
             F.transform("sorted", lambda s: s.dropFields("item_pos")).alias("items"))
    path = f"{scratch}/responses"
    responses.repartition("request_id").write.partitionBy("id_ibge", "ano", "periodo", "request_id").json(path)
    got = scan_budget_reports(spark, path)
    want = lines.select("request_id", "id_ibge", "ano", "periodo", "item_pos", *REPORT_PAYLOAD_FIELDS)
    assert diff_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want)) == ""


def test_failed_or_empty_responses_give_no_rows(spark, scratch):
    path = f"{scratch}/empty"
    # Made-up responses: one without items, one with an empty list.
    spark.createDataFrame([("{}",), ('{"items": []}',)], "value string").coalesce(1).write.text(path)
    assert scan_entities(spark, path).count() == 0


def test_registry_response_round_trip(spark, small_dir, scratch):
    entes = TableFolder(spark, small_dir)("entes").where("item_pos < 50")
    doc = entes.agg(F.sort_array(F.collect_list(F.struct("item_pos", *[f.name for f in ENTITY_ITEM.fields]))).alias("s"))
    doc = doc.select(F.transform("s", lambda s: s.dropFields("item_pos")).alias("items"))
    path = f"{scratch}/entes"
    doc.coalesce(1).write.json(path)
    got = scan_entities(spark, path)
    assert diff_rows(rows_of_spark(got.select(*entes.columns)), rows_of_spark(entes)) == ""


def test_warehouse_versions_and_appends(spark, small_dir, scratch):
    wh = Warehouse(spark, scratch, seed_folder=small_dir)
    base = wh.read("dim_tempo").count()
    assert wh.version("dim_tempo") == 0
    wh.replace("dim_tempo", wh.read("dim_tempo").where("ano > 2016"))
    assert wh.version("dim_tempo") == 1 and wh.read("dim_tempo").count() < base
    facts = wh.read("fato_fiscal")
    n = facts.count()
    wh.append("fato_fiscal", facts.limit(5))
    assert wh.read("fato_fiscal").count() == n + 5
    assert wh.read("fato_fiscal").select("id_tempo").schema["id_tempo"].dataType.simpleString() == "int"


def test_compaction_keeps_rows_and_folds_parts(spark, small_dir, scratch):
    wh = Warehouse(spark, scratch, seed_folder=small_dir)
    facts = wh.read("fato_fiscal")
    for _ in range(2):
        wh.append("fato_fiscal", facts.limit(3))
    before = rows_of_spark(wh.read("fato_fiscal"))
    wh.compact("fato_fiscal")
    assert diff_rows(rows_of_spark(wh.read("fato_fiscal")), before) == ""
    assert scans(wh.read("fato_fiscal")) == 1


def test_appends_add_no_scans(spark, scratch):
    wh = Warehouse(spark, scratch)
    for period in (*range(201601, 201607), None) * 2:
        wh.append("fato_fiscal", spark.createDataFrame([(1, period)], "id_fato long, id_tempo int").select(
            *[F.col(f.name) if f.name in ("id_fato", "id_tempo") else F.lit(None).cast(f.dataType).alias(f.name) for f in FATO_FISCAL]))
    assert wh.read("fato_fiscal").count() == 14 and scans(wh.read("fato_fiscal")) == 1
    gone = spark.createDataFrame([(201601,), (None,)], "id_tempo int")
    wh.replace_partitions("fato_fiscal", spark.createDataFrame([], FATO_FISCAL), gone)
    assert sorted(r.id_tempo for r in wh.read("fato_fiscal").collect()) == sorted([*range(201602, 201607)] * 2)


def test_tasks_take_a_bounded_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(tables, "LINES_PER_TASK", 100)
    lines = spark.range(5_000).selectExpr("id div 10 as request_id", "id as item_pos")
    dealt = tables.by_request(lines, 5_000).withColumn("task", F.spark_partition_id())
    assert dealt.groupBy("task").count().agg(F.max("count")).first()[0] < 300
    assert dealt.select("request_id", "task").distinct().count() == 500
