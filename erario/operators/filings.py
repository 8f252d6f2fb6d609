"""What municipalities filed: corrections, budget execution, and audit facts.

A *download* is a successful request with report lines. Lines equal in
``(request_id, item_pos)`` are copies and count once. All amounts are summed
exactly, per report, with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.budget import (
    ACCOUNT_CODE_MAX_CHARS,
    FACT_AMOUNT_LIMIT,
    FACT_AMOUNT_TYPE,
    STAGE_MAX_CHARS,
    is_cumulative,
    is_education,
    is_liquidated,
)
from erario.functions.classify import period_key
from erario.functions.numbers import is_nonzero_decimal_text, parse_decimal
from erario.functions.text import contains_ignore_case, slugify, trim_unicode
from erario.operators.analytics import RECEIVED_PATTERN
from erario.operators.joins import bounded_broadcast, broadcast_keys
from erario.operators.ledger import LINE_KEY, successful_requests

BATCH = ["id_ibge", "ano", "periodo"]
AUDIT_MARKS = ("is_base_receita_25", "is_receita_fundeb", "is_despesa_saude")


def downloads(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Successful requests that brought at least one line."""
    return successful_requests(requests).join(lines.select("request_id").distinct(), "request_id", "left_semi")


def _lines_of(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """The lines of some reports, one copy each, keyed by those reports."""
    return lines.drop(*BATCH, "fetched_at").join(bounded_broadcast(reports), "request_id").dropDuplicates(LINE_KEY)


def rectified_reports(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Totals per account and stage that differ between the first and the
    last download of the same municipality and period.

    A total is null where the download has no amount for the group.
    """
    order = F.struct("fetched_at", "request_id")
    twice = (
        downloads(requests, lines).groupBy(*BATCH)
        .agg(F.min_by("request_id", order).alias("first_request_id"), F.max_by("request_id", order).alias("last_request_id"))
        .where("first_request_id != last_request_id")
    )
    compared = twice.select("*", F.explode(F.array("first_request_id", "last_request_id")).alias("request_id"))
    amount = parse_decimal("valor", FACT_AMOUNT_TYPE)

    def total(side: str) -> Column:
        return F.sum(F.when(F.col("request_id") == F.col(f"{side}_request_id"), amount)).cast("decimal(38,2)").alias(f"{side}_total")

    totals = (
        _lines_of(lines.select("request_id", "item_pos", "conta", "coluna", "valor"), compared)
        .groupBy(*BATCH, trim_unicode("conta").alias("conta"), trim_unicode("coluna").alias("coluna"), "first_request_id", "last_request_id")
        .agg(total("first"), total("last"))
    )
    return totals.where(~F.col("first_total").eqNullSafe(F.col("last_total")))


def education_budget_execution(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Education money appropriated, committed, liquidated and paid, per
    account of each municipality's latest download of a period.

    ``execution`` is the liquidated share of what was appropriated, null
    where nothing was.
    """
    latest = downloads(requests, lines).groupBy(*BATCH).agg(
        F.max_by("request_id", F.struct("fetched_at", "request_id")).alias("request_id")
    )
    so_far = is_cumulative("coluna")
    steps = {
        "appropriated": contains_ignore_case("coluna", "Dotação Atualizada"),
        "committed": contains_ignore_case("coluna", "Despesas Empenhadas") & so_far,
        "liquidated": is_liquidated("coluna") & so_far,
        "paid": contains_ignore_case("coluna", "Despesas Pagas") & so_far,
    }
    of_education = lines.where(is_education("conta")).select(
        "request_id", "item_pos", slugify(trim_unicode("conta")).alias("slug"),
        parse_decimal("valor", FACT_AMOUNT_TYPE).alias("amount"), *(test.alias(step) for step, test in steps.items()),
    ).where(F.col("amount").isNotNull() & F.greatest(*steps))
    sums = [F.coalesce(F.sum(F.when(F.col(s), F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias(s) for s in steps]
    share = F.when(F.col("appropriated") > 0, F.col("liquidated").cast("double") / F.col("appropriated").cast("double"))
    return _lines_of(of_education, latest).groupBy(*BATCH, "slug").agg(*sums).withColumn("execution", share)


def spend_known_by_month(requests: DataFrame, lines: DataFrame, marks: DataFrame) -> DataFrame:
    """Education spending of each period as it was known at every month's end.

    Each municipality's latest download so far is in force. A download adds
    what it changes against the one before it, so the figures of a month are
    running sums, and no download is compared with every month. Months are
    in UTC and run up to that of the last download of all.
    """
    marked = marks.where("is_despesa_mde").select(F.col("cod_conta").alias("slug"))
    spent = (
        lines.where(is_liquidated("coluna") & is_cumulative("coluna"))
        .select("request_id", "item_pos", slugify(trim_unicode("conta")).alias("slug"), parse_decimal("valor", FACT_AMOUNT_TYPE).alias("amount"))
        .join(bounded_broadcast(marked), "slug", "left_semi").dropDuplicates(LINE_KEY)
        .groupBy("request_id").agg(F.sum("amount").cast("decimal(38,2)").alias("spend"))
    )
    in_order = Window.partitionBy(*BATCH).orderBy("fetched_at", "request_id")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86_400).cast("int"))
    reports = downloads(requests, lines).join(spent, "request_id", "left").fillna(0, "spend")
    steps = reports.select(
        "ano", "periodo", F.trunc(day, "month").alias("month"), F.row_number().over(in_order).alias("number"),
        (F.col("spend") - F.lag("spend", 1, 0).over(in_order)).alias("change"),
    ).groupBy("ano", "periodo", "month").agg(
        F.count_if(F.col("number") == 1).alias("reports"), F.count_if(F.col("number") == 2).alias("rectified"),
        F.sum("change").alias("spend"),
    )
    # From here on there is at most one row per period and month.
    by_month = Window.partitionBy("ano", "periodo").orderBy("month")
    last = F.max("month").over(Window.partitionBy())
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last)
    known = steps.select(
        "ano", "periodo", "month", until.alias("until"), *(F.sum(c).over(by_month).alias(c) for c in ("reports", "rectified", "spend"))
    )
    months = F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month")
    return known.select("ano", "periodo", months, "reports", "rectified", F.col("spend").cast("decimal(38,2)"))


def audit_lines(requests: DataFrame, lines: DataFrame, marks: DataFrame, cities: DataFrame) -> DataFrame:
    """Lines the audits of legal minimums need, shaped as facts.

    These are received amounts of accounts marked as tax revenue base or
    education-fund revenue, and liquidated ones of health accounts, with
    nonzero amounts. ``reason`` says why a line cannot be stored, which
    rejects its whole request: ``unknown_city`` or ``limit``.
    """
    marked = marks.where(F.greatest(*AUDIT_MARKS)).select(
        F.col("cod_conta").alias("slug"), F.col("is_despesa_saude").alias("spent"),
        F.greatest("is_base_receita_25", "is_receita_fundeb").alias("earned"),
    )
    received, liquidated = contains_ignore_case("coluna", RECEIVED_PATTERN), is_liquidated("coluna")
    chosen = (
        lines.where((received | liquidated) & is_nonzero_decimal_text("valor"))
        .withColumn("slug", slugify(trim_unicode("conta")))
        .join(bounded_broadcast(marked), "slug").where((F.col("earned") & received) | (F.col("spent") & liquidated))
        .select("request_id", "item_pos", "slug", "conta", "coluna", "anexo", "valor")
    )
    rows = _lines_of(chosen, successful_requests(requests).select("request_id", *BATCH))
    amount, stage = parse_decimal("valor", "decimal(38,2)"), trim_unicode("coluna")
    too_long = (F.char_length("slug") > ACCOUNT_CODE_MAX_CHARS) | (F.char_length(stage) > STAGE_MAX_CHARS) | (
        F.coalesce(F.char_length("anexo"), F.lit(0)) > STAGE_MAX_CHARS
    )
    too_large = amount.isNull() | (F.abs(amount) >= F.lit(FACT_AMOUNT_LIMIT))
    return rows.join(broadcast_keys(cities, "id_ibge", "known"), "id_ibge", "left").select(
        "request_id", "item_pos", "id_ibge", "ano", "periodo", period_key("ano", "periodo").alias("id_tempo"),
        F.col("slug").alias("cod_conta"), F.col("anexo").alias("anexo_origem"), stage.alias("estagio_orcamentario"),
        amount.try_cast(FACT_AMOUNT_TYPE).alias("valor"),
        F.when(F.col("known").isNull(), "unknown_city").when(too_long | too_large, "limit").alias("reason"),
    )
