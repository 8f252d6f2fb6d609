"""Reports over the request log: retries, late downloads, coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.classify import period_close
from erario.operators.joins import bounded_broadcast
from erario.operators.ledger import OK_STATUS

BATCH = ["id_ibge", "ano", "periodo"]


def failed_requests_to_retry(requests: DataFrame) -> DataFrame:
    """Municipality periods requested but never downloaded successfully."""
    latest = F.struct("fetched_at", "request_id")
    agg = requests.groupBy(*BATCH).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("http_status") == OK_STATUS).alias("n_ok"),
        F.max_by(F.struct("http_status", "fetched_at"), latest).alias("last"),
    )
    return agg.where(F.col("n_ok") == 0).select(
        *BATCH, "attempts", F.col("last.http_status").alias("last_status"), F.col("last.fetched_at").alias("last_attempt")
    )


def late_requests(requests: DataFrame, days: int = 60) -> DataFrame:
    """Successful downloads made more than ``days`` whole days after the
    period closed (rectified or back-filled reports)."""
    close = period_close("ano", "periodo")
    seconds = F.unix_micros("fetched_at") - F.unix_micros(close)
    whole_days = F.floor(seconds / F.lit(86_400_000_000)).cast("int")
    ok = requests.where(F.col("http_status") == OK_STATUS).withColumn("days_after_close", whole_days)
    return ok.where(F.col("days_after_close") > days).select(
        "request_id", *BATCH, "fetched_at", "days_after_close"
    )


def missing_reports(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Requested municipalities times requested periods, without any line.

    The periods are a calendar-bounded list (years x 7), turned into an
    array once and exploded per municipality; the line side is reduced to
    its distinct (municipality, period) keys with partial aggregation.
    """
    periods = requests.select("ano", "periodo").distinct()
    period_list = periods.select(F.array_sort(F.collect_list(F.struct("ano", "periodo")))).scalar()
    cities = requests.select("id_ibge").distinct()
    grid = cities.select("id_ibge", F.explode(period_list).alias("p")).select(
        "id_ibge", F.col("p.ano").alias("ano"), F.col("p.periodo").alias("periodo")
    )
    received = lines.select(*BATCH).distinct()
    missing = grid.join(received, BATCH, "left_anti")
    requested = requests.select(*BATCH).distinct().withColumn("requested", F.lit(True))
    return missing.join(requested, BATCH, "left").select(
        *BATCH, F.coalesce(F.col("requested"), F.lit(False)).alias("requested")
    )


def approx_active_municipalities(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct municipalities with lines, per period (HyperLogLog++).

    Memory per group is fixed by ``rsd`` whatever the cardinality. With
    rsd 0.01 the sketch has 2^14 registers; for a few thousand ids it runs
    in its linear-counting range, where the error is well under 1%.
    """
    return lines.groupBy("ano", "periodo").agg(
        F.approx_count_distinct("id_ibge", rsd).alias("municipalities")
    )


def request_latency_by_state(requests: DataFrame, cities: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Days from period close to the first successful download, per state
    and year: how many municipality-periods arrived, the approximate median
    and 90th percentile, and the longest wait. Municipalities missing from
    the city dimension are grouped under a null state."""
    ok = requests.where(F.col("http_status") == OK_STATUS)
    first = ok.groupBy(*BATCH).agg(F.min("fetched_at").alias("first_ok"))
    seconds = F.unix_micros("first_ok") - F.unix_micros(period_close("ano", "periodo"))
    first = first.withColumn("days", F.floor(seconds / F.lit(86_400_000_000)).cast("int"))
    states = bounded_broadcast(cities.select("id_ibge", "uf"))
    per = first.join(states, "id_ibge", "left")
    return per.groupBy("uf", "ano").agg(
        F.count(F.lit(1)).alias("reports"),
        F.percentile_approx("days", 0.5, accuracy).alias("median_days"),
        F.percentile_approx("days", 0.9, accuracy).alias("p90_days"),
        F.max("days").alias("max_days"),
    )
