"""Structured Streaming variants of the fiscal load and its reports.

Report responses land as Parquet files (each response whole inside one
file). The stream reads them with the fixed line schema and, per
micro-batch, runs the same load as the batch job for the requests the
micro-batch brings. Exactly-once comes from two pieces:

* the streaming checkpoint records which files each micro-batch read, so
  after a restart Spark replays the unfinished micro-batch, not more;
* the warehouse publishes a micro-batch's facts and its request log in
  one step, and requests already in the log are skipped, so a replayed
  micro-batch, or a response that lands twice, adds nothing.

Nothing is dropped for lateness: the load has no event-time window, so
no watermark applies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.budget import PARENT_CODES
from erario.operators import ledger as L
from erario.operators.joins import bounded_broadcast
from erario.operators.reports import with_fact_flags
from erario.plans.loading import LOADED_REQUESTS, _stage, load_fiscal_into, loaded_facts
from erario.schemas import FATO_FISCAL, RREO_ITENS
from erario.sources.warehouse import Warehouse

FUNNEL = "load_funnel"
MONITORED_REQUESTS = "monitored_requests"
TOTALS = "spend_totals"
WAITING_FACTS = "waiting_fact_lines"
WAITING_FUNNEL = "waiting_funnel_lines"


def read_line_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Report lines as a stream, in file arrival order.

    A micro-batch takes all files that have landed, or ``files_per_trigger``
    of them. Each one costs a load's fixed time, and a response that lies in
    several files must not be cut by its end.
    """
    reader = spark.readStream.schema(RREO_ITENS)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _micro_batches(wh: Warehouse, requests: Callable[[], DataFrame], waiting: str, log: str, load, prepare=None):
    """A micro-batch handler that keeps lines until their request can be dealt with.

    ``load`` gets the lines as they landed, or what ``prepare`` makes of them.

    Request rows may come after their lines, so they are read anew for every
    micro-batch, and lines of requests that ``load`` has not logged wait in a
    table for the next one. A replayed micro-batch finds its requests in the
    log and adds nothing.
    """

    def handle(batch: DataFrame, batch_id: int | None = None) -> None:
        lines = wh.read(waiting).unionByName(batch.select(*RREO_ITENS.names))
        lines = lines.join(bounded_broadcast(wh.read(log), L.MAX_BROADCAST_REQUESTS), "request_id", "left_anti")
        # Lines are read where they landed, each time with all their columns; only the ids of
        # their requests, lines that wait and what ``prepare`` makes of them are written.
        ready = prepare(lines) if prepare else lines
        arrived = _stage(wh, "arrived_requests", ready.select("request_id").distinct())
        pending = requests().join(arrived, "request_id", "left_semi")
        if not pending.isEmpty():
            load(ready, pending)
        left = arrived.join(wh.read(log), "request_id", "left_anti")
        if left.isEmpty():
            wh.replace(waiting, wh.spark.createDataFrame([], RREO_ITENS))
        else:
            left = bounded_broadcast(left, L.MAX_BROADCAST_REQUESTS)
            wh.replace(waiting, lines.join(left, "request_id", "left_semi").dropDuplicates(L.LINE_KEY))

    return handle


def _start(lines: DataFrame, handle, checkpoint: str, available_now: bool):
    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _fiscal_batches(wh: Warehouse, requests: Callable[[], DataFrame]):
    return _micro_batches(
        wh, requests, WAITING_FACTS, LOADED_REQUESTS,
        lambda lines, pending: load_fiscal_into(wh, lines, pending, log_requests=True),
    )


def start_fiscal_load(
    lines: DataFrame, requests: Callable[[], DataFrame], wh: Warehouse, checkpoint: str, available_now: bool = True
):
    """Start the continuous fiscal load into ``wh``; returns the query.

    ``requests`` reads the request table as it is at that moment.
    """
    return _start(lines, _fiscal_batches(wh, requests), checkpoint, available_now)


def stream_load_fiscal(wh: Warehouse, lines: DataFrame, requests: Callable[[], DataFrame], checkpoint: str) -> DataFrame:
    """Run the continuous load over everything available, then return the
    facts it has written (keyed by request and line)."""
    start_fiscal_load(lines, requests, wh, checkpoint).awaitTermination()
    _retry_waiting(wh, WAITING_FACTS, _fiscal_batches(wh, requests))
    return loaded_facts(wh)


def _retry_waiting(wh: Warehouse, waiting: str, handle) -> None:
    """Try waiting lines again when no new lines arrive to trigger it."""
    if not wh.read(waiting, ["request_id"]).isEmpty():
        handle(wh.spark.createDataFrame([], RREO_ITENS))


def _funnel_batches(wh: Warehouse, requests: Callable[[], DataFrame]):
    def cities() -> DataFrame:
        return wh.read("dim_municipio", ["id_ibge"])

    def mark(lines: DataFrame) -> DataFrame:
        return _stage(wh, "marked_lines", L.mark_lines(lines, cities()))

    def record(marked: DataFrame, pending: DataFrame) -> None:
        pending = pending.where(F.col("http_status") == L.OK_STATUS)
        rows = L.funnel_from_marks(pending, marked, cities(), marked.count())
        with wh.together():
            wh.append(FUNNEL, rows)
            wh.append(MONITORED_REQUESTS, pending.select("request_id").distinct())

    return _micro_batches(wh, requests, WAITING_FUNNEL, MONITORED_REQUESTS, record, prepare=mark)


def start_funnel_monitor(
    lines: DataFrame, requests: Callable[[], DataFrame], wh: Warehouse, checkpoint: str, available_now: bool = True
):
    """Per-request funnel rows, written once per request as responses arrive."""
    return _start(lines, _funnel_batches(wh, requests), checkpoint, available_now)


def stream_load_funnel(wh: Warehouse, lines: DataFrame, requests: Callable[[], DataFrame], checkpoint: str) -> DataFrame:
    """Final monitor state: one row per request, received ones from the
    stream, the others with zero counts and 'failed' or 'no_data'."""
    start_funnel_monitor(lines, requests, wh, checkpoint).awaitTermination()
    _retry_waiting(wh, WAITING_FUNNEL, _funnel_batches(wh, requests))
    recorded = wh.read(FUNNEL)
    rest = requests().join(recorded.select("request_id"), "request_id", "left_anti").select(
        "request_id",
        *[F.lit(0).cast("long").alias(c) for c in ("received", "liquidated", "selected", "written")],
        F.when(F.col("http_status") != L.OK_STATUS, F.lit("failed")).otherwise(F.lit("no_data")).alias("stop"),
    )
    return recorded.select("request_id", "received", "liquidated", "selected", "written", "stop").unionByName(rest)


def running_spend_by_municipality(facts: DataFrame, cities: DataFrame, parents=PARENT_CODES) -> DataFrame:
    """Streaming aggregate: detail spend per known municipality."""
    dim = bounded_broadcast(cities.select("id_ibge", "nome_municipio"))
    detail = with_fact_flags(facts, parents).where("detail").join(dim, "id_ibge")
    return detail.groupBy("id_ibge", "nome_municipio").agg(F.sum("valor").cast("decimal(38,2)").alias("total"))


def stream_spend_by_municipality(
    spark: SparkSession, facts_source: str, cities: DataFrame, wh: Warehouse, checkpoint: str
) -> DataFrame:
    """Running totals kept in checkpointed streaming state.

    Each micro-batch replaces the ``spend_totals`` table by the complete
    current totals; a restart replays from the
    checkpoint without losing or double counting facts. Returns the
    latest totals.
    """
    facts = spark.readStream.schema(FATO_FISCAL).parquet(facts_source)
    totals = running_spend_by_municipality(facts, cities)

    def publish(batch: DataFrame, batch_id: int) -> None:
        wh.replace(TOTALS, batch)

    query = (
        totals.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return wh.read(TOTALS)
