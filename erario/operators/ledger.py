"""From report lines to fiscal facts.

A *batch* is one successful report request (``http_status`` 200). Its
lines go through these rules, all decided per batch, never per file or
per partition:

1. Text is trimmed of Unicode white space.
2. The code column is ``cod_conta`` if any line of the batch has one, else
   ``co_conta`` if any has one; otherwise the batch loads nothing.
3. A line is a *candidate* if its stage contains 'Despesas Liquidadas' and
   its account name contains an education keyword (case ignored).
4. Candidates coded as report totals are dropped, unless every candidate
   of the batch is a total; then all are kept. The kept lines are the
   batch's *selected* lines.
5. A selected line becomes a fact if its amount is a nonzero decimal
   number. The whole batch writes nothing if its city is unknown, a
   selected line's account key is over 100 characters, or a fact would
   have a stage over 50 characters or an amount beyond decimal(20,2).

Every batch-level decision comes from one grouped aggregate over the
lines (partial aggregation, so a batch with millions of lines costs no
more shuffle than a small one). The per-batch flags are joined back with
a size-checked broadcast: the line table itself is never shuffled for
these rules. Repeated copies of a line, equal in ``(request_id,
item_pos)``, cannot change any flag; outputs that list lines keep one
copy of each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.budget import (
    ACCOUNT_CODE_MAX_CHARS,
    ANNEX_LABEL,
    EDUCATION_KEYWORDS,
    FACT_AMOUNT_LIMIT,
    FACT_AMOUNT_TYPE,
    LIQUIDATED_PATTERN,
    MISSING_ACCOUNT_CODE,
    STAGE_MAX_CHARS,
    TOTAL_CODES,
    is_cumulative,
    is_education,
    is_liquidated,
    is_total_code,
)
from erario.functions.classify import period_key
from erario.functions.numbers import is_nonzero_decimal_text, parse_decimal
from erario.functions.text import slugify, trim_unicode
from erario.operators.joins import bounded_broadcast, broadcast_keys, fits_broadcast
from erario.session import new_run_dir
from erario.sources.tables import by_request, spread

LINE_KEY = ["request_id", "item_pos"]
OK_STATUS = 200

# Quarantine reasons, in the order they are checked.
REASONS = ("no_code_column", "not_liquidated", "not_education", "total_line", "bad_amount", "unknown_city", "limit")
# Why a request wrote no facts, in the order they are checked.
STOPS = ("failed", "no_data", "no_code_column", "no_education", "no_valid_amount", "unknown_city", "limit")

# Largest number of requests whose per-batch flags are broadcast.
MAX_BROADCAST_REQUESTS = 2_000_000


def successful_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("http_status") == OK_STATUS)


def prepare_lines(
    lines: DataFrame,
    liquidated_pattern: str = LIQUIDATED_PATTERN,
    education_keywords=EDUCATION_KEYWORDS,
    total_codes=TOTAL_CODES,
) -> DataFrame:
    """Per-line flags that do not depend on the batch.

    Only *candidate* lines (liquidated stage and education account) can be
    selected, so the costlier per-line work (trimmed text, account key,
    totals test, amount parsing) is evaluated for candidates only. The two
    candidate tests give the same answer on untrimmed text, since trimming
    only removes white space at the edges.
    """
    flagged = lines.select(
        "request_id", "item_pos", "id_ibge", "ano", "periodo", "fetched_at", "coluna", "conta", "cod_conta",
        "co_conta", "valor", is_liquidated("coluna", liquidated_pattern).alias("liquidated"),
    ).withColumn("candidate", F.col("liquidated") & is_education("conta", education_keywords))

    def only_candidates(col: Column) -> Column:
        return F.when(F.col("candidate"), col)

    base = flagged.select(
        "request_id", "item_pos", "id_ibge", "ano", "periodo", "fetched_at", "liquidated", "candidate",
        F.col("cod_conta").isNotNull().alias("has_cod_line"),
        F.col("co_conta").isNotNull().alias("has_co_line"),
        only_candidates(trim_unicode("coluna")).alias("coluna"),
        only_candidates(trim_unicode("conta")).alias("conta"),
        only_candidates(trim_unicode("cod_conta")).alias("cod"),
        only_candidates(trim_unicode("co_conta")).alias("co"),
        only_candidates(F.col("valor")).alias("valor"),
    )
    amount = parse_decimal("valor", "decimal(38,2)")
    amount_ok = is_nonzero_decimal_text("valor")
    overflow = amount_ok & (amount.isNull() | (F.abs(amount) >= F.lit(FACT_AMOUNT_LIMIT)))
    slug = slugify("conta")
    return base.select(
        "*",
        slug.alias("slug"),
        amount_ok.alias("amount_ok"),
        amount.alias("amount"),
        (F.coalesce(F.char_length(slug), F.lit(0)) > ACCOUNT_CODE_MAX_CHARS).alias("slug_long"),
        (amount_ok & ((F.coalesce(F.char_length("coluna"), F.lit(0)) > STAGE_MAX_CHARS) | overflow)).alias(
            "fact_breach"
        ),
        is_total_code("cod", total_codes).alias("cod_total"),
        is_total_code("co", total_codes).alias("co_total"),
    )


def _any(cond: Column) -> Column:
    return F.coalesce(F.bool_or(cond), F.lit(False))


def batch_flags(prepared: DataFrame) -> DataFrame:
    """One row per batch with every batch-level decision.

    The code column is not known until the whole batch has been seen, so
    the totals rule and the limit checks are aggregated for both possible
    code columns at once and the right variant is picked afterwards.
    """
    cand = F.col("candidate")
    breach = F.col("slug_long") | F.col("fact_breach")
    aggs = [
        _any(F.col("has_cod_line")).alias("has_cod"),
        _any(F.col("has_co_line")).alias("has_co"),
        _any(cand & F.col("slug_long")).alias("slug_long_all"),
        _any(cand & breach).alias("breach_all"),
    ]
    for code in ("cod", "co"):
        kept = cand & ~F.col(f"{code}_total")
        aggs += [
            _any(kept).alias(f"nontotal_{code}"),
            _any(kept & F.col("slug_long")).alias(f"slug_long_{code}"),
            _any(kept & breach).alias(f"breach_{code}"),
        ]
    flags = prepared.groupBy("request_id").agg(*aggs)

    def pick(prefix: str) -> Column:
        by_code = {
            code: F.when(F.col(f"nontotal_{code}"), F.col(f"{prefix}_{code}")).otherwise(F.col(f"{prefix}_all"))
            for code in ("cod", "co")
        }
        return F.when(F.col("has_cod"), by_code["cod"]).when(F.col("has_co"), by_code["co"]).otherwise(F.lit(False))

    return flags.select(
        "request_id",
        (F.col("has_cod") | F.col("has_co")).alias("has_code_column"),
        "has_cod",
        F.when(F.col("has_cod"), F.col("nontotal_cod")).otherwise(F.col("nontotal_co")).alias("has_nontotal"),
        pick("slug_long").alias("batch_slug_long"),
        pick("breach").alias("batch_breach"),
    )


def classify_lines(
    lines: DataFrame,
    requests: DataFrame,
    cities: DataFrame,
    liquidated_pattern: str = LIQUIDATED_PATTERN,
    education_keywords=EDUCATION_KEYWORDS,
    total_codes=TOTAL_CODES,
) -> DataFrame:
    """Every line of a successful request with its load decision.

    Copies of a line are kept here; callers that list lines drop them.
    Columns added: ``source_code``, ``selected``, ``written``, ``reason``
    (null for written lines) and the batch flags.
    """
    ok = successful_requests(requests).select("request_id")
    # The batch flags have at most one row per successful request, so one
    # bounded count of the requests proves both broadcasts small.
    small = fits_broadcast(ok, MAX_BROADCAST_REQUESTS)
    lines = spread(lines, LINE_KEY)
    prepared = prepare_lines(
        lines.join(F.broadcast(ok) if small else ok, "request_id", "left_semi"),
        liquidated_pattern, education_keywords, total_codes,
    )
    flags = batch_flags(prepared)
    flags = F.broadcast(flags) if small else flags
    known = broadcast_keys(cities, "id_ibge", "city_known")
    df = prepared.join(flags, "request_id", "left").join(known, "id_ibge", "left")
    source_code = F.when(F.col("has_cod"), F.col("cod")).when(F.col("has_code_column"), F.col("co"))
    is_total = F.when(F.col("has_cod"), F.col("cod_total")).otherwise(F.col("co_total"))
    dropped_total = F.col("candidate") & is_total & F.col("has_nontotal")
    selected = F.col("has_code_column") & F.col("candidate") & ~dropped_total
    city_known = F.coalesce(F.col("city_known"), F.lit(False))
    reason = (
        F.when(~F.col("has_code_column"), F.lit("no_code_column"))
        .when(~F.col("liquidated"), F.lit("not_liquidated"))
        .when(~F.col("candidate"), F.lit("not_education"))
        .when(dropped_total, F.lit("total_line"))
        .when(~F.col("amount_ok"), F.lit("bad_amount"))
        .when(~city_known, F.lit("unknown_city"))
        .when(F.col("batch_breach"), F.lit("limit"))
    )
    return df.select(
        "*",
        source_code.alias("source_code"),
        selected.alias("selected"),
        city_known.alias("city_ok"),
        reason.alias("reason"),
    ).withColumn("written", F.col("reason").isNull())


def selected_lines(classified: DataFrame) -> DataFrame:
    """Selected lines, one copy each, before amounts are checked."""
    return (
        classified.where("selected")
        .select("request_id", "item_pos", "id_ibge", "ano", "periodo", "coluna", "conta", "source_code", "slug", "valor")
        .dropDuplicates(LINE_KEY)
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Lines that become no fact, one copy each, with the first reason."""
    return classified.where(~F.col("written")).select("request_id", "item_pos", "reason").dropDuplicates(LINE_KEY)


def fact_lines(
    classified: DataFrame, annex_label: str = ANNEX_LABEL, missing_code: str = MISSING_ACCOUNT_CODE
) -> DataFrame:
    """Lines that become facts, one copy each, shaped as facts (no id yet).

    A line without an account key would get ``missing_code``; selected
    lines always have a name, so this is a guard, not a case the rules
    produce."""
    return (
        classified.where("written")
        .select(
            "request_id", "item_pos", "id_ibge", "fetched_at",
            period_key("ano", "periodo").alias("id_tempo"),
            F.coalesce(F.col("slug"), F.lit(missing_code)).alias("cod_conta"),
            F.lit(annex_label).alias("anexo_origem"),
            F.col("coluna").alias("estagio_orcamentario"),
            F.col("amount").cast(FACT_AMOUNT_TYPE).alias("valor"),
        )
        .dropDuplicates(LINE_KEY)
    )


def assign_fact_ids(facts: DataFrame, stored_max_id: Column | int, broadcast_blocks: bool = True) -> DataFrame:
    """Give new facts ids above every stored id, growing in load order.

    Each request gets a block of ``max(item_pos) + 1`` ids, blocks ordered
    by (fetched_at, request_id); a line's id is its block start plus its
    ``item_pos``. Block starts are a distributed prefix sum over one row
    per request: requests are range-partitioned in load order, each
    partition sums its own blocks, and only one subtotal per partition goes
    through the global running sum. The partitioned requests are written once
    and read from there, so both uses see the same partitions. ``broadcast_blocks`` says whether the
    number of requests is known to be small enough to broadcast the blocks.
    """
    order = ["fetched_at", "request_id"]
    blocks = facts.groupBy("request_id").agg(
        F.min("fetched_at").alias("fetched_at"), (F.max("item_pos") + 1).cast("long").alias("span")
    )
    spark = facts.sparkSession
    ranged = blocks.repartitionByRange(spark.sparkContext.defaultParallelism, *order).withColumn("part", F.spark_partition_id())
    # Written once: planned twice, each use could sample other range bounds.
    folder = new_run_dir(spark, "id_blocks")
    ranged.write.parquet(folder)
    ranged = spark.read.schema(ranged.schema).parquet(folder)
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("before_in_part", F.coalesce(F.sum("span").over(within), F.lit(0)))
    part_totals = ranged.groupBy("part").agg(F.sum("span").alias("part_span"))
    earlier_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_starts = part_totals.select("part", F.coalesce(F.sum("part_span").over(earlier_parts), F.lit(0)).alias("part_start"))
    blocks = ranged.join(F.broadcast(part_starts), "part").select(
        "request_id", (F.col("part_start") + F.col("before_in_part")).alias("block_start")
    )
    base = stored_max_id if isinstance(stored_max_id, Column) else F.lit(stored_max_id)
    blocks = F.broadcast(blocks) if broadcast_blocks else blocks
    return facts.join(blocks, "request_id").select(
        "request_id", "item_pos",
        (F.coalesce(base, F.lit(0)).cast("long") + F.col("block_start") + F.col("item_pos") + 1).alias("id_fato"),
        "id_ibge", "id_tempo", "cod_conta", "anexo_origem", "estagio_orcamentario", "valor",
    )


FUNNEL_LINE_COLUMNS = [
    "request_id", "item_pos", "liquidated", "selected", "written", "amount_ok", "has_code_column",
    "batch_breach",
]


# What the rules ask of a line before they know its batch; one bit each in ``marks``.
MARKS = (
    "liquidated", "candidate", "has_cod_line", "has_co_line", "cod_total", "co_total", "amount_ok", "breach", "city_known",
)


def _mark(name: str) -> int:
    return 1 << MARKS.index(name)


def mark_lines(lines: DataFrame, cities: DataFrame, **rules) -> DataFrame:
    """Every line's key and ``marks``: all that a funnel needs of it, without its texts."""
    known = broadcast_keys(cities, "id_ibge", "city_known")
    prepared = prepare_lines(spread(lines, LINE_KEY), **rules).withColumn("breach", F.col("slug_long") | F.col("fact_breach"))
    bits = [F.when(F.col(name), F.lit(_mark(name))).otherwise(F.lit(0)) for name in MARKS]
    return prepared.join(known, "id_ibge", "left").select(*LINE_KEY, reduce(Column.bitwiseOR, bits).alias("marks"))


def load_funnel(requests: DataFrame, lines: DataFrame, cities: DataFrame, **rules) -> DataFrame:
    """Per request: lines received, liquidated, selected and written, and
    why a request wrote nothing (null when it wrote facts)."""
    return funnel_from_marks(requests, mark_lines(lines, cities, **rules), cities, lines.count())


def funnel_from_marks(requests: DataFrame, marked: DataFrame, cities: DataFrame, n_lines: int) -> DataFrame:
    """The funnel from up to ``n_lines`` lines marked by ``mark_lines``.

    Lines are shuffled once, as a few numbers each. Which code column and
    which total lines count is only known for a whole batch, so lines are
    counted for every case and the right count is picked afterwards.
    """
    ok = bounded_broadcast(successful_requests(requests).select("request_id"), MAX_BROADCAST_REQUESTS)
    per_line = by_request(marked.join(ok, "request_id", "left_semi"), n_lines).dropDuplicates(LINE_KEY)
    alike = per_line.groupBy("request_id", "marks").agg(F.count(F.lit(1)).alias("n"))

    def lines_with(*names: str, without: str | None = None) -> Column:
        wanted = sum(map(_mark, names))
        seen = wanted | (_mark(without) if without else 0)
        return F.sum(F.when(F.col("marks").bitwiseAND(F.lit(seen)) == wanted, F.col("n")).otherwise(F.lit(0)))

    measures = {"selected": (), "valid": ("amount_ok",), "writable": ("amount_ok", "city_known"), "breach": ("breach",)}
    totals = {"all": None, "cod": "cod_total", "co": "co_total"}
    counts = alike.groupBy("request_id").agg(
        F.sum("n").alias("received"),
        *[lines_with(name).alias(name) for name in ("liquidated", "has_cod_line", "has_co_line")],
        *[
            lines_with("candidate", *marks, without=total).alias(f"{measure}_{case}")
            for measure, marks in measures.items() for case, total in totals.items()
        ],
    )

    def pick(measure: str) -> Column:
        by_code = {
            code: F.when(F.col(f"selected_{code}") > 0, F.col(f"{measure}_{code}")).otherwise(F.col(f"{measure}_all"))
            for code in ("cod", "co")
        }
        return F.when(F.col("has_cod_line") > 0, by_code["cod"]).when(F.col("has_co_line") > 0, by_code["co"]).otherwise(F.lit(0))

    breach = pick("breach") > 0
    return _funnel(requests, cities, counts.select(
        "request_id", "received", "liquidated",
        pick("selected").alias("selected"),
        F.when(breach, F.lit(0)).otherwise(pick("writable")).alias("written"),
        ((F.col("has_cod_line") > 0) | (F.col("has_co_line") > 0)).alias("has_code_column"),
        (pick("valid") > 0).alias("has_valid_amount"),
        breach.alias("breach"),
    ))


def funnel_from_decisions(requests: DataFrame, decisions: DataFrame, cities: DataFrame, n_lines: int) -> DataFrame:
    """The funnel from the decisions (``FUNNEL_LINE_COLUMNS``) on up to
    ``n_lines`` lines, which may be a staged copy of a load's classification."""
    per_line = by_request(decisions.select(*FUNNEL_LINE_COLUMNS), n_lines).dropDuplicates(LINE_KEY)
    counts = per_line.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if("liquidated").alias("liquidated"),
        F.count_if("selected").alias("selected"),
        F.count_if("written").alias("written"),
        _any(F.col("has_code_column")).alias("has_code_column"),
        _any(F.col("selected") & F.col("amount_ok")).alias("has_valid_amount"),
        _any(F.col("batch_breach")).alias("breach"),
    )
    return _funnel(requests, cities, counts)


def _funnel(requests: DataFrame, cities: DataFrame, counts: DataFrame) -> DataFrame:
    """The funnel from the counts of the requests that have lines."""
    known = broadcast_keys(cities, "id_ibge", "known")
    req = requests.select("request_id", "id_ibge", "ano", "periodo", "http_status").join(known, "id_ibge", "left")
    df = req.join(counts, "request_id", "left")
    received = F.coalesce(F.col("received"), F.lit(0)).cast("long")
    stop = (
        F.when(F.col("http_status") != OK_STATUS, F.lit("failed"))
        .when(received == 0, F.lit("no_data"))
        .when(~F.col("has_code_column"), F.lit("no_code_column"))
        .when(F.col("selected") == 0, F.lit("no_education"))
        .when(~F.col("has_valid_amount"), F.lit("no_valid_amount"))
        .when(~F.coalesce(F.col("known"), F.lit(False)), F.lit("unknown_city"))
        .when(F.col("breach"), F.lit("limit"))
    )
    return df.select(
        "request_id", "id_ibge", "ano", "periodo", "http_status",
        received.alias("received"),
        F.coalesce(F.col("liquidated"), F.lit(0)).cast("long").alias("liquidated"),
        F.coalesce(F.col("selected"), F.lit(0)).cast("long").alias("selected"),
        F.coalesce(F.col("written"), F.lit(0)).cast("long").alias("written"),
        stop.alias("stop"),
    )


def account_contributions(classified: DataFrame) -> DataFrame:
    """Account names the load writes: one row per slug.

    A batch contributes only if all its selected account keys fit 100
    characters. Within a batch a slug is named by its lowest ``item_pos``
    line; across batches the latest in load order (fetched_at, request_id)
    wins. Both choices are one ``max_by`` over an ordering struct.
    """
    contrib = classified.where(F.col("selected") & ~F.col("batch_slug_long"))
    order = F.struct(F.col("fetched_at"), F.col("request_id"), -F.col("item_pos"))
    return contrib.groupBy(F.col("slug").alias("cod_conta")).agg(F.max_by("conta", order).alias("nome_conta"))


def period_contributions(classified: DataFrame) -> DataFrame:
    """Periods of batches with at least one selected line."""
    return classified.where("selected").select("ano", "periodo").distinct()


def slug_collisions(classified: DataFrame) -> DataFrame:
    """Account keys that several differently written names collapse into."""
    sel = selected_lines(classified)
    per_name = sel.groupBy("slug", "conta").agg(F.count(F.lit(1)).alias("n"))
    per_slug = per_name.groupBy("slug").agg(
        F.count("conta").cast("int").alias("n_names"),
        F.sort_array(F.collect_list("conta")).alias("names"),
        F.sum("n").cast("long").alias("lines"),
    )
    return per_slug.where(F.col("n_names") >= 2)


def stage_variants(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Stage labels as received (trimmed), with what the rules make of them."""
    ok = bounded_broadcast(successful_requests(requests).select("request_id"), MAX_BROADCAST_REQUESTS)
    rows = spread(lines, LINE_KEY).join(ok, "request_id", "left_semi").select(*LINE_KEY, "coluna").dropDuplicates(LINE_KEY)
    stages = rows.groupBy(trim_unicode("coluna").alias("coluna")).agg(F.count(F.lit(1)).alias("n_rows"))
    return stages.select(
        "coluna", "n_rows",
        is_liquidated("coluna").alias("liquidated"),
        is_cumulative("coluna").alias("cumulative"),
        F.coalesce(F.char_length("coluna") > STAGE_MAX_CHARS, F.lit(False)).alias("too_long"),
    )
