"""Integrity rules of the warehouse as data-quality jobs.

Parquet enforces no keys, references or lengths, so these jobs check
them: not-null and length limits, decimal precision, primary and unique
keys, and foreign keys. They also implement the deletes the schema would
cascade. Each check is a filter, a grouped count or an anti join; none
collects rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.operators.joins import bounded_broadcast
from erario.schemas import INDICATOR_COUNTS, INDICATOR_DECIMALS

# Required columns of each table (primary keys are checked as keys).
NOT_NULL: dict[str, Sequence[str]] = {
    "dim_municipio": ("nome_municipio", "uf"),
    "dim_tempo": ("ano", "periodo_cod", "periodo_rotulo"),
    "dim_contas": ("nome_conta",),
    "fato_fiscal": ("valor",),
    "indicadores": ("ano",),
}
# Text length limits, in characters.
MAX_CHARS: dict[str, dict[str, int]] = {
    "dim_municipio": {"nome_municipio": 100, "uf": 2, "porte_municipio": 50, "cnpj": 14},
    "dim_tempo": {"periodo_rotulo": 30},
    "dim_contas": {"cod_conta": 100},
    "fato_fiscal": {"cod_conta": 100, "anexo_origem": 50, "estagio_orcamentario": 50},
}
INT_MAX = 2_147_483_647


def as_text(col: Column) -> Column:
    """Key value as decimal text (numbers) or as is (text)."""
    return col.cast("string")


def _table_violations(df: DataFrame, table: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """All violations of one table from a single scan.

    Each row yields an array with one entry per failed check, which is
    exploded, so the table is read once however many rules it has.
    """
    key = df.columns[0]
    failed = F.filter(
        F.array(*[F.when(bad, F.struct(F.lit(col).alias("column"), F.lit(rule).alias("rule"))) for col, rule, bad in checks]),
        lambda e: e.isNotNull(),
    )
    rows = df.select(as_text(F.col(key)).alias("row_key"), failed.alias("failed"))
    rows = rows.where(F.size("failed") > 0)
    out = rows.select("row_key", F.explode("failed").alias("v"))
    return out.select(
        F.lit(table).alias("table"), "row_key", F.col("v.column").alias("column"), F.col("v.rule").alias("rule")
    )


def overflows_decimal(col: Column, precision: int, scale: int) -> Column:
    """Non-null value that no longer fits decimal(p,s) after rounding half
    away from zero to the scale (NaN and infinities never fit)."""
    return col.isNotNull() & col.try_cast(f"decimal({precision},{scale})").isNull()


def overflows_int(col: Column) -> Column:
    return col.isNotNull() & ((col > INT_MAX) | (col < -INT_MAX - 1))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per violating table, row and column; one scan per table."""
    out = None
    for table in ("dim_municipio", "dim_tempo", "dim_contas", "fato_fiscal", "indicadores"):
        checks: list[tuple[str, str, Column]] = []
        for c in NOT_NULL.get(table, ()):
            checks.append((c, "not_null", F.col(c).isNull()))
        for c, limit in MAX_CHARS.get(table, {}).items():
            checks.append((c, "too_long", F.coalesce(F.char_length(c) > limit, F.lit(False))))
        if table == "indicadores":
            for c, (p, sc) in INDICATOR_DECIMALS.items():
                checks.append((c, "overflow", overflows_decimal(F.col(c), p, sc)))
            for c in INDICATOR_COUNTS:
                checks.append((c, "overflow", overflows_int(F.col(c))))
        part = _table_violations(tables[table], table, checks)
        out = part if out is None else out.unionByName(part)
    return out


# Keys checked for uniqueness: primary keys and the unique city-year pair.
UNIQUE_KEYS: Sequence[tuple[str, Sequence[str]]] = (
    ("dim_municipio", ("id_ibge",)),
    ("dim_tempo", ("id_tempo",)),
    ("dim_contas", ("cod_conta",)),
    ("fato_fiscal", ("id_fato",)),
    ("indicadores", ("id_desempenho",)),
    ("indicadores", ("id_ibge", "ano")),
)


def find_duplicate_keys(df: DataFrame, table: str, keys: Sequence[str], nulls_collide: bool = False) -> DataFrame:
    """Key values carried by two or more rows.

    Rows with a null in a composite unique key never collide, as in SQL.
    """
    rows = df.select(*keys)
    if not nulls_collide and len(keys) > 1:
        rows = rows.dropna(subset=list(keys))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return counts.select(
        F.lit(table).alias("table"),
        F.lit(",".join(keys)).alias("key_name"),
        F.concat_ws(",", *[as_text(F.col(k)) for k in keys]).alias("key_value"),
        "n",
    )


def duplicate_keys(tables: dict[str, DataFrame], keys=UNIQUE_KEYS) -> DataFrame:
    out = None
    for table, cols in keys:
        part = find_duplicate_keys(tables[table], table, cols)
        out = part if out is None else out.unionByName(part)
    return out


# Foreign keys: (child table, child id column, reference column, parent table, parent column).
REFERENCES: Sequence[tuple[str, str, str, str, str]] = (
    ("fato_fiscal", "id_fato", "id_ibge", "dim_municipio", "id_ibge"),
    ("fato_fiscal", "id_fato", "id_tempo", "dim_tempo", "id_tempo"),
    ("fato_fiscal", "id_fato", "cod_conta", "dim_contas", "cod_conta"),
    ("indicadores", "id_desempenho", "id_ibge", "dim_municipio", "id_ibge"),
)


def orphan_rows(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Dangling references of every child table, one scan per child table.

    Each parent key set is a dimension (bounded, broadcast after a size
    check); the child is left-joined to each and the dangling references
    of a row are exploded from one array.
    """
    out = None
    children: dict[str, list[tuple[str, str, str, str]]] = {}
    for child, id_col, fk, parent, pk in references:
        children.setdefault(child, []).append((id_col, fk, parent, pk))
    for child, refs in children.items():
        df = tables[child].select(refs[0][0], *{fk for _, fk, _, _ in refs})
        flags = []
        for i, (_, fk, parent, pk) in enumerate(refs):
            found = f"_found_{i}"
            keys = tables[parent].select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
            df = df.join(bounded_broadcast(keys.withColumn(found, F.lit(True))), fk, "left")
            dangling = F.col(fk).isNotNull() & F.col(found).isNull()
            flags.append(F.when(dangling, F.struct(F.lit(fk).alias("fk"), as_text(F.col(fk)).alias("value"))))
        rows = df.select(F.col(refs[0][0]).cast("long").alias("child_id"),
                         F.filter(F.array(*flags), lambda e: e.isNotNull()).alias("bad"))
        part = rows.where(F.size("bad") > 0).select("child_id", F.explode("bad").alias("b")).select(
            F.lit(child).alias("child_table"), "child_id", F.col("b.fk").alias("fk_column"), F.col("b.value").alias("value")
        )
        out = part if out is None else out.unionByName(part)
    return out


FACT_CONTENT = ["id_ibge", "id_tempo", "cod_conta", "anexo_origem", "estagio_orcamentario", "valor"]


def repeated_facts(facts: DataFrame) -> DataFrame:
    """Facts stored more than once (equal in every column but the id).

    Grouping treats nulls as equal. The id list of a group holds one id
    per stored copy, so its size is the number of reloads of that fact.
    """
    groups = facts.groupBy(*FACT_CONTENT).agg(
        F.min("id_fato").alias("first_id_fato"),
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list("id_fato")).alias("ids"),
    )
    return groups.where(F.col("n") >= 2).select(
        "first_id_fato", "n", "ids", (F.col("valor") * (F.col("n") - 1)).cast("decimal(38,2)").alias("excess")
    )


def blocked_account_deletes(accounts: DataFrame, facts: DataFrame, codes: Iterable[str] | None = None) -> DataFrame:
    """Accounts that facts still use, with the number of such facts."""
    wanted = accounts.select("cod_conta")
    if codes is not None:
        wanted = wanted.where(F.col("cod_conta").isin(list(codes)))
    used = facts.where(F.col("cod_conta").isNotNull()).groupBy("cod_conta").agg(F.count(F.lit(1)).alias("n_facts"))
    return used.join(bounded_broadcast(wanted.distinct()), "cod_conta", "inner").select("cod_conta", "n_facts")


def delete_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not among ``keys`` (nulls stay)."""
    return df.join(bounded_broadcast(keys.select(column).distinct()), column, "left_anti")


def departed_municipalities(cities: DataFrame, registry_ids: DataFrame) -> DataFrame:
    """City ids that no municipal registry row carries any more."""
    return cities.select("id_ibge").join(bounded_broadcast(registry_ids.select("id_ibge").distinct()), "id_ibge", "left_anti")


def oldest_year_periods(periods: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Periods of the given years, by default of the smallest year."""
    if years is None:
        first = periods.select(F.min("ano")).scalar()
        return periods.where(F.col("ano") == first)
    return periods.where(F.col("ano").isin(list(years)))
