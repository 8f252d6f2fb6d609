"""Helpers that compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import decimal
import math

import duckdb
import pandas as pd

PROJECT_TABLES = (
    "entes", "requisicoes", "rreo_itens", "dim_municipio", "dim_tempo", "dim_contas", "fato_fiscal", "indicadores",
    "marcadores_contas",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def scans(df) -> int:
    """How many scans of Parquet files the plan of ``df`` has."""
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet")


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return value
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_value(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    return a == b


def diff_rows(got: list[tuple], want: list[tuple], limit: int = 5) -> str:
    """Empty string when both row multisets match, else a short report."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    bad = [(x, y) for x, y in zip(g, w) if not same_value(x, y)]
    if not bad:
        return ""
    return f"{len(bad)} differing rows, e.g. " + "; ".join(f"got {x} want {y}" for x, y in bad[:limit])
