"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped to every executor. A dimension row
# here is well under 1 KiB, so this bounds a broadcast to tens of MiB.
DEFAULT_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Runs a bounded job: it stops counting after ``max_rows + 1`` rows.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it is proven small, else ``df`` unchanged.

    Beyond the bound the join falls back to a shuffle join planned by
    Spark (sort-merge, or a runtime broadcast chosen by adaptive execution).
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def broadcast_keys(df: DataFrame, key: str, flag: str, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Distinct values of ``key`` with a true ``flag`` column, for a left
    join that marks membership. The size check runs on the table itself
    (an upper bound of its distinct keys), so it needs no shuffle."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return F.broadcast(keys) if fits_broadcast(df.select(key), max_rows) else keys
