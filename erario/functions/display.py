"""Display strings for the dashboard header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY_PREFIX = "R$ "
POPULATION_SUFFIX = " hab"


def format_reais(amount: Column | str) -> Column:
    """'R$ 1,234.50' style: thousands separators, two decimals.

    The minus sign follows the prefix ('R$ -1,234.50'). The amount is first
    rounded half away from zero to cents, like every stored amount, because
    ``format_number`` alone would round a half-cent tie to even.
    """
    return F.concat(F.lit(CURRENCY_PREFIX), F.format_number(F.round(_col(amount), 2), 2))


def format_population(population: Column | str) -> Column:
    """'1,234,567 hab'; null for a null population."""
    p = _col(population)
    return F.when(p.isNotNull(), F.concat(F.format_number(p.cast("long"), 0), F.lit(POPULATION_SUFFIX)))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
