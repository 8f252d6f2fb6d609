"""Size classes, period keys and period labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Municipality size classes by population, with strict upper bounds:
# below 20,000; below 100,000; below 750,000; the rest.
SIZE_BOUNDS: Sequence[tuple[int, str]] = (
    (20_000, "Muito Pequeno"),
    (100_000, "Pequeno"),
    (750_000, "Médio"),
)
LARGEST_SIZE = "Grande"

# Period labels: period 0 is the annual report, 1-6 are two-monthly reports.
ANNUAL_LABEL = "Anual (DCA)"
BIMONTHLY_LABEL_SUFFIX = "º Bimestre (RREO)"


def size_class(
    population: Column | str,
    bounds: Sequence[tuple[int, str]] = SIZE_BOUNDS,
    largest: str = LARGEST_SIZE,
) -> Column:
    """Size class of a population; null population counts as 0."""
    pop = F.coalesce(_col(population), F.lit(0))
    expr = None
    for bound, label in bounds:
        expr = F.when(pop < bound, F.lit(label)) if expr is None else expr.when(pop < bound, F.lit(label))
    return expr.otherwise(F.lit(largest)) if expr is not None else F.lit(largest)


def period_key(year: Column | str, period: Column | str) -> Column:
    """Integer key YYYYPP."""
    return (_col(year) * 100 + _col(period)).cast("int")


def period_label(period: Column | str) -> Column:
    p = _col(period)
    return F.when(p == 0, F.lit(ANNUAL_LABEL)).otherwise(F.concat(p.cast("string"), F.lit(BIMONTHLY_LABEL_SUFFIX)))


def key_year(period_key_col: Column | str) -> Column:
    """Year of a YYYYPP key (integer division)."""
    return F.floor(_col(period_key_col) / 100).cast("int")


def period_close(year: Column | str, period: Column | str) -> Column:
    """Timestamp (UTC) at which a two-monthly period closes.

    Period p of year a closes at 00:00 on the first day of month 2p+1,
    which is January of the next year for p = 6.
    """
    y, p = _col(year), _col(period)
    first_day = F.add_months(F.make_date(y, F.lit(1), F.lit(1)), (p * 2).cast("int"))
    return F.make_timestamp(
        F.year(first_day), F.month(first_day), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
