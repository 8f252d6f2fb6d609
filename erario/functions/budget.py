"""Budget-report rules as column expressions.

These constants define which report lines count as liquidated education
spending and which stored facts are detail rows. They are parameters of
the operators; the defaults below are the rules the dashboard and the
loader apply.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.text import contains_ignore_case

# Stage text of liquidated expenses (matched anywhere, case ignored).
LIQUIDATED_PATTERN = "Despesas Liquidadas"
# Account-name keywords of education spending (any of them, case ignored).
EDUCATION_KEYWORDS = ("EDUCAÇÃO", "ENSINO", "INFANTIL", "CRECHE", "FUNDEB", "MDE")
# Stage text of year-to-date amounts (case ignored, accents not).
CUMULATIVE_PATTERN = "ATÉ O BIMESTRE"
# Source account codes that mark report totals.
TOTAL_CODES = ("RREO2TotalDespesas", "RREO2TotalDespesasIntra")
# Stored account codes treated as parents of the detail lines.
PARENT_CODES = ("educacao", "RREO2TotalDespesas", "RREO2TotalDespesasIntra")
# Parents plus the key the loader itself derives from 'Educação'.
FIXED_PARENT_CODES = ("educacao", "educao", "RREO2TotalDespesas", "RREO2TotalDespesasIntra")
# Annex label written on every loaded fact.
ANNEX_LABEL = "RREO-Anexo 08"
# Key written when a line has no account key.
MISSING_ACCOUNT_CODE = "NOT_FOUND"

# Warehouse column limits, in characters or decimal digits.
STAGE_MAX_CHARS = 50
ACCOUNT_CODE_MAX_CHARS = 100
FACT_AMOUNT_TYPE = "decimal(20,2)"
FACT_AMOUNT_LIMIT = 10**18  # decimal(20,2) holds absolute values below this


def keyword_pattern(keywords: Iterable[str]) -> str:
    """Alternation of literal keywords for ``contains_ignore_case``."""
    return "|".join(_quote(k) for k in keywords)


def is_liquidated(stage: Column | str, pattern: str = LIQUIDATED_PATTERN) -> Column:
    return contains_ignore_case(stage, _quote(pattern))


def is_education(account_name: Column | str, keywords: Iterable[str] = EDUCATION_KEYWORDS) -> Column:
    return contains_ignore_case(account_name, keyword_pattern(keywords))


def is_cumulative(stage: Column | str, pattern: str = CUMULATIVE_PATTERN) -> Column:
    """Year-to-date stage; a null stage is not cumulative."""
    return contains_ignore_case(stage, _quote(pattern))


def in_codes(code: Column | str, codes: Iterable[str]) -> Column:
    """Exact membership; a null code is not a member."""
    c = F.col(code) if isinstance(code, str) else code
    return F.coalesce(c.isin(list(codes)), F.lit(False))


def is_total_code(code: Column | str, codes: Iterable[str] = TOTAL_CODES) -> Column:
    return in_codes(code, codes)


def is_parent(code: Column | str, parents: Iterable[str] = PARENT_CODES) -> Column:
    return in_codes(code, parents)


def is_detail(
    stage: Column | str = "estagio_orcamentario",
    code: Column | str = "cod_conta",
    parents: Iterable[str] = PARENT_CODES,
) -> Column:
    """Year-to-date fact that is not a parent account (null code passes)."""
    return is_cumulative(stage) & ~is_parent(code, parents)


def _quote(text: str) -> str:
    return "\\Q" + text + "\\E"
