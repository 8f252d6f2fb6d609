"""Column expressions shared by the operators."""

from erario.functions.budget import (
    ANNEX_LABEL,
    CUMULATIVE_PATTERN,
    EDUCATION_KEYWORDS,
    FIXED_PARENT_CODES,
    LIQUIDATED_PATTERN,
    PARENT_CODES,
    TOTAL_CODES,
    in_codes,
    is_cumulative,
    is_detail,
    is_education,
    is_liquidated,
    is_parent,
    is_total_code,
)
from erario.functions.classify import key_year, period_close, period_key, period_label, size_class
from erario.functions.display import format_population, format_reais
from erario.functions.numbers import (
    is_decimal_text,
    is_nonzero_decimal_text,
    parse_decimal,
    parse_truncated_long,
    truncate_to_int,
)
from erario.functions.text import contains_ignore_case, slugify, trim_unicode

__all__ = [
    "ANNEX_LABEL",
    "CUMULATIVE_PATTERN",
    "EDUCATION_KEYWORDS",
    "FIXED_PARENT_CODES",
    "LIQUIDATED_PATTERN",
    "PARENT_CODES",
    "TOTAL_CODES",
    "contains_ignore_case",
    "format_population",
    "format_reais",
    "in_codes",
    "is_cumulative",
    "is_decimal_text",
    "is_detail",
    "is_education",
    "is_liquidated",
    "is_nonzero_decimal_text",
    "is_parent",
    "is_total_code",
    "key_year",
    "parse_decimal",
    "parse_truncated_long",
    "period_close",
    "period_key",
    "period_label",
    "size_class",
    "slugify",
    "trim_unicode",
    "truncate_to_int",
]
