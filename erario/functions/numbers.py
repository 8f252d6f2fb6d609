"""Parsing numbers held as text.

Report amounts and registry fields arrive as free text ('1234.56', '1e3',
'n/d', '1.234,56', 'NaN', ''). A value counts as a number only if it is a
plain decimal literal: optional sign, digits with an optional fraction, and
an optional exponent. Casting straight to double would also accept 'NaN',
'Infinity' and '12d'; casting to int would reject '12.7'. So the text is
validated with a pattern first and then cast to an exact decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: sign, mantissa with optional fraction, optional exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same literal whose mantissa digits are all zero.
ZERO_LITERAL = r"^[+-]?(0+\.?0*|\.0+)([eE][+-]?[0-9]+)?$"
# A literal without exponent, split into sign and integer digits.
_PLAIN_INTEGER_PART = r"^([+-]?)([0-9]*)"


def is_decimal_text(col: Column | str) -> Column:
    """True when the text is a decimal literal; false for null."""
    return F.coalesce(_col(col).rlike(DECIMAL_LITERAL), F.lit(False))


def is_nonzero_decimal_text(col: Column | str) -> Column:
    """True for a decimal literal whose exact value is not zero.

    Decided on the text, so '0.004' is nonzero even though it rounds to
    0.00, and a value too large for any Spark decimal still counts.
    """
    c = _col(col)
    return is_decimal_text(c) & ~F.coalesce(c.rlike(ZERO_LITERAL), F.lit(False))


def parse_decimal(col: Column | str, type_name: str) -> Column:
    """Cast a decimal literal to ``type_name``, rounding half away from zero.

    The cast rounds the exact literal once, to the target scale. Null when
    the text is not a literal or the value does not fit the type.
    """
    c = _col(col)
    # A zero with a large exponent ('0E40') has no decimal form Spark accepts.
    return F.when(_is_zero_text(c), F.lit(0).cast(type_name)).when(is_decimal_text(c), c.try_cast(type_name))


def _is_zero_text(c: Column) -> Column:
    return is_decimal_text(c) & F.coalesce(c.rlike(ZERO_LITERAL), F.lit(False))


def parse_truncated_long(col: Column | str) -> Column:
    """Parse a decimal literal and truncate it toward zero to a bigint.

    '12.7' gives 12, '-3.9' gives -3, '1e3' gives 1000, '12.345' gives 12;
    anything else, including values outside the bigint range, gives null.
    Literals without exponent are truncated on their digits, so no rounding
    step can carry into the integer part.
    """
    c = _col(col)
    has_exponent = c.rlike("[eE]")
    sign = F.regexp_extract(c, _PLAIN_INTEGER_PART, 1)
    digits = F.regexp_extract(c, _PLAIN_INTEGER_PART, 2)
    plain = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits)).try_cast("bigint")
    scientific = c.try_cast("decimal(38,18)").try_cast("bigint")
    return F.when(_is_zero_text(c), F.lit(0).cast("bigint")).when(
        is_decimal_text(c), F.when(has_exponent, scientific).otherwise(plain)
    )


def truncate_to_int(col: Column | str) -> Column:
    """Parse and truncate to int; null when unparseable or out of range."""
    return parse_truncated_long(col).try_cast("int")


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
