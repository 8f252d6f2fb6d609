"""Text cleaning expressions.

Java's ``trim`` only removes ASCII spaces, and ``(?i)`` alone folds ASCII
letters only. The helpers here use ``(?U)`` / ``(?iu)`` so that tabs,
no-break spaces and accented capitals behave as Unicode text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, plus the four ASCII separators (0x1C-0x1F) that
# Python's str.strip() also treats as white space.
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}]"

_NOT_SLUG_CHAR = rf"(?U)[^a-z0-9\s\x{{1c}}-\x{{1f}}]"
_WHITESPACE_RUN = rf"(?U){WHITESPACE_CLASS}+"


# The same white space as a list of characters: tab, line feed, vertical
# tab, form feed, carriage return, the separators 0x1C-0x1F, space, next
# line, no-break space, ogham space mark, the spaces U+2000-U+200A, line and
# paragraph separators, narrow no-break space, medium mathematical space
# and ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim_unicode(col: Column | str) -> Column:
    """Strip Unicode white space from both ends; null stays null.

    Uses ``trim`` with an explicit character set, which works on code
    points without a regular expression per row.
    """
    return F.trim(_col(col), F.lit(WHITESPACE_CHARS))


def slugify(col: Column | str) -> Column:
    """Account key from an account name.

    Lower-cases, deletes every character that is not ``a-z``, ``0-9`` or
    white space (so accented letters disappear: ``Educação`` -> ``educao``)
    and turns each white-space run into ``_``. Underscores at the edges stay.
    """
    deleted = F.regexp_replace(F.lower(_col(col)), _NOT_SLUG_CHAR, "")
    return F.regexp_replace(deleted, _WHITESPACE_RUN, "_")


def contains_ignore_case(col: Column | str, pattern: str) -> Column:
    """``col`` contains ``pattern`` (a regex), ignoring case but not accents.

    Null input gives false, so the result can be used directly in filters
    and flags without three-valued logic surprises.
    """
    return F.coalesce(_col(col).rlike("(?iu)" + pattern), F.lit(False))


def char_length(col: Column | str) -> Column:
    """Length in characters (code points), null for null."""
    return F.char_length(_col(col))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
