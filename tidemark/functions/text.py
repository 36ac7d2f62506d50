"""Text predicates and coercions that hold the same under any session settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property), written as one regex class that both Java and
# RE2 read the same way: tab..CR, space, NEL, NBSP, ogham space, en quad..hair space, line and
# paragraph separators, narrow NBSP, medium math space, ideographic space.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
    r"\x{205F}\x{3000}]"
)

# A number as typed in a sheet: optional sign, digits with an optional fraction, an optional
# exponent, surrounded by nothing but ASCII spaces.
NUMERIC_TEXT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# Digits only, once surrounding ASCII spaces are trimmed.
DIGITS_TEXT = r"^ *[0-9]+ *\z"


def is_blank(c: Column) -> Column:
    """True when the value is null, empty, or only Unicode white space (tabs, U+3000, ...)."""
    return c.isNull() | c.rlike(f"^{UNICODE_SPACE_CLASS}*\\z")


def not_blank(c: Column) -> Column:
    """The complement of :func:`is_blank`; never null."""
    return ~is_blank(c)


def empty_to_null(c: Column) -> Column:
    """An empty string becomes null; everything else, white space included, is kept."""
    return F.when(c != F.lit(""), c)


def numeric_or_null(c: Column) -> Column:
    """The double value of numeric text (see ``NUMERIC_TEXT``), else null. Never fails."""
    return F.when(c.rlike(NUMERIC_TEXT), F.trim(c).try_cast("double"))


def digits_or_null(c: Column) -> Column:
    """The integer value of digit-only text (ASCII spaces trimmed), else null. Never fails."""
    return F.when(c.rlike(DIGITS_TEXT), F.trim(c).try_cast("long"))
