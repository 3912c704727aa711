"""Column expressions for parsing raw text fields.

All of them stay inside the JVM (regular expressions, casts, ``split``), so they
run under whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer: optional sign, ASCII digits only.  \A and \z anchor at the
# very ends (Java's $ would also match before a final line break).
SIGNED_INT_PATTERN = r"\A[+-]?[0-9]+\z"
# Digits only, no sign (buyer ids).
DIGITS_PATTERN = r"\A[0-9]+\z"
# A plain decimal number such as 7, 007, 7.5, .5 or -3.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Characters at or below U+0020 at either end of a string.
OUTER_CONTROL_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
# Spaces at either end (the ASCII space only).
OUTER_SPACE_PATTERN = r"\A +| +\z"


def to_col(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: str | Column, type_name: str = "bigint", pattern: str = SIGNED_INT_PATTERN) -> Column:
    """The integer value of a text field, or null.

    The text must match ``pattern`` exactly (no spaces, no decimals) and fit the
    target type; ``'007'`` gives 7 and an out-of-range number gives null.
    """
    c = to_col(c)
    return F.when(c.rlike(pattern), c.try_cast(type_name))


def strip_outer_control(c: str | Column) -> Column:
    """Remove characters at or below U+0020 from both ends, keeping inner ones."""
    return F.regexp_replace(to_col(c), OUTER_CONTROL_PATTERN, "")


def strip_spaces(c: str | Column) -> Column:
    """Remove ASCII spaces (only) from both ends."""
    return F.regexp_replace(to_col(c), OUTER_SPACE_PATTERN, "")


def fields(c: str | Column, sep_regex: str) -> Column:
    """Split at every separator, keeping empty and trailing empty fields."""
    return F.split(to_col(c), sep_regex, -1)


def field(arr: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split array, null when the line is too short."""
    return F.get(arr, i)


def decimal_value(c: str | Column) -> Column:
    """A plain decimal number as a double, or null for text such as 'x' or '1e3'."""
    c = to_col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
