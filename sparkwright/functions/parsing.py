"""Lenient parsing of numbers held as text.

Spark 4 runs with ANSI casts, where a bad cast raises. These expressions return NULL for text that
is not a number instead, so one malformed value never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character: ASCII white space, the separators U+001C-U+001F, NEL and every Unicode
# space, line or paragraph separator (the characters Python's str.strip removes).
WHITE_SPACE = r"[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]"

# A decimal number literal with optional surrounding white space: optional sign, digits with an
# optional fraction (or a fraction alone), optional exponent. Examples: '95', ' 95 ', '95.50', '1.2e2'.
DECIMAL_LITERAL = rf"^{WHITE_SPACE}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){WHITE_SPACE}*$"

# An integer literal with optional surrounding white space.
INT_LITERAL = rf"^{WHITE_SPACE}*([+-]?[0-9]+){WHITE_SPACE}*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_literal(c: Column | str) -> Column:
    """The double value of a decimal literal, or NULL for NULL, '', 'n/a', '$75' and other text."""
    # Text that does not match gives '', which casts to NULL.
    return F.regexp_extract(_col(c), DECIMAL_LITERAL, 1).try_cast("double")


def int_literal(c: Column | str) -> Column:
    """The integer value of an integer literal, or NULL for anything else (including overflow)."""
    return F.regexp_extract(_col(c), INT_LITERAL, 1).try_cast("int")


def text_boolean(c: Column | str) -> Column:
    """'true' or 'false' in any case; anything else is NULL."""
    low = F.lower(_col(c))
    return F.when(low == F.lit("true"), F.lit(True)).when(low == F.lit("false"), F.lit(False))
