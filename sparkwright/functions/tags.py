"""Packed lists: text holding several values joined by a separator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_pieces(c: Column | str, sep: str = ";") -> Column:
    """Split at every separator, keeping empty pieces (also a trailing one). NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.split(c, _regex_quote(sep), -1)


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters only; tabs and other white space stay."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c)


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in text)
