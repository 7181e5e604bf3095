"""Tag and ranking building blocks over tables with packed tag lists.

Every ranking keeps its sort and its limit together (``TakeOrderedAndProject``: a per-partition top-k
and a merge of k rows per partition, never a global sort) and breaks ties by a key, so the result is
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.tags import split_pieces, trim_spaces


def tag_rows(df: DataFrame, tags_col: str, keep: Sequence[str], sep: str = ";") -> DataFrame:
    """One row per piece of the packed list, with ``keep`` columns of the parent row and ``tag``.

    Pieces are trimmed of spaces (tabs stay, case stays). Empty pieces give ``tag = ''``; a NULL list
    gives no rows. Repeated pieces and repeated rows are kept.
    """
    return df.select(*keep, F.explode(split_pieces(tags_col, sep)).alias("_piece")).select(
        *keep, trim_spaces("_piece").alias("tag")
    )


def nonempty(c: str | Column) -> Column:
    """Present and not exactly the empty string."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit(""))


def tag_counts(df: DataFrame, tags_col: str, sep: str = ";") -> DataFrame:
    """``(tag, cnt)``: occurrences of every non-empty trimmed piece (partial counts per executor)."""
    return (
        tag_rows(df, tags_col, [], sep)
        .where(nonempty("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).cast("long").alias("cnt"))
    )


def top_k(df: DataFrame, by: str | Column, k: int, tie_breakers: Sequence[str | Column] = ()) -> DataFrame:
    """The k rows with the largest ``by`` (NULL last), ties broken by ``tie_breakers`` ascending."""
    if k < 0:
        raise ValueError("k must be non-negative")
    by = F.col(by) if isinstance(by, str) else by
    order = [by.desc_nulls_last()] + [
        (F.col(t) if isinstance(t, str) else t).asc_nulls_last() for t in tie_breakers
    ]
    return df.orderBy(*order).limit(k)


def top_tags(df: DataFrame, tags_col: str, n_tags: int, sep: str = ";") -> DataFrame:
    """The ``n_tags`` most frequent tags, ties by tag ascending: ``(tag, cnt)``."""
    return top_k(tag_counts(df, tags_col, sep), "cnt", n_tags, ["tag"])


def top_tag_list(df: DataFrame, tags_col: str, n_tags: int, sep: str = ";") -> list[str]:
    """The ``n_tags`` most frequent tags as a list; its size is bounded by ``n_tags``."""
    return [r["tag"] for r in top_tags(df, tags_col, n_tags, sep).collect()]


def has_any_tag(tags_col: str, tags: Sequence[str], sep: str = ";") -> Column:
    """True when some trimmed piece of the packed list equals one of ``tags`` (a short list)."""
    wanted = F.array(*[F.lit(t) for t in tags]) if tags else F.array().cast("array<string>")
    pieces = split_pieces(tags_col, sep)
    return F.coalesce(F.exists(pieces, lambda p: F.array_contains(wanted, trim_spaces(p))), F.lit(False))


def rows_with_any_tag(df: DataFrame, tags_col: str, tags: Sequence[str], sep: str = ";") -> DataFrame:
    """Rows of ``df`` with at least one trimmed piece among ``tags``, each row once.

    This is the semi-join against a top-k tag list, done as a filter: the list is at most k values,
    so it travels inside the expression and the scan needs no join or shuffle. Exact repeated rows
    stay repeated; a row carrying several of the tags is kept once.
    """
    return df.where(has_any_tag(tags_col, tags, sep))


def group_sum(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """``(key, out)`` with ``out = sum(value)`` as BIGINT; NULL when every value is NULL."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("long")).alias(out))
