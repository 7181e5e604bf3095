"""Tag and ranking queries over the music-artist warehouse table.

Tags are packed in ``tags_lastfm`` as ``;``-separated pieces. A piece is trimmed of spaces (tabs
stay), case is kept, empty pieces are dropped and occurrences are counted, so a tag twice in one
list or a repeated row counts twice. Rankings break ties by name ascending (code-point order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.tags import split_pieces, trim_spaces
from sparkwright.operators.ranking import (
    group_sum,
    nonempty,
    rows_with_any_tag,
    tag_counts,
    tag_rows,
    top_k,
    top_tag_list,
)
from sparkwright.sources.tables import read_table

TAGS = "tags_lastfm"


def artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "artists")


# --- building blocks ----------------------------------------------------------------------------


def split_tag_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each artist's tag text as the list of raw pieces (empty ones kept, not trimmed)."""
    return artists(spark, tables_dir).select("mbid", split_pieces(TAGS).alias("tags"))


SPLIT_TAG_LISTS_SQL = """
SELECT mbid, string_split(tags_lastfm, ';') AS tags FROM artists
"""


def trimmed_tag_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per artist row and tag piece, the piece trimmed of spaces ('' pieces kept)."""
    return tag_rows(artists(spark, tables_dir), TAGS, ["mbid", "artist_lastfm", "listeners_lastfm"])


TRIMMED_TAG_ROWS_SQL = """
SELECT mbid, artist_lastfm, listeners_lastfm, trim(piece, ' ') AS tag
FROM (SELECT mbid, artist_lastfm, listeners_lastfm, unnest(string_split(tags_lastfm, ';')) AS piece
      FROM artists WHERE tags_lastfm IS NOT NULL)
"""


def lastfm_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrence count of every non-empty trimmed tag."""
    return tag_counts(artists(spark, tables_dir), TAGS)


LASTFM_TAG_COUNTS_SQL = """
SELECT tag, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT trim(unnest(string_split(tags_lastfm, ';')), ' ') AS tag
      FROM artists WHERE tags_lastfm IS NOT NULL)
WHERE tag <> ''
GROUP BY tag
"""


def listeners_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total listeners per country value as stored (not split or trimmed); NULL and '' dropped."""
    rows = artists(spark, tables_dir).where(nonempty("country_lastfm"))
    return group_sum(rows, "country_lastfm", "listeners_lastfm", "listeners")


LISTENERS_BY_COUNTRY_SQL = """
SELECT country_lastfm, CAST(sum(listeners_lastfm) AS BIGINT) AS listeners
FROM artists WHERE country_lastfm IS NOT NULL AND country_lastfm <> ''
GROUP BY country_lastfm
"""


def distinct_artist_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (name, listener count) pairs."""
    return artists(spark, tables_dir).select("artist_lastfm", "listeners_lastfm").distinct()


DISTINCT_ARTIST_LISTENERS_SQL = """
SELECT DISTINCT artist_lastfm, listeners_lastfm FROM artists
"""


def nonempty_country_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist rows whose country is present and not exactly ''."""
    return (
        artists(spark, tables_dir)
        .where(nonempty("country_lastfm"))
        .select("mbid", "artist_lastfm", "country_lastfm", "listeners_lastfm")
    )


NONEMPTY_COUNTRY_FILTER_SQL = """
SELECT mbid, artist_lastfm, country_lastfm, listeners_lastfm
FROM artists WHERE country_lastfm IS NOT NULL AND country_lastfm <> ''
"""


def top_tags_semi_join(spark: SparkSession, tables_dir: str, n_tags: int = 10) -> DataFrame:
    """Artist rows carrying at least one of the ``n_tags`` most frequent tags, each row once."""
    df = artists(spark, tables_dir)
    top = top_tag_list(df, TAGS, n_tags)
    return rows_with_any_tag(df, TAGS, top).select("mbid", "artist_lastfm", "listeners_lastfm")


_TOP_TAGS_CTE = """
tag_counts AS (
  SELECT tag, count(*) AS cnt
  FROM (SELECT trim(unnest(string_split(tags_lastfm, ';')), ' ') AS tag
        FROM artists WHERE tags_lastfm IS NOT NULL)
  WHERE tag <> '' GROUP BY tag),
top_tags AS (SELECT tag FROM tag_counts ORDER BY cnt DESC, tag ASC LIMIT {n})
"""

TOP_TAGS_SEMI_JOIN_SQL = (
    "WITH "
    + _TOP_TAGS_CTE.format(n=10)
    + """
SELECT mbid, artist_lastfm, listeners_lastfm FROM artists a
WHERE tags_lastfm IS NOT NULL
  AND list_has_any(list_transform(string_split(tags_lastfm, ';'), lambda p: trim(p, ' ')),
                   (SELECT list(tag) FROM top_tags))
"""
)


def top_artists_by_listeners(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k artist rows with most listeners (NULL last; ties by name, then mbid) with rank 1..k."""
    top = top_k(
        artists(spark, tables_dir).select("mbid", "artist_lastfm", "listeners_lastfm"),
        "listeners_lastfm",
        k,
        ["artist_lastfm", "mbid"],
    )
    # The window runs over the k rows left after the limit.
    w = Window.orderBy(
        F.col("listeners_lastfm").desc_nulls_last(), F.col("artist_lastfm").asc(), F.col("mbid").asc()
    )
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "mbid", "artist_lastfm", "listeners_lastfm"
    )


TOP_ARTISTS_BY_LISTENERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY listeners_lastfm DESC NULLS LAST, artist_lastfm, mbid) AS INT) AS rank,
       mbid, artist_lastfm, listeners_lastfm
FROM artists
ORDER BY listeners_lastfm DESC NULLS LAST, artist_lastfm, mbid
LIMIT 20
"""


# --- the four warehouse queries -----------------------------------------------------------------


def top_artist_by_scrobbles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name on the row with the most plays; ties to the smallest name. No grouping by name."""
    df = artists(spark, tables_dir).select("artist_lastfm", "scrobbles_lastfm")
    return top_k(df, "scrobbles_lastfm", 1, ["artist_lastfm"]).select("artist_lastfm")


TOP_ARTIST_BY_SCROBBLES_SQL = """
SELECT artist_lastfm FROM artists
ORDER BY scrobbles_lastfm DESC NULLS LAST, artist_lastfm ASC LIMIT 1
"""


def most_popular_lastfm_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent non-empty trimmed tag; ties to the smallest tag."""
    counts = tag_counts(artists(spark, tables_dir), TAGS)
    return top_k(counts, "cnt", 1, ["tag"]).select("tag")


MOST_POPULAR_LASTFM_TAG_SQL = (
    "WITH " + _TOP_TAGS_CTE.format(n=1) + "SELECT tag FROM top_tags"
)


def top_artists_of_top_tags(
    spark: SparkSession, tables_dir: str, n_tags: int = 10, k: int = 20
) -> DataFrame:
    """The k most-listened distinct (name, listeners) pairs among rows carrying a top tag.

    One list over all top tags, not one per tag. The top-tag list has at most ``n_tags`` values, so
    matching is a filter on the scan; the distinct pairs then go through one shuffle and a top-k.
    """
    df = artists(spark, tables_dir)
    top = top_tag_list(df, TAGS, n_tags)
    pairs = rows_with_any_tag(df, TAGS, top).select("artist_lastfm", "listeners_lastfm").distinct()
    return top_k(pairs, "listeners_lastfm", k, ["artist_lastfm"]).select(
        F.col("artist_lastfm").alias("artist")
    )


TOP_ARTISTS_OF_TOP_TAGS_SQL = (
    "WITH "
    + _TOP_TAGS_CTE.format(n=10)
    + """,
pairs AS (
  SELECT DISTINCT artist_lastfm, listeners_lastfm FROM artists
  WHERE tags_lastfm IS NOT NULL
    AND list_has_any(list_transform(string_split(tags_lastfm, ';'), lambda p: trim(p, ' ')),
                     (SELECT list(tag) FROM top_tags)))
SELECT artist_lastfm AS artist FROM pairs
ORDER BY listeners_lastfm DESC NULLS LAST, artist_lastfm ASC LIMIT 20
"""
)


def top_countries_by_listeners(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k country values with the largest listener totals (NULL totals last, ties by name)."""
    return top_k(listeners_by_country(spark, tables_dir), "listeners", k, ["country_lastfm"])


TOP_COUNTRIES_BY_LISTENERS_SQL = (
    "SELECT * FROM ("
    + LISTENERS_BY_COUNTRY_SQL
    + ") ORDER BY listeners DESC NULLS LAST, country_lastfm ASC LIMIT 20"
)


def top_tags_per_country(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent tags within each country value, with their count and rank 1..k.

    Countries are taken as stored (NULL and '' dropped); tags and counts as in ``lastfm_tag_counts``.
    The (country, tag) counts are aggregated first, with partial counts on every executor, so a
    dominant country or tag never gathers its rows in one task. The ranking window then sees one
    row per distinct tag of a country. Ties go to the smaller tag.
    """
    rows = artists(spark, tables_dir).where(nonempty("country_lastfm"))
    counts = (
        tag_rows(rows, TAGS, ["country_lastfm"])
        .where(nonempty("tag"))
        .groupBy("country_lastfm", "tag")
        .agg(F.count(F.lit(1)).cast("long").alias("cnt"))
    )
    w = Window.partitionBy("country_lastfm").orderBy(F.col("cnt").desc(), F.col("tag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("country_lastfm", "rank", "tag", "cnt")


TOP_TAGS_PER_COUNTRY_SQL = """
SELECT country_lastfm, CAST(rank AS INTEGER) AS rank, tag, cnt FROM (
  SELECT country_lastfm, tag, cnt,
         row_number() OVER (PARTITION BY country_lastfm ORDER BY cnt DESC, tag ASC) AS rank
  FROM (SELECT country_lastfm, tag, CAST(count(*) AS BIGINT) AS cnt
        FROM (SELECT country_lastfm, trim(unnest(string_split(tags_lastfm, ';')), ' ') AS tag
              FROM artists
              WHERE country_lastfm IS NOT NULL AND country_lastfm <> '' AND tags_lastfm IS NOT NULL)
        WHERE tag <> ''
        GROUP BY country_lastfm, tag))
WHERE rank <= 3
"""


def tags_of_artists(artists_df: DataFrame) -> DataFrame:
    """``mbid`` and ``tags``: the sorted distinct tags of an artist, over all of its rows."""
    lists = artists_df.where(F.col(TAGS).isNotNull()).groupBy("mbid").agg(F.collect_set(TAGS).alias("_lists"))
    pieces = F.transform(F.flatten(F.transform("_lists", lambda t: split_pieces(t))), trim_spaces)
    return lists.select("mbid", F.array_sort(F.array_distinct(F.filter(pieces, lambda p: p != ""))).alias("tags"))


def related_tags(artists_df: DataFrame, k: int = 5) -> DataFrame:
    """For every tag, the k tags with the highest share of common artists: ``n_both / (n_a + n_b - n_both)``.

    An artist's tags are paired within its own row and the pairs are counted on every executor before the
    shuffle. So a tag that most artists carry costs one row for each of its partners, not one for each artist.
    """
    tagged = tags_of_artists(artists_df)
    ordered = tagged.select("tags", F.posexplode("tags").alias("_at", "a"))
    # Each pair once, and every tag with itself, which counts its artists.
    pairs = ordered.select("a", F.explode(F.slice("tags", F.col("_at") + 1, F.size("tags"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both"))
    own = counts.where("a = b").select(F.col("a").alias("_tag"), F.col("n_both").alias("_n"))
    both_ways = counts.where("a <> b").select("n_both", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("_p"))
    sized = (
        both_ways.select(F.col("_p.a").alias("tag"), F.col("_p.b").alias("related_tag"), "n_both")
        .join(own.select(F.col("_tag").alias("tag"), F.col("_n").alias("_n_tag")), "tag")
        .join(own.select(F.col("_tag").alias("related_tag"), F.col("_n").alias("_n_related")), "related_tag")
    )
    similar = sized.withColumn("similarity", F.col("n_both") / (F.col("_n_tag") + F.col("_n_related") - F.col("n_both")))
    order = Window.partitionBy("tag").orderBy(F.desc("similarity"), F.desc("n_both"), "related_tag")
    ranked = similar.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("tag", "rank", "related_tag", "n_both", "similarity")


def related_lastfm_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every tag, the five tags most often carried by the same artists."""
    return related_tags(artists(spark, tables_dir))


RELATED_LASTFM_TAGS_SQL = """
WITH t AS (SELECT DISTINCT mbid, tag
           FROM (SELECT mbid, trim(unnest(string_split(tags_lastfm, ';')), ' ') AS tag FROM artists)
           WHERE tag <> ''),
n AS (SELECT tag, count(*) AS n FROM t GROUP BY tag),
p AS (SELECT a.tag, b.tag AS related_tag, count(*) AS n_both
      FROM t a JOIN t b ON a.mbid = b.mbid AND a.tag <> b.tag GROUP BY a.tag, b.tag)
SELECT p.tag, CAST(row_number() OVER (PARTITION BY p.tag ORDER BY n_both / (x.n + y.n - n_both) DESC, n_both DESC,
                                      related_tag) AS INTEGER) AS rank,
       related_tag, n_both, n_both / (x.n + y.n - n_both) AS similarity
FROM p JOIN n x ON p.tag = x.tag JOIN n y ON related_tag = y.tag
QUALIFY rank <= 5
"""
