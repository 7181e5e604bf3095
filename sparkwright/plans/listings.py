"""Nightly-price statistics over rental listings, from mergeable per-file partial summaries.

Every listings row counts, repeated and late copies included. A price counts when its text, trimmed
of white space, is a decimal number literal ('95', ' 95 ', '95.50', '1.2e2'); NULL, '', 'n/a',
'$75' and other text are skipped. Partials are kept per export file (``source_file``) and merged
without the raw rows; the merge equals one pass over all values for any split into files.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.parsing import DECIMAL_LITERAL, decimal_literal
from sparkwright.operators.moments import column_moments, merge_moments, partial_moments
from sparkwright.sources.tables import read_table
from sparkwright.workspace import fresh_folder

FILE = "source_file"
PARTIALS = f"{FILE} string, n long, mean double, variance double"


def parsed_prices(listings: DataFrame, keep: tuple[str, ...] = ("listing_id", FILE)) -> DataFrame:
    """Rows whose price parses, with ``price_value`` as a double; other rows are dropped."""
    return (
        listings.select(*keep, decimal_literal("price").alias("price_value"))
        .where(F.col("price_value").isNotNull())
    )


_PRICE_VALUES_SQL = f"""
SELECT listing_id, source_file, room_type,
       CAST(regexp_extract(price, '{DECIMAL_LITERAL}', 1) AS DOUBLE) AS price_value
FROM listings
WHERE regexp_matches(price, '{DECIMAL_LITERAL}')
"""


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def price_parse_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows whose price parses: ``(listing_id, source_file, price_value)``."""
    return parsed_prices(listings(spark, tables_dir))


PRICE_PARSE_FILTER_SQL = "SELECT listing_id, source_file, price_value FROM (" + _PRICE_VALUES_SQL + ")"


def price_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean of the parsable prices in one pass."""
    return column_moments(parsed_prices(listings(spark, tables_dir)), "price_value").select("n", "mean")


PRICE_MEAN_SQL = (
    "SELECT CAST(count(price_value) AS BIGINT) AS n, avg(price_value) AS mean FROM (" + _PRICE_VALUES_SQL + ")"
)


def price_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sample variance (ddof 1) and population variance (ddof 0) of the parsable prices."""
    return column_moments(parsed_prices(listings(spark, tables_dir)), "price_value").select(
        "n", "var_samp", "var_pop"
    )


PRICE_VARIANCE_SQL = (
    "SELECT CAST(count(price_value) AS BIGINT) AS n, var_samp(price_value) AS var_samp, "
    "var_pop(price_value) AS var_pop FROM (" + _PRICE_VALUES_SQL + ")"
)


def price_moments_single_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and sample variance in one pass: the check for the per-file merge."""
    return column_moments(parsed_prices(listings(spark, tables_dir)), "price_value").select(
        "n", "mean", F.col("var_samp").alias("variance")
    )


PRICE_MOMENTS_SQL = (
    "SELECT CAST(count(price_value) AS BIGINT) AS n, avg(price_value) AS mean, "
    "var_samp(price_value) AS variance FROM (" + _PRICE_VALUES_SQL + ")"
)


def file_partials(listings_df: DataFrame, by: tuple[str, ...] = (FILE,)) -> DataFrame:
    """One ``(by..., n, mean, variance)`` summary per group with at least one parsable price."""
    return partial_moments(parsed_prices(listings_df, keep=by), "price_value", by)


def price_partial_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mergeable per-file summary: count, mean and sample variance (NULL for a one-value file)."""
    return file_partials(listings(spark, tables_dir))


PRICE_PARTIAL_MOMENTS_SQL = (
    "SELECT source_file, CAST(count(price_value) AS BIGINT) AS n, avg(price_value) AS mean, "
    "var_samp(price_value) AS variance FROM (" + _PRICE_VALUES_SQL + ") GROUP BY source_file"
)


def merge_price_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall count, mean and sample variance merged from the per-file summaries."""
    return merge_moments(file_partials(listings(spark, tables_dir)))


def listing_price_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price: one partial (n, mean) per export file, then a merge of the partials."""
    return merge_moments(file_partials(listings(spark, tables_dir))).select("n", "mean")


def listing_price_variance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and sample variance from per-file partials merged without rereading rows."""
    return merge_moments(file_partials(listings(spark, tables_dir)))


def reference_merged_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older merge ``sum n_i (s_i^2 + (mean_i - mean)^2) / n``, kept for comparison.

    It mixes sample and population formulas, so it depends on the split into files and exceeds
    the population variance whenever a file has spread.
    """
    return merge_moments(file_partials(listings(spark, tables_dir)), formula="legacy")


REFERENCE_MERGED_VARIANCE_SQL = (
    "WITH p AS (" + PRICE_PARTIAL_MOMENTS_SQL + "), "
    "t AS (SELECT sum(n) AS n, sum(n * mean) / sum(n) AS mean FROM p) "
    "SELECT CAST(t.n AS BIGINT) AS n, t.mean AS mean, "
    "sum(p.n * (coalesce(p.variance, 0) + (p.mean - t.mean) * (p.mean - t.mean))) / t.n AS variance "
    "FROM p, t GROUP BY t.n, t.mean"
)


def price_moments_by_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and sample variance per room type (as stored), merged from per-file partials."""
    partials = file_partials(listings(spark, tables_dir), by=(FILE, "room_type"))
    return merge_moments(partials, by=["room_type"])


PRICE_MOMENTS_BY_ROOM_TYPE_SQL = (
    "SELECT room_type, CAST(count(price_value) AS BIGINT) AS n, avg(price_value) AS mean, "
    "var_samp(price_value) AS variance FROM (" + _PRICE_VALUES_SQL + ") GROUP BY room_type"
)


# --- resumable job -----------------------------------------------------------------------------


def stored_partials(spark: SparkSession, store: str) -> DataFrame:
    """The partials committed so far under ``store``; none before the first commit."""
    try:
        return spark.read.schema(PARTIALS).parquet(store).select(FILE, "n", "mean", "variance")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PARTIALS)


def resumable_price_moments(
    spark: SparkSession,
    listings_df: DataFrame,
    store: str,
    files_per_commit: int | None = None,
) -> DataFrame:
    """Count, mean and sample variance that resumes from stored per-file partials.

    Partials ``(source_file, n, mean, variance)`` are appended under ``store``, each commit into its
    own sub-folder written by one Spark job, so a stop leaves only whole commits behind. A run computes
    partials only for files that have none and commits them (about ``files_per_commit`` files at a time,
    or all at once), then merges everything stored. A file's partial is stored at most once, with
    ``n = 0`` for a file without a usable price, and a finished file's rows are not aggregated again.
    """
    finished = stored_partials(spark, store).select(F.col(FILE).alias("finished"))
    pending = listings_df.join(finished, F.col(FILE).eqNullSafe(F.col("finished")), "left_anti")
    groups = 1
    if files_per_commit is not None:
        groups = -(-pending.select(FILE).distinct().count() // files_per_commit)
    for group in range(groups):
        # The files stored by earlier groups are none of this one, so ``pending`` needs no second look.
        part = pending.where(F.pmod(F.xxhash64(FILE), F.lit(groups)) == group)
        partials = part.select(FILE, decimal_literal("price").alias("price")).groupBy(FILE).agg(
            F.count("price").alias("n"), F.avg("price").alias("mean"), F.var_samp("price").alias("variance")
        )
        partials.write.mode("errorifexists").parquet(f"{store}/commit={uuid.uuid4().hex}")
    return merge_moments(stored_partials(spark, store))


def price_moments_restart(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Resumable price moments job over the listings table (a fresh store unless one is given)."""
    store = store or fresh_folder(spark, "price-partials")
    return resumable_price_moments(spark, listings(spark, tables_dir), store)


# --- grouped summaries on other keys -------------------------------------------------------------


def price_moments_by_neighbourhood_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and sample variance of prices per district, merged from per-file partials."""
    partials = file_partials(listings(spark, tables_dir), by=(FILE, "neighbourhood_group"))
    return merge_moments(partials, by=["neighbourhood_group"])


PRICE_MOMENTS_BY_NEIGHBOURHOOD_GROUP_SQL = (
    "SELECT neighbourhood_group, CAST(count(price_value) AS BIGINT) AS n, avg(price_value) AS mean, "
    "var_samp(price_value) AS variance FROM ("
    + _PRICE_VALUES_SQL.replace("room_type,", "room_type, neighbourhood_group,")
    + ") GROUP BY neighbourhood_group"
)


def host_price_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and sample variance of prices per host, merged from per-(file, host) partials.

    Hosts are heavy-tailed and one host can hold a large share of all rows; the partials are
    aggregated on each executor before the shuffle, so that host's rows never meet in one task.
    """
    partials = file_partials(listings(spark, tables_dir), by=(FILE, "host_id"))
    return merge_moments(partials, by=["host_id"])


HOST_PRICE_MOMENTS_SQL = (
    "SELECT host_id, CAST(count(price_value) AS BIGINT) AS n, avg(price_value) AS mean, "
    "var_samp(price_value) AS variance FROM ("
    + _PRICE_VALUES_SQL.replace("room_type,", "room_type, host_id,")
    + ") GROUP BY host_id"
)
