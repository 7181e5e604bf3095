"""The current state of every rental listing, and what follows from it: price quartiles and expected prices.

A listing can come in several export files, and a file can hold copies of a row. The current row is the
one from the latest file: the greatest ``source_file`` by code points, as names start with the export date.
Choosing it is a maximum, so files can be applied in any order and any number of times.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkwright.functions.parsing import DECIMAL_LITERAL, WHITE_SPACE, decimal_literal
from sparkwright.plans.listings import FILE, listings
from sparkwright.sources.warehouse import replace_table
from sparkwright.workspace import fresh_folder

PLACE = ["neighbourhood_group", "neighbourhood"]
ACTIVITY = ["minimum_nights", "number_of_reviews", "availability_365"]
#: A price model has one weight for each room type, so there have to be few of them.
MAX_ROOM_TYPES = 1_000


def current_rows(exported: DataFrame, *columns: str) -> DataFrame:
    """Each listing once, from its latest file, with ``columns`` (default: all) as stored.

    Rows are reduced to one per listing on every executor before the shuffle. ``current_rows`` of stored
    current rows together with new files equals that of all files.
    """
    columns = columns or tuple(exported.columns)
    rest = [c for c in columns if c not in ("listing_id", FILE)]
    latest = exported.groupBy("listing_id").agg(F.max(F.struct(FILE, *rest)).alias("_latest"))
    return latest.select(*["listing_id" if c == "listing_id" else f"_latest.{c}" for c in columns])


def room_kind(room_type: str = "room_type") -> Column:
    """The room type without its variants in case and surrounding white space."""
    return F.lower(F.regexp_replace(room_type, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", ""))


def listings_snapshot(exported: DataFrame, table: str, quarantine: str, location: str) -> tuple[DataFrame, DataFrame]:
    """Replace ``table`` by the current listings and ``quarantine`` by those without a usable price.

    ``table`` has a numeric ``price``, NULL where the text is no decimal number; an older price never stands
    in for it. ``quarantine`` keeps the text. Both are written in full before either table changes, so a
    failed run leaves the earlier tables readable. Returns both.
    """
    current = current_rows(exported).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        unusable = replace_table(current.where(decimal_literal("price").isNull()), quarantine, f"{location}/quarantine")
        return replace_table(current.withColumn("price", decimal_literal("price")), table, f"{location}/current"), unusable
    finally:
        current.unpersist()


def listings_snapshot_job(
    spark: SparkSession,
    tables_dir: str,
    table: str = "current_listings",
    quarantine: str = "current_listings_unusable_price",
    location: str | None = None,
) -> DataFrame:
    """Write the current listings as a table that replaces the previous one, and return it.

    Files go under ``location``, by default a new folder under the checkpoint folder.
    """
    location = location or fresh_folder(spark, "listings-snapshot")
    return listings_snapshot(listings(spark, tables_dir), table, quarantine, location)[0]


LISTINGS_SNAPSHOT_SQL = f"""
SELECT * REPLACE (TRY_CAST(regexp_extract(price, '{DECIMAL_LITERAL}', 1) AS DOUBLE) AS price,
                  CAST(last_review AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS last_review)
FROM listings
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY source_file DESC) = 1
"""


def exact_quantiles(rows: DataFrame, by: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """``by``, ``n`` and a column for each quantile, interpolated between the neighbours of ``p (n - 1)``.

    Equal values are counted before the shuffle, and a running count over the distinct values finds the
    neighbours. Sorted windows spill to disk, so a group can be of any size.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_same"))
    group = Window.partitionBy(*by)
    ranked = counts.withColumns({"_n": F.sum("_same").over(group), "_upto": F.sum("_same").over(group.orderBy(value))})

    def at(place: Column) -> Column:
        holds_it = (F.col("_upto") > place) & (F.col("_upto") - F.col("_same") <= place)
        return F.max(F.when(holds_it, F.col(value)))

    places = {name: F.lit(p) * (F.col("_n") - 1) for name, p in quantiles.items()}
    found = ranked.groupBy(*by, F.col("_n").alias("n")).agg(
        *[at(F.floor(place)).alias(f"_{name}_low") for name, place in places.items()],
        *[at(F.ceil(place)).alias(f"_{name}_high") for name, place in places.items()],
    )

    def between(name: str, p: float) -> Column:
        low, high, place = F.col(f"_{name}_low"), F.col(f"_{name}_high"), F.lit(p) * (F.col("n") - 1)
        return F.when(low == high, low).otherwise(low + (high - low) * (place - F.floor(place))).alias(name)

    return found.select(*by, "n", *[between(name, p) for name, p in quantiles.items()])


def neighbourhood_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of current listings with a price and its exact quartiles, per neighbourhood and room type."""
    current = current_rows(listings(spark, tables_dir), "listing_id", *PLACE, "room_type", "price")
    prices = current.select(*PLACE, room_kind().alias("room_type"), decimal_literal("price").alias("price"))
    return exact_quantiles(prices, [*PLACE, "room_type"], "price", {"q1": 0.25, "median": 0.5, "q3": 0.75})


NEIGHBOURHOOD_PRICE_QUARTILES_SQL = f"""
SELECT neighbourhood_group, neighbourhood,
       lower(regexp_replace(room_type, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')) AS room_type,
       CAST(count(price) AS BIGINT) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
       quantile_cont(price, 0.75) AS q3
FROM ({LISTINGS_SNAPSHOT_SQL}) WHERE price IS NOT NULL GROUP BY ALL
"""


def fit_within_groups(rows: DataFrame, group: str, features: list[str], label: str) -> tuple[np.ndarray, DataFrame]:
    """Least squares of ``label`` on ``features`` and an indicator for each value of ``group``.

    Indicators take the group means out of features and label, so what is left to solve has one weight for
    each feature, however many groups there are. Returns these weights and the ``group`` table with
    ``_level``, the weight of its indicator. Where weights are not unique, the smallest ones are taken.
    """
    columns = [*features, label]
    pairs = [(i, j) for i in range(len(features)) for j in range(i, len(columns))]
    sums = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(c).alias(f"_mean_{i}") for i, c in enumerate(columns)],
        *[F.covar_pop(columns[i], columns[j]).alias(f"_co_{i}_{j}") for i, j in pairs],
    )
    total = sums.agg(*[F.sum(F.col("_n") * F.col(f"_co_{i}_{j}")) for i, j in pairs]).first()
    spread = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, total):
        spread[i, j] = spread[j, i] = value or 0.0
    xx, xy = spread[:-1, :-1], spread[:-1, -1]
    # Features in units of their own spread, so that the cut-off for dependent ones means the same for all.
    unit = np.sqrt(np.diag(xx))
    unit[unit == 0] = 1.0
    weights = np.linalg.pinv(xx / np.outer(unit, unit), rcond=1e-10, hermitian=True) @ (xy / unit) / unit
    level = F.col(f"_mean_{len(features)}")
    for i, w in enumerate(weights):
        level -= F.lit(float(w)) * F.col(f"_mean_{i}")
    return weights, sums.select(group, level.alias("_level"))


def expected_prices(current: DataFrame) -> DataFrame:
    """``listing_id``, ``price`` and ``expected_price`` of current listings with a price above 0.

    The logarithm of the price is fitted by least squares on the neighbourhood, the room type and the
    listing's activity. ``current`` is read several times, so it should be a stored table.
    """
    priced = current.where("price > 0").withColumns({"_kind": room_kind(), "_y": F.ln("price")})
    kinds = [r[0] for r in priced.select("_kind").distinct().orderBy("_kind").limit(MAX_ROOM_TYPES + 1).collect()]
    if len(kinds) > MAX_ROOM_TYPES:
        raise ValueError(f"more than {MAX_ROOM_TYPES} room types")
    features = [f"_is_{n}" for n in range(len(kinds))] + ACTIVITY
    is_kind = {f"_is_{n}": F.col("_kind").eqNullSafe(kind).cast("double") for n, kind in enumerate(kinds)}
    rows = priced.withColumns(is_kind | {c: F.col(c).cast("double") for c in ACTIVITY})
    weights, levels = fit_within_groups(rows, "neighbourhood", features, "_y")
    fitted = F.col("_level")
    for name, w in zip(features, weights):
        fitted += F.lit(float(w)) * F.col(name)
    return rows.join(levels, "neighbourhood").select("listing_id", "price", F.exp(fitted).alias("expected_price"))


def listing_price_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected nightly price of every current listing, next to its own price."""
    columns = ["listing_id", "neighbourhood", "room_type", *ACTIVITY, "price"]
    path = fresh_folder(spark, "priced-listings")
    current = current_rows(listings(spark, tables_dir), *columns).withColumn("price", decimal_literal("price"))
    current.where("price > 0").write.parquet(path)
    return expected_prices(spark.read.parquet(path))
