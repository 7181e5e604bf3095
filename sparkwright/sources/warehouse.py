"""Warehouse tables loaded from delimited text, replacing earlier contents on every load."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkwright.sources.csv import delimited_table_scan

# The artists warehouse table: ten columns in file order.
ARTISTS_SCHEMA = (
    "mbid STRING, artist_mb STRING, artist_lastfm STRING, country_mb STRING, country_lastfm STRING, "
    "tags_mb STRING, tags_lastfm STRING, listeners_lastfm INT, scrobbles_lastfm INT, "
    "ambiguous_artist BOOLEAN"
)


def _text_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_table(rows: DataFrame, table: str, location: str) -> DataFrame:
    """Create ``table`` under ``location`` from ``rows``, or replace its contents as a whole.

    The rows go to a new sub-folder of ``location`` first; only then is the (external) table pointed at it.
    So a failure while writing leaves the table as it was, and readers see the old rows or the new ones. If
    the columns differ, the new table is made under a name of its own and the two then change names. No
    earlier files are deleted. Returns the table as stored.
    """
    spark = rows.sparkSession
    load = uuid.uuid4().hex
    version = f"{location.rstrip('/')}/load-{load}"
    rows.write.parquet(version)
    stored = spark.read.parquet(version)
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=version, source="parquet", schema=stored.schema)
        return spark.table(table)
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} owns its files; load into an external table")
    if spark.table(table).schema == stored.schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {_text_literal(version)}")
        spark.catalog.refreshTable(table)
        return spark.table(table)
    new, old = f"{table}_new_{load}", f"{table}_old_{load}"
    spark.catalog.createTable(new, path=version, source="parquet", schema=stored.schema)
    spark.sql(f"ALTER TABLE {table} RENAME TO {old}")
    try:
        spark.sql(f"ALTER TABLE {new} RENAME TO {table}")
    except Exception:
        spark.sql(f"ALTER TABLE {old} RENAME TO {table}")
        raise
    spark.sql(f"DROP TABLE {old}")
    return spark.table(table)


def load_table_overwrite(
    spark: SparkSession,
    source_path: str,
    table: str,
    schema: T.StructType | str,
    location: str,
    sep: str = ",",
) -> DataFrame:
    """Create ``table`` under ``location`` from a delimited text file, or replace its contents.

    The text is read with ``delimited_table_scan`` (one header line skipped, no quote handling) and stored
    with ``replace_table``: a second load never appends, and a load that fails leaves the table as it was.
    """
    return replace_table(delimited_table_scan(spark, source_path, schema, sep=sep), table, location)
