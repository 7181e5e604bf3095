"""Current listings, their price quartiles and expected prices, on tables and on rows made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwright.plans import current_listings as C
from sparkwright.plans.listings import listings
from sparkwright.sources.warehouse import replace_table
from tests.conftest import duck, duck_rows, rows_of

CASES = [
    (C.listings_snapshot_job, C.LISTINGS_SNAPSHOT_SQL),
    (C.neighbourhood_price_quartiles, C.NEIGHBOURHOOD_PRICE_QUARTILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert rows_of(job(spark, tables)) == duck_rows(duck(tables), sql)


def test_files_apply_in_any_order_and_any_number_of_times(spark, sf0001):
    exported = listings(spark, sf0001)
    files = sorted(r[0] for r in exported.select("source_file").distinct().collect())
    current = exported.limit(0)
    for part in [files[5:], files[:3], files[2:6], files[5:]]:
        current = C.current_rows(current.union(exported.where(F.col("source_file").isin(part))))
    assert rows_of(current) == rows_of(C.current_rows(exported))


def _exported(spark, rows):
    return spark.createDataFrame(rows, "listing_id long, source_file string, price string, name string")


def test_snapshot_keeps_the_latest_price_and_sets_unusable_ones_aside(spark, scratch_dir):
    first = _exported(spark, [(1, "a", "10", "x"), (1, "b", "n/a", "x"), (2, "b", " 1.2e2 ", None), (2, "a", "7", "y"), (3, "a", "0", "z"), (3, "a", "0", "z")])
    current, unusable = C.listings_snapshot(first, "snapshot_test", "snapshot_test_unusable", f"{scratch_dir}/it's here")
    assert rows_of(current) == [(1, "b", None, "x"), (2, "b", 120.0, None), (3, "a", 0.0, "z")]
    assert rows_of(unusable) == [(1, "b", "n/a", "x")]
    broken = first.withColumn("name", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception, match="lost"):
        C.listings_snapshot(broken, "snapshot_test", "snapshot_test_unusable", scratch_dir)
    assert spark.table("snapshot_test").count() == 3
    C.listings_snapshot(_exported(spark, [(9, "c", "5", "n")]), "snapshot_test", "snapshot_test_unusable", f"{scratch_dir}/it's here")
    assert rows_of(spark.table("snapshot_test")) == [(9, "c", 5.0, "n")]
    assert spark.table("snapshot_test_unusable").count() == 0


def test_a_table_can_change_its_columns(spark, scratch_dir):
    replace_table(spark.range(3), "changing_table", scratch_dir)
    replace_table(spark.range(2).selectExpr("id", "'a' AS name"), "changing_table", scratch_dir)
    assert rows_of(spark.table("changing_table")) == [(0, "a"), (1, "a")]
    assert [t.name for t in spark.catalog.listTables(pattern="changing_table*")] == ["changing_table"]


def test_quantiles_interpolate_between_neighbours(spark):
    rows = spark.createDataFrame([("a", v) for v in (40.0, 10.0, 30.0, 20.0)] + [("b", 5.0), ("b", 5.0), ("c", None)], "g string, v double")
    got = C.exact_quantiles(rows, ["g"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    assert rows_of(got) == [("a", 4, 17.5, 25.0, 32.5), ("b", 2, 5.0, 5.0, 5.0)]


def test_expected_prices_solve_the_least_squares_problem(spark, sf001):
    got = C.listing_price_model_job(spark, sf001).toPandas().set_index("listing_id").sort_index()
    rows = C.current_rows(listings(spark, sf001)).toPandas().set_index("listing_id").loc[got.index]
    kind = rows.room_type.str.strip().str.lower()
    x = np.column_stack([
        *[rows.neighbourhood == n for n in sorted(set(rows.neighbourhood))], *[kind == k for k in sorted(set(kind))], rows[C.ACTIVITY]
    ]).astype(float)
    y = np.log(got.price.to_numpy())
    x /= np.linalg.norm(x, axis=0)
    fitted = x @ np.linalg.lstsq(x, y)[0]
    left = y - np.log(got.expected_price.to_numpy())
    assert left == pytest.approx(y - fitted, abs=1e-8)
    for by in (rows.neighbourhood, kind):
        assert max(abs(left[by == v].mean()) for v in set(by)) < 1e-9
