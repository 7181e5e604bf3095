"""Price statistics: SQL comparisons, the merge law and the resumable job."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkwright.operators.moments import merge_moments, partial_moments
from sparkwright.plans import listings as L
from tests.conftest import duck, duck_rows, rows_of

CASES = [
    (L.price_parse_filter, L.PRICE_PARSE_FILTER_SQL),
    (L.price_mean, L.PRICE_MEAN_SQL),
    (L.price_variance, L.PRICE_VARIANCE_SQL),
    (L.price_moments_single_pass, L.PRICE_MOMENTS_SQL),
    (L.price_partial_moments, L.PRICE_PARTIAL_MOMENTS_SQL),
    (L.merge_price_moments, L.PRICE_MOMENTS_SQL),
    (L.listing_price_variance_job, L.PRICE_MOMENTS_SQL),
    (L.reference_merged_variance, L.REFERENCE_MERGED_VARIANCE_SQL),
    (L.price_moments_by_room_type, L.PRICE_MOMENTS_BY_ROOM_TYPE_SQL),
    (L.price_moments_restart, L.PRICE_MOMENTS_SQL),
    (L.price_moments_by_neighbourhood_group, L.PRICE_MOMENTS_BY_NEIGHBOURHOOD_GROUP_SQL),
    (L.host_price_moments, L.HOST_PRICE_MOMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert rows_of(job(spark, tables), 6) == duck_rows(duck(tables), sql, 6)


def test_parse_edge_cases(spark, scratch_dir):
    prices = ["price", "", " 1.5 ", "1e3", None, "n/a", "$75", "-.5", "+2.", "1_000", "1d"]
    spark.createDataFrame(
        [(i, p, "f") for i, p in enumerate(prices)], "listing_id long, price string, source_file string"
    ).write.parquet(f"{scratch_dir}/listings.parquet")
    got = sorted(r.price_value for r in L.price_parse_filter(spark, scratch_dir).collect())
    assert got == [-0.5, 1.5, 2.0, 1000.0]


def _partials_of(spark, chunks):
    rows = [(f"c{i}", float(v)) for i, chunk in enumerate(chunks) for v in chunk]
    df = spark.createDataFrame(rows, "chunk string, v double")
    return partial_moments(df, "v", ["chunk"])


def test_merge_worked_example(spark):
    partials = _partials_of(spark, [[1, 2, 3], [4, 6]])
    exact = merge_moments(partials).first()
    assert exact.n == 5 and exact.mean == pytest.approx(3.2) and exact.variance == pytest.approx(3.7)
    assert merge_moments(partials, ddof=0).first().variance == pytest.approx(2.96)
    assert merge_moments(partials, formula="legacy").first().variance == pytest.approx(3.56)


def test_merge_one_value_chunk_and_empty(spark):
    merged = merge_moments(_partials_of(spark, [[5], [1, 3]])).first()
    assert merged.n == 3 and merged.mean == pytest.approx(3.0) and merged.variance == pytest.approx(4.0)
    empty = merge_moments(_partials_of(spark, [[1]]).where(F.lit(False))).first()
    assert empty.n == 0 and empty.mean is None and empty.variance is None


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.floats(-1e4, 1e4, allow_nan=False), min_size=1, max_size=6), min_size=1, max_size=5))
def test_merge_law_any_chunking(spark, chunks):
    merged = merge_moments(_partials_of(spark, chunks)).first()
    values = [v for c in chunks for v in c]
    n = len(values)
    mean = sum(values) / n
    assert merged.n == n and merged.mean == pytest.approx(mean, abs=1e-6)
    if n > 1:
        var = sum((v - mean) ** 2 for v in values) / (n - 1)
        assert merged.variance == pytest.approx(var, rel=1e-6, abs=1e-6)
    else:
        assert merged.variance is None


def test_restart_resumes_without_double_counting(spark, sf001, scratch_dir):
    listings = L.listings(spark, sf001)
    store = f"{scratch_dir}/partials"
    files = sorted(r.source_file for r in listings.select("source_file").distinct().collect())
    # A first run that stopped after committing the partials of three files.
    L.resumable_price_moments(spark, listings.where(F.col("source_file").isin(files[:3])), store)
    resumed = L.resumable_price_moments(spark, listings, store, files_per_commit=2).first()
    again = L.resumable_price_moments(spark, listings, store).first()
    whole = L.price_moments_single_pass(spark, sf001).first()
    stored = spark.read.parquet(store)
    assert stored.count() == stored.select("source_file").distinct().count() == len(files)
    for got in (resumed, again):
        assert got.n == whole.n
        assert got.mean == pytest.approx(whole.mean, rel=1e-12)
        assert got.variance == pytest.approx(whole.variance, rel=1e-9)


def test_restart_stores_files_without_usable_prices_once(spark, scratch_dir):
    rows = [("a", "10"), ("a", "20"), ("b", "n/a"), (None, "30"), ("c", None)]
    listings = spark.createDataFrame(rows, "source_file string, price string")
    store = f"{scratch_dir}/partials"
    for files_per_commit in (None, 1, None):
        got = L.resumable_price_moments(spark, listings, store, files_per_commit).first()
        assert (got.n, got.mean, got.variance) == (3, 20.0, pytest.approx(100.0))
    stored = {r.source_file: r.n for r in spark.read.parquet(store).collect()}
    assert stored == {"a": 2, "b": 0, None: 1, "c": 0} and spark.read.parquet(store).count() == 4


def test_unicode_white_space_around_prices(spark, scratch_dir):
    # Made-up export prices padded with no-break, ideographic and next-line spaces.
    prices = [" 95 ", "　12.5", "7\u0085", " -1e1\t", "9​"]
    spark.createDataFrame(
        [(i, p, "f") for i, p in enumerate(prices)], "listing_id long, price string, source_file string"
    ).write.parquet(f"{scratch_dir}/listings.parquet")
    got = sorted(r.price_value for r in L.price_parse_filter(spark, scratch_dir).collect())
    assert got == [-10.0, 7.0, 12.5, 95.0]


def test_grouped_merge_keeps_the_null_group(spark):
    partials = spark.createDataFrame(
        [(None, 2, 1.0, 2.0), (None, 2, 3.0, 2.0), ("a", 3, 5.0, 1.0)], "k string, n long, mean double, variance double"
    )
    merged = merge_moments(partials, by=["k"])
    assert {r.k: (r.n, r.mean, round(r.variance, 6)) for r in merged.collect()} == {
        None: (4, 2.0, round(8 / 3, 6)),
        "a": (3, 5.0, 1.0),
    }
    assert "Join" not in merged._jdf.queryExecution().executedPlan().toString()
