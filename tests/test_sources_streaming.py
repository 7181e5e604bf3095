"""Text readers and writers on small hand-made files, and the running statistics streams."""

from __future__ import annotations

import os
import shutil
from functools import partial

import pytest
from pyspark.sql import functions as F

from sparkwright.plans import artists as A
from sparkwright.plans import comments as C
from sparkwright.plans import listings as L
from sparkwright.sources.warehouse import load_table_overwrite
from sparkwright.streaming import running
from tests.conftest import rows_of


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_table_load_replaces_contents(spark, scratch_dir):
    first = _write(f"{scratch_dir}/one/a.txt", "k,v\n1,a\n2,b\n")
    second = _write(f"{scratch_dir}/two/a.txt", "k,v\n3,c\n")
    location = f"{scratch_dir}/table"
    load_table_overwrite(spark, first, "load_test_table", "k int, v string", location)
    out = load_table_overwrite(spark, second, "load_test_table", "k int, v string", location)
    assert [tuple(r) for r in out.collect()] == [(3, "c")]


def _split_by(spark, table, column, folder):
    """One Parquet file per value of ``column``: the table arriving as several files."""
    values = sorted(r[0] for r in table.select(column).distinct().collect())
    for i, v in enumerate(values):
        table.where(F.col(column) == v).coalesce(1).write.parquet(f"{folder}/staging/{i:03d}")
    return [f"{folder}/staging/{i:03d}" for i in range(len(values))]


def _arrive(parts, dest):
    os.makedirs(dest, exist_ok=True)
    for p in parts:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(dest, f"{os.path.basename(p)}.parquet"))


def test_price_stream_restart_equals_batch(spark, sf001, scratch_dir):
    listings = L.listings(spark, sf001)
    parts = _split_by(spark, listings, "source_file", scratch_dir)
    src, ckpt, out = f"{scratch_dir}/src", f"{scratch_dir}/ckpt", f"{scratch_dir}/out"
    _arrive(parts[:4], src)
    q = running.start_price_moments(spark, src, ckpt, out, schema=listings.schema, max_files_per_trigger=1)
    q.awaitTermination()
    _arrive(parts[4:], src)
    q = running.start_price_moments(spark, src, ckpt, out, schema=listings.schema, max_files_per_trigger=3)
    q.awaitTermination()
    got = running.current_price_moments(spark, out).first()
    whole = L.price_moments_single_pass(spark, sf001).first()
    assert got.n == whole.n and got.mean == pytest.approx(whole.mean) and got.variance == pytest.approx(whole.variance)


def test_tag_stream_equals_batch(spark, sf001, scratch_dir):
    artists = A.artists(spark, sf001)
    parts = [f"{scratch_dir}/a{i}" for i in range(3)]
    for i, p in enumerate(parts):
        artists.where(F.abs(F.hash("mbid")) % 3 == i).coalesce(1).write.parquet(p)
    src = f"{scratch_dir}/src"
    _arrive(parts[:1], src)
    running.start_tag_counts(spark, src, f"{scratch_dir}/ck", f"{scratch_dir}/out", schema=artists.schema).awaitTermination()
    _arrive(parts[1:], src)
    running.start_tag_counts(
        spark, src, f"{scratch_dir}/ck", f"{scratch_dir}/out", schema=artists.schema, max_files_per_trigger=1
    ).awaitTermination()
    assert rows_of(running.current_tag_counts(spark, f"{scratch_dir}/out")) == rows_of(A.lastfm_tag_counts(spark, sf001))


def test_stream_query_reads_a_table_stored_as_a_folder(spark, sf001, scratch_dir):
    L.listings(spark, sf001).repartition(3).write.parquet(f"{scratch_dir}/listings.parquet")
    got = running.listing_price_moments_stream(spark, scratch_dir).first()
    whole = L.price_moments_single_pass(spark, sf001).first()
    assert got.n == whole.n and got.variance == pytest.approx(whole.variance)


@pytest.mark.parametrize("as_file", [True, False])
def test_stream_queries_on_empty_tables(spark, sf0001, scratch_dir, as_file):
    for name, table in (("listings", L.listings(spark, sf0001)), ("artists", A.artists(spark, sf0001))):
        folder = f"{scratch_dir}/{name}" if as_file else f"{scratch_dir}/{name}.parquet"
        table.limit(0).coalesce(1).write.parquet(folder)
        if as_file:
            [part] = [f for f in os.listdir(folder) if f.endswith(".parquet")]
            shutil.copy(f"{folder}/{part}", f"{scratch_dir}/{name}.parquet")
    assert rows_of(running.listing_price_moments_stream(spark, scratch_dir)) == [(0, None, None)]
    assert running.lastfm_tag_counts_stream(spark, scratch_dir).count() == 0


def test_comment_stream_restart_scores_every_comment_once(spark, sf0001, scratch_dir):
    data = C.comments(spark, sf0001)
    parts = [f"{scratch_dir}/c{i}" for i in range(4)]
    for i, p in enumerate(parts):
        data.test.where(F.abs(F.hash("id")) % 4 == i).coalesce(1).write.parquet(p)
    expected = {(r.id, r.label): r.raw_score for r in C.multilabel_comment_scores(spark, sf0001, f"{scratch_dir}/model").collect()}
    start = partial(
        running.start_comment_scoring, spark, f"{scratch_dir}/src", f"{scratch_dir}/ck", f"{scratch_dir}/out",
        f"{scratch_dir}/model", schema=data.test.schema, max_files_per_trigger=1,
    )
    for arriving in (parts[:1], parts[1:], []):
        _arrive(arriving, f"{scratch_dir}/src")
        start().awaitTermination()
    rows = spark.read.parquet(f"{scratch_dir}/out").collect()
    assert len(rows) == len({(r.id, r.label) for r in rows}) == 6 * data.test.count()
    found = {(r.id, r.label): r.raw_score for r in rows}
    assert {k: found[k] for k in expected} == pytest.approx(expected)


def test_a_failed_load_leaves_the_table_as_it_was(spark, scratch_dir):
    good, bad = os.path.join(scratch_dir, "good.csv"), os.path.join(scratch_dir, "missing.csv")
    with open(good, "w") as f:
        f.write("a,b\nx,1\n")
    load = partial(load_table_overwrite, spark, table="reloaded", schema="a string, b int", location=scratch_dir + "/t")
    assert load(good).collect() == [("x", 1)]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load(bad)
    assert spark.table("reloaded").collect() == [("x", 1)]
    with open(os.path.join(scratch_dir, "new.csv"), "w") as f:
        f.write("a,b\ny,2\n")
    assert load(os.path.join(scratch_dir, "new.csv")).collect() == [("y", 2)]
    spark.sql("DROP TABLE reloaded")
